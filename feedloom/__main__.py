"""Entry point for ``python -m feedloom`` and ``spark-submit feedloom/__main__.py``."""

import sys

from feedloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
