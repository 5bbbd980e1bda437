"""Operators that prepare a corpus of documents for training language models.

Each module implements one DataFrame transformation, and ``queries`` applies them to the input tables.
Unless an operator documents otherwise:

* it reads the ``doc_id`` and ``text`` columns and treats null text as empty;
* each input row produces one output row, even for duplicate rows or a null ``doc_id``;
* other columns are preserved, unless an output column with the same name replaces them;
* offsets are 0-based code point indices, and end offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
