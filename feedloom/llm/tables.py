"""Read a corpus's Parquet tables and locate tokenizer vocabulary files.

* ``documents``: doc_id, text, lang, source, n_chars
* ``labels``: doc_id, quality (0 bad, 1 good), toxic (0 harmless, or a higher grade), for a subset of documents
* ``benchmark``: item_id, text
* ``conversations``: conv_id, turn, role, text
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources import files
from feedloom.sources.tables import Source, locate

# A Parquet table of up to this size may be a single row group, which only one task can read.
SMALL_TABLE_BYTES = 24 << 20


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a Parquet table by name."""
    return spark.read.parquet(locate(spark, source, name))


def read_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Read the documents table.

    Processing text takes far longer than reading it, so a small table is repartitioned across all cores.
    """
    path = locate(spark, source, "documents")
    docs = spark.read.parquet(path)
    if files.size(spark, path) > SMALL_TABLE_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
