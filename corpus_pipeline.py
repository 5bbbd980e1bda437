"""Five-stage pipeline from raw documents to training token ids. Each stage is materialized to shared storage.

Each stage takes the session, the previous stage's output, and the location of the other input tables. All but
the last preserve their input columns, regardless of name. Null and empty texts pass the filters and are treated
as duplicates of each other. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from feedloom.llm import bpe, decontamination, queries, secret_scan, simhash, toxicity
from feedloom.llm.tables import read_documents, read_table, resolve_tokenizer_path
from feedloom.workspace import drop_working_table, materialize_step


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it classifies as toxic."""
    model = toxicity.train(docs, queries.read_toxicity_grades(spark, sf_dir))
    return toxicity.score(_wrap_rows(docs), model).filter(~col("toxic")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest id in each cluster of near-duplicates."""
    return simhash.deduplicate(docs, shingle_words=4, max_distance=4)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    flagged_docs = decontamination.find(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark"), window_words=10
    )
    return flagged_docs.filter(~col("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` where the text changed."""
    redacted = secret_scan.redact(
        _wrap_rows(docs), secret_scan.train(secret_scan.generate_training_samples(docs))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(size("secrets") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and digests of the ids and the decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS_FILE))
    return queries.round_trip_digests(
        bpe.encode(docs, ranks).withColumn("token_ids", col("ids")), ranks
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("secret_scan", redact_secrets),
    ("byte_level_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, keeping at most two stage outputs on disk at a time."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (name, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
        if stage_index:
            drop_working_table(previous_docs)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))
