"""Queries that run each operator on its full input table and return a compact per-document report.

Long outputs are replaced by digests so that results can be compared across runs or engines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from feedloom.llm import (
    bpe,
    chat,
    decontamination,
    language,
    passages,
    quality,
    reply_trees,
    secret_scan,
    simhash,
    token_files,
    toxicity,
)
from feedloom.llm.spans import replace_spans
from feedloom.llm.tables import read_documents, read_table, resolve_tokenizer_path
from feedloom.sources.tables import Source
from feedloom.workspace import materialize, new_working_path

TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def language_mixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Detect each document's languages with a model trained on an 80% split; the rest are marked ``held_out``."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_documents(spark, source).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = language.train(docs.filter(~col("held_out")))
    return language.detect_languages(docs.drop("lang"), model).drop("text")


def read_toxicity_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Read the toxicity labels as (doc_id, grade)."""
    return read_table(spark, source, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )


def toxicity_severities(spark: SparkSession, source: Source) -> DataFrame:
    """Train on the labelled documents, then return each document's expected severity and toxicity flag."""
    docs = read_documents(spark, source).select("doc_id", "text")
    return toxicity.score(
        docs, toxicity.train(docs, read_toxicity_grades(spark, source))
    ).drop("text")


def quality_filter_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's statistics, whether it is kept, and any fixed or learned rule that rejected it."""
    docs = read_documents(spark, source).select("doc_id", "text")
    statistics = materialize(quality.with_statistics(docs).drop("text"), "statistics")
    results = quality.apply_rules(
        statistics, quality.learn_rules(statistics, read_table(spark, source, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def conversation_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.HEADINGS
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows, then hash the turns and loss-span text parsed from the output."""
    conversations = chat.format_trees(reply_trees.turns_to_messages(turns), template)
    span_texts = chat.extract_span_texts(col("formatted"), col("loss_spans"))
    loss_text = array_join(transform(span_texts, template.unescape), "")
    parsed = conversations.withColumns(
        {"turns": template.parse(col("formatted")), "trained": loss_text}
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        _size("turns").alias("n_turns"),
        _digest(lines, "").alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def secret_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the regex matches.

    Spans cover the full match, so an assignment's span starts at its keyword.
    """
    docs = read_documents(spark, source).select("doc_id", "text")
    scanned = secret_scan.scan(
        docs, secret_scan.train(secret_scan.generate_training_samples(docs))
    )

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        rank = array_position(lit(list(secret_scan.SECRET_KINDS)), kind)
        return struct(
            start, rank, concat_ws(":", kind, start, secret["end"]).alias("span")
        )

    def get_sorted_spans(*kinds: str) -> Column:
        matching_secrets = F.filter(
            "secrets", lambda secret: secret["kind"].isin(*kinds)
        )
        return sort_array(transform(matching_secrets, to_sortable_span))["span"]

    return scanned.select(
        "doc_id",
        *(
            _size(get_sorted_spans(kind)).alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        _digest(get_sorted_spans(*secret_scan.PATTERNS)).alias("base_sha256"),
        array_join(get_sorted_spans(*secret_scan.SECRET_KINDS), ",").alias("spans"),
    )


def token_file_checksums(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    output = output or new_working_path(spark, "tokens")
    docs = read_table(spark, source, "documents")
    token_files.write(
        docs, output, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    return token_files.read(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Remove passages of 50+ words repeated from earlier documents; return the cleaned text and removed spans."""
    docs = read_documents(spark, source).select("doc_id", "text")
    with_passages = passages.find(docs).withColumn("chars", length("text"))
    cleaned = with_passages.withColumn("text", replace_spans("passages"))
    return cleaned.select(
        "doc_id",
        (size("passages") > 0).alias("has_repeats"),
        _size("passages").alias("n_passages"),
        coalesce(col("chars") - length("text"), lit(0))
        .cast("bigint")
        .alias("removed_chars"),
        "passages",
        "text",
    )


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and return a digest of the matched items."""
    overlaps = decontamination.find(
        read_documents(spark, source), read_table(spark, source, "benchmark")
    )
    item_cols = _size("items").alias("n_items"), _digest("items").alias("items_sha256")
    return overlaps.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def simhash_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's fingerprint and the lowest id in its connected component (Hamming distance <= 4)."""
    components = simhash.find_connected_components(
        read_documents(spark, source), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_round_trips(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(
        resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir)
    )
    return round_trip_digests(bpe.encode(read_documents(spark, source), ranks), ranks)


def round_trip_digests(encoded: DataFrame, ranks: bpe.Ranks) -> DataFrame:
    """Replace ``ids`` with ``n_tokens``, ``ids_sha256`` and the digest of the decoded text, ``decoded_sha256``."""
    digests = {
        "n_tokens": _size("ids"),
        "ids_sha256": _digest(col("ids").cast("array<string>")),
    }
    decoded = bpe.decode(encoded.withColumns(digests), ranks)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def _size(items: str | Column) -> Column:
    return size(items).cast("bigint")


def _digest(items: str | Column, separator: str = ",") -> Column:
    return sha2(array_join(items, separator), 256)
