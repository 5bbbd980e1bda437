"""Landing folder I/O for rotated JSON Lines chunks and single-document JSON snapshot files.

Chunks use one of two layouts: ``<folder>/<chunk name>``, written by a capture client, or
``folder=<folder>/chunk_name=<chunk name>/offset=0/first_line=<n>/<part file>``, written by :func:`land_chunks`.
The readers accept ``spark.read`` or ``spark.readStream`` and scan the path recursively.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    startswith,
    substr,
    substring_index,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from feedloom import schemas
from feedloom.functions import clock
from feedloom.functions.posts import capture_millis, chunk_number
from feedloom.sources import files, records

Reader = DataFrameReader | DataStreamReader

# Lines per chunk of the sampled feed; the hashtag feed rotates at 50 and the keyword feed at 10.
LINES_PER_FILE = 1000

_CHUNK_PATH_PATTERN = (
    r"/folder=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/chunk_name=([^/]*)/offset=([0-9]+)"
    r"(?:/first_line=(-?[0-9]+))?/[^/]*\z"
)


def land_chunks(
    lines: DataFrame, root: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write each connection's lines, unchanged and in order, to chunks named by capture and sequence number.

    Line n goes to chunk ``n // lines_per_file + 1``. Shuffling by chunk distributes a long connection across
    all tasks. Files appear atomically on job commit and are immutable, which streaming readers rely on.
    Reruns are idempotent: they write only the lines that have not landed yet.
    """
    if lines_per_file < 1:
        raise ValueError(f"a chunk holds at least one line, not {lines_per_file}")
    seq = floor(col("line_no") / lines_per_file) + 1
    chunks = lines.withColumn("chunk_name", concat_ws("-", "folder", "capture_ms", seq))
    if files.exists(lines.sparkSession, root):
        chunks = _exclude_landed_lines(chunks, root)
    else:
        chunks = chunks.repartition("folder", "chunk_name").withColumn("offset", lit(0))
    partition_cols = ["folder", "chunk_name", "offset", "first_line"]
    (
        chunks.withColumn(
            "first_line",
            F.min("line_no").over(Window.partitionBy("folder", "chunk_name")),
        )
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.mode("append")
        # With the default attempt id, the commit would also publish files staged by an interrupted run.
        .option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
        .partitionBy(*partition_cols)
        .text(root, lineSep="\n")
    )


def _exclude_landed_lines(chunks: DataFrame, root: str) -> DataFrame:
    """Filter out lines that have already landed, using only the file sizes from the listing.

    New lines for a partial chunk go to an additional file; ``offset`` is the number of lines already in the chunk.
    """
    landed_sizes = (
        list_chunks(chunks.sparkSession, root)
        .groupBy("folder", col("file_name").alias("chunk_name"))
        .agg(F.sum("length").alias("landed_bytes"))
    )
    chunk_window = Window.partitionBy("folder", "chunk_name")
    cumulative_bytes = F.sum(octet_length("line_text") + 1).over(
        chunk_window.orderBy("line_no")
    )
    return (
        chunks.join(landed_sizes, ["folder", "chunk_name"], "left")
        .withColumn("landed", cumulative_bytes <= coalesce("landed_bytes", lit(0)))
        .withColumn("offset", count_if("landed").over(chunk_window))
        .filter(~col("landed"))
    )


def list_chunks(spark: SparkSession, path: str) -> DataFrame:
    """List folder, file_name, landed_at and byte ``length`` of each chunk file under ``path`` without opening it."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return _with_file_metadata(listing).select(
        "folder", "file_name", "landed_at", "length"
    )


def build_chunk_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per chunk written by :func:`land_chunks`, with its line and character counts."""
    newline_count = octet_length("content") - octet_length(
        replace("content", lit("\n"))
    )
    chunks = (
        _scan_text_files(spark.read, root, whole_files=True)
        .withColumn("lines", newline_count)
        .groupBy("folder", col("file_name").alias("chunk_name"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(length("content") - col("lines")).alias("chars"),
        )
    )
    capture_ms, seq = _parse_chunk_name("chunk_name")
    return chunks.select(
        "folder",
        capture_ms.alias("capture_ms"),
        seq.alias("seq"),
        "chunk_name",
        "lines",
        "chars",
    )


def read_lines(reader: Reader, path: str, numbered: bool = False) -> DataFrame:
    """Read every line of the chunks under ``path`` as folder, file_name, landed_at and line_text.

    With ``numbered``, add ``line_no`` (1-based within the chunk) and ``capture_line_no`` (within the connection,
    if the path records it). Numbering reads each file whole, which suits rotated chunks; without it, Spark
    can split files of any size.
    """
    chunks = _scan_text_files(reader, path, whole_files=numbered)
    metadata_cols = ["folder", "file_name", "landed_at"]
    if not numbered:
        return chunks.select(*metadata_cols, col("content").alias("line_text"))
    line_array = regexp_extract_all(
        "content", lit(r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"), 1
    )
    lines = chunks.select(
        *metadata_cols,
        "offset",
        "first_line",
        posexplode(line_array).alias("index", "line_text"),
    )
    chunk_line_no = col("offset") + col("index") + 1
    capture_line_no = col("first_line") + col("index")
    return lines.select(
        *metadata_cols,
        chunk_line_no.alias("line_no"),
        capture_line_no.alias("capture_line_no"),
        "line_text",
    )


def read_feed_lines(
    reader: Reader,
    path: str,
    numbered: bool = False,
    lines_per_file: int = LINES_PER_FILE,
) -> DataFrame:
    """Read landed lines keyed by connection, in the input format of :func:`land_chunks`.

    Its chunks record their first line number. For capture client chunks, it is derived from ``lines_per_file``.
    """
    file_name = col("file_name")
    columns = [
        "folder",
        coalesce(_parse_chunk_name("file_name")[0], capture_millis(file_name)).alias(
            "capture_ms"
        ),
    ]
    if numbered:
        line_offset = greatest(
            (chunk_number(file_name) - 1) * lines_per_file - 1, lit(0)
        )
        columns.append(
            coalesce("capture_line_no", line_offset + col("line_no")).alias("line_no")
        )
    return read_lines(reader, path, numbered).select(*columns, "line_text")


def read_posts(
    reader: Reader, path: str, numbered: bool = False, clues: Sequence[str] = ()
) -> DataFrame:
    """Read one post row per non-blank line; notices and malformed lines have null ``data``.

    With ``clues``, lines that cannot contain any of these substrings are filtered out before parsing.
    """
    line = col("line_text")
    prefilter = records.may_hold(line, clues) if clues else ~records.is_blank(line)
    posts = records.parse_objects(
        read_lines(reader, path, numbered).filter(prefilter),
        "line_text",
        schemas.POST_SCHEMA,
    )
    return posts.drop("line_text", "complete", "capture_line_no").withColumn(
        "created_at", clock.timestamp_literal(None)
    )


def read_responses(reader: Reader, path: str) -> DataFrame:
    """Read each snapshot file ``<list>/<prefix>-<millis>-<n>`` under ``path`` as list_id, taken_ms and body.

    The list id is the folder name if it is numeric, and a hash of the name otherwise.
    """
    return _scan_text_files(reader, path, whole_files=True).select(
        coalesce(col("folder").try_cast("bigint"), xxhash64("folder")).alias("list_id"),
        coalesce(capture_millis(col("file_name")), "landed_ms").alias("taken_ms"),
        col("content").alias("body"),
    )


def _parse_chunk_name(name_col: str) -> list[Column]:
    """Extract capture_ms and seq, of any length, from a :func:`land_chunks` chunk name; null for most other names."""
    suffix = when(
        startswith(name_col, "folder"), substr(name_col, length("folder") + 1)
    )
    return [
        regexp_extract(suffix, r"\A-(-?\d+)-(-?\d+)\z", group).try_cast("bigint")
        for group in (1, 2)
    ]


def _scan_text_files(reader: Reader, path: str, whole_files: bool) -> DataFrame:
    text_df = reader.option("recursiveFileLookup", True).text(
        path, wholetext=whole_files
    )
    return _with_file_metadata(text_df).withColumnRenamed("value", "content")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    landed_ms = unix_millis(col("_metadata.file_modification_time"))
    timestamp_cols = {"landed_ms": landed_ms, "landed_at": clock.from_millis(landed_ms)}
    return df.withColumns(
        {**_parse_chunk_uri(col("_metadata.file_path")), **timestamp_cols}
    )


def _parse_chunk_uri(uri: Column) -> dict[str, Column]:
    """Extract the folder, chunk name, offset and first line number from a file URI in either layout."""
    is_partitioned = uri.contains("/chunk_name=")
    folder, chunk_name, offset, first_line = (
        regexp_extract(uri, _CHUNK_PATH_PATTERN, group) for group in (1, 2, 3, 4)
    )
    parent = substring_index(substring_index(uri, "/", -2), "/", 1)
    basename = substring_index(uri, "/", -1)
    return {
        "folder": _percent_decode(
            when(is_partitioned, _percent_decode(folder)).otherwise(parent)
        ),
        "file_name": _percent_decode(
            when(is_partitioned, _percent_decode(chunk_name)).otherwise(basename)
        ),
        "offset": coalesce(offset.try_cast("bigint"), lit(0)),
        "first_line": first_line.try_cast("bigint"),
    }


def _percent_decode(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
