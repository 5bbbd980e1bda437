"""Batch and streaming readers for named input tables in Parquet, stored tables or landing folders.

A source is a directory, or a mapping from table names to paths. A directory contains each table either as
``<name>.parquet`` or as a folder ``<name>``. The format is detected from the path's contents: a stored table
written by a job, Parquet files, or otherwise a JSON landing folder.
"""

import enum
import os
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedloom import schemas
from feedloom.functions.posts import is_geo_tagged, post_text
from feedloom.functions.text import contains_any
from feedloom.sources import files, landing, records
from feedloom.sources.store import StoredTable

Source = str | os.PathLike | Mapping[str, str]

_PARQUET_MAGIC = b"PAR1"


class MissingInputError(FileNotFoundError):
    """Raised when an input table is not found in the source."""


class InvalidInputError(ValueError):
    """Raised when an input table exists but does not meet the job's requirements."""


class _SourceFormat(enum.Enum):
    DECLARED = "Parquet with the declared columns, as its name promises"
    PARQUET = "other Parquet files, such as a stream's output"
    STORED = "a stored table"
    LANDING = "a landing folder"


def locate(spark: SparkSession, source: Source, name: str) -> str:
    """Resolve the path of a table, or raise :class:`MissingInputError`."""
    if isinstance(source, Mapping):
        candidates = [os.fspath(source[name]).rstrip("/")] if name in source else []
    else:
        directory = os.fspath(source).rstrip("/")
        candidates = [f"{directory}/{name}.parquet", f"{directory}/{name}"]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise MissingInputError(
        f"input table {name} not found at {' or '.join(candidates) or 'any given path'}"
    )


def read_table(
    spark: SparkSession,
    source: Source,
    name: str,
    numbered: bool = False,
    lines_per_file: int = landing.LINES_PER_FILE,
) -> DataFrame:
    """Read a table with its declared schema. Landing folders include ``line_no`` only if ``numbered``.

    ``lines_per_file`` is the chunk size the capture client used when landing raw lines.
    """
    path = locate(spark, source, name)
    match _detect_format(spark, path):
        case _SourceFormat.DECLARED:
            return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)
        case _SourceFormat.PARQUET:
            return _conform_to_schema(spark.read.parquet(path), name, path)
        case _SourceFormat.STORED:
            return _conform_to_schema(StoredTable(spark, path).read(), name, path)
    return _read_landing_folder(spark.read, path, name, numbered, lines_per_file)


def read_geo_tagged(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    """Read the feed rows that have a list of places. Landing folders are prefiltered to reduce parsing."""
    return _read_prefiltered(spark, source, feed, ["places"]).filter(is_geo_tagged())


def read_containing(
    spark: SparkSession, source: Source, feed: str, substrings: Sequence[str]
) -> DataFrame:
    """Read the feed rows whose text contains any of the ``substrings``, prefiltering landing folders."""
    return _read_prefiltered(spark, source, feed, substrings).filter(
        contains_any(post_text(), substrings)
    )


def list_landed_files(
    spark: SparkSession, source: Source, feed: str
) -> DataFrame | None:
    """List a feed's files with folder, file_name and landed_at, or return None if it is not a landing folder."""
    path = locate(spark, source, feed)
    return (
        landing.list_chunks(spark, path)
        if _detect_format(spark, path) is _SourceFormat.LANDING
        else None
    )


def read_chunk_names(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    """Return each chunk's folder and file_name, possibly with duplicates. Landing folders are listed, not read."""
    return (
        list_landed_files(spark, source, feed) or read_table(spark, source, feed)
    ).select("folder", "file_name")


def read_feeds(
    spark: SparkSession, source: Source, numbered: bool = False
) -> dict[str, DataFrame]:
    """Read the sampled, hashtag and keyword feeds, keyed by name."""
    return {name: read_table(spark, source, name, numbered) for name in schemas.FEEDS}


def require_event_times(spark: SparkSession, source: Source, *feeds: str) -> None:
    """Raise :class:`InvalidInputError` if a feed consists of raw records, which have no event time."""
    for feed in feeds:
        path = locate(spark, source, feed)
        source_format = _detect_format(spark, path)
        if source_format is _SourceFormat.DECLARED:
            continue
        if source_format is not _SourceFormat.LANDING:
            posts = read_table(spark, source, feed)
            if not posts.dropna(subset="created_at").isEmpty() or posts.isEmpty():
                continue
        raise InvalidInputError(
            f"{path} does not say when its posts were written; run backfill_post_times on it first"
        )


def stream_table(
    spark: SparkSession,
    source: Source,
    name: str,
    files_per_batch: int,
    numbered: bool = False,
    lines_per_file: int = landing.LINES_PER_FILE,
) -> DataFrame:
    """Read a table as a stream that processes existing and new files in arrival order."""
    path = locate(spark, source, name)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default, a stream silently skips files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    match _detect_format(spark, path):
        case _SourceFormat.DECLARED:
            # The streaming file source rejects a single-file path, but accepts a glob that matches it.
            glob_pattern = (
                re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path).removesuffix("parquet")
                + "{parquet}"
            )
            return reader.schema(schemas.TABLE_SCHEMAS[name]).parquet(glob_pattern)
        case _SourceFormat.PARQUET:
            return _conform_to_schema(
                reader.schema(spark.read.parquet(path).schema).parquet(path), name, path
            )
        case _SourceFormat.STORED:
            raise InvalidInputError(
                f"{path} is a stored table, whose loads may replace rows, so it cannot be followed"
            )
    return _read_landing_folder(reader, path, name, numbered, lines_per_file)


def _read_prefiltered(
    spark: SparkSession, source: Source, feed: str, substrings: Sequence[str]
) -> DataFrame:
    path = locate(spark, source, feed)
    if _detect_format(spark, path) is _SourceFormat.LANDING:
        return landing.read_posts(spark.read, path, clues=substrings)
    return read_table(spark, source, feed)


def _detect_format(spark: SparkSession, path: str) -> _SourceFormat:
    if StoredTable(spark, path).exists():
        return _SourceFormat.STORED
    if path.endswith(".parquet"):
        return _SourceFormat.DECLARED
    if files.exists(spark, f"{path}/checkpoint/metadata"):
        raise InvalidInputError(
            f"{path} is the output of a stream; its table is {path}/result"
        )
    return (
        _SourceFormat.PARQUET
        if files.read_first_bytes(spark, path, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
        else _SourceFormat.LANDING
    )


def _conform_to_schema(df: DataFrame, name: str, path: str) -> DataFrame:
    """Conform job or warehouse output to the declared schema of table ``name``, dropping quarantined lines."""
    declared_schema = schemas.TABLE_SCHEMAS[name]
    if name == "account_lookups" and "body" in df.columns:
        return records.parse_responses(df)
    if {"quarantined", "data"} <= set(df.columns):
        df = (
            df.filter("NOT quarantined")
            .drop("line_text")
            .withColumn("file_name", records.connection_chunk_name())
        )
    missing_fields = [
        field for field in declared_schema if field.name not in df.columns
    ]
    optional_cols = ("landed_at", "created_at", "includes")
    if missing_required := [
        field.name for field in missing_fields if field.name not in optional_cols
    ]:
        raise InvalidInputError(
            f"{path} cannot be the table {name}, for it lacks the columns {', '.join(missing_required)}"
        )
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    ).select(*declared_schema.names)


def _read_landing_folder(
    reader: landing.Reader, path: str, name: str, numbered: bool, lines_per_file: int
) -> DataFrame:
    if name in schemas.FEEDS:
        return landing.read_posts(reader, path, numbered)
    if name == "feed_lines":
        return landing.read_feed_lines(reader, path, numbered, lines_per_file)
    if name == "lookup_responses":
        return landing.read_responses(reader, path)
    if name == "account_lookups":
        return records.parse_responses(landing.read_responses(reader, path))
    return reader.schema(schemas.TABLE_SCHEMAS[name]).json(path, mode="FAILFAST")
