"""Strict parsing of raw feed lines and lookup responses with the declared schemas."""

import functools
import operator
import re
import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from feedloom import schemas
from feedloom.functions import clock
from feedloom.functions.posts import is_geo_tagged

# Quarantine reasons for raw lines and responses.
REASON_NOT_AN_OBJECT = "not a complete JSON object"
REASON_EMPTY_BODY = "empty body"
REASON_NO_ACCOUNTS = "no accounts"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Key of the JSON envelope that wraps each input. Randomized so that input data cannot spoof the envelope.
_SENTINEL = f"m{secrets.token_hex(6)}"


def parse_objects(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse ``column`` into the fields of ``schema``; ``complete`` flags text that is one complete JSON object.

    ``from_json`` stops after the first value, so it would accept a record followed by a truncated one. Each
    input is therefore wrapped in an envelope whose end marker must immediately follow the record. The result
    goes through ``explode`` to block predicate pushdown, which would parse the same text repeatedly.
    """
    element_schema = StructType(list(schema)).add(_SENTINEL, "boolean")
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(element_schema)).add("broken", "string")
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), col(column), lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    df = df.withColumn(
        "_parsed",
        explode(array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS))),
    )
    record, end_marker = (get(f"_parsed.{_SENTINEL}", index) for index in (0, 1))
    is_complete = (
        col("_parsed.broken").isNull()
        & record.isNotNull()
        & end_marker[_SENTINEL].isNotNull()
    )
    fields = {name: when(is_complete, record[name]) for name in schema.names}
    return df.withColumns({**fields, "complete": is_complete}).drop("_parsed")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only ASCII whitespace, such as a connection's keep-alive lines."""
    return btrim(text, lit(" \t\n\v\f\r")) == ""


def parse_lines(lines: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Parse ``line_text`` and add its ``kind``: post, notice, blank or malformed.

    A post is a complete JSON object with an id and text; any other complete object is a notice. Only the id,
    the text and the dotted paths in ``fields`` are parsed, or all fields if ``fields`` is None.
    """
    schema = schemas.prune_post_schema(
        None if fields is None else ["data.id", "data.text", *fields]
    )
    kind = (
        when(col("data.id").isNotNull() & col("data.text").isNotNull(), "post")
        .when(col("complete"), "notice")
        .when(is_blank(col("line_text")), "blank")
        .otherwise("malformed")
    )
    return (
        parse_objects(lines, "line_text", schema)
        .withColumn("kind", kind)
        .drop("complete")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines, flagging non-posts as ``quarantined`` with their raw text and a ``reason``."""
    kind = col("kind")
    reason = (
        when(kind == "malformed", REASON_NOT_AN_OBJECT)
        .when(col("data").isNull(), "no data")
        .when(col("data.id").isNull(), "no data.id")
        .when(col("data.text").isNull(), "no data.text")
    )
    is_invalid = kind != "post"
    validation_cols = {
        "quarantined": is_invalid,
        "reason": reason,
        "line_text": when(is_invalid, col("line_text")),
    }
    return (
        parse_lines(lines)
        .filter(kind != "blank")
        .withColumns(validation_cols)
        .drop("kind")
    )


def may_hold(line: Column, substrings: Iterable[str]) -> Column:
    """Build a byte-level prefilter that rejects most lines with none of the ``substrings`` in any key or value.

    It matches each substring's longest plain ASCII run, or any Unicode escape that could encode part of that run.
    """
    ascii_runs = [
        max(re.split("[^0-9A-Za-z#@]", substring), key=len) for substring in substrings
    ]
    escape_prefixes = sorted(
        {f"\\u00{ord(character) // 16}" for run in ascii_runs for character in run}
    )
    return functools.reduce(
        operator.or_, map(line.contains, ascii_runs + escape_prefixes)
    )


def parse_geo_tagged_posts(lines: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse geo-tagged posts from raw lines. ``fields`` must include at least one place field."""
    candidates = lines.filter(may_hold(col("line_text"), ["places"]))
    return parse_lines(candidates, fields).filter(
        (col("kind") == "post") & is_geo_tagged()
    )


def select_fields(lines: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse only the id and the dotted paths in ``fields``, keeping complete JSON objects that have an id."""
    parsed = parse_objects(
        lines, "line_text", schemas.prune_post_schema(["data.id", *fields])
    )
    return parsed.filter(col("data.id").isNotNull()).drop("line_text", "complete")


def connection_chunk_name() -> Column:
    """Build a file name that treats the whole connection as one chunk, for lines numbered per connection."""
    return concat_ws("-", "folder", "capture_ms", lit(1))


def lines_to_posts(lines: DataFrame) -> DataFrame:
    """Convert raw lines to feed rows with null timestamps. ``data`` is null unless the line is a complete object."""
    null_timestamps = {
        name: clock.timestamp_literal(None) for name in ("landed_at", "created_at")
    }
    parsed = parse_objects(lines, "line_text", schemas.POST_SCHEMA).withColumns(
        {"file_name": connection_chunk_name(), **null_timestamps}
    )
    return parsed.select(*schemas.TABLE_SCHEMAS["posts"].names)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse raw lookup responses into snapshots. ``data`` is null unless the body is a complete JSON object."""
    parsed = parse_objects(responses, "body", schemas.SNAPSHOT_SCHEMA)
    return parsed.select(
        "list_id", clock.from_millis(col("taken_ms")).alias("taken_at"), "data"
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the number of ``accounts`` in each ``body``, and a ``reason`` if it is not a valid snapshot."""
    id_schema = StructType().add("data", ArrayType(StructType().add("id", "string")))
    reason = (
        when(array_size("data") > 0, None)
        .when(col("complete"), REASON_NO_ACCOUNTS)
        .when(is_blank(col("body")), REASON_EMPTY_BODY)
        .otherwise(REASON_NOT_AN_OBJECT)
    )
    parsed = parse_objects(responses, "body", id_schema)
    return parsed.withColumns({"accounts": array_size("data"), "reason": reason}).drop(
        "data", "complete"
    )
