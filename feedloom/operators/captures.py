"""Capture quality checks: malformed and duplicate lines, failed lookups, schema drift, missing chunks, late posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    flatten,
    floor,
    inline,
    left,
    lit,
    map_entries,
    percentile_approx,
    regexp_count,
    regexp_replace,
    sequence,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)

from feedloom import schemas
from feedloom.functions import clock
from feedloom.functions.posts import capture_millis, chunk_number, is_geo_tagged
from feedloom.operators import skew
from feedloom.sources import records

# Size of the chunk number range that a single task sorts at a time.
CHUNKS_PER_RANGE = 4096
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_JSON_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_VALUE_PATTERN = rf'("{_JSON_STRING_PATTERN}"\s*+:)|("){_JSON_STRING_PATTERN}(")|-?([0-9])[0-9.eE+-]*'


def summarize_capture_health(lines: DataFrame) -> DataFrame:
    """Count each capture's lines by kind, plus its duplicate, geo-tagged and language-tagged posts."""
    parsed = records.parse_lines(lines, ["data.lang", "includes.places.id"])
    kind = col("kind")
    is_post = kind == "post"
    return parsed.groupBy("folder", "capture_ms").agg(
        count("*").alias("lines"),
        count_if(is_post).alias("posts"),
        count_if(kind == "blank").alias("blank"),
        count_if(kind == "notice").alias("notices"),
        count_if(kind == "malformed").alias("malformed"),
        (count_if(is_post) - count_distinct(when(is_post, col("data.id")))).alias(
            "repeated"
        ),
        count_if(is_post & is_geo_tagged()).alias("geo_tagged"),
        count_if(is_post & col("data.lang").isNotNull()).alias("with_lang"),
    )


def lookup_health(responses: DataFrame) -> DataFrame:
    """Count each day's lookup responses by outcome, plus the accounts returned by valid responses."""
    reason = col("reason")
    day = clock.utc_date(clock.from_millis(col("taken_ms"))).alias("day")
    validated = records.validate_responses(responses)
    return validated.groupBy(day).agg(
        count("*").alias("responses"),
        count_if(reason.isNull()).alias("valid"),
        count_if(reason == records.REASON_NO_ACCOUNTS).alias("refused"),
        count_if(reason == records.REASON_EMPTY_BODY).alias("empty"),
        count_if(reason == records.REASON_NOT_AN_OBJECT).alias("broken"),
        coalesce(F.sum("accounts"), lit(0)).alias("accounts"),
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return the count and share of complete objects containing each JSON path and type, per folder.

    Masking string and number values reduces a line to its shape. Lines are grouped by shape first, so
    nested fields are traversed once per shape instead of once per line.
    """
    objects = records.parse_objects(
        lines, "line_text", schemas.prune_post_schema(["data.id"])
    ).filter("complete")
    shapes = objects.groupBy(
        "folder",
        regexp_replace("line_text", _KEY_OR_VALUE_PATTERN, "$1$2$3$4").alias("shape"),
    ).count()
    totals = shapes.groupBy("folder").agg(F.sum("count").alias("objects"))
    return (
        shapes.select("folder", "count", inline(_extract_leaf_fields(col("shape"))))
        .groupBy("folder", "path", "json_type")
        .agg(F.sum("count").alias("lines"))
        .join(totals, "folder")
        .select(
            "folder",
            "path",
            "json_type",
            "lines",
            (col("lines") / col("objects")).alias("share"),
        )
    )


def _extract_leaf_fields(document: Column) -> Column:
    """Return the distinct (path, json_type) of the strings, numbers and booleans in a JSON object, at any depth."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        entries = map_entries(value.try_cast("map<string, variant>"))
        return coalesce(
            transform(
                entries,
                lambda entry: make_node(
                    concat(path, lit("."), entry["key"]), entry["value"]
                ),
            ),
            transform(
                value.try_cast("array<variant>"),
                lambda item: make_node(concat(path, lit("[]")), item),
            ),
            array(parent),
        )

    def describe_leaf(leaf: Column) -> Column:
        first_char = left(to_json(leaf["value"]), lit(1))
        json_type = (
            when(first_char == '"', "string")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        path = substr(leaf["path"], lit(2))
        return when(
            first_char != "n", struct(path.alias("path"), json_type.alias("json_type"))
        )

    root = array(make_node(lit(""), try_parse_json(document)))
    # The number of opening brackets is an upper bound on the nesting depth.
    levels = sequence(lit(1), regexp_count(document, lit(r"[{\[]")))
    leaves = aggregate(
        levels, root, lambda nodes, _: flatten(transform(nodes, expand_node))
    )
    return array_distinct(array_compact(transform(leaves, describe_leaf)))


def missing_chunks(combined_feeds: DataFrame) -> DataFrame:
    """Find gaps in each capture's chunk sequence, up to the highest chunk number that landed."""
    file_name = col("file_name")
    capture_keys = ["feed", "folder", "capture_ms"]
    landed_chunks = (
        combined_feeds.select("feed", "folder", "file_name")
        .distinct()
        .select(
            "feed",
            "folder",
            capture_millis(file_name).alias("capture_ms"),
            chunk_number(file_name).alias("seq"),
        )
    )
    seq = col("seq")
    range_id = floor(seq / CHUNKS_PER_RANGE)
    with_previous = skew.running(
        landed_chunks,
        "previous",
        F.max,
        seq,
        keys=capture_keys,
        order=[seq],
        stretch=range_id,
    )
    first_missing = coalesce("previous", lit(0)) + 1
    return with_previous.filter(first_missing < seq).select(
        *capture_keys,
        first_missing.alias("first_missing"),
        (seq - 1).alias("last_missing"),
        (seq - first_missing).alias("missing"),
    )


def summarize_landing_delays(combined_feeds: DataFrame) -> DataFrame:
    """Return each feed's creation-to-landing delay quantiles in seconds and its count of rows over a day late."""
    delay = clock.seconds_between(col("created_at"), col("landed_at"))
    quantiles = percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        skew.bound_fan_in(combined_feeds.filter(col("created_at").isNotNull()))
        .groupBy("feed")
        .agg(
            count("*").alias("timed_rows"),
            count_if(delay > clock.DAY.total_seconds()).alias("late_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
