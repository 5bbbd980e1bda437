"""Column expressions and predicates for an ingested post's places, language and source chunk."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    right,
    shiftright,
    size,
    struct,
    when,
)

from feedloom.functions import clock

# Language code for posts whose language is undetermined.
UNDETERMINED_LANGUAGE = "und"
# Captures the region or country after the last comma of a place name.
PLACE_SUFFIX_PATTERN = r"(?s)\A.*,\s(\w.*)"
# Chunk file name suffix: the capture start time in epoch milliseconds, then the chunk number.
CHUNK_NAME_PATTERN = r"-([0-9]{13})-([0-9]{1,9})\z"
# Number of low-order id bits that distinguish posts created in the same millisecond.
ID_SEQUENCE_BITS = 22


def post_text() -> Column:
    """Return the post text, or null for a notice."""
    return col("data.text")


def is_geo_tagged() -> Column:
    """Check whether the post has a places array, even an empty one."""
    return col("includes.places").isNotNull()


def place_field(name: str, position: int = 1) -> Column:
    """Return a field of the place at the 1-based ``position``, or null if out of bounds."""
    if position < 1:
        raise ValueError(f"places are counted from 1, not from {position}")
    return get(col(f"includes.places.{name}"), position - 1)


def origin_country() -> Column:
    """Return the country of the post's first place, or null if missing or empty."""
    country = place_field("country")
    return when(country != "", country)


def has_origin_country() -> Column:
    """Check whether :func:`origin_country` is known."""
    return place_field("country") != ""


def has_determined_language() -> Column:
    """Check whether the post's language is determined. A missing language yields null, which filters exclude."""
    return ~col("data.lang").contains(UNDETERMINED_LANGUAGE)


def place_suffix(full_name: Column) -> Column:
    """Extract the trailing region or country from a place name, falling back to the full name."""
    return coalesce(
        get(regexp_extract_all(full_name, lit(PLACE_SUFFIX_PATTERN), 1), 0), full_name
    )


def capture_millis(file_name: Column) -> Column:
    """Extract the capture start in epoch milliseconds from a chunk file name, or null for other file names."""
    return regexp_extract(file_name, CHUNK_NAME_PATTERN, 1).try_cast("bigint")


def chunk_number(file_name: Column) -> Column:
    """Extract a chunk's sequence number within its capture, or null for other file names."""
    return regexp_extract(file_name, CHUNK_NAME_PATTERN, 2).try_cast("bigint")


def capture_day(file_name: Column) -> Column:
    """Return the UTC date on which a chunk's capture started."""
    return clock.utc_date(clock.from_millis(capture_millis(file_name)))


def timestamp_from_id(post_id: Column, epoch_millis: int) -> Column:
    """Decode a Snowflake id's timestamp relative to ``epoch_millis``; null unless it is ASCII digits below 2**63."""
    numeric_id = when(post_id.rlike(r"\A[0-9]+\z"), post_id.try_cast("bigint"))
    return clock.from_millis(shiftright(numeric_id, ID_SEQUENCE_BITS) + epoch_millis)


def geo_point() -> Column:
    """Return a (``lon``, ``lat``) struct, or null unless there are exactly two in-range coordinates, not both 0."""
    coordinates = col("data.geo.coordinates.coordinates")
    lon = get(coordinates, 0)
    lat = get(coordinates, 1)
    is_valid = (
        (size(coordinates) == 2)
        & lon.between(-180, 180)
        & lat.between(-90, 90)
        & ((lon != 0) | (lat != 0))
    )
    return when(is_valid, struct(lon.alias("lon"), lat.alias("lat")))


def arrived_within(max_delay: timedelta) -> Column:
    """Check whether the post arrived at most ``max_delay`` after its creation; null if a timestamp is missing."""
    return col("landed_at") - col("created_at") <= lit(max_delay)


def in_sample(post_id: Column, percent: int) -> Column:
    """Check whether a numeric id of any length, modulo 100, is less than ``percent``."""
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not at {percent}")
    return (right(post_id, lit(2)).try_cast("int") < percent) & post_id.rlike(
        r"\A[0-9]+\z"
    )
