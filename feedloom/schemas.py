"""Explicit schemas for the JSON records and input tables.

Schemas are never inferred. Inference requires an extra pass over the data, and would omit the
``includes`` column for a capture that has no geo-tagged posts yet.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_GEO = _struct(
    place_id=_STRING,
    coordinates=_struct(type=_STRING, coordinates=ArrayType(DoubleType())),
)
_WITHHELD = _struct(copyright=BooleanType(), country_codes=ArrayType(_STRING))
_DATA = _struct(id=_STRING, lang=_STRING, text=_STRING, geo=_GEO, withheld=_WITHHELD)
_INCLUDES = _struct(
    places=ArrayType(_struct(country=_STRING, full_name=_STRING, id=_STRING))
)
_METRICS = _struct(
    followers_count=_LONG, following_count=_LONG, listed_count=_LONG, tweet_count=_LONG
)
_ACCOUNTS = ArrayType(
    _struct(id=_STRING, name=_STRING, username=_STRING, public_metrics=_METRICS)
)
_DELIVERY_FIELDS = {
    "folder": _STRING,
    "file_name": _STRING,
    "line_no": _LONG,
    "landed_at": _TIMESTAMP,
    "created_at": _TIMESTAMP,
}

POST_SCHEMA = _struct(data=_DATA, includes=_INCLUDES)
SNAPSHOT_SCHEMA = _struct(data=_ACCOUNTS)

TABLE_SCHEMAS = {
    "posts": _struct(**_DELIVERY_FIELDS, data=_DATA, includes=_INCLUDES),
    "hashtag_posts": _struct(
        **_DELIVERY_FIELDS, data=_struct(id=_STRING, text=_STRING)
    ),
    "keyword_posts": _struct(
        **_DELIVERY_FIELDS,
        data=_struct(id=_STRING, text=_STRING, geo=_GEO),
        includes=_INCLUDES,
    ),
    "feed_lines": _struct(
        folder=_STRING, capture_ms=_LONG, line_no=_LONG, line_text=_STRING
    ),
    "account_lookups": _struct(list_id=_LONG, taken_at=_TIMESTAMP, data=_ACCOUNTS),
    "lookup_responses": _struct(list_id=_LONG, taken_ms=_LONG, body=_STRING),
    "tracked_accounts": _struct(list_id=_LONG, username=_STRING),
    "country_names": _struct(name=_STRING, country=_STRING),
    "place_suffixes": _struct(suffix=_STRING, country=_STRING),
    "feed_rules": _struct(rule_id=_LONG, rule_tag=_STRING, term=_STRING),
}
FEEDS = ("posts", "hashtag_posts", "keyword_posts")


def list_field_paths(data_type: DataType, prefix: str = "") -> list[str]:
    """Recursively list the dotted path of every field. Arrays do not add a path segment."""
    if isinstance(data_type, ArrayType):
        return list_field_paths(data_type.elementType, prefix)
    if not isinstance(data_type, StructType):
        return []
    paths = []
    for field in data_type:
        paths += [
            prefix + field.name,
            *list_field_paths(field.dataType, f"{prefix}{field.name}."),
        ]
    return paths


def prune_post_schema(fields: Iterable[str] | None = None) -> StructType:
    """Prune the post schema to the given dotted paths so that the parser skips all other fields."""
    if fields is None:
        return POST_SCHEMA
    fields, valid_paths = list(fields), list_field_paths(POST_SCHEMA)
    unknown_paths = [path for path in fields if path not in valid_paths]
    if unknown_paths or not fields:
        raise ValueError(
            f"unknown post fields {unknown_paths}; choose one or more of: {', '.join(valid_paths)}"
        )
    return _prune_type(POST_SCHEMA, [path.split(".") for path in fields])


def _prune_type(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, paths))
    subpaths_by_field = {
        field.name: [path[1:] for path in paths if path[0] == field.name]
        for field in data_type
    }
    return _struct(
        **{
            name: _prune_type(data_type[name].dataType, subpaths)
            for name, subpaths in subpaths_by_field.items()
            if subpaths
        }
    )
