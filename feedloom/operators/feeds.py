"""Feed-level operators: unions, sampling, timestamp backfills and approximate distinct counts."""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    when,
)

from feedloom.functions import clock, text
from feedloom.functions.posts import (
    capture_millis,
    in_sample,
    place_field,
    post_text,
    timestamp_from_id,
)
from feedloom.operators import skew

# A sketch has 2**14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

_SKETCH_COLUMNS = ("post_ids", "handles", "tags")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, including nested fields, filling missing fields with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def combine(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds, adding a ``feed`` column with the name of each row's source feed."""
    return union_all(
        *(posts.withColumn("feed", lit(name)) for name, posts in feeds.items())
    )


def count_deliveries_by_feed(combined_posts: DataFrame) -> DataFrame:
    """Count each post's rows per feed, with its earliest landing time, language and country across feeds."""
    feed = col("feed")
    return (
        combined_posts.filter(col("data.id").isNotNull())
        .groupBy(col("data.id").alias("post_id"))
        .agg(
            count_if(feed == "posts").alias("sampled_rows"),
            count_if(feed == "hashtag_posts").alias("hashtag_rows"),
            count_if(feed == "keyword_posts").alias("keyword_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.min("data.lang").alias("lang"),
            F.min(place_field("country")).alias("country"),
        )
    )


def sample(posts: DataFrame, percent: int) -> DataFrame:
    """Sample deterministically by post id, so all deliveries of a post are kept or dropped together."""
    return posts.filter(in_sample(col("data.id"), percent))


def backfill_created_at(posts: DataFrame, offset: int) -> DataFrame:
    """Backfill a missing ``created_at`` from the post id and flag the row as ``recovered``.

    Rows without an id are dropped. See :func:`timestamp_from_id`.
    """
    id_timestamp = timestamp_from_id(col("data.id"), offset)
    backfill_columns = {
        "created_at": coalesce("created_at", id_timestamp),
        "landed_at": coalesce(
            "landed_at",
            id_timestamp,
            clock.from_millis(capture_millis(col("file_name"))),
        ),
        "recovered": col("created_at").isNull() & id_timestamp.isNotNull(),
    }
    return posts.filter(col("data.id").isNotNull()).withColumns(backfill_columns)


def summarize_backfill(backfilled_posts: DataFrame, offset: int) -> DataFrame:
    """Summarize :func:`backfill_created_at` output per feed and day, including timestamps that conflict with ids."""
    drift_seconds = F.abs(
        clock.seconds_between(
            timestamp_from_id(col("data.id"), offset), col("created_at")
        )
    )
    return backfilled_posts.groupBy(
        col("feed").alias("source"), clock.utc_date("created_at").alias("day")
    ).agg(
        count("*").alias("records"),
        count_if("recovered").alias("recovered"),
        count_if(drift_seconds >= 1).alias("conflicts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def build_daily_sketches(posts: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of post ids, handles and tags, along with the sum of ``copies``.

    Each row's id, handles and tags are concatenated into one array, so a single scan builds all three sketches.
    """
    tokenized_posts = posts.filter(col("created_at").isNotNull()).select(
        clock.utc_date("created_at").alias("day"),
        "copies",
        array("data.id").alias("ids"),
        coalesce(text.extract_mentions(post_text()), array()).alias("handles"),
        coalesce(text.extract_hashtags(post_text()), array()).alias("tags"),
    )
    exploded_item = posexplode(concat("ids", "handles", "tags")).alias("index", "item")
    items = skew.bound_fan_in(tokenized_posts.select("day", "copies", exploded_item))
    is_id, is_tag = col("index") == 0, col("item").startswith("#")

    def build_sketch(condition: Column) -> Column:
        return hll_sketch_agg(when(condition, col("item")), HLL_LG_CONFIG_K)

    return items.groupBy("day").agg(
        F.sum(when(is_id, col("copies"))).alias("total_rows"),
        build_sketch(is_id).alias("post_ids"),
        build_sketch(~is_id & ~is_tag).alias("handles"),
        build_sketch(~is_id & is_tag).alias("tags"),
    )


def merge_sketches(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge two outputs of :func:`build_daily_sketches` by day."""
    merged_sketches = (hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS)
    return (
        new.unionByName(stored)
        .groupBy("day")
        .agg(F.sum("total_rows").alias("total_rows"), *merged_sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts, handles and tags per day and week from :func:`build_daily_sketches` output."""
    periods = create_map(
        lit("day"), col("day"), lit("week"), clock.week_start(col("day"))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    ]
    return (
        sketches.select("*", explode(periods).alias("period", "period_start"))
        .groupBy("period", "period_start")
        .agg(F.sum("total_rows").alias("total_rows"), *estimates)
    )
