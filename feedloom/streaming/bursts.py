"""Hashtag burst detection: intervals in which a hashtag is used repeatedly without a long gap.

Spark's session windows would send all rows of a hot tag to one task, and would not emit bursts that are
still open. Instead, each batch is pre-aggregated to one interval per tag and time bucket. The bucket size equals
the maximum gap, so no bucket spans two bursts. Only these few intervals are sorted per tag and merged.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from feedloom.functions import clock
from feedloom.functions.posts import arrived_within
from feedloom.operators import hashtags
from feedloom.sources.store import LoadId
from feedloom.streaming.sinks import Sink


def detect_tag_bursts(
    posts: DataFrame,
    sink: Sink,
    max_gap: timedelta = 2 * clock.HOUR,
    min_rows: int = 3,
    allowed_lateness: timedelta = clock.DAY,
) -> DataFrame:
    """Store every tag's bursts and return those with at least ``min_rows`` rows, including open bursts.

    Each batch appends its own bursts, partitioned by end date, without reading existing state. Bursts that
    span batches are merged on read, and permanently when a day partition is compacted.
    """
    tag_events = posts.filter(arrived_within(allowed_lateness)).select(
        "created_at", hashtags.explode_tags()
    )
    bursts_table = sink.table("result", partition_by="day")

    def build_bursts(intervals: DataFrame) -> DataFrame:
        return merge_spans(intervals, max_gap).withColumn(
            "day", clock.utc_date("last_at")
        )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        event_time = col("created_at")
        intervals = batch.groupBy("tag", clock.period_number(event_time, max_gap)).agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            count("*").alias("count"),
        )
        bursts_table.append(build_bursts(intervals), load)
        bursts_table.compact(build_bursts)

    return sink.each_batch(
        tag_events,
        process_batch,
        lambda: merge_spans(bursts_table.read(), max_gap).filter(
            col("count") >= min_rows
        ),
    )


def merge_spans(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge (tag, first_at, last_at, count) intervals that overlap or are at most ``max_gap`` apart."""
    tag_window = Window.partitionBy("tag").orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("first_at") - previous_max_end > lit(max_gap)
        )
        .withColumn("burst", count_if("after_pause").over(tag_window))
        .groupBy("tag", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("count").alias("count"),
        )
        .drop("burst")
    )
