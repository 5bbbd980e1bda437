"""Daily, hourly and sliding-window counts by event time (post creation time).

A post is dropped if its arrival delay exceeds the allowed lateness. This is evaluated per row, whereas
a watermark depends on how files are grouped into batches and lets one bad timestamp cause valid posts
to be dropped. Counts are therefore stored in a time-partitioned table instead of streaming state:
each batch updates only the affected partitions, old partitions add no overhead, and replaying in any
order gives the same result, including for open windows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, sequence

from feedloom.functions import clock
from feedloom.functions.posts import is_geo_tagged, arrived_within, place_field
from feedloom.operators import countries, hashtags, loads, ranking
from feedloom.sources.store import LoadId
from feedloom.streaming.sinks import Sink


def daily_top_place(
    posts_df: DataFrame, sink: Sink, allowed_lateness: timedelta = clock.DAY
) -> DataFrame:
    """Maintain the most tagged place per day, with its count and the daily total."""
    places_df = posts_df.filter(
        is_geo_tagged() & arrived_within(allowed_lateness)
    ).select(
        clock.utc_date("created_at").alias("day"),
        place_field("full_name").alias("Place"),
    )
    return _write_top_label_per_period(
        places_df.dropna(), sink, period="day", label="Place"
    )


def hourly_top_country(
    posts_df: DataFrame,
    country_names_df: DataFrame,
    sink: Sink,
    allowed_lateness: timedelta = clock.DAY,
) -> DataFrame:
    """Maintain the most mentioned country per hour, with its count and the hourly total."""
    mentions_df = countries.with_mentioned_country(
        posts_df.filter(arrived_within(allowed_lateness)), country_names_df
    )
    hour_start = clock.period_start(
        clock.period_number(col("created_at"), clock.HOUR), clock.HOUR
    )
    hourly_df = mentions_df.select(
        hour_start.alias("hour_start"), col("mentioned").alias("country")
    )
    return _write_top_label_per_period(
        hourly_df, sink, period="hour_start", label="country"
    )


def _write_top_label_per_period(
    df: DataFrame, sink: Sink, period: str, label: str
) -> DataFrame:
    """Upsert the top label per period. Label cardinality is bounded, so weekly count partitions stay small."""
    counts_table = sink.table("counts", partition_by="week")
    result_table = sink.table("result")

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        counts_df = (
            batch_df.groupBy(period, label)
            .count()
            .withColumn("week", clock.week_start(clock.utc_date(period)))
        )
        loads.increment_counts(counts_table, counts_df, load_id)
        top_labels_df = ranking.top_label_per_group(
            counts_table.read_last_load(), period, label
        )
        if result_table.exists():
            top_labels_df = (
                result_table.read()
                .join(top_labels_df, period, "left_anti")
                .unionByName(top_labels_df)
            )
        result_table.replace(top_labels_df, load_id)

    return sink.each_batch(
        df, write_batch, lambda: result_table.read().orderBy(desc(period))
    )


def sliding_tag_counts(
    posts_df: DataFrame,
    sink: Sink,
    theme: str = hashtags.THEME,
    window_duration: timedelta = clock.DAY,
    slide: timedelta = 6 * clock.HOUR,
    allowed_lateness: timedelta = clock.DAY,
) -> DataFrame:
    """Maintain tag counts in windows of ``window_duration`` starting every ``slide``, excluding theme tags.

    Rows are pre-aggregated per slide interval, and only those counts are exploded into the overlapping windows.
    Tag cardinality is unbounded, so each batch appends partial counts that are summed on read and on compaction.
    """
    if window_duration % slide:
        raise ValueError(
            f"a window of {window_duration} is no whole number of slides of {slide}"
        )
    tags_df = posts_df.filter(arrived_within(allowed_lateness)).select(
        clock.period_number(col("created_at"), slide).alias("slide"),
        hashtags.explode_tags(),
    )
    table = sink.table("result", partition_by="day")

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy("window_start", "tag").agg(
            F.sum("count").alias("count")
        )
        return totals_df.withColumn("day", clock.utc_date("window_start"))

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        first_slides = sequence(
            col("slide") - (window_duration // slide - 1), col("slide")
        )
        counts_df = (
            batch_df.groupBy("slide", "tag")
            .count()
            .withColumn("first_slide", explode(first_slides))
        )
        table.append(
            sum_counts(
                counts_df.withColumn(
                    "window_start", clock.period_start(col("first_slide"), slide)
                )
            ),
            load_id,
        )
        table.compact(sum_counts)

    off_theme_df = tags_df.filter(hashtags.is_off_theme(col("tag"), theme))
    return sink.each_batch(
        off_theme_df, write_batch, lambda: sum_counts(table.read()).drop("day")
    )
