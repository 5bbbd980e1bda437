"""Streaming measurement of how much of a filtered feed also appears in the sampled feed.

A stream-stream join would pair every delivery of a post in one feed with every delivery in the other, and
its watermark would drop matches when files arrive out of order. Instead, each micro-batch is aggregated into
*sightings*: the first and last landing time of a post per feed and day. A sighting spans less than a day, so
two sightings are within a day of each other if and only if two of their deliveries are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    exists,
    explode,
    lit,
    struct,
    when,
)

from feedloom.functions import clock
from feedloom.sources.store import LoadId
from feedloom.streaming.sinks import Sink


def daily_overlap(feed: DataFrame, sample: DataFrame, sink: Sink) -> DataFrame:
    """Count distinct ``feed`` posts per landing date, and how many ``sample`` delivered within a day.

    Both state tables are append-only. Each micro-batch matches its posts against their sightings on the same and
    adjacent days. IDs increase over time, so filtering on the batch's ID range skips most stored files and pages.
    A match status is written only when new or changed, at most twice per post and day: unmatched, then matched.
    """
    sightings_table = sink.table("sightings", partition_by="day", sort_by="post_id")
    matches_table = sink.table("matches", partition_by="week", sort_by="post_id")

    def select_deliveries(posts: DataFrame, in_feed: bool) -> DataFrame:
        posts_with_id = posts.filter(col("data.id").isNotNull())
        columns = (
            col("data.id"),
            clock.utc_date("landed_at"),
            lit(in_feed),
            "landed_at",
            "landed_at",
        )
        return posts_with_id.select(*columns).toDF(
            "post_id", "day", "in_feed", "first_at", "last_at"
        )

    def get_changed_matches(new_sightings: DataFrame) -> DataFrame:
        days, min_id, max_id = new_sightings.agg(
            collect_set("day"), F.min("post_id"), F.max("post_id")
        ).first()
        nearby_days = {
            day + offset * clock.DAY for day in days for offset in (-1, 0, 1)
        }

        def filter_to_batch_posts(df: DataFrame) -> DataFrame:
            return df.filter(col("post_id").between(min_id, max_id)).join(
                new_sightings, "post_id", "left_semi"
            )

        current = _flag_sample_matches(
            _deduplicate_deliveries(
                filter_to_batch_posts(sightings_table.read(nearby_days))
            )
        )
        stored = filter_to_batch_posts(
            matches_table.read({day - day.weekday() * clock.DAY for day in nearby_days})
        )
        previous = stored.groupBy("day", "post_id").agg(F.max("matched").alias("known"))
        is_new_or_changed = col("known").isNull() | (col("matched") > col("known"))
        return (
            current.join(previous, ["day", "post_id"], "left")
            .filter(is_new_or_changed)
            .drop("known")
        )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        if matches_table.has_load(load_id):
            return
        sightings_table.append(_deduplicate_deliveries(batch), load_id)
        new_sightings = sightings_table.read_last_load()
        changed = (
            get_changed_matches(new_sightings)
            if matches_table.exists()
            else _flag_sample_matches(new_sightings)
        )
        matches_table.append(
            changed.withColumn("week", clock.week_start(col("day"))), load_id
        )
        sightings_table.compact(_deduplicate_deliveries)
        matches_table.compact()

    deliveries = select_deliveries(feed, True).union(select_deliveries(sample, False))
    return sink.each_batch(
        deliveries,
        process_batch,
        lambda: _aggregate_daily_overlap(matches_table.read()),
    )


def _deduplicate_deliveries(sightings: DataFrame) -> DataFrame:
    """Return one row per post, day and feed, with its first and last landing times."""
    time_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    return sightings.groupBy("post_id", "day", "in_feed").agg(*time_bounds)


def _flag_sample_matches(sightings: DataFrame) -> DataFrame:
    """Flag whether each post and day in the filtered feed has a sample sighting within one day.

    Sample sightings are also replicated to the previous and next day, so each group has at most four rows.
    """
    day_offsets = when(col("in_feed"), lit([0])).otherwise(lit([-1, 0, 1]))
    feed_post_sightings = sightings.join(
        sightings.filter("in_feed").select("post_id"), "post_id", "left_semi"
    )
    time_bounds = struct("first_at", "last_at")
    daily_sightings = (
        feed_post_sightings.withColumn("shift", explode(day_offsets))
        .groupBy(date_add("day", "shift").alias("day"), "post_id")
        .agg(
            F.max(when(col("in_feed"), time_bounds)).alias("own"),
            collect_list(when(~col("in_feed"), time_bounds)).alias("near"),
        )
    )
    window_start = col("own.first_at") - lit(clock.DAY)
    window_end = col("own.last_at") + lit(clock.DAY)
    matched = exists(
        "near",
        lambda sample: (sample["first_at"] <= window_end)
        & (sample["last_at"] >= window_start),
    )
    return daily_sightings.filter(col("own").isNotNull()).select(
        "day", "post_id", matched.alias("matched")
    )


def _aggregate_daily_overlap(matches: DataFrame) -> DataFrame:
    posts = matches.groupBy("day", "post_id").agg(F.max("matched").alias("matched"))
    return posts.groupBy("day").agg(
        count("*").alias("feed_posts"),
        count_if("matched").alias("matched_posts"),
        (count_if("matched") / count("*")).alias("share"),
    )
