"""Retention for a stored feed: rows are kept for a limited time, after which only their counts remain.

The feed is partitioned by landing date, so an expiry reads only the affected partitions. Expired counts are written
to a separate summary table under the expiry's load number, and become visible only once the feed has committed the
same number. A failure between the two commits therefore causes no data loss or double counting.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedloom.functions import clock
from feedloom.functions.posts import place_field
from feedloom.operators import loads
from feedloom.sources.store import LoadId, StoredTable

# Name of the loads that delete expired rows. They are numbered from 0.
EXPIRY = "expiry"

_GROUP_KEYS = ["day", "country", "place"]


def open_feed(spark: SparkSession, root: str) -> StoredTable:
    """Open the feed table at ``root``."""
    return StoredTable(spark, root, partition_by="landed_day", rebalance=False)


def append_lines(posts: DataFrame, feed: StoredTable, load_id: LoadId) -> None:
    """Deduplicate and append a load's lines. One range shuffle both co-locates duplicates and splits skewed days."""
    dedup_keys = ["landed_day", "folder", "file_name", "line_no"]
    with_day = posts.withColumn("landed_day", clock.utc_date("landed_at"))
    feed.append(
        with_day.repartitionByRange(*dedup_keys).dropDuplicates(dedup_keys), load_id
    )
    feed.compact()


def expire_old_rows(feed: StoredTable, retention: timedelta) -> None:
    """Count and then delete the rows that landed more than ``retention`` before the latest row."""
    cutoff = clock.timestamp_literal(
        loads.compute_cutoff_time(
            feed.read(sorted(feed.partitions())[-1:]), "landed_at", retention
        )
    )
    is_expired = (col("landed_day") <= clock.utc_date(cutoff)) & (
        col("landed_at") < cutoff
    )
    expired = feed.read().filter(is_expired)
    if affected_days := loads.get_affected_partitions(expired, feed):
        load_number = feed.last_number(EXPIRY) + 1
        _open_expiry_summary(feed).replace_partitions(
            _counts(expired, "expired").withColumn(EXPIRY, lit(load_number))
        )
        # A version can only be deleted as a whole, so also rewrite the other days that this run stored in it.
        days_to_rewrite = feed.written_with(affected_days)
        retained = feed.read(days_to_rewrite).filter(~is_expired | is_expired.isNull())
        feed.replace_partitions(
            retained, LoadId(EXPIRY, load_number), emptied=days_to_rewrite
        )
        feed.remove_replaced()


def count_retained_and_expired(feed: StoredTable) -> DataFrame:
    """Count the ``kept`` and ``expired`` rows per landing date and first tagged place."""
    counts = _counts(feed.read(), "kept").withColumn("expired", lit(0))
    summary = _open_expiry_summary(feed)
    if summary.exists():
        committed = summary.read(range(feed.last_number(EXPIRY) + 1))
        counts = counts.unionByName(committed.drop(EXPIRY).withColumn("kept", lit(0)))
    return counts.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("kept", "expired"))
    )


def _open_expiry_summary(feed: StoredTable) -> StoredTable:
    return StoredTable(feed.spark, f"{feed.root}/_expired", partition_by=EXPIRY)


def _counts(df: DataFrame, count_col: str) -> DataFrame:
    return (
        df.groupBy("landed_day", place_field("country"), place_field("full_name"))
        .count()
        .toDF(*_GROUP_KEYS, count_col)
    )
