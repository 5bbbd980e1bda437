"""Table loads: ingestion with quarantine, compaction, and incremental merges.

Each load is atomic and idempotent; see :class:`StoredTable`.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    format_string,
    greatest,
    lit,
    pmod,
    struct,
    when,
)

from feedloom import schemas
from feedloom.functions import clock
from feedloom.functions.posts import (
    capture_day,
    has_origin_country,
    is_geo_tagged,
    place_field,
)
from feedloom.operators import growth, snapshots
from feedloom.sources import records
from feedloom.sources.store import LoadId, PartitionValue, StoredTable
from feedloom.workspace import cached

# Post ids increase over time; a range of this size covers about three days.
IDS_PER_RANGE = 10**15
# Id ranges are assigned round-robin to this many archive partitions.
ARCHIVE_PARTITIONS = 64
# Snapshot name template, formatted with the lookup time in epoch milliseconds.
SNAPSHOT_NAME_FORMAT = "follower-%d-0"


def compute_cutoff_time(
    rows: DataFrame, time_col: str, duration: timedelta
) -> datetime | None:
    """Return the maximum of ``time_col`` minus ``duration``, or None if there are no rows."""
    max_since_epoch = rows.agg(
        F.max(time_col) - clock.timestamp_literal(clock.EPOCH)
    ).first()[0]
    return None if max_since_epoch is None else clock.EPOCH + max_since_epoch - duration


def get_affected_partitions(
    rows: DataFrame, table: StoredTable
) -> list[PartitionValue]:
    """Return the partitions of ``table`` that ``rows`` belong to. Only one value per partition is collected."""
    return [row[0] for row in rows.select(table.partition_by).distinct().collect()]


def ingest_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines, store them under ``root``, and return the valid posts and the quarantined lines.

    Both are partitions of one table, so every line is parsed once and the two are committed atomically.
    """
    table = StoredTable(
        lines.sparkSession, root, partition_by="quarantined", rebalance=False
    )
    table.replace(records.validate_lines(lines))
    posts = table.read([False]).drop("quarantined", "reason", "line_text")
    return posts, table.read([True]).select(*lines.columns, "reason")


def land_snapshots(responses: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Append response bodies not yet stored under ``root``, and return the valid and quarantined snapshots.

    One file per body would create millions of small files, so the raw bodies go into a single Parquet
    table, with files sorted for fast filtering by list id and snapshot name. The quarantine is a
    partition of that table and records a ``reason`` for each rejected body.
    """
    key_cols = ["list_id", "snapshot_name"]
    table = StoredTable(
        responses.sparkSession, root, partition_by="quarantined", rebalance=False
    )
    incoming = responses.withColumn(
        "snapshot_name", format_string(SNAPSHOT_NAME_FORMAT, "taken_ms")
    )
    if table.exists():
        incoming = incoming.join(table.read(), key_cols, "left_anti")
    validated = records.validate_responses(incoming).withColumn(
        "quarantined", col("reason").isNotNull()
    )
    table.append(
        validated.drop("accounts").sortWithinPartitions("quarantined", *key_cols)
    )
    valid = records.parse_objects(table.read([False]), "body", schemas.SNAPSHOT_SCHEMA)
    return valid.select(*key_cols, "data"), table.read([True]).select(
        *key_cols, "body", "reason"
    )


def explode_snapshot_accounts(valid_snapshots: DataFrame) -> DataFrame:
    """Explode the valid snapshots from :func:`land_snapshots` into one row per account, with all fields."""
    return snapshots.explode_accounts(
        valid_snapshots, "account_id", "name", "username", *snapshots.METRICS
    )


def compact_by_day(posts: DataFrame, root: str) -> StoredTable:
    """Deduplicate landed lines with non-null ``data`` and overwrite their ``capture_day`` partitions."""
    deduplicated = posts.filter(col("data").isNotNull()).dropDuplicates(
        ["folder", "file_name", "line_no"]
    )
    table = StoredTable(posts.sparkSession, root, partition_by="capture_day")
    table.replace_partitions(
        deduplicated.withColumn("capture_day", capture_day(col("file_name")))
    )
    return table


def summarize_compaction(compacted: DataFrame) -> DataFrame:
    """Count rows, source files, distinct posts and geo-tagged rows per capture day of a compacted table."""
    return compacted.groupBy("capture_day").agg(
        count("*").alias("kept_rows"),
        count_distinct("folder", "file_name").alias("source_files"),
        count_distinct("data.id").alias("post_ids"),
        count_if(is_geo_tagged()).alias("geo_tagged"),
    )


def open_archive(spark: SparkSession, root: str) -> StoredTable:
    """Open the post archive at ``root``, partitioned by id range. Read it with :func:`read_archived_posts`."""
    return StoredTable(spark, root, partition_by="id_range")


def upsert_posts(posts: DataFrame, archive: StoredTable, load_id: LoadId) -> None:
    """Upsert a load of posts into the archive, keeping the latest delivery of each post.

    Loads may arrive in any order but must not share lines. The archive is merge-on-read: a load appends one row
    per post without reading stored data. After many appends, a partition is compacted to one row per post.
    """
    id_range = pmod(
        floor(col("data.id").try_cast("bigint") / IDS_PER_RANGE), ARCHIVE_PARTITIONS
    )
    post_key = [id_range.alias("id_range"), col("data.id").alias("post_id")]
    line_key = ["folder", "file_name", "line_no"]
    country = place_field("country").alias("country")
    withheld = col("data.withheld").isNotNull().alias("withheld")
    delivery = struct(
        col("landed_at").alias("last_landed_at"),
        *line_key,
        "data.lang",
        "data.text",
        country,
        withheld
    )
    posts = posts.filter(col("data.id").isNotNull())
    # Count lines separately from the payloads, so that deduplicating them does not shuffle the post text.
    line_counts = (
        posts.select(*post_key, *line_key)
        .distinct()
        .drop(*line_key)
        .withColumn("deliveries", lit(1))
    )
    payloads = posts.select(
        *post_key, col("landed_at").alias("first_landed_at"), delivery.alias("latest")
    )
    archive.append(
        _merge_post_rows(payloads.unionByName(line_counts, allowMissingColumns=True)),
        load_id,
    )
    archive.compact(_merge_post_rows)


def read_archived_posts(archive: StoredTable) -> DataFrame:
    """Return each archived post with its first landing time, delivery count and latest delivery's fields."""
    return _merge_post_rows(archive.read()).select(
        "post_id", "first_landed_at", "deliveries", "latest.*"
    )


def _merge_post_rows(rows: DataFrame) -> DataFrame:
    agg_fns = {"first_landed_at": F.min, "deliveries": F.sum, "latest": F.max}
    return rows.groupBy("id_range", "post_id").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )


def count_by_day_and_country(posts: DataFrame) -> DataFrame:
    """Count rows by creation date and origin country, weighting each row by its ``copies``."""
    filtered = posts.filter(
        is_geo_tagged() & has_origin_country() & col("created_at").isNotNull()
    )
    grouped = filtered.groupBy(
        clock.utc_date("created_at").alias("day"),
        place_field("country").alias("country"),
    )
    return grouped.agg(F.sum("copies").alias("count"))


def merge_into_partitions(
    table: StoredTable,
    incoming: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    load_id: LoadId,
) -> None:
    """Overwrite only the partitions affected by ``incoming`` with ``merge_fn(incoming, existing)``."""
    if not table.exists():
        table.replace_partitions(
            merge_fn(incoming, incoming.filter(lit(False))), load_id
        )
    elif not table.has_load(load_id):
        with cached(incoming):
            table.replace_partitions(
                merge_fn(
                    incoming, table.read(get_affected_partitions(incoming, table))
                ),
                load_id,
            )


def increment_counts(table: StoredTable, counts: DataFrame, load_id: LoadId) -> None:
    """Add a load's ``count`` to the stored totals, keyed by the other columns, rewriting only affected partitions.

    Each row also records the number of the last ``load`` that rewrote it and the amount that load ``added``.
    """

    def merge_counts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        combined = incoming.unionByName(
            existing.drop("load").withColumn("added", lit(0))
        )
        sums = (F.sum(name).alias(name) for name in ("count", "added"))
        totals = combined.groupBy(*counts.drop("count").columns).agg(*sums)
        return totals.withColumn("load", lit(load_id.number).cast("bigint"))

    merge_into_partitions(
        table, counts.withColumn("added", col("count")), merge_counts, load_id
    )


def upsert_accounts(lookups: DataFrame, table: StoredTable) -> None:
    """Upsert each account's latest reading into ``table``. An older reading never overwrites a newer one.

    ``action`` records the outcome of this upsert for each row: inserted, updated or kept.
    """
    reading = struct("taken_at", "followers", "tweet_count", "username")
    readings = growth.extract_readings(lookups, "username").select(
        "account_id", reading.alias("offered")
    )
    existing = (
        table.read()
        if table.exists()
        else growth.extract_readings(lookups, "username").filter(lit(False))
    )
    readings = readings.unionByName(
        existing.select("account_id", reading.alias("stored")), allowMissingColumns=True
    )
    old, new = F.max("stored"), F.max("offered")
    action = when(old.isNull(), "inserted").when(new > old, "updated").otherwise("kept")
    merged = readings.groupBy("account_id").agg(
        greatest(old, new).alias("best"), action.alias("action")
    )
    table.replace(
        merged.select(
            "account_id",
            "best.taken_at",
            "best.username",
            "best.followers",
            "best.tweet_count",
            "action",
        )
    )
