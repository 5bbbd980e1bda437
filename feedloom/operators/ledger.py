"""Incremental load tracking: find the feed rows that a stored table has not yet ingested.

Landing times are not a reliable watermark: late-arriving files keep their original timestamp, and clock skew can
put it in the future. Instead, a *ledger* stored with the table records the source lines of every load. Entries are
written just before the load is committed and only take effect once it is, so a failure in between neither loses
nor duplicates rows.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from feedloom.functions import clock
from feedloom.operators import loads, skew
from feedloom.sources.store import LoadId, StoredTable
from feedloom.workspace import materialize, materialize_measured

# Name of the loads tracked by the ledger. They are numbered from 0.
LANDED_LOAD_NAME = "landed lines"

_FILE_KEYS = ["folder", "file_name"]
_LINE_KEYS = [*_FILE_KEYS, "line_no"]


def iter_pending_loads(
    posts: DataFrame,
    table: StoredTable,
    file_listing: DataFrame | None = None,
    lookback: timedelta | None = None,
) -> Iterator[tuple[DataFrame, LoadId]]:
    """Yield loads of rows that the table has not yet ingested. Commit each load before requesting the next.

    Each row represents ``copies`` feed rows and is flagged as ``repeat`` if an earlier load included its line. The
    feed may contain the full history or only new data. With ``lookback``, a new table gets a backlog load first, then
    the rows that landed within ``lookback`` of the latest landing time. Passing a ``file_listing`` of the landing
    folder avoids opening files that were already processed.
    """
    ledger = StoredTable(
        posts.sparkSession,
        f"{table.root}/_ledger",
        partition_by="load",
        rebalance=False,
    )
    next_load_number = table.last_number(LANDED_LOAD_NAME) + 1
    if table.exists() and not next_load_number:
        raise ValueError(
            f"{table.root} holds a table whose lines are not listed; choose a new output"
        )
    df = posts.withColumns(
        {
            "copies": lit(1).cast("bigint"),
            "repeat": lit(False),
            "load": lit(next_load_number),
        }
    )
    load_numbers = [next_load_number]
    if next_load_number:
        df, metrics = materialize_measured(
            _find_unprocessed_rows(
                df, ledger.read(range(next_load_number)), file_listing
            ),
            "new-lines",
        )
        if not metrics["rows"]:
            return
    elif lookback:
        is_recent = col("landed_at") >= clock.timestamp_literal(
            loads.compute_cutoff_time(posts, "landed_at", lookback)
        )
        df = df.withColumn("load", when(is_recent, 1).otherwise(0))
        load_numbers = [0, 1]
    ledger.replace_partitions(
        df.select(*_LINE_KEYS, "landed_at", "copies", "load"), emptied=load_numbers
    )
    for load_number in load_numbers:
        yield df.filter(col("load") == load_number).drop("load"), LoadId(
            LANDED_LOAD_NAME, load_number
        )


def _find_unprocessed_rows(
    df: DataFrame, ledger_entries: DataFrame, file_listing: DataFrame | None
) -> DataFrame:
    """Return the rows that are not yet recorded in the ledger.

    Files are first compared by line count and a checksum of their line numbers. Only those that differ are read
    in full and compared line by line.
    """
    if file_listing is not None:
        join_keys = [*_FILE_KEYS, "landed_at"]
        df = _filter_from_earliest_landing(
            df,
            file_listing.join(
                ledger_entries.select(*join_keys).distinct(), join_keys, "left_anti"
            ),
        )

    checksums = F.sum("copies").alias("lines"), F.sum(
        col("copies") * F.hash("line_no").cast("decimal")
    ).alias("hashes")
    source_files = df.groupBy(*_FILE_KEYS).agg(
        *checksums, F.min("landed_at").alias("landed_at")
    )
    changed_files = source_files.join(
        ledger_entries.groupBy(*_FILE_KEYS).agg(*checksums),
        [*_FILE_KEYS, "lines", "hashes"],
        "left_anti",
    )
    changed_files = materialize(changed_files, "changed-files")

    def filter_to_changed_files(lines: DataFrame) -> DataFrame:
        return skew.lookup_join(
            lines, changed_files.select(*_FILE_KEYS), _FILE_KEYS, "left_semi"
        )

    candidates = filter_to_changed_files(
        _filter_from_earliest_landing(df, changed_files)
    )
    current_counts = candidates.groupBy(*df.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    processed_counts = (
        filter_to_changed_files(ledger_entries)
        .groupBy(*_LINE_KEYS)
        .agg(F.sum("copies").alias("before"))
    )
    delta_columns = {
        "copies": col("copies") - coalesce("before", lit(0)),
        "repeat": col("before").isNotNull(),
    }
    return (
        current_counts.join(processed_counts, _LINE_KEYS, "left")
        .withColumns(delta_columns)
        .filter(col("copies") > 0)
        .drop("before")
    )


def _filter_from_earliest_landing(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep rows at or after the earliest landing time in ``files``, so the scan can skip older files."""
    return df.filter(
        col("landed_at")
        >= clock.timestamp_literal(files.agg(F.min("landed_at")).first()[0])
    )
