"""Streaming sinks and trigger configuration.

A :class:`Sink` owns one output directory with the query's checkpoint and tables. Rerunning the same job on
the same directory resumes after the last micro-batch. Writes are idempotent if a batch is replayed.
"""

import contextlib
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedloom.operators import ranking
from feedloom.sources.store import LoadId, StoredTable
from feedloom.workspace import cached

# Defaults that the session can override: keep state on disk in RocksDB, use changelog checkpointing, and skip
# the extra key lookups needed to track the state row count.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Concurrent jobs share a session, so query startup is serialized while these defaults are temporarily applied.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger options for a streaming query.

    Without an ``interval``, the query processes all available files and stops. With one, such as
    ``"10 seconds"``, it polls for new files at that interval until stopped. ``console`` also prints the
    first rows of each micro-batch's result without truncation.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    console: bool = False


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class Sink:
    """Writes streams to ``folder``. Each write method blocks until its query terminates."""

    spark: SparkSession
    folder: str
    pace: TriggerConfig = AVAILABLE_NOW

    def table(
        self, name: str, partition_by: str | None = None, sort_by: str | None = None
    ) -> StoredTable:
        """Return a stored table in the output directory."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", partition_by, sort_by=sort_by
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append each micro-batch to the Parquet table ``result`` and return the full table."""
        path = f"{self.folder}/result"
        with self._running(
            df.writeStream.format("parquet").option("path", path), "checkpoint"
        ) as query:
            if self.pace.console:
                self._echo(query, self.spark.readStream.schema(df.schema).parquet(path))
            query.awaitTermination()
        return self.spark.read.schema(df.schema).parquet(path)

    def running_counts(self, df: DataFrame) -> DataFrame:
        """Count occurrences of each distinct row and write all counts in descending order after each batch."""
        result_table = self.table("result")
        sort_order = ranking.count_desc_order(*df.columns)

        def write_counts(counts_df: DataFrame, load_id: LoadId) -> None:
            # Sorting samples its input first, so cache the batch to avoid updating the state twice.
            with cached(counts_df):
                result_table.replace(counts_df.orderBy(*sort_order), load_id)

        counts_df = df.groupBy(*df.columns).count()
        return self.each_batch(
            counts_df,
            write_counts,
            lambda: result_table.read().orderBy(*sort_order),
            mode="complete",
        )

    def upsert(self, agg_df: DataFrame, key: str) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation and return the latest row per key.

        Each micro-batch appends only its updates, with its ID in the ``batch`` column, so write cost does not
        grow with the table. The highest batch ID per key is current; compaction removes older versions.
        """
        result_table = self.table("result")

        def get_latest(df: DataFrame) -> DataFrame:
            return ranking.top_n_per_group(df, key, [desc("batch")], 1).drop("position")

        def write_batch(updates_df: DataFrame, load_id: LoadId) -> None:
            result_table.append(
                updates_df.withColumn("batch", lit(load_id.number).cast("bigint")),
                load_id,
            )
            result_table.compact(get_latest)

        return self.each_batch(
            agg_df,
            write_batch,
            lambda: get_latest(result_table.read()).drop("batch"),
            mode="update",
        )

    def each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, LoadId], None],
        read_result: Callable[[], DataFrame],
        mode: str = "append",
    ) -> DataFrame:
        """Call ``write_batch`` with each micro-batch and its load ID, and return ``read_result()`` on termination."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_id = LoadId("stream", batch_id)
            if mode != "append" and self.table("result").has_load(load_id):
                # This batch was written just before a shutdown. Spark must still execute it to rebuild its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, load_id)
            if self.pace.console:
                read_result().show(truncate=False)

        with self._running(
            df.writeStream.outputMode(mode).foreachBatch(process_batch), "checkpoint"
        ) as query:
            query.awaitTermination()
        try:
            return read_result()
        except FileNotFoundError:
            # No files have arrived yet, so no batch ran. Write an empty batch to initialize the table schemas.
            write_batch(self.spark.createDataFrame([], df.schema), LoadId("start"))
            return read_result()

    def _echo(self, query: StreamingQuery, output_df: DataFrame) -> None:
        """Print the rows appended by ``query``, reading its output to avoid recomputing them."""
        if not self.pace.interval:
            query.awaitTermination()
        console_writer = output_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: batch_df.show(truncate=False)
        )
        with self._running(console_writer, "console-checkpoint") as console_query:
            (query if self.pace.interval else console_query).awaitTermination()

    @contextlib.contextmanager
    def _running(
        self, writer: DataStreamWriter, checkpoint_name: str
    ) -> Iterator[StreamingQuery]:
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        with _query_start_lock, _apply_default_settings(
            self.spark, STATE_STORE_SETTINGS
        ):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/{checkpoint_name}"
            )
        try:
            yield query
        finally:
            query.stop()


@contextlib.contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
