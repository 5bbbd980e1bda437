"""Working tables in the folder that all executors share, named by ``spark.checkpoint.dir``."""

import atexit
import contextlib
import functools
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from feedloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A shuffle of up to this size is not worth splitting into passes.
MIN_PASS_BYTES = 128 << 20

_working_folders: dict[str, str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_removers: weakref.WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    weakref.WeakKeyDictionary()
)


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{_get_local_temp_dir().name}"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="feedloom-", ignore_cleanup_errors=True)


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique default output path in the shared directory, excluded from working table cleanup."""
    return f"{shared_root(spark)}/feedloom/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a working table and read it back. The table is deleted at process exit.

    This truncates the lineage, survives executor loss, and lets Spark plan downstream joins from the
    actual data size instead of an estimate.
    """
    spark = rows.sparkSession
    parent_dir = _get_working_folder(rows.sparkSession)
    dir_name, remove = files.create_folder(spark, parent_dir, label)
    rows.write.parquet(f"{parent_dir}/{dir_name}", mode="append")
    table = spark.read.schema(rows.schema).parquet(f"{parent_dir}/{dir_name}")
    _removers[table] = remove
    return table


def drop_working_table(table: DataFrame) -> None:
    """Delete a working table returned by :func:`materialize`. It must not be read afterwards."""
    _removers.pop(table)()


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate working tables it created."""
    parent_dir = _get_working_folder(spark)
    dir_name, remove = files.create_folder(spark, parent_dir, f"{label}-step")
    token = _step_folder.set(f"{parent_dir}/{dir_name}")
    try:
        step_df = step()
    finally:
        _step_folder.reset(token)
    table = materialize(step_df, label)
    remove()
    return table


def materialize_in_passes(
    share: Callable[[int, int], DataFrame],
    label: str,
    shuffle_bytes: int,
    budget_bytes: int,
) -> DataFrame:
    """Like :func:`materialize`, but split a shuffle of ``shuffle_bytes`` into passes of about ``budget_bytes``.

    ``share(pass_index, num_passes)`` returns the rows for one pass. Shuffle files are deleted between passes.
    """
    num_passes = shuffle_bytes // max(budget_bytes, MIN_PASS_BYTES) + 1
    tables = []
    for pass_index in range(num_passes):
        pass_df = share(pass_index, num_passes)
        with eager_shuffle_cleanup(pass_df.sparkSession):
            tables.append(materialize(pass_df, label))
    cleanup_callbacks = [_removers.pop(table) for table in tables]

    def remove_all() -> None:
        for remove in cleanup_callbacks:
            remove()

    union_df = functools.reduce(DataFrame.union, tables)
    _removers[union_df] = remove_all
    return union_df


@contextlib.contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query completes instead of waiting for garbage collection."""
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def materialize_bucketed(rows: DataFrame, label: str, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so that downstream joins avoid shuffling wide rows.

    Spark reads bucketing metadata only from the catalog, so the table is registered there temporarily.
    """
    spark = rows.sparkSession
    table_name = f"feedloom_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=new_working_path(spark, label),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def new_working_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for files that are deleted at process exit."""
    return f"{_get_working_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _get_working_folder(spark: SparkSession) -> str:
    if step_dir := _step_folder.get():
        return step_dir
    root = shared_root(spark)
    if root not in _working_folders:
        dir_name, remove = files.create_folder(spark, root, "feedloom-work")
        atexit.register(_clean_up, remove)
        _working_folders[root] = f"{root}/{dir_name}"
    return _working_folders[root]


def _clean_up(remove: Callable[[], None]) -> None:
    """Run best-effort cleanup. Working tables are left behind if an interrupt has already stopped the JVM."""
    with contextlib.suppress(OSError, Py4JError):
        remove()


def materialize_measured(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also observe the row count (``rows``) and ``measures`` during the write."""
    observation = Observation()
    metric_cols = [
        expr.alias(name) for name, expr in {"rows": count("*"), **measures}.items()
    ]
    table = materialize(rows.observe(observation, *metric_cols), label)
    return table, observation.get


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
