"""A directory-backed table with atomic, idempotent loads.

Spark's built-in overwrite deletes the old files before the new ones are in place, and cannot replace a table
that the same query reads. Here every load is an ordinary Spark write into a new ``version=...`` folder,
followed by a small commit file that lists the table's current folders. Only one writer at a time is
supported. A long-running writer deletes its own unreferenced versions after a grace period; versions from
earlier runs are only reported, by :meth:`StoredTable.unused_folders`.
"""

import json
import time
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedloom.sources import files

PartitionValue = date | int | bool | None

# Grace period, in seconds, for readers to finish with a version after a later load supersedes it.
READER_GRACE = 900
# Compaction threshold: the number of appended folders at which a partition is rewritten as one.
MAX_APPENDS = 32

# JSON would otherwise truncate timestamps to milliseconds.
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LoadId(NamedTuple):
    """Idempotency key for a load. Loads with the same name must arrive in increasing ``number`` order."""

    name: str
    number: int = 0


class StoredTable:
    """A versioned table at ``root``, optionally partitioned by one date, integer or boolean column.

    Rebalancing before a partitioned write produces a few large files per partition while still splitting skewed
    partitions. It costs a shuffle, which tables with few partitions can skip. With ``sort_by``, each
    partition's files are sorted by that column, so filters on it can skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
        sort_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.partition_by = partition_by
        self.file_format = file_format
        self.rebalance = rebalance
        self.sort_by = sort_by
        self._removers: dict[str, Callable[[], None]] = {}
        self._written: dict[str, set[str]] = {}
        self._unused_since: dict[str, float] = {}
        self._version = self._latest_version()
        self._commit = {"folders": [], "loads": {}}
        if self._version:
            self._commit = json.loads(
                files.read_text(spark, self._commit_path(self._version))
            )

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._version > 0

    def last_number(self, name: str) -> int:
        """Return the latest committed load number for ``name``, or -1 if there is none."""
        return self._commit["loads"].get(name, -1)

    def has_load(self, load: LoadId | None) -> bool:
        """Return whether this load has already been committed."""
        return load is not None and self.last_number(load.name) >= load.number

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return {_parse_partition_value(folder) for folder in self._commit["folders"]}

    def read(
        self, partitions: Iterable[PartitionValue | str] | None = None
    ) -> DataFrame:
        """Read the committed rows. With ``partitions``, all other partitions are pruned before file listing."""
        selected = (
            None
            if partitions is None
            else set(map(_format_partition_value, partitions))
        )
        return self._read(
            lambda folder: selected is None
            or _parse_partition_value(folder) in selected
        )

    def read_last_load(self) -> DataFrame:
        """Read the rows written by the latest load."""
        return self._read(lambda folder: folder.startswith(f"version={self._version}-"))

    def replace(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, load, keep=lambda folder, written_partitions: False)

    def append(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, load, keep=lambda folder, written_partitions: True)

    def replace_partitions(
        self,
        rows: DataFrame,
        load: LoadId | None = None,
        emptied: Iterable[PartitionValue | str] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate those in ``emptied`` that receive no rows."""
        truncated = set(map(_format_partition_value, emptied))
        self._write(
            rows,
            load,
            keep=lambda folder, written_partitions: _parse_partition_value(folder)
            not in written_partitions | truncated,
        )

    def compact(
        self, condense: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact partitions fragmented by many appends, applying ``condense`` to their rows."""
        folder_counts = Counter(map(_parse_partition_value, self._commit["folders"]))
        fragmented = [
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_APPENDS
        ]
        if fragmented:
            self.replace_partitions(condense(self.read(fragmented)), emptied=fragmented)

    def written_with(self, partitions: Iterable[PartitionValue | str]) -> set[str]:
        """Return the given partitions plus any that this writer wrote in the same version as one of them."""
        selected = set(map(_format_partition_value, partitions))
        return selected.union(
            *(
                written_partitions
                for written_partitions in self._written.values()
                if written_partitions & selected
            )
        )

    def remove_replaced(self) -> None:
        """Delete this writer's unreferenced versions immediately, ignoring the reader grace period."""
        self._expire(grace=0)

    def unused_folders(self) -> list[str]:
        """List the paths referenced only by older commits, for the table owner to clean up."""
        commits = (
            files.read_text(self.spark, self._commit_path(version))
            for version in range(1, self._version)
        )
        historical_folders = {
            folder for commit in commits for folder in json.loads(commit)["folders"]
        }
        paths = (
            f"{self.root}/{folder}"
            for folder in sorted(historical_folders.difference(self._commit["folders"]))
        )
        return [path for path in paths if files.exists(self.spark, path)]

    def _read(self, folder_filter: Callable[[str], bool]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no load has been committed to {self.root}")
        schema = StructType.fromJson(self._commit["schema"])
        paths = [
            f"{self.root}/{folder}"
            for folder in self._commit["folders"]
            if folder_filter(folder)
        ]
        storage_schema = StructType(list(schema)).add("version", "string")
        if paths:
            rows = self.spark.read.load(
                paths,
                self.file_format,
                storage_schema,
                basePath=self.root,
                **_FORMAT_OPTIONS,
            )
        else:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in storage_schema
            ]
            rows = self.spark.range(0).select(*null_cols)
        return rows.select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        load: LoadId | None,
        keep: Callable[[str, set[str]], bool],
    ) -> None:
        if self.has_load(load):
            return
        version, remove_folder = files.create_folder(
            self.spark, self.root, f"version={self._version + 1}"
        )
        target_path = f"{self.root}/{version}"
        if self.partition_by:
            output_df = (
                rows.hint("rebalance", self.partition_by) if self.rebalance else rows
            )
            if self.sort_by:
                output_df = output_df.sortWithinPartitions(
                    self.partition_by, self.sort_by
                )
            output_df.write.save(
                target_path,
                self.file_format,
                "append",
                self.partition_by,
                **_FORMAT_OPTIONS,
            )
            new_folders = [
                f"{version}/{name}"
                for name in files.list_child_names(self.spark, target_path)
                if "=" in name
            ]
        else:
            rows.write.save(target_path, self.file_format, "append", **_FORMAT_OPTIONS)
            new_folders = [version]
        written_partitions = set(map(_parse_partition_value, new_folders))
        commit = {
            "schema": rows.schema.jsonValue(),
            "folders": [
                folder
                for folder in self._commit["folders"]
                if keep(folder, written_partitions)
            ]
            + new_folders,
            "loads": self._commit["loads"] | ({load.name: load.number} if load else {}),
        }
        files.create_text(
            self.spark, self._commit_path(self._version + 1), json.dumps(commit)
        )
        self._version, self._commit = self._version + 1, commit
        self._removers[version], self._written[version] = (
            remove_folder,
            written_partitions,
        )
        self._expire(READER_GRACE)

    def _expire(self, grace: float) -> None:
        active_versions = set(map(_parse_version, self._commit["folders"]))
        now = time.monotonic()
        for version in self._removers.keys() - active_versions:
            if now - self._unused_since.setdefault(version, now) >= grace:
                self._removers.pop(version)()
                del self._unused_since[version], self._written[version]

    def _latest_version(self) -> int:
        """Find the latest commit by exponential search, which relies on commit numbers being contiguous."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010}.json"


def _parse_version(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    """Extract the value from ``<version>/<column>=<value>``, or ``""`` for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _format_partition_value(partition: PartitionValue | str) -> str:
    if isinstance(partition, str):
        return partition
    return _NULL_PARTITION if partition is None else str(partition).lower()
