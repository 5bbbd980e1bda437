"""Joins and running aggregates that stay parallel when keys are skewed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from feedloom.workspace import materialize

# A key with more rows than this is considered hot and is split across tasks.
HOT_KEY_ROWS = 20_000
# Maximum number of keys treated as hot; any other key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2000
# Maximum number of partial results (sketches or top-N lists) that a single task has to merge.
MAX_PARTIAL_RESULTS = 10_000

CombineFn = Callable[[Column], Column]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup`` of any size. Null keys match each other.

    Spark broadcasts a side that turns out to be small. Otherwise adaptive query execution splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle, which is not the case
    for a lookup just aggregated by the same key. A null-safe join partitions by expressions other than
    the plain join keys, which forces that shuffle.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def bound_fan_in(rows: DataFrame) -> DataFrame:
    """Cap the partition count of a large scan, for aggregations in which one task merges all partial results."""
    return rows.coalesce(MAX_PARTIAL_RESULTS)


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of ``key`` that have too many rows to sort in a single task."""
    hot_key_counts = rows.groupBy(key).count().filter(col("count") > HOT_KEY_ROWS)
    return [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]


@dataclass(frozen=True)
class Timelines:
    """Rows partitioned for running aggregates per ``key``, ordered by ``order``.

    Non-skewed keys are shuffled once, and all their windows share one sort. Rows of hot keys are split into
    equal-sized range partitions, regardless of their distribution over time, and processed by :func:`running`.
    """

    key: str
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        condense: Callable[[DataFrame], DataFrame],
    ) -> "Timelines":
        """Partition rows with a non-null ``key``. ``condense`` merges duplicates by the key and other columns."""
        hot_values = hot_keys(rows, key)
        if not hot_values:
            return cls(key, order, condense(rows.repartition(key)), None)
        is_hot = col(key).isin(hot_values)
        range_partitioned = condense(rows.filter(is_hot)).repartitionByRange(
            key, *order
        )
        hot_rows = materialize(
            range_partitioned.withColumn("_range", spark_partition_id()), "hot-keys"
        )
        return cls(
            key, order, condense(rows.filter(~is_hot).repartition(key)), hot_rows
        )

    def running(
        self, name: str, agg_fn: CombineFn, value: Column, inclusive: bool = False
    ) -> "Timelines":
        """Add ``name``, a running aggregate of ``value`` per key, including the current row if ``inclusive``."""
        ordinary = self.ordinary.withColumn(
            name,
            agg_fn(value).over(_cumulative_window([self.key], self.order, inclusive)),
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        window_kwargs = {
            "keys": [self.key],
            "order": self.order,
            "stretch": col("_range"),
            "inclusive": inclusive,
        }
        return replace(
            self,
            ordinary=ordinary,
            hot=running(self.hot, name, agg_fn, value, **window_kwargs),
        )

    def rows(self) -> DataFrame:
        """Return the union of the non-skewed and hot-key rows."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop("_range"))
        )


def running(
    rows: DataFrame,
    name: str,
    agg_fn: CombineFn,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str | Column],
    stretch: Column,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``name``, a running ``max``, ``min`` or ``sum`` of ``value`` over the preceding rows of each key.

    A plain window would sort all rows of a key in one task. Instead, rows are bucketed by ``stretch``,
    which must be non-decreasing in ``order``. One window runs over each key's bucket aggregates, and
    another runs within each bucket, seeded with the aggregate of the preceding buckets.

    With ``max`` and a struct that starts with the sort columns, this acts as a ``lag`` or an as-of join.
    """
    rows = rows.withColumns({"_stretch": stretch, "_value": value, "_own": lit(True)})
    agg_expr = agg_fn(col("_value"))
    seed_rows = (
        rows.groupBy(*keys, "_stretch")
        .agg(agg_expr.alias("_value"))
        .withColumns(
            {
                "_value": agg_expr.over(_cumulative_window(keys, ["_stretch"], False)),
                "_own": lit(False),
            }
        )
        .filter(col("_value").isNotNull())
    )
    return (
        rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            name,
            agg_expr.over(
                _cumulative_window([*keys, "_stretch"], ["_own", *order], inclusive)
            ),
        )
        .filter("_own")
        .drop("_stretch", "_value", "_own")
    )


def compute_lower_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the exact lower median of ``value`` per ``key``. Both columns must be non-null."""
    values = rows.select(key, value)
    value_counts = Timelines.of(
        values, key, [value], condense=lambda df: df.groupBy(key, value).count()
    )
    cumulative_counts = value_counts.running(
        "reached", F.sum, col("count"), inclusive=True
    ).rows()
    with_totals = lookup_join(
        cumulative_counts, values.groupBy(key).agg(count("*").alias("total")), [key]
    )
    return (
        with_totals.filter(2 * col("reached") >= col("total"))
        .groupBy(key)
        .agg(F.min(value).alias(value))
    )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str | Column], inclusive: bool
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
