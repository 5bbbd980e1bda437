"""Counting and ranking. Every sort order breaks ties by value, so reports are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from feedloom.operators import skew
from feedloom.workspace import materialize

SortOrder = Sequence[str | Column]


def count_desc_order(*keys: str) -> list[Column]:
    """Return sort expressions for ``count`` descending, then ``keys`` ascending with nulls last."""
    return [desc("count"), *(asc_nulls_last(key) for key in keys)]


def count_values(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row, most common first."""
    return df.groupBy(*df.columns).count().orderBy(*count_desc_order(*df.columns))


def explode_occurrences(df: DataFrame, items: Column, output_col: str) -> DataFrame:
    """Explode ``items`` into one row per element; ``first`` flags one occurrence per value and input row.

    A single aggregation can then count both occurrences and rows, without a row id or a distinct count.
    """
    # With a plain posexplode, Spark would infer a filter on the array and evaluate the array expression twice.
    generator = posexplode_outer("_items").alias("_at", output_col)
    exploded = (
        df.withColumn("_items", sort_array(items))
        .select("*", generator)
        .filter(col("_at").isNotNull())
    )
    is_duplicate = col(output_col).eqNullSafe(get("_items", col("_at") - 1))
    return exploded.withColumn("first", ~is_duplicate).drop("_items", "_at")


def top_n_per_group(
    df: DataFrame, group_col: str, order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``position``.

    Spark applies the limit in each task before the shuffle, so no task receives all rows of a large group.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    other_cols = [column for column in df.columns if column != group_col]
    return df.select(group_col, position.alias("position"), *other_cols).filter(
        col("position") <= limit
    )


def top_n_overall(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``, applying the limit before the unpartitioned window."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def top_label_per_group(counts: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Return each group's ``total`` and its label with the highest ``count``. Ties go to the smallest label."""
    top_label = F.min(struct((-col("count")).alias("negated"), label_col))
    return (
        counts.groupBy(group_col)
        .agg(top_label.alias("best"), F.sum("count").alias("total"))
        .select(
            group_col,
            f"best.{label_col}",
            (-col("best.negated")).alias("count"),
            "total",
        )
    )


def rank_by_count(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``rank`` by ``count`` descending. Intended for groups of bounded size, such as one row per country."""
    return counts.withColumn(
        "rank", F.rank().over(Window.partitionBy(*group_cols).orderBy(desc("count")))
    )


def with_pearson_residual(
    counts: DataFrame, group_col: str, label_col: str
) -> DataFrame:
    """Compare each ``count`` with its expected value if groups and labels were independent.

    Adds the ``expected`` count and the Pearson residual as ``surprise``; beyond about 3 it is unlikely to be chance.
    Labels may have any cardinality, but groups must be low-cardinality, such as days or countries.
    """
    counts = materialize(counts, "counts")
    share = F.sum("count") / F.sum(F.sum("count")).over(Window.partitionBy())
    group_shares = counts.groupBy(group_col).agg(share.alias("_share"))
    expected = F.sum("count").over(Window.partitionBy(label_col)) * col("_share")
    return (
        skew.lookup_join(counts, group_shares, [group_col])
        .select(*counts.columns, expected.alias("expected"))
        .withColumn("surprise", (col("count") - col("expected")) / sqrt("expected"))
    )


def rank_globally(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rank all rows by the ``order`` columns ascending, without a single-task sort. Ties share a ``rank``.

    Rows are range-partitioned and ranked within each partition, then offset by the row count of the
    preceding partitions. Salting lets equal rows span several partitions, so a frequent value causes no
    skew; such a value takes its rank from the first partition in which it is the last value.
    """
    ranked = (
        df.withColumns({"_key": struct(*order), "_salt": monotonically_increasing_id()})
        .repartitionByRange("_key", "_salt")
        .withColumn("_range", spark_partition_id())
        .withColumn(
            "_within", F.rank().over(Window.partitionBy("_range").orderBy("_key"))
        )
    )
    ranked = materialize(ranked.drop("_key", "_salt"), "ranges")
    bounds = min_by(struct(*order), "_within").alias("opener"), max_by(
        struct(*order), "_within"
    ).alias("closer")
    summary = ranked.groupBy("_range").agg(
        count("*").alias("size"), F.max("_within").alias("last"), *bounds
    )
    window = Window.orderBy("_range")
    offset = F.sum("size").over(window) - col("size")
    summary = summary.withColumns(
        {"_before": offset, "continues": lag("closer").over(window) == col("opener")}
    )
    last_key_rank = F.min(col("_before") + col("last")).over(
        Window.partitionBy("closer")
    )
    tie_rank = when(col("continues"), lag("closer_rank").over(window))
    summary = summary.withColumn("closer_rank", last_key_rank).select(
        "_range", "_before", tie_rank.alias("_inherited")
    )
    rank = coalesce(
        when(col("_within") == 1, col("_inherited")), col("_before") + col("_within")
    )
    # The summary is safe to broadcast: it has one row per shuffle partition.
    return ranked.join(broadcast(summary), "_range").select(
        rank.alias("rank"), *df.columns
    )
