"""Significance tests for contingency table cells that deviate from independence."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count_distinct,
    exp,
    factorial,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

from feedloom.operators import skew
from feedloom.workspace import materialize_measured


def with_exact_tests(
    counts: DataFrame, group_col: str, label_col: str, alpha: float
) -> DataFrame:
    """Test every (group, label) pair for independence, including pairs with a ``count`` of 0.

    Adds ``expected``, the Pearson residual as ``surprise``, and Fisher's exact ``p_value`` (twice the tail on the
    observed side). A cell is ``significant`` if its Bonferroni-corrected p-value is below ``alpha`` and its observed
    or expected count exceeds 1. Labels must be low-cardinality, such as a fixed list of countries.
    """
    counts, metrics = materialize_measured(counts, "counts", total=F.sum("count"))
    label_totals = counts.groupBy(label_col).agg(F.sum("count").alias("of_label"))
    exploded_labels = inline(
        label_totals.agg(collect_list(struct(label_col, "of_label"))).scalar()
    )
    all_pairs = (
        counts.groupBy(group_col)
        .agg(F.sum("count").alias("of_group"))
        .select("*", exploded_labels)
    )
    count = col("count")
    total = lit(metrics["total"]).cast("bigint")
    expected = col("of_label") * (col("of_group") / total)
    num_cells = counts.agg(
        count_distinct(group_col) * count_distinct(label_col)
    ).scalar()
    results = (
        skew.lookup_join(all_pairs, counts, [group_col, label_col], "left")
        .fillna(0, "count")
        .select(
            group_col,
            label_col,
            count,
            expected.alias("expected"),
            ((count - expected) / sqrt(expected)).alias("surprise"),
            _hypergeometric_p_value(
                count, col("of_group"), col("of_label"), total, expected
            ).alias("p_value"),
        )
    )
    is_significant = (col("p_value") * num_cells < alpha) & (
        greatest(count, "expected") > 1
    )
    return results.withColumn("significant", is_significant)


def _hypergeometric_p_value(
    count: Column,
    group_total: Column,
    label_total: Column,
    total: Column,
    expected: Column,
) -> Column:
    """Return twice the hypergeometric tail, truncated where its terms are negligible at double precision."""
    max_steps = ceil(10 * sqrt(expected)) + 40
    upper_tail = sequence(count, least(group_total, label_total, count + max_steps))
    lower_tail = sequence(
        greatest(group_total + label_total - total, lit(0), count - max_steps), count
    )
    is_below_expected = (
        count.cast("decimal(19)") * total
        < group_total.cast("decimal(19)") * label_total
    )

    def compute_pmf(k: Column) -> Column:
        margins = group_total, total - group_total, label_total, total - label_total
        denominator_terms = (
            total,
            k,
            group_total - k,
            label_total - k,
            total - group_total - label_total + k,
        )
        return exp(
            _sum_log_factorials(*margins) - _sum_log_factorials(*denominator_terms)
        )

    tail = when(is_below_expected, lower_tail).otherwise(upper_tail)
    return least(
        2 * aggregate(tail, lit(0.0), lambda acc, k: acc + compute_pmf(k)), lit(1.0)
    )


def _sum_log_factorials(*numbers: Column) -> Column:
    """Sum log(n!) over ``numbers``, using Stirling's series for n > 20."""

    def add_log_factorial(acc: Column, n: Column) -> Column:
        stirling = (
            (n + 0.5) * log(n)
            - n
            + math.log(2 * math.pi) / 2
            + n**-1 / 12
            - n**-3 / 360
            + n**-5 / 1260
        )
        return acc + when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)

    return aggregate(array(*numbers), lit(0.0), add_log_factorial)
