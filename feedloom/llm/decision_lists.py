"""Decision lists learnt by sequential covering (incremental reduced error pruning; Fürnkranz and Widmer, 1994).

Each rule is grown one threshold at a time on two thirds of the examples and pruned on the remaining third. The
examples it covers are then removed. Every step is a single aggregation over all examples, producing a
histogram whose size is independent of the row count.
"""

import functools
import itertools
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    when,
)

# Values are binned on a log scale. With this many bins per doubling from 2**-20 to 2**32,
# each feature has at most about 400 bins.
BINS_PER_DOUBLING = 8
BINNED_RANGE = (2.0**-20, 2.0**32)


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self) -> Column:
        value = col(self.statistic)
        return coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            lit(False),
        )


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string representation is valid SQL."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self) -> Column:
        return functools.reduce(
            operator.and_,
            (condition.holds() for condition in self.conditions),
            lit(True),
        )


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a single ``CASE`` expression that returns the first matching rule as a string, or null."""
    no_rule = when(lit(False), lit(None).cast("string"))
    return functools.reduce(
        lambda cases, rule: cases.when(rule.holds(), str(rule)), rules, no_rule
    )


def learn_decision_list(
    examples: DataFrame, feature_cols: Sequence[str], max_conditions: int = 4
) -> list[Rule]:
    """Learn ordered rules over non-negative numeric columns that cover the examples where ``target`` is true.

    Rows where ``held_out`` is true are used only for pruning. Learning stops at the first rule whose held-out
    precision does not exceed 50%. Ties between conditions are broken by the widest margin.
    Every accepted rule covers additional rows, which guarantees termination.
    """
    rules: list[Rule] = []
    while True:
        uncovered = examples.filter(first_match(rules).isNull())
        grown_rule = _grow_rule(
            uncovered.filter(~col("held_out")), feature_cols, max_conditions
        )
        pruned_rule = (
            _prune_rule(uncovered.filter("held_out"), grown_rule)
            if grown_rule.conditions
            else None
        )
        if pruned_rule is None:
            return rules
        rules.append(pruned_rule)


def _grow_rule(
    examples: DataFrame, feature_cols: Sequence[str], max_conditions: int
) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        bins = _compute_histogram(examples.filter(rule.holds()), feature_cols)
        bins_by_feature = itertools.groupby(bins, lambda row: row.statistic)
        splits = [
            split
            for _, group in bins_by_feature
            for split in _iter_candidate_splits(list(group))
        ]
        best = max(splits, key=lambda split: (split.gain, split.margin), default=None)
        if best is None or best.gain <= 0:
            break
        rule = Rule((*rule.conditions, best.condition))
        if best.pure:
            break
    return rule


def _compute_histogram(examples: DataFrame, feature_cols: Sequence[str]) -> list[Row]:
    values = examples.unpivot(
        "target",
        [col(name).cast("double") for name in feature_cols],
        "statistic",
        "value",
    )
    clamped = least(greatest("value", lit(BINNED_RANGE[0])), lit(BINNED_RANGE[1]))
    bins = values.dropna().groupBy(
        "statistic", floor(BINS_PER_DOUBLING * log2(clamped))
    )
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    return sorted(
        bins.agg(
            count("*").alias("rows"), count_if("target").alias("targets"), *bounds
        ).collect()
    )


@dataclass(frozen=True)
class _Split:
    condition: Condition
    gain: float
    margin: float
    pure: bool


def _iter_candidate_splits(bins: list[Row]) -> Iterator[_Split]:
    """Yield splits for both sides of the midpoint between adjacent bins, with their information gain."""
    total_rows = sum(row.rows for row in bins)
    total_positives = sum(row.targets for row in bins)
    rows_below = positives_below = 0
    for lower, upper in itertools.pairwise(bins):
        rows_below = rows_below + lower.rows
        positives_below = positives_below + lower.targets
        sides = (False, rows_below, positives_below), (
            True,
            total_rows - rows_below,
            total_positives - positives_below,
        )
        for above, rows, positives in sides:
            if positives:
                condition = Condition(
                    lower.statistic, above, _round_midpoint(lower.high, upper.low)
                )
                gain = positives * math.log(
                    positives * total_rows / (rows * total_positives)
                )
                yield _Split(
                    condition, gain, 1 - lower.high / upper.low, positives == rows
                )


def _round_midpoint(low: float, high: float) -> float:
    """Return the midpoint of an interval, rounded to a precision based on the interval's width."""
    return round((low + high) / 2, 1 - math.floor(math.log10(high - low)))


def _prune_rule(examples: DataFrame, grown_rule: Rule) -> Rule | None:
    """Return the shortest rule prefix with the best score on the examples, or None if no score is positive."""
    prefixes = [
        Rule(grown_rule.conditions[:length])
        for length in range(1, len(grown_rule.conditions) + 1)
    ]
    sign = when(col("target"), 1).otherwise(-1)
    # True positives minus false positives, over covered rows. The +2 in the denominator favours higher coverage.
    score_exprs = [
        F.sum(when(rule.holds(), sign)) / (count_if(rule.holds()) + 2)
        for rule in prefixes
    ]
    scores = [score or 0 for score in examples.agg(*score_exprs).first()]
    return prefixes[scores.index(max(scores))] if max(scores) > 0 else None
