"""Tests for text statistics against SQL and Python references, and decision lists on synthetic and held-out labels."""

import random
import re

import pytest
from pyspark.sql.functions import avg, col

from feedloom.llm import decision_lists, quality, queries
from feedloom.llm.decision_lists import Condition, Rule
from feedloom.llm.tables import read_documents, read_table
from feedloom.workspace import materialize
from tests.llm import plain


@pytest.mark.parametrize("noise", [0, 0.05])
def test_learns_and_prunes_synthetic_conjunctions(spark, noise):
    rng, rows = random.Random(4), []
    for i in range(3000):
        a, b, c, irrelevant = (rng.randrange(1, 11) for _ in range(4))
        rows.append(
            (
                a,
                b,
                c,
                irrelevant,
                ((a > 5 and b <= 4) or c > 9) != (rng.random() < noise),
                i % 3 == 0,
            )
        )
    examples_df = spark.createDataFrame(
        rows, ["a", "b", "c", "idle", "target", "held_out"]
    )
    rules = decision_lists.learn_decision_list(
        materialize(examples_df, "examples"), ["a", "b", "c", "idle"]
    )
    assert sorted(sorted(map(str, rule.conditions)) for rule in rules) == [
        ["a > 5.5", "b <= 4.5"],
        ["c > 9.5"],
    ]


def test_first_match_returns_valid_sql_predicate(spark):
    rules = [
        Rule((Condition("id", True, 0.5), Condition("id", False, 1.5))),
        Rule((Condition("id", True, 1e-05),)),
    ]
    predicates = [
        predicate
        for (predicate,) in spark.range(3)
        .select(decision_lists.first_match(rules))
        .collect()
    ]
    assert predicates == [None, "id > 0.5 AND id <= 1.5", "id > 1e-05"]
    assert [
        spark.range(3).where(predicate).count() for predicate in predicates[1:]
    ] == [1, 2]


def test_rejects_low_quality_and_keeps_clean_held_out_documents(spark, large_tables):
    stats_df = materialize(
        quality.with_statistics(read_documents(spark, large_tables)).drop("text"),
        "statistics",
    )
    labels_df = read_table(spark, large_tables, "labels")
    predictions_df = quality.apply_rules(
        stats_df, quality.learn_rules(stats_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = predictions_df.where("NOT base_failed").join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] <= 0.02
    assert keep_rates[1] >= 0.995


def test_quality_filter_uses_no_python_udfs_and_splits_text_once(
    spark, sample_tables, capsys
):
    quality.apply_rules(
        quality.with_statistics(read_documents(spark, sample_tables)), []
    ).where("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("array_remove(split(") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_learns_one_rule_per_defect_type(spark):
    feature_names = [f"s{i}" for i in range(14)]
    flags = [f"int(id % 20 = {i}) AS {name}" for i, name in enumerate(feature_names)]
    examples_df = spark.range(0, 180, 1, 1).selectExpr(
        *flags, "id % 20 < 14 AS target", "id % 3 = 0 AS held_out"
    )
    rules = decision_lists.learn_decision_list(
        materialize(examples_df, "examples"), feature_names
    )
    assert sorted(map(str, rules)) == sorted(f"{name} > 0.5" for name in feature_names)
