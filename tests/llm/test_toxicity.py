"""Tests for ordinal model parameter recovery and held-out toxicity accuracy. All insults are synthetic."""

import random

import numpy as np
import pytest

from feedloom.llm import ordinal, queries, toxicity
from feedloom.llm.tables import read_documents

INSULTS = {0: "", 1: "grumblewick", 2: "snarlfang", 4: "blightgore"}


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(3)
    features = rng.random((20_000, 3))
    weights = np.array([3.0, 0.0, 1.5])
    thresholds = np.array([1.0, 2.5, 3.2])
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = ordinal.SparseRows(
        features.shape, *np.nonzero(features), features.ravel()
    )
    model = ordinal.fit(sparse_features, labels)
    assert model.weights == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    assert model.probabilities(sparse_features).mean(axis=0) == pytest.approx(
        np.bincount(labels) / len(features), abs=0.005
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_tables
):
    docs_df = read_documents(spark, large_tables)
    grades_df = queries.read_toxicity_grades(spark, large_tables)
    model = toxicity.train(docs_df, grades_df.filter("doc_id % 4 > 0"))
    held_out_df = toxicity.score(
        docs_df.join(
            grades_df.filter("doc_id % 4 = 0").toDF("doc_id", "actual"), "doc_id"
        ),
        model,
    )
    flag_rates = dict(
        held_out_df.selectExpr("actual", "int(toxic) AS flag")
        .groupBy("actual")
        .avg("flag")
        .collect()
    )
    assert flag_rates[1] >= 0.9
    assert flag_rates[0] <= 0.005
