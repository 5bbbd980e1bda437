"""Tests for secret patterns against a Python reference and Markov models on unseen data. All credentials are fake."""

import math
import random
import string

import numpy as np
import pytest

from feedloom.llm import queries, secret_scan
from feedloom.llm.tables import read_documents
from tests.llm import plain

IDENTIFIERS = [
    "getUserAccountSettingsByName",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "internationalization_settings",
    "src/main/resources/templates",
    "the-state-of-the-art-in-2021",
    "AbstractSingletonProxyFactoryBean",
    "test_that_the_other_thing_is_there",
    "-" * 60,
    "=" * 60,
    "_" * 60,
    "X" * 40,
]


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return secret_scan.train(
        secret_scan.generate_training_samples(read_documents(spark, sample_tables))
    )


def test_model_has_no_false_positives_on_unseen_clean_documents(
    spark, model, large_tables
):
    scanned_df = secret_scan.scan(read_documents(spark, large_tables), model)
    assert scanned_df.filter(
        "size(secrets) > 0 AND forall(secrets, found -> found.kind = 'random')"
    ).isEmpty()


def test_log_likelihood_ratio_matches_interpolated_counts(spark):
    rows = [("ab", True), ("aa", False), (None, True), ("zz", None), ("", False)]
    model = secret_scan.train(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    uniform_term = 0.05 / len(secret_scan.KEY_CHARACTERS)
    ratios = (0.75 + 0.1 + uniform_term) / (0.75 + 0.2 + uniform_term), (
        0.75 + 0.1 + uniform_term
    ) / uniform_term
    assert model.peak(b"ab", 2) == pytest.approx(sum(map(math.log, ratios)) / 2)
