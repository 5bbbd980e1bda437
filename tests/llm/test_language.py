"""Tests for language mixture detection, using held-out accuracy and texts with known proportions."""

import zlib

import numpy as np
import pytest
import regex

from feedloom.llm import language, queries


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="different values"):
        language.train(spark.range(300).selectExpr("string(id) AS lang", "'a' AS text"))
