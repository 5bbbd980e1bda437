"""Tests for benchmark overlap detection against SQL and Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import decontamination, queries
from feedloom.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from tests.llm import plain


@pytest.mark.parametrize(
    ("spelt", "items"), [(b"a b ", ["1"]), (b"c d ", []), (b"a bc ", [])]
)
def test_hash_collision_is_not_a_match(spelt, items):
    texts = pa.array(["a b"])
    _, hashes = Words(texts, PUNCTUATION_SPLIT_TABLE).windows(2)
    row = {
        "item_id": "1",
        "words": spelt,
        "length": 2,
        "hashes": hashes.view(np.int64),
        "starts": [0],
    }
    assert decontamination._scan(
        texts, decontamination.WindowSet.of(pa.Table.from_pylist([row]))
    )[2] == [items]
