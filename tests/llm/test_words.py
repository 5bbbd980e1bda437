"""Tests for vectorized word, span and slice operations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.batches import iter_slices
from feedloom.llm.spans import replace_spans
from feedloom.llm.words import WHITESPACE_SPLIT_TABLE, Words
from tests.llm import plain

TEXTS = st.lists(st.text("aAb \n\t\x00é \U0001f600", max_size=30), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_and_offsets_match_regex_search(texts):
    words = Words(pa.array(["before", *texts], pa.string())[1:], WHITESPACE_SPLIT_TABLE)
    indices = np.arange(len(words.text))
    assert [words.phrase(index, 1).decode() for index in indices] == [
        word for text in texts for word in plain.words(text)
    ]
    matches = [match for text in texts for match in re.finditer(r"\S+", text, re.ASCII)]
    assert list(zip(*words.spans(indices, indices))) == [
        match.span() for match in matches
    ]


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, length):
    batch_hashes = (
        Words(pa.array(texts, pa.string()), WHITESPACE_SPLIT_TABLE)
        .windows(length)[1]
        .tolist()
    )
    per_text_hashes = [
        value
        for text in texts
        for value in Words(pa.array([text]), WHITESPACE_SPLIT_TABLE)
        .windows(length)[1]
        .tolist()
    ]
    ngrams = [
        window for text in texts for window in plain.windows(plain.words(text), length)
    ]
    assert batch_hashes == per_text_hashes
    assert (
        len(set(zip(batch_hashes, ngrams, strict=True)))
        == len(set(batch_hashes))
        == len(set(ngrams))
    )


def test_window_hash_is_independent_of_position_in_long_text():
    _, hashes = Words(
        pa.array(["one two three é " * 30_000]), WHITESPACE_SPLIT_TABLE
    ).windows(5)
    assert hashes.tolist() == (hashes[:4].tolist() * 30_000)[: len(hashes)]
    assert len(set(hashes.tolist())) == 4


def test_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["", "x" * 50, *["abc"] * 20, ""])
    batches = [texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 16)]
    assert sum(batches, []) == texts.to_pylist()
    assert max(map(len, batches)) <= 5


def test_replace_spans_merges_overlapping_spans(spark):
    rows = [
        ("é\U0001f600abcdef", [(5, 7), (1, 3), (2, 4)]),
        ("all", [(0, 3)]),
        ("none", []),
        (None, []),
    ]
    texts_df = spark.createDataFrame(
        rows, "text string, found array<struct<start:int,end:int>>"
    )
    assert [
        text for (text,) in texts_df.select(replace_spans("found", "_")).collect()
    ] == ["é_c_f", "_", "none", None]
