"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import bpe, pretokens, queries
from feedloom.llm.tables import resolve_tokenizer_path
from tests.compare import collect_rows
from tests.llm import plain


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    return plain.load_tiktoken_encoding(queries.MULTILINGUAL_RANKS_FILE)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.text("''   \n\tstrevmldS1½é! ́\x1c\x85\U0001f600", max_size=12), max_size=5
    )
)
def test_standard_splitter_matches_regex(texts):
    pieces, counts = pretokens.make_splitter(pretokens.STANDARD_PATTERN)(
        pa.array(texts, pa.string())
    )
    matches = [regex.findall(pretokens.STANDARD_PATTERN, text) for text in texts]
    assert [piece.decode() for piece in pieces.to_pylist()] == sum(matches, [])
    assert counts.tolist() == list(map(len, matches))


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("aaeehlnstéя漢", min_size=1, max_size=200))
def test_merge_bytes_matches_tiktoken(ranks, library, word):
    assert bpe.merge_bytes(word.encode(), ranks) == library.encode_ordinary(word)


def test_encodes_each_word_once_across_blocks_and_batches(ranks, monkeypatch):
    merged_words = []
    monkeypatch.setattr(
        bpe, "merge_bytes", lambda word, _: merged_words.append(word) or [1]
    )
    table = pa.table(
        {"block": range(9), "slot": [0] * 9, "word": [b"a"] * 7 + [b"b"] * 2}
    )
    assert sum(map(len, bpe._encode_words(iter(table.to_batches(2)), ranks))) == 9
    assert merged_words == [b"a", b"b"]


def test_decode_preserves_other_columns_and_returns_null_for_unknown_ids(spark, ranks):
    a_id = ranks[b"a"]
    id_lists = [
        None,
        [],
        [a_id] * 8,
        [a_id] * 17,
        [ranks[b"\xff"]],
        [a_id, -1],
        [a_id] * 9 + [None],
    ]
    rows = [(doc_id, ids, "mine", "old") for doc_id, ids in enumerate(id_lists)]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            rows, "doc_id int, ids array<int>, row string, decoded string"
        ),
        ranks,
    )
    expected = [b"", b"", b"a" * 8, b"a" * 17, b"\xff", None, None]
    assert sorted(collect_rows(decoded_df)) == [
        (doc_id, "mine", data) for doc_id, data in enumerate(expected)
    ]
