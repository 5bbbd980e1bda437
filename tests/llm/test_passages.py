"""Tests for anchor chaining against a quadratic search and duplicate passages against exhaustive 50-gram matching."""

import random
import time
from pathlib import Path

import numpy as np
import pytest
from feedloom.llm import chaining, partners, passages, queries


def extract_span_texts(texts: list[str], span_lists: list[list]) -> list[list[tuple]]:
    return [
        [(text[span.start : span.end], span.source_id) for span in spans]
        for text, spans in zip(texts, span_lists)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_fenwick_tree_scores_match_quadratic_search(seed):
    rng, expected = random.Random(seed), []
    anchors = sorted(
        {(rng.randrange(0, 900, 7), rng.randrange(0, 900, 7)) for _ in range(300)}
    )
    for i, j in anchors:
        predecessors = [
            (score, i - a + j - b)
            for (a, b), score in zip(anchors, expected)
            if a < i and b < j
        ]
        expected.append(
            1
            + max(
                [0, *(score - chaining.GAP_COST * gap for score, gap in predecessors)]
            )
        )
    assert chaining.compute_chain_scores(anchors)[0] == pytest.approx(expected)


def test_swapped_blocks_form_separate_chains():
    chain_a = [(i, 500 + i) for i in range(0, 50, 10)]
    chain_b = [(60 + i, i) for i in range(0, 30, 10)]
    assert list(chaining.build_chains(sorted([*chain_a, *chain_b, (25, 900)]), 64)) == [
        chain_a,
        chain_b,
        [(25, 900)],
    ]


def test_align_finds_exact_passage_despite_low_identity_region():
    tokens = [b"%d" % i for i in range(140)]
    mutated_tokens = [
        token if i < 60 or i % 16 > 9 else b"other" for i, token in enumerate(tokens)
    ]
    chain = [(i, i) for i in range(10, 140, 16)]
    [alignment] = chaining.align(tokens, mutated_tokens, chain, 50, 0.8)
    assert alignment.start == 0 and alignment.end >= 60 and alignment.identity >= 0.8
    assert chaining.align(tokens, tokens[::-1], chain, 50, 0.8) == []


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_earliest_matches_agree_with_brute_force_on_repetitive_texts(monkeypatch):
    rng = random.Random(0)

    def generate_context() -> list[int]:
        runs = [
            [1] * rng.randint(6, 28),
            *([rng.randint(2, 12)] * rng.randint(1, 15) for _ in range(100)),
        ]
        return sum(runs, [])[:100]

    def shares_passage(left: list[int], right: list[int]) -> bool:
        return any(
            span.start <= 100 < span.end
            for span in chaining.align(left, right, [(100, 100)], 50, 0.8)
        )

    rows = [generate_context()[::-1] + generate_context() for _ in range(120)]
    earliest_matches = [
        next((j for j in range(i) if shares_passage(rows[i], rows[j])), None)
        for i in range(120)
    ]
    expected = [(i, j) for i, j in enumerate(earliest_matches) if j is not None]
    assert 20 < len(expected) < 110
    for row_threshold in (4, 256):
        monkeypatch.setattr(partners, "_FEW_ROWS", row_threshold)
        matches = partners.find_earliest_matches(
            np.array(rows, np.uint32), np.arange(120), 50, 0.8
        )
        assert [match[:2] for match in matches] == expected
