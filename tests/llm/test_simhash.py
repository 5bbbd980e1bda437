"""Tests for SimHash connected components against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from feedloom.llm import queries, simhash
from tests.llm import plain


def expected_components(docs: list[tuple]) -> tuple[list[int], list[int]]:
    fingerprints = [plain.fingerprint(doc[1]) for doc in docs]
    return fingerprints, plain.hamming_components(fingerprints, 4)


@pytest.mark.parametrize(
    ("distance", "bucket_size", "scale"),
    [(4, 1024, 1), (4, 48, 1), (2, 8, 1), (0, 1, 1), (4, 48, 10**6)],
)
def test_splitting_oversized_buckets_preserves_components(
    spark, monkeypatch, distance, bucket_size, scale
):
    rng = random.Random(3)
    first_masks = simhash._first_masks
    monkeypatch.setattr(
        simhash,
        "_first_masks",
        lambda count, *limits: first_masks(count * scale, *limits),
    )

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre, values = rng.getrandbits(64), [rng.getrandbits(64) for _ in range(300)]
    values += [flip_random_bits(centre, rng.randrange(7)) for _ in range(400)]
    values += [
        flip_random_bits(value, distance + index % 2)
        for index, value in enumerate(values)
    ]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    edges = simhash.links(
        spark.createDataFrame(zip(signed), "fingerprint bigint"), distance, bucket_size
    ).collect()

    components = {value: {value} for value in signed}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    first_index = {value: index for index, value in reversed(list(enumerate(signed)))}
    assert [
        min(map(first_index.get, components[value])) for value in signed
    ] == plain.hamming_components(values, distance)


@pytest.mark.parametrize(
    ("count", "expected"),
    [(0, 5), (10**6, 5), (10**8, 15), (5 * 10**10, 35), (10**15, 70)],
)
def test_any_four_bit_difference_matches_under_an_initial_mask(count, expected):
    masks = np.array(simhash._first_masks(count, 4, simhash.BUCKET_SIZE)).view(
        np.uint64
    )
    differences = np.fromiter(
        map(sum, itertools.combinations([1 << bit for bit in range(64)], 4)), np.uint64
    )
    assert len(masks) == expected
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


def test_edge_count_is_linear_in_near_duplicate_cluster_size(spark):
    assert simhash.links(spark.range(1024).toDF("fingerprint")).count() <= 5 * 1024


def test_rejects_distance_too_large_for_bucket_size(spark):
    with pytest.raises(ValueError, match="room"):
        simhash.links(
            spark.range(1).toDF("fingerprint"), max_distance=5, bucket_size=31
        )
