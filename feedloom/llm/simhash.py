"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit blocks. Distinct
fingerprints are therefore bucketed by each block's value, and Hamming distances are verified within each bucket.
They also match on at least k of any d + k blocks, so a large corpus uses several blocks as the join key.

Oversized buckets are never truncated. They are split recursively in the same way, on the bits in which their
members still differ, so no edge is lost and the work per fingerprint stays bounded regardless of corpus size.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    isnull,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from feedloom.llm.batches import annotate, row_key
from feedloom.operators import graph, skew
from feedloom.workspace import materialize, materialize_measured

HASH_SEED = 42
# Maximum number of fingerprints compared pairwise in one bucket.
BUCKET_SIZE = 1024

# Buckets up to this size are prefiltered in the JVM, since most of them contain no near-duplicate pair.
_SMALL_BUCKET = 16
_MAX_AGREEING_BLOCKS = 4
_SHINGLES_PER_BATCH = 65_535


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of each full text: the bits set in over half of its XXH64 shingle hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words
    joined by spaces, and repeated shingles count each time. A shorter text forms a single shingle, and a text
    with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [np.frombuffer(packed, "<i8")]

    return annotate(docs, fingerprint_batch, "fingerprint bigint")


def find_connected_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's doc_id, ``fingerprint``, ``component_id`` and ``component_size`` (a row count).

    Fingerprints within Hamming distance ``max_distance`` are connected. A component's id is its minimum doc_id,
    or null if all are null. Texts with no words are duplicates of each other. ``bucket_size`` does not affect
    the result.
    """
    members, components = _build_component_tables(
        docs, shingle_words, max_distance, bucket_size
    )
    joined = skew.lookup_join(members, components, ["component"])
    return joined.select("key.doc_id", "fingerprint", "component_id", "component_size")


def deduplicate(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component (see :func:`find_connected_components`): the one with the lowest id.

    All columns are preserved. Null ids sort last, and ties are broken by hashes of the text and the other columns.
    """
    _, components = _build_component_tables(
        docs, shingle_words, max_distance, BUCKET_SIZE
    )
    # Cast the join key to the exact same type so the join can reuse the window's shuffle.
    rows = docs.select(
        row_key().cast(components.schema["keeper"].dataType).alias("keeper"),
        struct("*").alias("row"),
    )
    tie_breaker = xxhash64(
        col("row").withField("text", isnull("row.text")).cast("string")
    )
    ranked = rows.withColumn(
        "copy", row_number().over(Window.partitionBy("keeper").orderBy(tie_breaker))
    )
    return (
        ranked.filter("copy = 1")
        .join(components, "keeper", "left_semi")
        .select("row.*")
    )


def links(
    fingerprints: DataFrame, max_distance: int = 4, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return enough (src, dst) edges to span each connected component of near-duplicate ``fingerprint`` values."""
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "a bucket must have room for 2**max_distance fingerprints, which no block can tell apart"
        )
    n_blocks = max_distance + 1

    @arrow_udf("array<bigint>")
    def split_into_blocks(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            [_split_bit_mask(bits, n_blocks) for bits in varying_bits.to_pylist()],
            pa.list_(pa.int64()),
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                star
                for bucket in batch["members"]
                for star in _iter_star_edges(bucket.values.to_numpy(), max_distance)
            ]
            yield pa.record_batch(
                list(np.concatenate([np.zeros((2, 0), np.int64), *edges], axis=1)),
                ["src", "dst"],
            )

    distinct, metrics = materialize_measured(
        fingerprints.select("fingerprint").distinct(), "distinct"
    )
    masks = lit(_first_masks(metrics["rows"], max_distance, bucket_size)).cast(
        "array<bigint>"
    )
    bucket_keys = ["mask", "value"]
    pending = distinct.withColumns({"mask": lit(0), "blocks": masks})
    finalized: list[DataFrame] = []
    while True:
        entries = pending.select(
            "fingerprint", "mask", explode("blocks").alias("block")
        )
        mask = col("block").bitwiseOR(col("mask"))
        entries = entries.withColumns(
            {"mask": mask, "value": mask.bitwiseAND(col("fingerprint"))}
        ).drop("block")
        # Deduplicate, since different splits can produce the same bucket.
        entries = materialize(entries.distinct(), "blocks") if finalized else entries
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = entries.groupBy(*bucket_keys).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(col("size") > bucket_size).select(
            *bucket_keys, split_into_blocks("varying").alias("blocks")
        )
        oversized, metrics = materialize_measured(oversized, "crowded")
        if not metrics["rows"]:
            finalized.append(entries)
            break
        finalized.append(entries.join(oversized, bucket_keys, "left_anti"))
        pending = entries.join(oversized, bucket_keys)

    # Including the level in the grouping key also forces a separate shuffle, so the upstream joins can be split.
    levels = [
        entries.withColumn("level", lit(level))
        for level, entries in enumerate(finalized)
    ]
    buckets = reduce(DataFrame.unionByName, levels).groupBy("level", *bucket_keys)
    members = buckets.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    candidates = members.filter(
        (size("members") > _SMALL_BUCKET)
        | _has_close_pair(col("members"), max_distance)
    )
    return (
        candidates.select("members")
        .mapInArrow(verify_candidates, "src bigint, dst bigint")
        .distinct()
    )


def _build_component_tables(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return two tables: (key, fingerprint, component) per row, and the id, size and ``keeper`` key per component."""
    keyed = with_fingerprints(
        docs.select(row_key().alias("key"), "text"), shingle_words
    )
    fingerprints = materialize(keyed.drop("text"), "fingerprints")
    node_components = graph.connected_components(
        materialize(links(fingerprints, max_distance, bucket_size), "links")
    )
    joined = skew.lookup_join(
        fingerprints,
        node_components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    members = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint")), "members"
    )
    components = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("keeper"),
    )
    return members, components


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, start, None)
        for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted)),
        itertools.repeat(HASH_SEED),
    )
    bit_votes = np.zeros(64, np.int64)
    while len(
        hash_batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), "<u8")
    ):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return np.packbits(bit_votes > 0).tobytes()


def _first_masks(count: int, max_distance: int, bucket_size: int) -> list[int]:
    """Return the initial bucket masks: every combination of k out of ``max_distance`` + k blocks.

    Uses the smallest k, up to ``_MAX_AGREEING_BLOCKS``, with enough bucket capacity for ``count`` fingerprints.
    At distance 4, tens of billions need 35 masks; splitting one block at a time would need 5 + 25 + 125.
    """
    for n_matching in range(1, _MAX_AGREEING_BLOCKS + 1):
        if count <= bucket_size << (n_matching * (64 // (max_distance + n_matching))):
            break
    return list(
        map(
            sum,
            itertools.combinations(
                _split_bit_mask(-1, max_distance + n_matching), n_matching
            ),
        )
    )


def _has_close_pair(members: Column, max_distance: int) -> Column:
    def has_neighbour(left: Column) -> Column:
        return exists(
            members,
            lambda right: (left < right)
            & (bit_count(left.bitwiseXOR(right)) <= max_distance),
        )

    return exists(members, has_neighbour)


def _split_bit_mask(mask: int, n_blocks: int) -> list[int]:
    """Distribute the set bits of a signed 64-bit value round-robin across ``n_blocks`` masks."""
    set_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if mask & bit
    ]
    return [sum(set_bits[block::n_blocks]) for block in range(n_blocks)]


def _iter_star_edges(members: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield edges from the smallest member of each connected component in a bucket to its other members."""
    members = np.sort(members)
    adjacency = (
        np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= max_distance
    )
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        root = frontier = unvisited.argmax(keepdims=True)
        unvisited[root] = False
        while len(
            frontier := np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        ):
            unvisited[frontier] = False
            yield np.stack(np.broadcast_arrays(members[root], members[frontier]))
