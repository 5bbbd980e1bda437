"""Text sketches of two bytes per word, and prefilters that reject most seeds without fetching the full text.

Most shared seeds come from a common line or phrase that appears in different contexts. Equal words have equal
hashes and each filter checks only a necessary condition for a matching passage, so false positives cost time but
do not affect the result.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    greatest,
    least,
    lit,
    lpad,
    rpad,
    substr,
)
from pyspark.sql.types import StructType

from feedloom.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
    iter_slices,
    buffers_to_strings,
)
from feedloom.llm.words import WHITESPACE_SPLIT_TABLE, Words
from feedloom.operators import skew

WORD_BYTES = 2
BLOCK_WORDS = 1 << 21
# Number of sketch bytes processed per vectorized step.
SLICE_BYTES = 1 << 17

_OCCURRENCES_PER_BATCH = 4096
_KEYS_PER_BATCH = 1 << 23
_MAX_SLOT_BITS = 25
_HASH_FACTOR = np.uint32(0x9E3779B1)


def of(texts: DataFrame) -> DataFrame:
    """Compute the ``sketch`` of each (doc_id, holder, text) row: one nonzero 16-bit hash per word.

    Also returns each text's ``n_bytes`` and ``n_words``. Words are numbered consecutively within a ``block`` of
    texts, and ``first`` is the index of a text's first word. The numbering depends on row order, so materialize
    the result before using it.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_offset = TaskContext.get().partitionId() << 40
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            words = Words(rows["text"], WHITESPACE_SPLIT_TABLE)
            hashes = np.maximum(
                words.hashes(np.arange(len(words.text)), 1).astype(np.uint16), 1
            )
            block, first_word = np.divmod(word_offset + words.firsts[:-1], BLOCK_WORDS)
            word_offset += len(hashes)
            packed = buffers_to_strings(hashes, words.firsts * WORD_BYTES)
            sizes = pc.binary_length(rows["text"]).cast(pa.int64()), words.counts
            yield pa.record_batch(
                [rows["doc_id"], rows["holder"], block, first_word, *sizes, packed],
                schema.names,
            )
        release_memory()

    sketch_fields = StructType.fromDDL(
        "block bigint, first bigint, n_bytes bigint, n_words bigint, sketch binary"
    )
    schema = StructType([*texts.select("doc_id", "holder").schema, *sketch_fields])
    return texts.select("doc_id", "holder", "text").mapInArrow(sketch_partition, schema)


def unpack_sketches(sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all sketches and each sketch's offset into them."""
    data, offsets = strings_to_buffers(sketches)
    return data.view(np.uint16), offsets // WORD_BYTES


def slice_sketch(start: Column, n_words: Column) -> Column:
    """Return up to ``n_words`` words of the ``sketch`` column, beginning at word index ``start``."""
    return substr("sketch", (start * WORD_BYTES + 1).cast("int"), n_words * WORD_BYTES)


def may_share_passage(
    query_col: str, reference_col: str, min_words: int, min_identity: float
) -> Column:
    """Check whether two columns of sketch slices share enough word bigrams to contain a matching passage.

    An edit breaks at most two bigrams, so a passage of n words retains at least (2 * identity - 1) * n - 1.
    """
    min_overlap = 2 * min_identity - 1
    min_bigrams = min_words - 1

    def concat_slices(slices: pa.ListArray) -> pa.Array:
        data, offsets = strings_to_buffers(slices.flatten())
        return buffers_to_strings(
            data, offsets[lengths_to_offsets(slices.value_lengths().to_numpy())]
        )

    def hash_bigrams(sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = unpack_sketches(sketches)
        row_idx = offsets_to_parent_indices(offsets)
        return row_idx, _runs(words, row_idx[:-1], 2)

    @arrow_udf("boolean")
    def has_enough_overlap(queries: pa.Array, references: pa.Array) -> pa.Array:
        queries, references, is_candidate = (
            concat_slices(queries),
            concat_slices(references),
            np.zeros(len(queries), bool),
        )
        for row_slice in iter_slices(queries, SLICE_BYTES):
            row_idx, keys = hash_bigrams(queries[row_slice])
            is_shared = _ApproximateKeySet(
                hash_bigrams(references[row_slice])[1]
            ).may_hold(keys)
            # Offset each row's scores far below the previous row's so that no window spanning both can pass.
            prefix_scores = (
                np.concatenate([[0], np.cumsum(is_shared - min_overlap)])
                - 4 * len(row_idx) * row_idx
            )
            window_scores = (
                prefix_scores[min_bigrams:]
                - np.minimum.accumulate(prefix_scores)[:-min_bigrams]
            )
            is_candidate[row_slice][
                row_idx[min_bigrams:][window_scores > min_overlap - 1.001]
            ] = True
        return pa.array(is_candidate)

    return has_enough_overlap(query_col, reference_col)


def filter_candidate_occurrences(
    occurrences: DataFrame,
    sketches: DataFrame,
    radius: int,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Keep the (seed, holder, at, open) occurrences that may share a passage with another one of the same seed.

    Only the context within ``radius`` words is compared. An occurrence stays ``open`` if it may duplicate a passage
    from an earlier holder. Any other is kept only if a later open occurrence may duplicate one of its passages.
    """

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seed_batches in _batch_by_seed(batches):
            yield from _prune_occurrences(seed_batches, min_words, min_identity)
        release_memory()

    position = col("at")
    radius_bytes = radius * WORD_BYTES
    padding = lit(b"\0")
    left_context = lpad(
        slice_sketch(greatest(position - radius, lit(0)), least(position, lit(radius))),
        radius_bytes,
        padding,
    )
    context = concat(
        left_context, rpad(slice_sketch(position, lit(radius)), radius_bytes, padding)
    )
    return (
        skew.lookup_join(
            occurrences, sketches.select("doc_id", "holder", "sketch"), ["holder"]
        )
        .select(*occurrences.columns, "doc_id", context.alias("around"))
        .repartition(
            int(occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "seed",
        )
        .sortWithinPartitions("seed", "doc_id", "holder")
        .drop("doc_id")
        .mapInArrow(filter_partition, occurrences.schema)
    )


class _ApproximateKeySet:
    """A membership filter for 32-bit keys, with occasional false positives but no false negatives."""

    def __init__(self, keys: np.ndarray):
        self.bits = min(len(keys).bit_length() + 4, _MAX_SLOT_BITS)
        self._taken = np.zeros(1 << self.bits, bool)
        self._taken[self.slots(keys)] = True

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint32(32 - self.bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self._taken.take(self.slots(keys))


def _runs(words: np.ndarray, salt: np.ndarray, n: int) -> np.ndarray:
    """Return a salted 32-bit hash of each word n-gram along the last axis."""
    keys = salt.astype(np.uint32) * _HASH_FACTOR
    n_ngrams = words.shape[-1] - n + 1
    for shift in range(n):
        keys = keys ^ words[..., shift : shift + n_ngrams]
        keys *= _HASH_FACTOR
    return keys


def _batch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Group seed-sorted occurrences into lists of small batches, never splitting a seed across lists."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), _OCCURRENCES_PER_BATCH):
            chunk = batch.slice(start, _OCCURRENCES_PER_BATCH)
            seeds = chunk["seed"].to_numpy()
            if last_seed_start := int(np.searchsorted(seeds, seeds[-1])):
                yield [*buffered, chunk[:last_seed_start]]
                buffered = []
            buffered.append(chunk[last_seed_start:])
    if buffered:
        yield buffered


def _prune_occurrences(
    batches: list[pa.RecordBatch], min_words: int, min_identity: float
) -> list[pa.RecordBatch]:
    """Drop occurrences that cannot match, comparing each against all the others at once.

    Pruning is iterative because each dropped occurrence leaves fewer potential matches for the rest.
    """
    occurrences = pa.concat_batches([batch.drop_columns("around") for batch in batches])
    seeds, holders, is_open = (
        np.array(occurrences[name]) for name in ("seed", "holder", "open")
    )
    rank = np.cumsum(np.diff(holders, prepend=holders[:1]) != 0, dtype=np.int32)
    keep_mask = np.ones(len(occurrences), bool)
    while is_open.any():
        previous_count = keep_mask.sum()
        is_open[is_open] = _may_match(
            batches, is_open, keep_mask, rank, min_words, min_identity
        )
        is_closed = keep_mask & ~is_open & np.isin(seeds, seeds[is_open])
        keep_mask = is_open.copy()
        keep_mask[is_closed] = _may_match(
            batches,
            is_closed,
            is_open,
            -rank,
            int(min_words * min_identity),
            min_identity,
        )
        if keep_mask.sum() >= 0.9 * previous_count:
            return [
                occurrences.set_column(
                    occurrences.schema.get_field_index("open"),
                    "open",
                    pa.array(is_open),
                ).filter(keep_mask)
            ]
    return []


def _may_match(
    batches: list[pa.RecordBatch],
    query_mask: np.ndarray,
    reference_mask: np.ndarray,
    rank: np.ndarray,
    n_words: int,
    min_identity: float,
) -> np.ndarray:
    """Flag query occurrences that may share an ``n_words`` passage with a lower-rank reference of the same seed."""
    offsets = lengths_to_offsets([len(batch) for batch in batches])

    def iter_ngrams(
        row_mask: np.ndarray, n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch, start, end in zip(batches, offsets, offsets[1:]):
            if len(rows := np.flatnonzero(row_mask[start:end])):
                words = unpack_sketches(batch["around"])[0].reshape(len(batch), -1)[
                    rows
                ]
                is_valid = (words[:, : 1 - n] > 0) & (words[:, n - 1 :] > 0)
                yield _runs(
                    words, batch["seed"].to_numpy()[rows, None], n
                ), is_valid, rank[start + rows]

    def iter_duplicate_keys(n: int) -> Iterator[np.ndarray]:
        row_mask = query_mask | reference_mask
        n_ranges = (
            int(row_mask.sum())
            * len(batches[0]["around"][0].as_py())
            // WORD_BYTES
            // _KEYS_PER_BATCH
            + 1
        )
        for low, high in itertools.pairwise(
            (i << 32) // n_ranges for i in range(n_ranges + 1)
        ):
            all_keys = (keys.ravel() for keys, *_ in iter_ngrams(row_mask, n))
            range_keys = np.concatenate(
                [
                    keys[(low <= keys) & (keys < high)] if n_ranges > 1 else keys
                    for keys in all_keys
                ]
            )
            range_keys.sort()
            is_duplicate = range_keys[1:] == range_keys[:-1]
            yield range_keys[1:][is_duplicate & np.diff(is_duplicate, prepend=False)]

    def iter_match_masks(n: int) -> Iterator[np.ndarray]:
        has_few_references = 4 * reference_mask.sum() < query_mask.sum()
        candidate_keys = (
            (keys[is_valid] for keys, is_valid, _ in iter_ngrams(reference_mask, n))
            if has_few_references
            else iter_duplicate_keys(n)
        )
        key_set = _ApproximateKeySet(np.concatenate(list(candidate_keys)))
        min_ranks = np.full(1 << key_set.bits, rank.max())
        for keys, is_valid, ranks in iter_ngrams(reference_mask, n):
            is_valid &= key_set.may_hold(keys)
            np.minimum.at(
                min_ranks,
                key_set.slots(keys[is_valid]),
                np.repeat(ranks, is_valid.sum(axis=1)),
            )
        for keys, is_valid, ranks in iter_ngrams(query_mask, n):
            yield is_valid & (min_ranks.take(key_set.slots(keys)) < ranks[:, None])

    if not query_mask.any():
        return np.zeros(0, bool)
    return np.concatenate(
        [
            _can_reach_length(*masks, n_words, min_identity)
            for masks in zip(list(iter_match_masks(2)), iter_match_masks(3))
        ]
    )


def _can_reach_length(
    bigram_mask: np.ndarray, trigram_mask: np.ndarray, n_words: int, min_identity: float
) -> np.ndarray:
    """Check per row whether a passage through the midpoint can reach ``n_words``, matching only flagged n-grams."""
    midpoint = (bigram_mask.shape[1] + 1) // 2
    outward_masks = (
        np.concatenate([mask[:, midpoint:], mask[:, ::-1][:, midpoint:]]).T.copy()
        for mask in (bigram_mask, trigram_mask)
    )
    scores = _best_prefix_scores(*outward_masks, min_identity)
    for length in reversed(range(midpoint)):
        np.maximum(scores[length], scores[length + 1], out=scores[length])
    right_scores, left_scores = np.split(scores[: n_words + 1], 2, axis=1)
    return (right_scores + left_scores[::-1]).max(axis=0) > -0.01


def _best_prefix_scores(
    bigram_mask: np.ndarray, trigram_mask: np.ndarray, min_identity: float
) -> np.ndarray:
    """Return the best alignment score for each column's first 0, 1, 2... words. A valid passage totals at least 0."""
    match_reward = np.float32(1 - min_identity)
    edit_penalty = np.float32(min_identity)
    neg_inf = np.float32(-np.inf)
    scores = np.zeros((len(bigram_mask) + 2, bigram_mask.shape[1]), np.float32)
    edit_score, start_score, extend_score, scores[1] = (
        -edit_penalty,
        match_reward,
        neg_inf,
        match_reward,
    )
    for i in range(1, len(bigram_mask) + 1):
        bigram_score = np.where(bigram_mask[i - 1], start_score, neg_inf)
        extend_score = (
            np.maximum(
                bigram_score, np.where(trigram_mask[i - 2], extend_score, neg_inf)
            )
            + match_reward
        )
        next_edit_score = scores[i] - edit_penalty
        edit_score, start_score = (
            next_edit_score,
            np.maximum(edit_score, next_edit_score) + match_reward,
        )
        scores[i + 1] = np.maximum(start_score, extend_score)
    return scores
