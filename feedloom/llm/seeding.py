"""Generate seeds guaranteed to hit any 50-word passage with 0.8 identity, and join each to its first occurrence.

Two seeds start at every word: a contiguous seed of six words, and a gapped seed of four words, a skipped word and
two more. Both use the same hash, so a seed still matches across one substitution, insertion or deletion. Two spans
share no seed only if about every fourth word is edited, and a passage has at most one edit per five words.

There are too many seeds for one row each, so they are bucketed by hash and shuffled as packed arrays. Most occur
only once, so a prefilter over the sketches, at eight bytes per seed, first finds where repeated seeds may start.
Only those candidates get a full record. Both shuffles run in multiple passes to limit peak disk usage.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from feedloom.llm import sketches
from feedloom.llm.batches import (
    strings_to_buffers,
    build_struct_lists,
    release_memory,
    iter_slices,
    buffers_to_strings,
)
from feedloom.llm.words import WHITESPACE_SPLIT_TABLE, Words, mix64
from feedloom.workspace import drop_working_table, materialize, materialize_in_passes

HEAD_WORDS = 4
SEED_WORDS = 6
# Distance between anchors within an exact match, where alignment does not need dense anchors.
ANCHOR_SPACING = 8
# Target number of seeds per bucket for the prefilter and the join, respectively.
PREFILTER_BUCKET_SEEDS = 1 << 21
BUCKET_SEEDS = 1 << 20

# The context is the preceding word for a contiguous seed, and the skipped word for a gapped seed.
_SEED_DTYPE = np.dtype([("hash", "u8"), ("context", "u4"), ("at", "i4")])
# Bytes needed to identify each text that has seeds in a bucket.
_TEXT_KEY_BYTES = 24
# A prefilter record packs half of the seed's hash (high bits) with its first word's index in the block (low bits).
_SIEVED_BYTES, _HALF = 8, np.uint64(32)


def find_anchors(
    texts: DataFrame, sketches_df: DataFrame, disk_budget: int
) -> DataFrame:
    """Find occurrences of seeds shared between (doc_id, holder, text) rows, with the occurrence count as ``places``.

    ``source`` and ``source_at`` locate the first occurrence. A seed with the same context in every occurrence only
    extends a match already covered by another seed, so one in ``ANCHOR_SPACING`` of these is returned.
    ``sketches_df`` holds the stored sketches of the texts, and ``disk_budget`` is the disk limit per pass in bytes.
    """
    # The prefilter writes up to 1.5 times the bytes it shuffles.
    bitmaps = _find_repeated_seed_starts(sketches_df, disk_budget * 2 // 3)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    n_seeds = 2 * (bitmaps.agg(F.sum("marked")).first()[0] or 0)
    total_buckets = n_seeds // BUCKET_SEEDS + 1
    n_text_keys = (
        bitmaps.agg(F.sum(least(2 * col("marked"), lit(total_buckets)))).first()[0] or 0
    )

    def partition_seeds(
        pass_idx: int, n_passes: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            words, (bitmap_bytes, byte_offsets) = Words(
                rows["text"], WHITESPACE_SPLIT_TABLE
            ), strings_to_buffers(rows["marks"])
            bit_idx = (
                np.arange(len(words.text))
                + (8 * byte_offsets - words.firsts)[words.text]
            )
            text_idx, seeds = _extract_seeds(
                words,
                rows["holder"].to_numpy(),
                np.unpackbits(bitmap_bytes).view(bool)[bit_idx],
                pass_idx,
                n_passes,
            )
            bucket_ids = _assign_buckets(seeds["hash"] << _HALF, n_buckets)
            order = np.argsort(bucket_ids, kind="stable")
            text_idx, bucket_ids = text_idx[order], bucket_ids[order].astype(np.int64)
            starts = np.flatnonzero(
                np.diff(bucket_ids * len(rows) + text_idx, prepend=-1)
            )
            keys = {
                name: rows[name].take(text_idx[starts]) for name in ("doc_id", "holder")
            }
            text_entries = build_struct_lists(
                bucket_ids[starts],
                n_buckets,
                **keys,
                seeds=np.diff(starts, append=len(text_idx)),
            )
            offsets = (
                np.searchsorted(bucket_ids, np.arange(n_buckets + 1))
                * _SEED_DTYPE.itemsize
            )
            packed = buffers_to_strings(seeds.take(order).view(np.uint8), offsets)
            bucket_batch = pa.record_batch(
                {
                    "bucket": np.arange(n_buckets),
                    "holders": text_entries,
                    "seeds": packed,
                }
            )
            yield bucket_batch.filter(np.diff(offsets) > 0)
        release_memory()

    bucket_schema = f"bucket bigint, holders array<struct<doc_id:{id_type},holder:bigint,seeds:bigint>>, seeds binary"
    anchor_schema = f"seed bigint, holder bigint, at int, source_id {id_type}, source bigint, source_at int, places bigint"
    candidates = texts.join(bitmaps.hint("shuffle_hash"), "holder").select(
        "doc_id", "holder", "text", "marks"
    )

    def build_pass(pass_idx: int, n_passes: int) -> DataFrame:
        n_buckets = -(-total_buckets // n_passes)
        packed = candidates.mapInArrow(
            partial(partition_seeds, pass_idx, n_passes, n_buckets), bucket_schema
        )
        return (
            packed.repartition(n_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(_match_bucket_seeds, anchor_schema)
        )

    shuffle_bytes = n_seeds * _SEED_DTYPE.itemsize + n_text_keys * _TEXT_KEY_BYTES
    anchors = materialize_in_passes(build_pass, "anchors", shuffle_bytes, disk_budget)
    drop_working_table(bitmaps)
    return anchors


def _find_repeated_seed_starts(sketches_df: DataFrame, disk_budget: int) -> DataFrame:
    """Return each text's bitmap (``marks``) and count (``marked``) of words that may start a repeated seed."""
    n_seeds = 2 * (sketches_df.agg(F.sum("n_words")).first()[0] or 0)

    def partition_seeds(
        pass_idx: int, n_passes: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block, block_batches in itertools.groupby(
            _split_batches_by_block(batches), lambda rows: rows["block"][0].as_py()
        ):
            parts = [
                part
                for rows in block_batches
                for part in _iter_short_seeds(rows, pass_idx, n_passes, n_buckets)
            ]
            bucket_ids, seeds = map(np.concatenate, zip(*parts))
            order = np.argsort(bucket_ids, kind="stable")
            offsets = (
                np.searchsorted(
                    bucket_ids[order], np.arange(n_buckets + 1, dtype=bucket_ids.dtype)
                )
                * _SIEVED_BYTES
            )
            packed = buffers_to_strings(seeds[order], offsets)
            yield pa.record_batch(
                {
                    "bucket": np.arange(n_buckets),
                    "block": np.full(n_buckets, block),
                    "seeds": packed,
                }
            )
        release_memory()

    def build_pass(pass_idx: int, n_passes: int) -> DataFrame:
        n_buckets = n_seeds // (n_passes * PREFILTER_BUCKET_SEEDS) + 1
        packed = sketches_df.mapInArrow(
            partial(partition_seeds, pass_idx, n_passes, n_buckets),
            "bucket bigint, block bigint, seeds binary",
        )
        grouped = packed.repartition(n_buckets, "bucket").groupBy("bucket")
        return grouped.applyInArrow(_prefilter_bucket, "block bigint, words binary")

    repeated = materialize_in_passes(
        build_pass, "sieved", n_seeds * _SIEVED_BYTES, disk_budget
    )
    blocks = (
        sketches_df.select("block", "holder", "first", "n_words")
        .groupBy("block")
        .cogroup(repeated.groupBy("block"))
    )
    bitmaps = materialize(
        blocks.applyInArrow(
            _build_seed_bitmaps, "holder bigint, marked bigint, marks binary"
        ),
        "marks",
    )
    drop_working_table(repeated)
    return bitmaps


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches of sketches into small slices that each belong to a single block."""
    for batch in batches:
        for rows in itertools.starmap(
            batch.slice, zip(*_find_key_runs(batch["block"].to_numpy()))
        ):
            yield from (
                rows[row_slice]
                for row_slice in iter_slices(rows["sketch"], sketches.SLICE_BYTES)
            )


def _iter_short_seeds(
    rows: pa.RecordBatch, pass_idx: int, n_passes: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one pass's bucket ids and prefilter records per seed kind. Seeds that overrun their text are harmless."""
    words, offsets = sketches.unpack_sketches(rows["sketch"])
    n_words = len(words)
    padded = np.pad(words.astype(np.uint64), (0, SEED_WORDS))
    word_idx = np.arange(n_words) + np.repeat(
        rows["first"].to_numpy() - offsets[:-1], np.diff(offsets)
    )
    bigrams = padded[:-1] << np.uint64(16) | padded[1:]
    head_hashes = mix64(bigrams[:n_words] << _HALF | bigrams[2 : 2 + n_words])
    for tail_offset in (HEAD_WORDS, HEAD_WORDS + 1):
        hashes = mix64(head_hashes + bigrams[tail_offset : tail_offset + n_words])
        bucket_ids = _assign_buckets(hashes, n_passes * n_buckets)
        selected_idx = np.flatnonzero(bucket_ids // n_buckets == pass_idx)
        yield bucket_ids[selected_idx] - pass_idx * n_buckets, hashes[
            selected_idx
        ] << _HALF | word_idx[selected_idx].view(np.uint64)


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> _HALF) * np.uint64(n_buckets) >> _HALF).astype(
        np.min_scalar_type(n_buckets)
    )


def _prefilter_bucket(bucket: pa.Table) -> pa.Table:
    """Return, per block, the indices of the words whose seeds occur more than once in the bucket."""
    data, offsets = strings_to_buffers(bucket["seeds"].combine_chunks())
    seeds = data.view(np.uint64)
    sorted_keys = np.sort(
        seeds >> _HALF << _HALF | np.arange(len(seeds), dtype=np.uint64)
    )
    match_idx = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) >> _HALF == 0)
    is_duplicate = np.zeros(len(seeds), bool)
    is_duplicate[sorted_keys[match_idx].astype(np.uint32)] = is_duplicate[
        sorted_keys[match_idx + 1].astype(np.uint32)
    ] = True
    duplicate_idx = np.flatnonzero(is_duplicate)
    word_idx = seeds[duplicate_idx].astype(np.uint32)
    ends = np.searchsorted(duplicate_idx, offsets // _SIEVED_BYTES)
    return pa.table(
        {
            "block": bucket["block"],
            "words": buffers_to_strings(word_idx, ends * word_idx.itemsize),
        }
    )


def _build_seed_bitmaps(texts: pa.Table, repeated: pa.Table) -> pa.Table:
    """Convert a block's candidate word indices into one bitmap per text, omitting texts with no candidates."""
    starts = texts["first"].to_numpy()
    ends = starts + texts["n_words"].to_numpy()
    flags = np.zeros(ends.max(), bool)
    flags[strings_to_buffers(repeated["words"].combine_chunks())[0].view(np.uint32)] = (
        True
    )
    n_candidates = np.diff(
        np.searchsorted(np.flatnonzero(flags), [starts, ends]), axis=0
    )[0]
    bitmaps = pa.array(
        [np.packbits(flags[start:end]).tobytes() for start, end in zip(starts, ends)],
        pa.binary(),
    )
    return pa.table(
        {"holder": texts["holder"], "marked": n_candidates, "marks": bitmaps}
    ).filter(n_candidates > 0)


def _extract_seeds(
    words: Words,
    text_keys: np.ndarray,
    is_candidate: np.ndarray,
    pass_idx: int,
    n_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and record of each seed in this pass that starts at a candidate word, ordered by text.

    The n-th repeat within a text also gets a seed salted with n, which matches the n-th repeat in another text.
    Otherwise all repeats would point to the seed's first occurrence, and periodic text would form no anchor chain.
    Salted hashes are odd, all others even. Of overlapping repeats, only enough to cover their words are kept.
    """
    start_idx = np.flatnonzero(is_candidate)
    n_remaining = words.firsts[words.text[start_idx] + 1] - start_idx
    start_idx = start_idx[n_remaining >= SEED_WORDS]
    gap_fits = n_remaining[n_remaining >= SEED_WORDS] > SEED_WORDS
    words_to_hash = np.zeros(len(is_candidate) + 1, bool)
    for offset in (-1, *range(HEAD_WORDS, SEED_WORDS + 1)):
        words_to_hash[start_idx + offset] = True
    words_to_hash = np.flatnonzero(words_to_hash[:-1])
    word_hashes = np.zeros(len(is_candidate), np.uint64)
    text_idx = words.text[start_idx]
    word_hashes[words_to_hash] = words.hashes(words_to_hash, 1)
    head_hashes = words.hashes(start_idx, HEAD_WORDS)
    positions = start_idx - words.firsts[text_idx]
    seeds = np.empty((len(start_idx), 2), _SEED_DTYPE)
    seeds["at"] = positions[:, None]
    for kind, tail_idx in enumerate(
        (start_idx + HEAD_WORDS, start_idx + HEAD_WORDS + gap_fits)
    ):
        seeds["hash"][:, kind] = (
            head_hashes + mix64(word_hashes[tail_idx]) + word_hashes[tail_idx + 1]
        ) << np.uint64(1)
    # The lowest context bit encodes the seed kind: 0 for contiguous, 1 for gapped.
    seeds["context"][:, 0] = np.where(
        positions > 0, word_hashes[start_idx - 1], text_keys.view(np.uint64)[text_idx]
    ) & ~np.uint64(1)
    seeds["context"][:, 1] = word_hashes[start_idx + HEAD_WORDS] | np.uint64(1)
    valid = np.stack(
        [np.ones_like(gap_fits), seeds["hash"][:, 0] != seeds["hash"][:, 1]], axis=1
    )
    valid = np.flatnonzero(
        valid & (_assign_buckets(seeds["hash"], n_passes) == pass_idx)
    )
    seeds = seeds.take(valid)
    text_idx = text_idx[valid // 2]

    keys = seeds["hash"] + text_idx.astype(np.uint64)
    duplicate_idx = _find_duplicate_indices(keys)
    duplicate_idx = duplicate_idx[np.lexsort((duplicate_idx, keys[duplicate_idx]))]
    starts, sizes = _find_key_runs(keys[duplicate_idx])
    occurrence = np.arange(len(duplicate_idx)) - np.repeat(starts, sizes)
    stride = SEED_WORDS // np.clip(
        np.diff(seeds["at"][duplicate_idx], prepend=0), 1, SEED_WORDS
    )
    needs_salt = (occurrence > 0) & (occurrence % stride == 0)
    salted_seeds = seeds.take(duplicate_idx[needs_salt])
    salted_seeds["hash"] = mix64(
        salted_seeds["hash"] + occurrence[needs_salt].astype(np.uint64)
    ) | np.uint64(1)
    text_idx = np.concatenate([text_idx, text_idx[duplicate_idx[needs_salt]]])
    selected_idx = np.delete(
        np.arange(len(text_idx)), duplicate_idx[occurrence % stride > 0]
    )
    order = selected_idx[np.argsort(text_idx[selected_idx], kind="stable")]
    return text_idx[order], np.concatenate([seeds, salted_seeds]).take(order)


def _match_bucket_seeds(bucket: pa.Table) -> pa.Table:
    text_entries = bucket["holders"].combine_chunks().flatten()
    doc_ids, text_keys, seed_counts = text_entries.flatten()
    seeds = strings_to_buffers(bucket["seeds"].combine_chunks())[0].view(_SEED_DTYPE)
    duplicate_idx = _find_duplicate_indices(np.ascontiguousarray(seeds["hash"]))
    seeds = seeds.take(duplicate_idx)
    text_idx = np.repeat(np.arange(len(text_entries)), seed_counts.to_numpy())[
        duplicate_idx
    ]
    sort_keys = pa.table({"known": doc_ids.is_valid(), "id": doc_ids, "key": text_keys})
    text_order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    rank = np.empty(len(text_order), np.int64)
    rank[text_order] = np.arange(len(text_order))

    starts, sizes = _find_key_runs(seeds["hash"])
    locations = rank[text_idx] << 32 | seeds["at"]
    context = seeds["context"]
    first_location = np.minimum.reduceat(locations, starts)
    last_location = np.maximum.reduceat(locations, starts)
    context_differs = np.minimum.reduceat(context, starts) != np.maximum.reduceat(
        context, starts
    )
    at_anchor_interval = (context[starts] & 1 == 0) & (
        first_location.astype(np.int32) % ANCHOR_SPACING == 0
    )
    is_anchor = (first_location >> 32 != last_location >> 32) & (
        context_differs | at_anchor_interval
    )
    seed_mask = np.repeat(is_anchor, sizes)
    first_location = np.repeat(first_location[is_anchor], sizes[is_anchor])
    return pa.table(
        {
            "seed": seeds["hash"][seed_mask].view(np.int64),
            "holder": text_keys.take(text_idx[seed_mask]),
            "at": seeds["at"][seed_mask],
            "source_id": doc_ids.take(text_order[first_location >> 32]),
            "source": text_keys.take(text_order[first_location >> 32]),
            "source_at": first_location.astype(np.int32),
            "places": np.repeat(sizes[is_anchor], sizes[is_anchor]),
        }
    )


def _find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that occur more than once, sorted by key."""
    order = np.argsort(keys)
    _, sizes = _find_key_runs(keys[order])
    return order[np.repeat(sizes > 1, sizes)]


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return starts, np.diff(starts, append=len(keys))
