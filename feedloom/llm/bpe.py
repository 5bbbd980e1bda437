"""Byte-level BPE that encodes each distinct word in the corpus once and decodes with a broadcast join.

1. Texts are split into pre-tokens and stored in dictionary-encoded blocks (:mod:`feedloom.llm.pretokens`).
   This avoids skew: even a word that makes up a third of the corpus has only one row per block.
2. Words are exploded with their slots (dictionary indices) and shuffled, and each distinct word is encoded.
3. Token ids are matched to their slots and joined back to the blocks, where the positions restore text order.

The positions make up most of the data; they are written once and never shuffled.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    when,
)

from feedloom.llm import planes, pretokens
from feedloom.llm.batches import lengths_to_offsets, release_memory, sanitized_text
from feedloom.workspace import materialize, materialize_bucketed

# Larger blocks shuffle fewer duplicate words. A task needs about five times this much memory per block.
BLOCK_BYTES = 32 << 20
# Vocabularies are sent to every executor. The largest public ones have a quarter of this many tokens.
MAX_TOKENS = 1 << 20
# A row costs far more than a lookup, so decoding explodes ids in small chunks and joins once per chunk offset.
IDS_PER_ROW = 8

Ranks = Mapping[bytes, int]

# One row holds the token ids for many words of a block, as three arrays stored in compressed byte planes.
_ENCODED_BLOCK_SCHEMA = (
    "n_words int, slots array<binary>, lengths array<binary>, ids array<binary>"
)
_WORDS_PER_BATCH = 1 << 20


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64 token and rank per line. Ranks are also the token ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = pretokens.STANDARD_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each full text, encoding each match of ``pattern`` independently.

    No special tokens are used. Null or empty text produces an empty array. Other columns are dropped.
    """
    _validate_ranks(ranks)
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    splitter = pretokens.make_splitter(pattern)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pretokens.iter_blocks(batches, splitter, block_bytes):
            slots, words = _reindex_by_frequency(block.slots, block.words)
            columns = (
                block.doc_ids,
                block.lengths,
                pa.array(planes.compress_planes(slots), pa.binary()),
                words,
            )
            list_arrays = [
                pa.ListArray.from_arrays([0, len(column)], column) for column in columns
            ]
            yield pa.record_batch(
                list_arrays, ["doc_ids", "lengths", "positions", "words"]
            )

    def reassemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                doc_ids, lengths, positions, encodings = (cell.values for cell in row)
                slots = planes.decompress_planes(
                    positions.to_pylist(), lengths.to_numpy().sum()
                )
                for row_slice, ids in pretokens.assemble_token_ids(
                    lengths.to_numpy(), slots, _ids_by_slot(encodings)
                ):
                    yield pa.record_batch({"doc_id": doc_ids[row_slice], "ids": ids})
                release_memory()

    block_schema = f"doc_ids array<{id_type}>, lengths array<bigint>, positions array<binary>, words array<binary>"
    raw_blocks = docs.select("doc_id", sanitized_text().alias("text")).mapInArrow(
        build_blocks, block_schema
    )
    blocks = materialize_bucketed(
        raw_blocks.withColumn("block", monotonically_increasing_id()), "blocks", "block"
    )

    # Words are small but slow to encode, so set the partition count to stop AQE from coalescing them into a few tasks.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_encodings = (
        blocks.select("block", posexplode("words").alias("slot", "word"))
        .repartition(num_partitions, "word")
        .sortWithinPartitions("word")
        .mapInArrow(
            lambda batches: _encode_words(batches, ranks),
            f"block bigint, {_ENCODED_BLOCK_SCHEMA}",
        )
        .groupBy("block")
        .agg(
            collect_list(struct("n_words", "slots", "lengths", "ids")).alias("answers")
        )
    )
    joined = blocks.join(block_encodings.hint("merge"), "block", "left")
    encoded_blocks = joined.select(
        "doc_ids",
        "lengths",
        "positions",
        coalesce("answers", F.array()).alias("answers"),
    )
    return encoded_blocks.mapInArrow(
        reassemble_documents, f"doc_id {id_type}, ids array<int>"
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the ``ids`` column with a binary ``decoded`` column, preserving all other columns.

    An empty or null array decodes to empty bytes. A null or unknown id makes ``decoded`` null. The ids are exploded
    and broadcast-joined to the token table, which preserves row order, so they are reassembled without a shuffle.
    """
    _validate_ranks(ranks)
    tokens = broadcast(
        materialize(
            build_token_table(encoded.sparkSession, ranks).coalesce(1), "tokens"
        )
    )
    passthrough_struct = struct("*").withField("ids", lit(0)).alias("row")
    wrapped = encoded.drop("decoded").select(
        passthrough_struct, coalesce("ids", F.array()).alias("ids")
    )
    chunks = wrapped.withColumn(
        "start", explode(sequence(lit(0), F.size("ids"), lit(IDS_PER_ROW)))
    )
    remaining = F.size("ids") - col("start")
    token_bytes = []
    for offset in range(IDS_PER_ROW):
        join_condition = get("ids", col("start") + offset) == col(f"id_{offset}")
        chunks = chunks.join(
            tokens.toDF(f"id_{offset}", f"bytes_{offset}"), join_condition, "left"
        )
        token_bytes.append(
            when(remaining > offset, col(f"bytes_{offset}")).otherwise(b"")
        )
    # Only the last chunk of each array carries the passthrough columns, which marks the end of the input row.
    decoded_chunks = chunks.select(
        when(remaining < IDS_PER_ROW, col("row")).alias("row"),
        concat(*token_bytes).alias("decoded"),
    )
    return (
        decoded_chunks.mapInArrow(_concatenate_row_bytes, decoded_chunks.schema)
        .select("row.*", "decoded")
        .drop("ids")
    )


def build_token_table(spark: SparkSession, ranks: Ranks) -> DataFrame:
    """Build a lookup table with the ``id`` and ``bytes`` of every token."""
    return spark.createDataFrame(
        pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)})
    )


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word as token ids, merging the lowest-ranked adjacent pair first and the leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Segments form a linked list indexed by start offset. An end of 0 marks a segment merged into its predecessor.
    ends = array("i", range(1, size + 1))
    prev_starts = array("i", range(-1, size))
    # Pack each pair's rank and start offset into one integer to keep memory low even for multi-megabyte words.
    heap = sorted(
        [
            rank * size + i
            for i in range(size - 1)
            if (rank := ranks.get(word[i : i + 2])) is not None
        ]
    )
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        middle = ends[start]
        if (
            not 0 < middle < size
            or ranks.get(word[start : (end := ends[middle])]) != rank
        ):
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, rank * size + prev_starts[start])
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(heap, rank * size + start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _validate_ranks(ranks: Ranks) -> None:
    if len(ranks) > MAX_TOKENS or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"a vocabulary needs a token for every byte, and may have at most {MAX_TOKENS} tokens"
        )


def _reindex_by_frequency(
    slots: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Reindex a block's words by descending frequency, then byte order, so that words and slots compress well."""
    sort_keys = pa.table({"uses": np.bincount(slots), "word": words})
    order = pc.sort_indices(
        sort_keys, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    return np.argsort(order).astype(np.int32)[slots], words.take(order)


def _encode_words(
    batches: Iterator[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    """Encode each distinct word in sorted (block, slot, word) rows once and attach its ids to all of its slots."""
    cache: dict[bytes, list[int]] = {}
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        words = batch["word"].dictionary_encode()
        cache = {
            word: cache.get(word) or merge_bytes(word, ranks)
            for word in words.dictionary.to_pylist()
        }
        ids = pa.array(cache.values(), pa.list_(pa.int32())).take(words.indices)
        pending_batches.append(batch.drop_columns("word").append_column("ids", ids))
        if sum(map(len, pending_batches)) >= _WORDS_PER_BATCH:
            yield _pack_encoded_blocks(pa.concat_batches(pending_batches))
            pending_batches.clear()
    if pending_batches:
        yield _pack_encoded_blocks(pa.concat_batches(pending_batches))
    release_memory()


def _pack_encoded_blocks(encoded: pa.RecordBatch) -> pa.RecordBatch:
    """Pack (block, slot, ids) rows into one compressed row per block."""
    encoded = encoded.sort_by([("block", "ascending"), ("slot", "ascending")])
    block_ids, starts, sizes = np.unique(
        encoded["block"], return_index=True, return_counts=True
    )
    groups = list(map(encoded.slice, starts, sizes))
    slot_deltas = [np.diff(group["slot"], prepend=0) for group in groups]
    lengths = [group["ids"].value_lengths().to_numpy() for group in groups]
    ids = [group["ids"].flatten().to_numpy() for group in groups]
    packed = (
        pa.array(map(planes.compress_planes, arrays), pa.list_(pa.binary()))
        for arrays in (slot_deltas, lengths, ids)
    )
    return pa.record_batch(
        [block_ids, sizes.astype(np.int32), *packed],
        ["block", "n_words", "slots", "lengths", "ids"],
    )


def _ids_by_slot(encodings: pa.StructArray) -> pa.ListArray:
    """Unpack a block's encodings into one list of token ids per word, ordered by slot."""
    slots, lengths, ids = ([np.zeros(0, np.uint32)] for _ in range(3))
    for encoding in encodings.to_pylist():
        slots.append(
            np.cumsum(planes.decompress_planes(encoding["slots"], encoding["n_words"]))
        )
        lengths.append(
            planes.decompress_planes(encoding["lengths"], encoding["n_words"])
        )
        ids.append(planes.decompress_planes(encoding["ids"], lengths[-1].sum()))
    id_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids).view(np.int32)
    )
    return id_lists.take(np.argsort(np.concatenate(slots)))


def _concatenate_row_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate byte chunks through each non-null ``row``, carrying trailing chunks over to the next batch."""
    pending_chunks: list[pa.Array] = []
    for batch in batches:
        rows, chunks = batch.columns
        row_end_indices = np.flatnonzero(rows.is_valid())
        if len(row_end_indices):
            offsets = np.concatenate(
                [[0], row_end_indices + 1 + sum(map(len, pending_chunks))]
            )
            chunk_lists = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays([*pending_chunks, chunks])
            )
            yield pa.record_batch(
                {
                    "row": rows.take(row_end_indices),
                    "decoded": pc.binary_join(chunk_lists, b""),
                }
            )
            pending_chunks = []
            chunks = chunks[row_end_indices[-1] + 1 :]
        pending_chunks.append(chunks)
