"""Detect and remove passages in training documents that overlap with a benchmark.

Text is split into words on ASCII punctuation and whitespace, with A-Z lowercased. A *window* is a word n-gram
of a benchmark item, or the entire item if it is shorter. The hashes of all windows are broadcast, each
document's windows are looked up in them, and every hit is verified word for word. One broadcast set holds
about five million windows. Documents are not shuffled as long as the benchmark fits in one set.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedloom.llm.batches import (
    apply_text_udf,
    annotate,
    strings_to_buffers,
    build_struct_lists,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from feedloom.llm.spans import replace_spans
from feedloom.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from feedloom.workspace import materialize, materialize_measured

# Memory limit for one broadcast set, and the overhead per window and per piece, excluding their words.
MAX_SET_BYTES = 128 << 20
BYTES_PER_WINDOW = 20
BYTES_PER_PIECE = 64
# Items are split into overlapping pieces of this many windows, so even a huge item can be partitioned across sets.
PIECE_WINDOWS = 256
# A boolean lookup table indexed by at least this many hash bits lets most windows skip the binary search.
PREFILTER_BITS = 22

_SCAN_RESULT_SCHEMA = "n_words bigint, hits array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>, items array<string>"


class WindowSet(NamedTuple):
    """An index of sorted window ``hashes`` and their ``starts`` in ``words``, a buffer of concatenated item pieces.

    Because windows overlap, this uses a twelfth of the memory needed to store each window's text separately.
    """

    hashes: np.ndarray
    starts: np.ndarray
    sieve: np.ndarray
    lengths: list[int]
    words: bytes
    piece_ends: np.ndarray
    piece_lengths: np.ndarray
    piece_items: list[str | None]

    @classmethod
    def of(cls, pieces: pa.Table) -> "WindowSet":
        """Build a set from each piece's item_id, space-terminated ``words``, window ``length``, hashes and starts."""
        words, offsets = strings_to_buffers(pieces["words"].combine_chunks())
        hashes = pieces["hashes"].combine_chunks().flatten().to_numpy().view(np.uint64)
        local_starts = pieces["starts"].combine_chunks()
        starts = (
            offsets[local_starts.value_parent_indices()]
            + local_starts.flatten().to_numpy()
        ).astype(np.uint32)
        prefilter = np.zeros(
            1 << max(PREFILTER_BITS, len(hashes).bit_length() + 2), bool
        )
        prefilter[_prefilter_indices(hashes, prefilter)] = True
        order = np.argsort(hashes)
        lengths = pieces["length"].to_numpy()
        piece_fields = (
            words.tobytes(),
            offsets[1:],
            lengths,
            pieces["item_id"].to_pylist(),
        )
        return cls(
            hashes[order],
            starts[order],
            prefilter,
            np.unique(lengths).tolist(),
            *piece_fields,
        )

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the given hashes that are present in this set."""
        indices = np.flatnonzero(self.sieve[_prefilter_indices(hashes, self.sieve)])
        return indices[
            self.hashes.take(np.searchsorted(self.hashes, hashes[indices]), mode="clip")
            == hashes[indices]
        ]

    def items_with(
        self, phrase: bytes, length: int, window_hash: np.uint64
    ) -> set[str | None]:
        """Return the ids of items with a window matching both the hash and the exact phrase of ``length`` words."""
        starts = self.starts[
            self.hashes.searchsorted(window_hash) : self.hashes.searchsorted(
                window_hash, "right"
            )
        ]
        matching_starts = [
            start
            for start in starts.tolist()
            if self.words.startswith(phrase + b" ", start)
        ]
        pieces = self.piece_ends.searchsorted(
            np.array(matching_starts, np.int64), "right"
        )
        return {
            self.piece_items[piece]
            for piece in pieces
            if self.piece_lengths[piece] == length
        }


def find(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its full text and the ``benchmark`` (item_id, text).

    ``n_words`` is the word count, ``n_hit`` counts the words covered by matching windows, and ``contaminated``
    flags any match. ``hits`` lists the spans as (first, last) word indices and (start, end) code point offsets.
    ``items`` holds the sorted, distinct ids of the matched items as strings. An item without words matches
    nothing. An item with a null id produces hits but is omitted from ``items``.

    If the windows exceed ``max_set_bytes``, they are partitioned into several sets with one scan each, and only
    the hits are materialized. The counts and items are unaffected, but ``hits`` may overlap.
    """
    *earlier_sets, last_set = _partition_benchmark(
        benchmark, window_words, max_set_bytes
    )
    results_col = unique_column_name(docs, "findings")
    scanned = (
        _with_materialized_scan_results(docs, earlier_sets, results_col)
        if earlier_sets
        else docs.withColumn(results_col, array())
    )
    prev_results = coalesce(results_col, array())
    scanned = scanned.withColumn(
        results_col,
        concat(prev_results, array(_scan_column(_broadcast_window_set(last_set)))),
    )
    output_cols = ["n_words", "n_hit", "contaminated", "items", "hits"]
    return with_struct_fields(
        scanned, _merge_scan_results(col(results_col)), output_cols
    ).drop(results_col)


def remove_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Run :func:`find` and remove the matched spans from ``text``. Offsets refer to the original text."""
    return find(docs, benchmark, window_words).withColumn("text", replace_spans("hits"))


def _partition_benchmark(
    benchmark: DataFrame, window_words: int, max_set_bytes: int
) -> list[DataFrame]:
    """Split items into pieces and hash-partition them into one or more sets, based on their measured size."""

    def split_into_pieces(texts: pa.Array) -> list:
        words = Words(texts, PUNCTUATION_SPLIT_TABLE)
        length = np.minimum(words.counts, window_words)[words.text]
        first = np.flatnonzero(
            np.arange(len(length)) + length <= words.firsts[words.text + 1]
        )
        length = length[first]
        offset = (first - words.firsts[words.text[first]]) % PIECE_WINDOWS
        piece_starts = np.flatnonzero(offset == 0)
        piece_bounds = np.append(piece_starts, len(first))
        phrases = map(
            words.phrase,
            first[piece_starts],
            np.diff(piece_bounds) + length[piece_starts] - 1,
        )
        fields = {
            "words": pa.array((phrase + b" " for phrase in phrases), pa.binary()),
            "length": length[piece_starts],
            "hashes": pa.ListArray.from_arrays(
                piece_bounds, words.hashes(first, length).view(np.int64)
            ),
            "starts": pa.ListArray.from_arrays(
                piece_bounds, words.bounds[first] - words.bounds[first - offset]
            ),
        }
        return [
            build_struct_lists(words.text[first[piece_starts]], len(texts), **fields)
        ]

    items = benchmark.select(col("item_id").cast("string"), "text")
    schema = "pieces array<struct<words:binary,length:int,hashes:array<bigint>,starts:array<int>>>"
    distinct_pieces = (
        annotate(items, split_into_pieces, schema)
        .select("item_id", inline("pieces"))
        .distinct()
    )
    string_bytes = octet_length("words") + coalesce(octet_length("item_id"), lit(0))
    total_bytes = F.sum(
        string_bytes + size("hashes") * BYTES_PER_WINDOW + BYTES_PER_PIECE
    )
    pieces, metrics = materialize_measured(distinct_pieces, "pieces", size=total_bytes)
    num_sets = math.ceil((metrics["size"] or 1) / max_set_bytes)
    return [
        pieces.filter(pmod(xxhash64("words", "item_id"), lit(num_sets)) == i)
        for i in range(num_sets)
    ]


def _broadcast_window_set(pieces: DataFrame) -> Broadcast:
    """Broadcast the window set as a plain tuple, so executors can load it without this package installed."""
    return pieces.sparkSession.sparkContext.broadcast(
        tuple(WindowSet.of(pieces.toArrow()))
    )


def _scan_column(windows: Broadcast) -> Column:
    return apply_text_udf(
        lambda texts: _scan(texts, WindowSet(*windows.value)),
        StructType.fromDDL(_SCAN_RESULT_SCHEMA),
    )


def _with_materialized_scan_results(
    docs: DataFrame, piece_sets: list[DataFrame], results_col: str
) -> DataFrame:
    """Scan one set at a time and list the results with hits in ``results_col``, or null if there are none.

    Documents with identical text share the same results.
    """
    digest = unhex(sha2(sanitized_text(), 256))
    join_key = unique_column_name(docs, "digest")
    hit_dfs = []
    for windows in map(_broadcast_window_set, piece_sets):
        scanned = docs.select(
            digest.alias(join_key),
            explode(array(_scan_column(windows))).alias(results_col),
        )
        hit_dfs.append(
            materialize(scanned.filter(size(col(results_col)["hits"]) > 0), "hits")
        )
        windows.destroy()
    by_digest = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy(join_key)
        .agg(collect_set(results_col).alias(results_col))
    )
    return docs.join(
        materialize(by_digest, "findings"), digest == col(join_key), "left"
    ).drop(join_key)


def _prefilter_indices(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(prefilter) - 1)


def _scan(texts: pa.Array, windows: WindowSet) -> tuple:
    words = Words(texts, PUNCTUATION_SPLIT_TABLE)
    hit_mask = np.zeros(len(words.text), bool)
    phrases_by_text = [set() for _ in range(len(texts))]
    items_by_phrase = {}
    for length in windows.lengths:
        window_starts, hashes = words.windows(length)
        candidates = windows.known(hashes)
        for first, window_hash in zip(
            window_starts[candidates].tolist(), hashes[candidates]
        ):
            if (phrase := words.phrase(first, length)) not in items_by_phrase:
                items_by_phrase[phrase] = windows.items_with(
                    phrase, length, window_hash
                )
            if items_by_phrase[phrase]:
                hit_mask[first : first + length] = True
                phrases_by_text[words.text[first]].add(phrase)

    # Adding the text index creates a gap between consecutive texts, so spans never cross a text boundary.
    hit_indices = np.flatnonzero(hit_mask)
    span_bounds = np.flatnonzero(
        np.diff(hit_indices + words.text[hit_indices], prepend=-2, append=-2) != 1
    )
    first = hit_indices[span_bounds[:-1]]
    last = hit_indices[span_bounds[1:] - 1]
    start, end = words.spans(first, last)
    offset = words.firsts[words.text[first]]
    hits = build_struct_lists(
        words.text[first],
        len(texts),
        first=first - offset,
        last=last - offset,
        start=start,
        end=end,
    )
    return (
        words.counts,
        hits,
        [
            sorted(set().union(*map(items_by_phrase.get, phrases)) - {None})
            for phrases in phrases_by_text
        ],
    )


def _merge_scan_results(results: Column) -> Column:
    """Merge the results of all scans of a text into a single struct."""

    def accumulate_coverage(acc: Column, hit: Column) -> Column:
        covered_end = greatest(acc["reach"], hit["last"] + 1)
        new_words = covered_end - greatest(acc["reach"], hit["first"])
        return struct(
            (acc["words"] + new_words).alias("words"), covered_end.alias("reach")
        )

    hits = sort_array(flatten(results["hits"]))
    zero = lit(0).cast("bigint")
    return struct(
        results[0]["n_words"].alias("n_words"),
        aggregate(
            hits, struct(zero.alias("words"), zero.alias("reach")), accumulate_coverage
        )["words"].alias("n_hit"),
        (size(hits) > 0).alias("contaminated"),
        sort_array(array_distinct(flatten(results["items"]))).alias("items"),
        hits.alias("hits"),
    )
