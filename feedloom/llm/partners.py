"""For each occurrence of a seed, find the earliest prior occurrence that shares a full passage with it.

A passage must extend beyond any window shorter than the minimum passage length. Each occurrence therefore masks
the short window around the seed whose words are most frequent in the group. Candidates must match outside that
window and contain one of the rare words without which no passage is possible. Neither filter has false negatives,
and they avoid all-pairs alignment of documents that share a common line. A third filter does the same for heavily
repeated words: a pair is aligned only if its exact match at the seed is long enough, or if matching resumes after it.
"""

import functools
from collections.abc import Iterator

import numpy as np

from feedloom.llm import chaining
from feedloom.llm.batches import lengths_to_offsets
from feedloom.llm.words import mix64

_INITIAL_BATCH_SIZE = 16
# Up to this many rows, direct comparison is faster than filtering with an index.
_FEW_ROWS = 256


class _PositionalIndex:
    """Map each matrix cell to the rows that contain its value within ``drift`` positions, or slightly further away."""

    def __init__(self, values: np.ndarray, drift: int):
        # Store the position bin in the low bits so that a value's neighbouring bins are adjacent in the index.
        bins = np.arange(values.shape[1], dtype=np.uint64) // np.uint64(
            drift
        ) + np.uint64(1)
        keys = (
            (values.astype(np.uint64) << np.uint64(int(bins[-1] + 1).bit_length()))
            + bins
        ).ravel()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        rows = (order // values.shape[1]).astype(np.int32)
        is_first = np.concatenate(
            [[True], (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])]
        )
        keys, self._rows = keys[is_first], rows[is_first]
        self._entries = np.empty(values.shape, np.int32)
        self._entries.flat[order] = np.cumsum(is_first, dtype=np.int32) - 1
        self._lows = np.searchsorted(keys, keys - np.uint64(1)).astype(np.int32)
        self._counts = (
            np.searchsorted(keys, keys + np.uint64(1), "right").astype(np.int32)
            - self._lows
        )

    def counts(self, row: int) -> np.ndarray:
        """Return the frequency of each cell in a row. A count of 1 means no other row matches it."""
        return self._counts[self._entries[row]]

    def sharing(self, row: int, cell_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that match any cell of ``row`` selected by ``cell_mask``."""
        entries = np.sort(self._entries[row, cell_mask])
        matched = np.zeros(len(self._entries), bool)
        scan_end = 0
        for low, count in zip(
            self._lows[entries].tolist(), self._counts[entries].tolist()
        ):
            if low + count > scan_end:
                matched[self._rows[max(low, scan_end) : low + count]], scan_end = (
                    True,
                    low + count,
                )
        return matched


class _SeedMatches:
    """Measure exact matches through the middle of the rows and check whether an alignment can extend past them."""

    def __init__(self, words: np.ndarray, ngrams: np.ndarray):
        self._middle = words.shape[1] // 2
        lookahead = chaining.MAX_SKIP + chaining.RESUME_WORDS
        # Split each row into two sides, both ordered from the middle outwards.
        self._words, ngrams = (
            np.stack([cells, cells[:, ::-1]], 1)[..., self._middle :]
            for cells in (words, ngrams)
        )
        self._sides = np.arange(2, dtype=np.uint16)
        self._runs = ngrams.astype(np.uint16) << 1 | self._sides[:, None]
        padded = np.concatenate(
            [self._runs, np.zeros((len(ngrams), 2, lookahead), np.uint16)], axis=2
        )
        self._ahead = np.lib.stride_tricks.sliding_window_view(
            padded, chaining.MAX_SKIP + 1, axis=2
        )
        self._places = np.tile(np.arange(ngrams.shape[2], dtype=np.int32), 2)
        self._last = np.full(1 << 16, -1, np.int32)

    def may_reach(self, row: int, candidates: np.ndarray, min_words: int) -> np.ndarray:
        """Return candidates whose exact match with ``row`` reaches ``min_words`` or is followed by a shared n-gram."""
        mismatches = self._words[candidates] != self._words[row]
        mismatches[..., -1] = True
        lengths = mismatches.argmax(axis=2)
        row_ngrams = self._runs[row].ravel()
        np.maximum.at(self._last, row_ngrams, self._places)
        resumed = (
            self._last.take(self._ahead[candidates[:, None], self._sides, lengths]).max(
                axis=2
            )
            >= lengths
        )
        self._last[row_ngrams] = -1
        return candidates[
            resumed[:, 0] | resumed[:, 1] | (lengths[:, 0] + lengths[:, 1] >= min_words)
        ]


def find_earliest_matches(
    words: np.ndarray, n_earlier: np.ndarray, min_words: int, min_identity: float
) -> Iterator[tuple[int, int, chaining.Alignment]]:
    """Yield (row, earliest matching row, alignment) for each row with a passage that spans the seed.

    Each row of ``words`` holds the word hashes around one occurrence, with the seed starting in the middle. Row ``i``
    is compared with the first ``n_earlier[i]`` rows.
    """
    middle = words.shape[1] // 2
    width = words.shape[1] - chaining.RESUME_WORDS + 1
    ngrams = np.zeros((len(words), width), np.uint64)
    for shift in range(chaining.RESUME_WORDS):
        ngrams = mix64(ngrams + words[:, shift : shift + width])
    drift = int(middle * (1 - min_identity) / min_identity) + 1
    ngram_index, word_index = (
        functools.cache(functools.partial(_PositionalIndex, x, drift))
        for x in (ngrams, words)
    )
    window_size = min_words - chaining.RESUME_WORDS
    lookahead = chaining.MAX_SKIP + chaining.RESUME_WORDS
    starts = np.arange(middle - window_size + 1, middle + 1)
    matches = _SeedMatches(words, ngrams)

    def lookup_candidates(row: int) -> np.ndarray:
        counts = ngram_index().counts(row)
        prefix_sums = lengths_to_offsets(counts)
        start = starts[
            np.argmax(prefix_sums[starts + window_size] - prefix_sums[starts])
        ]
        mask = counts > 1
        # The first match that extends beyond the window starts within one skip of it.
        mask[: max(start - lookahead, 0)] = mask[start : start + window_size] = mask[
            start + window_size + lookahead :
        ] = False
        candidates = _FEW_ROWS + np.flatnonzero(
            ngram_index().sharing(row, mask)[_FEW_ROWS : n_earlier[row]]
        )
        if len(candidates) > _FEW_ROWS:
            counts = word_index().counts(row)
            thresholds = np.unique(counts)
            threshold = thresholds[
                np.argmin(
                    _has_dense_span(
                        counts > thresholds[:, None], min_words, min_identity
                    )
                )
            ]
            candidates = candidates[
                word_index().sharing(row, counts <= threshold)[candidates]
            ]
        return candidates

    def iter_candidates(row: int) -> Iterator[int]:
        def prefilter(rows: np.ndarray) -> Iterator[int]:
            return _filter_by_word_overlap(
                words,
                row,
                matches.may_reach(row, rows, min_words),
                min_words,
                min_identity,
            )

        yield from prefilter(np.arange(min(n_earlier[row], _FEW_ROWS)))
        if n_earlier[row] > _FEW_ROWS:
            for batch in _iter_doubling_batches(lookup_candidates(row), 2 * _FEW_ROWS):
                yield from prefilter(batch)

    for row in np.flatnonzero(n_earlier).tolist():
        row_words = words[row].tolist()
        for other in iter_candidates(row):
            alignments = chaining.align(
                row_words,
                words[other].tolist(),
                [(middle, middle)],
                min_words,
                min_identity,
            )
            if seed_passages := [
                passage
                for passage in alignments
                if passage.start <= middle < passage.end
            ]:
                yield row, other, seed_passages[-1]
                break


def _iter_doubling_batches(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield rows in batches that double in size, for searches that may exit early."""
    while len(rows):
        yield rows[:size]
        rows, size = rows[size:], 2 * size


def _filter_by_word_overlap(
    words: np.ndarray,
    row: int,
    candidates: np.ndarray,
    min_words: int,
    min_identity: float,
) -> Iterator[int]:
    """Yield candidates in order, skipping those that share too few words with ``row`` to form a passage.

    Counting from the middle, a word's n-th occurrence on one side needs n occurrences on that side of the candidate.
    """
    if not len(candidates):
        return
    middle = words.shape[1] // 2
    n_slots = 1 << (2 * words.shape[1]).bit_length()
    side_offsets = np.repeat([0, n_slots], middle)
    outward_order = np.r_[middle - 1 : -1 : -1, middle : 2 * middle]
    slots = words[row] % n_slots + side_offsets
    order = outward_order[np.argsort(slots[outward_order], kind="stable")]
    group_starts = np.searchsorted(slots[order], slots[order])
    ranks = np.empty_like(slots)
    codes = np.full(2 * n_slots, len(slots))
    ranks[order], codes[slots[order]] = (
        np.arange(len(slots)) - group_starts,
        group_starts,
    )
    for batch in _iter_doubling_batches(candidates, _INITIAL_BATCH_SIZE):
        bins = (
            codes.take(words[batch] % n_slots + side_offsets)
            + (len(slots) + 1) * np.arange(len(batch))[:, None]
        )
        counts = np.bincount(
            bins.ravel(), minlength=len(batch) * (len(slots) + 1)
        ).reshape(len(batch), -1)
        counts = counts.take(codes[slots], axis=1)
        yield from batch[
            _has_dense_span(counts > ranks, min_words, min_identity, counts > 0)
        ].tolist()


def _has_dense_span(
    flags: np.ndarray, length: int, share: float, endpoints: np.ndarray | bool = True
) -> np.ndarray:
    """Check each row for a span through the middle with ``length`` or more flags, at least ``share`` of them true.

    The span must start and end where ``endpoints`` is true.
    """
    middle = flags.shape[1] // 2
    scores = flags - share
    sums = np.cumsum(scores, axis=1)
    suffix_max = np.maximum.accumulate(
        np.where(endpoints, sums, -np.inf)[:, : middle - 1 : -1], axis=1
    )[:, ::-1]
    min_ends = np.maximum(np.arange(middle + 1) + length - 1 - middle, 0)
    return (
        suffix_max[:, min_ends]
        - np.where(endpoints, sums - scores, np.inf)[:, : middle + 1]
    ).max(axis=1) > -1e-9
