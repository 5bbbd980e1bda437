"""Collinear chaining of seed matches between two texts, and word-level alignment along a chain.

An *anchor* (i, j) is a seed match that starts at word i of one text and at word j of the other.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Penalty per word between two anchors, in either text. An anchor scores 1, so chains bridge gaps of up to 50 words.
GAP_COST = 0.01
# An alignment is split where the edit distance between consecutive matches exceeds this limit.
MAX_GAP_EDITS = 12
# Extending an alignment past its anchors requires this many consecutive matching words. The preceding edits and
# the shorter matches between them span at most MAX_SKIP words.
RESUME_WORDS = 3
MAX_SKIP = MAX_GAP_EDITS + (MAX_GAP_EDITS - 1) * (RESUME_WORDS - 1)

Anchor = tuple[int, int]
Text = Sequence[bytes]


@dataclass(frozen=True)
class Alignment:
    """Words ``start:end`` of one text aligned to ``other_start:other_end`` of another, with ``edits`` edits."""

    start: int
    end: int
    other_start: int
    other_end: int
    edits: int = 0

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.other_end - self.other_start
        )


class PrefixMaxTree:
    """A Fenwick tree for O(log n) prefix-maximum queries over (score, item) entries."""

    def __init__(self, size: int):
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        node = position + 1
        while node < len(self._nodes) and self._nodes[node] < entry:
            self._nodes[node] = entry
            node += node & -node

    def before(self, position: int) -> tuple[float, int]:
        best = self._nodes[0]
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def compute_chain_scores(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each of the sorted anchors, and each predecessor index (-1 if none).

    A chain is strictly increasing in both texts. The gap cost separates into one term per endpoint, so the best
    predecessor is a prefix maximum over positions in the other text. An anchor past all previous ones can use
    the global maximum, so tree updates are deferred until a prefix query is needed.
    """
    ranks = {j: rank for rank, j in enumerate(sorted({j for _, j in anchors}))}
    tree = PrefixMaxTree(len(ranks))
    scores = [0.0] * len(anchors)
    predecessors = [-1] * len(anchors)
    best, max_rank, pending = tree.before(0), -1, []
    for idx in sorted(range(len(anchors)), key=lambda idx: (anchors[idx][0], -idx)):
        i, j = anchors[idx]
        if ranks[j] > max_rank:
            (prefix_max, predecessor), max_rank = best, ranks[j]
        else:
            while pending:
                tree.offer(*pending.pop())
            prefix_max, predecessor = tree.before(ranks[j])
        net_score = prefix_max - GAP_COST * (i + j)
        scores[idx], predecessors[idx] = (
            (1 + net_score, predecessor) if net_score > 0 else (1.0, -1)
        )
        entry = scores[idx] + GAP_COST * (i + j), idx
        best = max(best, entry)
        pending.append((ranks[j], entry))
    return scores, predecessors


def build_chains(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Partition sorted anchors into chains, highest score first, splitting at gaps over ``max_gap`` words."""
    scores, predecessors = compute_chain_scores(anchors)
    unassigned = [True] * len(anchors) + [False]
    for idx in sorted(range(len(anchors)), key=lambda idx: -scores[idx]):
        chain: list[Anchor] = []
        while unassigned[idx]:
            i, j = anchors[idx]
            if chain and max(chain[-1][0] - i, chain[-1][1] - j) > max_gap:
                yield chain[::-1]
                chain = []
            chain.append((i, j))
            unassigned[idx], idx = False, predecessors[idx]
        if chain:
            yield chain[::-1]


def align(
    text: Text,
    other: Text,
    chain: Sequence[Anchor],
    min_words: int,
    min_identity: float,
) -> list[Alignment]:
    """Return word-level alignments along a chain that cover ``min_words`` of ``text`` and meet ``min_identity``.

    Anchors are expanded into exact matches, gaps are scored by edit distance, and both ends are extended across
    small differences. If the full alignment misses the thresholds, its longest qualifying segments are returned.
    """
    matches = _find_exact_matches(text, other, chain)
    if not matches:
        return []
    matches = [
        *_extend_backward(text, other, matches[0]),
        *matches,
        *_extend_forward(text, other, matches[-1]),
    ]
    if matches[-1].end - matches[0].start < min_words:
        return []
    if len(matches) == 1:
        return matches
    matches = list(_fill_gaps(text, other, matches))
    gaps = [
        _count_gap_edits(text, other, left, right)
        for left, right in itertools.pairwise(matches)
    ]
    edits = np.cumsum([0, *gaps])
    segment_ids = np.cumsum([0, *(gap > MAX_GAP_EDITS for gap in gaps)])
    ends, other_ends = np.array([(match.end, match.other_end) for match in matches]).T
    alignments, next_idx = [], 0
    for first, (head, stop) in enumerate(
        zip(matches, np.searchsorted(segment_ids, segment_ids, "right").tolist())
    ):
        if next_idx >= stop:
            continue
        lasts = np.arange(max(first, next_idx), stop)
        lengths = ends[lasts] - head.start
        identities = 1 - (edits[lasts] - edits[first]) / np.maximum(
            lengths, other_ends[lasts] - head.other_start
        )
        if valid := lasts[
            (lengths >= min_words) & (identities >= min_identity)
        ].tolist():
            tail = matches[valid[-1]]
            num_edits = int(edits[valid[-1]] - edits[first])
            next_idx = valid[-1] + 1
            alignments.append(
                Alignment(
                    head.start, tail.end, head.other_start, tail.other_end, num_edits
                )
            )
    return alignments


def edit_distance(text: Text, other: Text) -> int:
    """Return the word-level Levenshtein distance between two texts."""
    row = list(range(len(other) + 1))
    for i, word in enumerate(text, 1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(other):
            row.append(
                prev_row[j]
                if word == other_word
                else 1 + min(prev_row[j], prev_row[j + 1], row[j])
            )
    return row[-1]


def _find_exact_matches(
    text: Text, other: Text, chain: Sequence[Anchor]
) -> list[Alignment]:
    """Expand anchors into maximal exact matches that are ordered and do not overlap."""
    matches, end, other_end = [], 0, 0
    for i, j in chain:
        if i < end and i - end == j - other_end:
            continue
        overlap = max(end - i, other_end - j, 0)
        i, j = i + overlap, j + overlap
        if length := _common_prefix_length(text, other, i, j):
            while i > end and j > other_end and text[i - 1] == other[j - 1]:
                i, j, length = i - 1, j - 1, length + 1
            end, other_end = i + length, j + length
            matches.append(Alignment(i, end, j, other_end))
    return matches


def _common_prefix_length(text: Text, other: Text, i: int, j: int) -> int:
    length = 0
    max_length = min(len(text) - i, len(other) - j)
    while length < max_length and text[i + length] == other[j + length]:
        length += 1
    return length


def _count_gap_edits(text: Text, other: Text, left: Alignment, right: Alignment) -> int:
    return edit_distance(
        text[left.end : right.start], other[left.other_end : right.other_start]
    )


def _fill_gaps(
    text: Text, other: Text, matches: Sequence[Alignment]
) -> Iterator[Alignment]:
    """Yield the matches, adding unanchored matches in the gaps unless that increases the edit count."""
    yield matches[0]
    for left, right in itertools.pairwise(matches):
        i, j = left.end, left.other_end
        if min(right.start - i, right.other_start - j) < RESUME_WORDS:
            yield right
            continue
        gap_matches = _extend_forward(
            text[i : right.start], other[j : right.other_start], Alignment(0, 0, 0, 0)
        )
        if runs := [
            Alignment(i + m.start, i + m.end, j + m.other_start, j + m.other_end)
            for m in gap_matches
        ]:
            num_edits = sum(
                _count_gap_edits(text, other, *pair)
                for pair in itertools.pairwise([left, *runs, right])
            )
            if num_edits <= _count_gap_edits(text, other, left, right):
                yield from runs
        yield right


def _extend_forward(text: Text, other: Text, match: Alignment) -> Iterator[Alignment]:
    """Yield the matches after ``match``, resynchronising the texts with the fewest edits each time."""
    window = MAX_SKIP + RESUME_WORDS
    while skips := _find_resync_point(
        text[match.end : match.end + window],
        other[match.other_end : match.other_end + window],
    ):
        i = match.end + skips[0]
        j = match.other_end + skips[1]
        length = _common_prefix_length(text, other, i, j)
        yield (match := Alignment(i, i + length, j, j + length))


def _find_resync_point(text: Text, other: Text) -> Anchor | None:
    """Find where the texts match again after the fewest edits, using furthest-reaching diagonals (Ukkonen, 1985)."""
    ngrams, other_ngrams = (
        zip(*[words[shift:] for shift in range(RESUME_WORDS)])
        for words in (text, other)
    )
    if set(ngrams).isdisjoint(other_ngrams):
        return None
    furthest = [0]
    for edits in range(1, MAX_GAP_EDITS + 1):
        prev, furthest = [-2, -2, *furthest, -2, -2], []
        for shift, insertion, substitution, deletion in zip(
            range(-edits, edits + 1), prev, prev[1:], prev[2:]
        ):
            i = max(insertion, substitution + 1, deletion + 1)
            if i < len(text) and i + shift < len(other) and text[i] == other[i + shift]:
                if (
                    length := _common_prefix_length(text, other, i, i + shift)
                ) >= RESUME_WORDS:
                    return i, i + shift
                i += length
            furthest.append(i)
    return None


def _extend_backward(text: Text, other: Text, match: Alignment) -> list[Alignment]:
    i, j = match.start, match.other_start
    reversed_matches = _extend_forward(
        text[:i][::-1], other[:j][::-1], Alignment(0, 0, 0, 0)
    )
    return [
        Alignment(i - m.end, i - m.start, j - m.other_end, j - m.other_start)
        for m in reversed_matches
    ][::-1]
