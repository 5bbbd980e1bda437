"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python overhead."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    offsets_to_parent_indices,
    buffers_to_strings,
)

SPACE = ord(" ")

# An odd base for polynomial hashes modulo 2**64, and the shifts and multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_BYTES_PER_BATCH = 1 << 16


def make_split_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that maps each separator to a space."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256))


# These tables also lowercase A-Z.
WHITESPACE_SPLIT_TABLE = make_split_table(string.whitespace.encode()).lower()
PUNCTUATION_SPLIT_TABLE = make_split_table(
    byte for byte in range(128) if not chr(byte).isalnum()
).lower()
NON_LETTER_SPLIT_TABLE = make_split_table(
    byte for byte in range(128) if not chr(byte).isalpha()
).lower()


class RangeHashes:
    """Prefix sums for constant-time 64-bit hashing of the byte range between any two sorted ``offsets``.

    A hash depends only on the range's content. Memory scales with the number of offsets, not the data size.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._points = offsets
        self._sums, self._inverses = np.empty((2, len(offsets)), np.uint64)
        batch_size = min(len(data) + 1, _BYTES_PER_BATCH)
        powers, inverses = (
            np.cumprod(np.full(batch_size, pow(_HASH_BASE, sign, 2**64), np.uint64))
            for sign in (1, -1)
        )
        prefix_sums = np.zeros(batch_size + 1, np.uint64)
        carry = 0
        for start in range(0, len(data) + 1, batch_size):
            batch = data[start : start + batch_size]
            offset_slice = slice(*np.searchsorted(offsets, [start, start + batch_size]))
            np.cumsum(batch * powers[: len(batch)], out=prefix_sums[1 : len(batch) + 1])
            scale = pow(_HASH_BASE, start, 2**64)
            local_offsets = offsets[offset_slice] - start
            self._sums[offset_slice] = prefix_sums[local_offsets] * np.uint64(
                scale
            ) + np.uint64(carry)
            self._inverses[offset_slice] = inverses[local_offsets] * np.uint64(
                pow(scale, -1, 2**64)
            )
            carry = (carry + scale * int(prefix_sums[-1])) % 2**64

    def between(self, start_indices: np.ndarray, end_indices: np.ndarray) -> np.ndarray:
        """Return the hash of ``data[offsets[start]:offsets[end]]`` for each pair of start and end indices."""
        lengths = (self._points[end_indices] - self._points[start_indices]).astype(
            np.uint64
        )
        return mix64(
            (self._sums[end_indices] - self._sums[start_indices])
            * self._inverses[start_indices]
            + lengths
        )


class Words:
    """A batch of texts, translated with ``split_table`` and split on spaces. Word indices span the whole batch.

    ``stream`` holds the words, each followed by a space. Word ``i`` starts at ``stream[bounds[i]]`` and belongs
    to text ``text[i]``. ``firsts[t]`` is the index of the first word of text ``t``.
    """

    def __init__(self, texts: pa.Array, split_table: bytes):
        self._data, self._offsets = strings_to_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        normalized = np.frombuffer(
            self._data.tobytes().translate(split_table), np.uint8
        )
        word_mask = normalized != SPACE
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        word_mask[self._ends] = True
        self.stream = normalized[word_mask]
        self.bounds = lengths_to_offsets(self._ends - self._starts + 1)
        self.firsts = np.searchsorted(self._starts, self._offsets)
        self.text = offsets_to_parent_indices(self.firsts)
        self._ranges: RangeHashes | None = None

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase runs of Unicode letters and marks."""
        letters = pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]+", " ")
        return cls(pc.utf8_lower(letters), NON_LETTER_SPLIT_TABLE)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def phrase(self, start: int, length: int) -> bytes:
        """Return ``length`` consecutive words from index ``start``, joined by spaces."""
        return self.stream[self.bounds[start] : self.bounds[start + length]].tobytes()[
            :-1
        ]

    def hashes(self, start_indices: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hash the n-gram of ``length`` words at each start index."""
        self._ranges = self._ranges or RangeHashes(self.stream, self.bounds)
        return self._ranges.between(start_indices, start_indices + length)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words that lies within a single text."""
        end_text_indices = self.text[length - 1 :]
        start_indices = np.flatnonzero(
            self.text[: len(end_text_indices)] == end_text_indices
        )
        return start_indices, self.hashes(start_indices, length)

    def bags(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the vocabulary (with trailing spaces) and text index, word index and count arrays sorted by text."""
        encoded = buffers_to_strings(self.stream, self.bounds).dictionary_encode()
        vocab_size = max(len(encoded.dictionary), 1)
        pair_keys, counts = np.unique(
            self.text * vocab_size + encoded.indices.to_numpy(), return_counts=True
        )
        return (
            encoded.dictionary,
            pair_keys // vocab_size,
            pair_keys % vocab_size,
            counts,
        )

    def spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each inclusive word range within its text, in code points."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self._offsets[self.text[first_indices]],
                self._starts[first_indices],
                self._ends[last_indices],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values
