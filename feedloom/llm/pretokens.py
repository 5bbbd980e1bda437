"""Pre-tokenization: split texts as a byte-level BPE tokenizer does before applying merges.

Pre-tokens repeat heavily within a corpus, so texts are processed in dictionary-encoded blocks. Each block stores
its distinct pre-tokens (*words*) and the dictionary index (*slot*) for every position.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from feedloom.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    release_memory,
    iter_slices,
    buffers_to_strings,
)

# The split pattern for GPT-2 family vocabularies, and the contraction suffixes it keeps with an apostrophe.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

LETTER, NUMBER, BLANK, OTHER = range(4)

# A splitter returns the pre-tokens of all input texts as binary values, and the pre-token count per text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class Block:
    """Consecutive documents, with their pre-token counts and each pre-token's index into the ``words`` dictionary."""

    doc_ids: pa.Array
    lengths: np.ndarray
    slots: np.ndarray
    words: pa.Array


def iter_blocks(
    batches: Iterable[pa.RecordBatch], split: Splitter, block_bytes: int
) -> Iterator[Block]:
    """Group (doc_id, text) rows into blocks of about ``block_bytes``, preserving order and keeping texts whole."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in iter_slices(batch["text"], min(block_bytes, 1 << 18)):
            rows = batch[chunk]
            buffer.append((pa.concat_arrays([rows["doc_id"]]), *split(rows["text"])))
            buffered_bytes += rows.nbytes
            if buffered_bytes >= block_bytes:
                yield _flush_block(buffer)
                buffered_bytes = 0
    if buffer:
        yield _flush_block(buffer)


def _flush_block(buffer: list[tuple[pa.Array, pa.Array, np.ndarray]]) -> Block:
    """Build a block and clear ``buffer``, so the pre-tokens are freed before the block is processed."""
    doc_ids, pretokens, lengths = zip(*buffer)
    buffer.clear()
    encoded = pa.chunked_array(pretokens).dictionary_encode().combine_chunks()
    del pretokens
    release_memory()
    return Block(
        pa.concat_arrays(doc_ids),
        np.concatenate(lengths),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def assemble_token_ids(
    lengths: np.ndarray, slots: np.ndarray, word_ids: pa.ListArray
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield slices of a block's documents with each document's token ids, concatenated from its words in order."""
    doc_offsets = lengths_to_offsets(lengths)
    boundaries = np.flatnonzero(
        np.diff(doc_offsets[1:] >> 18, prepend=-1, append=-1)
    ).tolist()
    for start, stop in zip(boundaries, boundaries[1:]):
        token_ids = word_ids.take(slots[doc_offsets[start] : doc_offsets[stop]])
        token_offsets = token_ids.offsets.take(
            doc_offsets[start : stop + 1] - doc_offsets[start]
        )
        yield slice(start, stop), pa.ListArray.from_arrays(
            token_offsets, token_ids.values
        )


def make_splitter(pattern: str) -> Splitter:
    """Build a splitter that returns the matches of ``pattern``. The standard pattern needs no regex search."""
    if pattern == STANDARD_PATTERN:
        return make_standard_splitter(unicode_class)
    compiled = regex.compile(pattern)

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = [
            [match[0] for match in compiled.finditer(text)]
            for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.binary())).flatten(), np.array(
            [len(pretokens) for pretokens in matches]
        )

    return split


def unicode_class(character: str) -> int:
    """Classify a character as a letter, number, whitespace or other.

    Uses Arrow because its Unicode version matches tiktoken's, whereas the regex module uses a newer one.
    """
    if pc.utf8_is_alpha(character).as_py():
        return LETTER
    if pc.utf8_is_numeric(character).as_py():
        return NUMBER
    return BLANK if regex.match(r"\p{White_Space}", character) else OTHER


def make_standard_splitter(classify: Callable[[str], int]) -> Splitter:
    """Build a splitter that reproduces :data:`STANDARD_PATTERN` by comparing the classes of adjacent characters."""
    class_cache: dict[int, int] = {}

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = strings_to_buffers(texts)
        characters = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        code_points = [*range(128), *np.unique(characters[characters >= 128]).tolist()]
        class_cache.update(
            {
                code: classify(chr(code))
                for code in code_points
                if code not in class_cache
            }
        )
        table = np.zeros(code_points[-1] + 1, np.uint8)
        table[code_points] = [class_cache[code] for code in code_points]
        byte_pos = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        boundaries = byte_pos[
            _find_boundaries(
                characters, table.take(characters), np.searchsorted(byte_pos, offsets)
            )
        ]
        return buffers_to_strings(data.copy(), boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    return split


def _find_boundaries(
    characters: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the character offsets where matches of the standard pattern start or end, including the final offset."""
    is_text_boundary = np.zeros(len(characters) + 1, bool)
    is_text_boundary[text_offsets] = True
    same_text = ~is_text_boundary[1:-1]
    is_whitespace = classes == BLANK
    # The last whitespace character before non-whitespace is its own pre-token, but a plain space prefixes the next one.
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & same_text
    is_prefix_space = is_last_whitespace & (characters[:-1] == ord(" "))
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & ~is_prefix_space
    is_boundary[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero((characters == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[characters[positions + offset] == ord(letter)]
        is_boundary[positions + 1], is_boundary[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_boundary)
