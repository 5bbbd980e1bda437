"""Encode a stream of texts as token ids using the ``tokenizers`` library."""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedloom.llm import pretokens
from feedloom.llm.batches import strings_to_buffers, lengths_to_offsets, iter_slices

BLOCK_BYTES = 24 << 20

# Byte-level vocabularies map these bytes to the Latin-1 characters with the same code point, and the remaining
# bytes to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Tokenize (doc_id, text) batches using ``tokenizer_json``, yielding doc_ids and token ids in input order.

    No special tokens are added, and any in the input are encoded as plain text. Truncation and padding are disabled.
    A plain byte-level tokenizer runs once per distinct word in a block; any other runs once per text.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(json.loads(tokenizer_json)):
        splitter = pretokens.make_standard_splitter(
            lambda character: _infer_unicode_class(character, tokenizer)
        )
        for block in pretokens.iter_blocks(batches, splitter, BLOCK_BYTES):
            for row_slice, ids in pretokens.assemble_token_ids(
                block.lengths, block.slots, _encode_words(block.words, tokenizer)
            ):
                yield block.doc_ids[row_slice], ids
        return
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            encodings = tokenizer.encode_batch_fast(
                batch["text"][row_slice].to_pylist(), add_special_tokens=False
            )
            yield batch["doc_id"][row_slice], pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer only splits on the standard byte-level regex and applies merges to each piece."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _infer_unicode_class(character: str, tokenizer: Tokenizer) -> int:
    """Infer a character's class under the library's own Unicode version.

    The class is that of the probe character the pre-tokenizer groups it with.
    """
    for char_class, probe in (
        (pretokens.LETTER, "a"),
        (pretokens.NUMBER, "1"),
        (pretokens.OTHER, "!"),
    ):
        if len(tokenizer.pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
            return char_class
    return pretokens.BLANK


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    byte_to_unicode = np.arange(256, dtype="<u2")
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_to_unicode[unprintable] = 256 + np.arange(len(unprintable))
    data, offsets = strings_to_buffers(words)
    mapped_text = byte_to_unicode[data].tobytes().decode("utf-16-le")
    boundaries = offsets.tolist()
    tokenize = tokenizer.model.tokenize
    ids = []
    counts = []
    for start, end in zip(boundaries, boundaries[1:]):
        tokens = tokenize(mapped_text[start:end])
        counts.append(len(tokens))
        ids += [token.id for token in tokens]
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), np.array(ids, np.int32))
