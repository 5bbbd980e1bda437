"""Naive Python reference implementations of the operators."""

import base64
import hashlib
import re
import string
from collections import Counter

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from feedloom.llm.pretokens import STANDARD_PATTERN
from feedloom.llm.tables import resolve_tokenizer_path

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def windows(tokens: list[str], ngram_size: int) -> list[tuple]:
    return list(zip(*(tokens[start:] for start in range(ngram_size))))


def base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        i + offset
        for i, ngram in enumerate(windows(tokens, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text.translate(_LOWER))
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def benchmark_overlap(
    text: str | None, items: list[tuple], ngram_size: int = 10
) -> tuple[int, int, list[str]]:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(_LOWER)
        )

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(ngram_size, len(tokenize(item_text)))
        item_ngrams = set(windows(tokenize(item_text), size))
        starts = [
            i for i, ngram in enumerate(windows(tokens, size)) if ngram in item_ngrams
        ]
        matched_positions.update(
            start + offset for start in starts for offset in range(size)
        )
        matched_ids.update([str(item_id)] if starts and item_id is not None else [])
    return len(tokens), len(matched_positions), sorted(matched_ids)


def fingerprint(text: str | None, ngram_size: int = 4) -> int:
    tokens = words(text)
    hashes = [
        xxhash.xxh64(" ".join(ngram).encode(), seed=42).intdigest()
        for ngram in windows(tokens, min(ngram_size, len(tokens)))
    ]
    values = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(values & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the smallest index in each unsigned fingerprint's connected component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(fingerprints), -1)
    for root in range(len(values)):
        stack = [root] if labels[root] < 0 else []
        while stack:
            neighbours = np.flatnonzero(
                (np.bitwise_count(values ^ values[stack.pop()]) <= max_distance)
                & (labels < 0)
            )
            labels[neighbours] = root
            stack += neighbours.tolist()
    return labels.tolist()


def repeated_word_positions(texts: list[str | None], ngram_size: int) -> list[set[int]]:
    """Return the word positions in each text covered by an n-gram that also occurs in an earlier text."""
    seen, positions = set(), []
    for text in texts:
        hashes = list(map(hash, windows(words(text), ngram_size)))
        positions.append(
            {
                i + offset
                for i, h in enumerate(hashes)
                if h in seen
                for offset in range(ngram_size)
            }
        )
        seen.update(hashes)
    return positions


def load_tiktoken_encoding(
    name: str, pattern: str = STANDARD_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(texts: list[str | None], name: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
