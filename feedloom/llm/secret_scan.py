"""Detect and redact credentials using three regex patterns and a randomness score.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are trained on labelled
samples. Each long run of key characters is scored by the log-likelihood ratio of the two models.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    concat,
    explode,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    stack,
    substring,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from feedloom.llm.batches import annotate, sanitized_text
from feedloom.llm.spans import replace_spans
from feedloom.llm.words import Words, make_split_table

# Secret kind -> (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)
REDACTED = "[SECRET]"

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
# Weights for the trigram, bigram, unigram and uniform estimates.
INTERPOLATION_WEIGHTS = (0.5, 0.25, 0.2, 0.05)

# The space is the start-of-string padding symbol.
_ALPHABET = " " + KEY_CHARACTERS
_BYTE_TO_SYMBOL = np.array([max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)])
_NON_KEY_SPLIT_TABLE = make_split_table(np.flatnonzero(_BYTE_TO_SYMBOL == 0).tolist())


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log ratios: log P(third | first two) for random strings minus the same for identifiers."""

    log_ratios: np.ndarray

    def peak(self, token: bytes, window_size: int) -> float:
        """Return the highest mean log-likelihood ratio over any ``window_size`` consecutive characters of a token."""
        symbols = _BYTE_TO_SYMBOL[np.frombuffer(b"  " + token, np.uint8)]
        sums = np.concatenate(
            [
                [0],
                np.cumsum(
                    self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]],
                    dtype=float,
                ),
            ]
        )
        return (sums[window_size:] - sums[:-window_size]).max() / window_size


def train(samples: DataFrame) -> RandomnessModel:
    """Fit the model on character trigram counts from ``samples`` (sample, is_random), ignoring rows with nulls.

    The collected counts have at most two rows for each of the 68**3 trigrams. Unless both labels are present,
    the model classifies nothing as random.
    """
    padded = concat(
        lit("  "), regexp_replace("sample", f"[^{re.escape(KEY_CHARACTERS)}]", "  ")
    )
    trigrams = explode(regexp_extract_all(padded, lit(r"(?=(..\S))"), 1)).alias(
        "triple"
    )
    counts_df = (
        samples.dropna(subset="is_random")
        .select("is_random", trigrams)
        .groupBy("is_random", "triple")
        .count()
    )
    label, trigram, count = counts_df.toArrow().columns
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    symbols = _BYTE_TO_SYMBOL[
        np.frombuffer("".join(trigram.to_pylist()).encode(), np.uint8)
    ].reshape(-1, 3)
    counts[(label.to_numpy().astype(int), *symbols.T)] = count.to_numpy()
    identifier_counts, random_counts = counts
    log_ratios = np.log(
        _compute_transition_probabilities(random_counts)
        / _compute_transition_probabilities(identifier_counts)
    ) * (identifier_counts.any() and random_counts.any())
    return RandomnessModel(log_ratios.astype(np.float32))


def generate_training_samples(
    docs: DataFrame, max_documents: int = 1000, max_identifiers: int = 20_000
) -> DataFrame:
    """Generate labelled samples from an unlabelled corpus, sampling at most ``max_documents`` ids by hash.

    Each three-word phrase yields an identifier in a common naming style, so the corpus's own languages are
    labelled non-random, as are a few placeholders like ``XXXXXXXX``. The phrase's SHA-256 digest, in a common
    key encoding, yields a random string.
    """
    sampled_hashes = (
        docs.select(xxhash64("doc_id").alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(max_documents)
    )
    texts = docs.select(xxhash64("doc_id").alias("lot"), "text").join(
        broadcast(sampled_hashes), "lot", "left_semi"
    )
    word_pattern = "(?:[A-Za-z]++|[0-9]++)"
    phrase_pattern = f"(?<![A-Za-z0-9]){word_pattern}(?:[^A-Za-z0-9]++{word_pattern}){{2}}(?![A-Za-z0-9])"
    phrases = texts.select(
        explode(regexp_extract_all(sanitized_text(), lit(phrase_pattern), 0)).alias(
            "phrase"
        )
    )
    candidates = phrases.filter(length("phrase") <= 80).distinct()
    sampled_phrases = candidates.orderBy(xxhash64("phrase"), "phrase").limit(
        max_identifiers
    )

    def choose_by_hash(*options: Column) -> Column:
        return array(*options)[pmod(F.hash("phrase"), lit(len(options)))]

    digest = substring(sha2("phrase", 256), 1, 48)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    key = choose_by_hash(
        digest, upper(digest), base64, url_safe, base62, upper(base62), lower(base62)
    )

    spaced = regexp_replace("phrase", "[^A-Za-z0-9]+", " ")
    styles = [
        translate(lower(spaced), " ", separator) for separator in ("_", "-", "/", "")
    ]
    styles += [translate(upper(spaced), " ", "_"), translate(initcap(spaced), " ", "")]
    is_placeholder = pmod(xxhash64("phrase"), lit(50)) == 0
    identifier = when(is_placeholder, repeat(left(url_safe, lit(1)), 8)).otherwise(
        choose_by_hash(*styles)
    )
    return sampled_phrases.select(
        stack(lit(2), identifier, lit(False), key, lit(True)).alias(
            "sample", "is_random"
        )
    )


def scan(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    threshold: float = 1.0,
) -> DataFrame:
    """Add ``secrets``: the (kind, start, end) of every finding, sorted by start, then in :data:`SECRET_KINDS` order.

    Matches of one pattern are leftmost and non-overlapping, but different kinds may overlap. A run of key characters
    is ``random`` if any window of ``min_length`` characters has a mean log-likelihood ratio above ``threshold``, so a
    readable prefix does not hide a key. A text with no findings gets an empty list.

    Each finding also has a ``match_start``. For an assignment, it is the offset of the keyword, while ``start`` is
    the offset of the value. For the other kinds the two are equal. Offsets refer to the full text.
    """

    def find_secrets(texts: pa.Array) -> list:
        findings: list[list[tuple[str, int, int, int]]] = [
            [] for _ in range(len(texts))
        ]
        for kind, (pattern, min_secret_length) in PATTERNS.items():
            # Prefilter with Arrow's regex engine so the slower search for offsets runs only on the few matching texts.
            for text_idx in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                for match in re.finditer(pattern, texts[text_idx].as_py(), re.ASCII):
                    if len(match[match.lastindex]) >= min_secret_length:
                        findings[text_idx].append(
                            (kind, *match.span(match.lastindex), match.start())
                        )
        tokens = Words(texts, _NON_KEY_SPLIT_TABLE)
        candidate_idx = np.flatnonzero(np.diff(tokens.bounds) > min_length)
        random_idx = candidate_idx[
            [
                model.peak(tokens.phrase(i, 1), min_length) > threshold
                for i in candidate_idx
            ]
        ]
        for text_idx, start, end in zip(
            tokens.text[random_idx], *tokens.spans(random_idx, random_idx)
        ):
            findings[text_idx].append((RANDOM_KIND, start, end, start))
        return [[sorted(spans, key=lambda span: span[1]) for spans in findings]]

    return annotate(
        docs,
        find_secrets,
        "secrets array<struct<kind:string,start:bigint,end:bigint,match_start:bigint>>",
    )


def redact(
    docs: DataFrame, model: RandomnessModel, replacement: str = REDACTED
) -> DataFrame:
    """Run :func:`scan` and replace each secret in ``text`` with ``replacement``. Offsets refer to the original text."""
    return scan(docs, model).withColumn("text", replace_spans("secrets", replacement))


def _compute_transition_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Compute the interpolated P(third | first two), backing off to the next shorter context for unseen ones."""
    estimates = [np.full(len(_ALPHABET), 1 / len(KEY_CHARACTERS))]
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        totals = counts.sum(axis=-1, keepdims=True)
        estimates.append(
            np.where(totals > 0, counts / np.maximum(totals, 1), estimates[-1])
        )
    return sum(
        weight * estimate
        for weight, estimate in zip(INTERPOLATION_WEIGHTS, reversed(estimates))
    )
