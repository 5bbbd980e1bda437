"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over the character n-grams of words, and each document as a mixture
of languages. Expectation-maximisation estimates the proportions, and a language is added to the mixture
only if it improves the likelihood by more than a penalty (following Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedloom.llm.batches import (
    annotate,
    strings_to_buffers,
    build_struct_lists,
    iter_slices,
    sanitized_text,
)
from feedloom.llm.words import SPACE, Words

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into 2**17 buckets, so a model takes 0.5 MB per language regardless of corpus size.
BUCKET_BITS = 17
MAX_LANGUAGES = 256
# Weight of the cross-language mean in each language's distribution, to handle unseen n-grams.
SMOOTHING = 0.002
# Lower bound on a word's relative likelihood, since names and loanwords occur in every language.
MIN_WORD_ODDS = 1e-4
EM_STEPS = 12

_NUM_BUCKETS = 1 << BUCKET_BITS
_CHARS_PER_BATCH = 1 << 16
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and bucket log probabilities. An extra sentinel bucket represents no n-gram."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a (language, word) matrix of likelihoods, relative to each word's most likely language."""
        scores = np.zeros((len(self.languages), len(words)))
        for buckets, word_ids in _iter_ngram_buckets(words):
            sums = [
                np.bincount(word_ids - word_ids[0], row[buckets].sum(axis=0))
                for row in self.log_probabilities
            ]
            scores[:, word_ids[0] : word_ids[-1] + 1] += sums
        # Each letter is counted once per n-gram length.
        return np.maximum(
            np.exp((scores - scores.max(axis=0)) / MAX_NGRAM_LENGTH), MIN_WORD_ODDS
        ).astype(np.float32)


def train(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on the documents with a non-null ``lang``. If there are none, the model is empty."""
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = list(doc_counts)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                totals[languages.index(lang.as_py())] += sum(
                    _count_ngrams(texts[rows]) for rows in iter_slices(texts)
                )
        for lang_id, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": lang_id * _NUM_BUCKETS + seen, "count": counts[seen]}
            )

    cells = (
        labelled.mapInArrow(count_partition_ngrams, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING * frequencies.sum(
        axis=0
    ) / max(len(languages), 1)
    log_probabilities = np.pad(
        np.log(np.where(smoothed > 0, smoothed, 1)), ((0, 0), (0, 1))
    )
    return LanguageModel(
        languages,
        np.log([n / sum(doc_counts.values()) for n in doc_counts.values()]),
        log_probabilities,
    )


def detect_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_languages: int | None = None,
    penalty: float = 8.0,
    word_penalty: float = 0.02,
) -> DataFrame:
    """Add ``languages``, a list of (lang, share) by descending share, and its top entry as ``lang_pred`` and ``score``.

    Each additional language must improve the log likelihood by ``penalty`` plus ``word_penalty`` per word.
    A text may be assigned all of the model's languages unless ``max_languages`` is set.
    Detection uses the full text and no other column. Ties go to the language that sorts first. If the text is null
    or has no letters, or the model is empty, the result is an empty list, ``und`` and a score of 0.
    """
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    num_candidates = len(model.languages[:max_languages])

    def detect_batch(texts: pa.Array) -> tuple:
        ranked = np.full((len(texts), max(num_candidates, 1)), len(model.languages))
        shares = np.zeros(ranked.shape)
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if num_candidates and len(valid_rows):
            words, text_ids, word_ids, counts = Words.of_letters(
                texts.take(valid_rows)
            ).bags()
            likelihoods = model.word_likelihoods(words)
            candidates = _rank_languages(
                likelihoods, model.log_priors, text_ids, word_ids, counts
            )[:num_candidates]
            penalties = penalty + word_penalty * np.bincount(text_ids, counts)
            candidate_shares = _select_mixtures(
                likelihoods, candidates, text_ids, word_ids, counts, penalties
            )
            order = np.argsort(-candidate_shares, axis=0, kind="stable")
            ranked[valid_rows] = np.take_along_axis(candidates, order, 0).T
            shares[valid_rows] = np.take_along_axis(candidate_shares, order, 0).T
        nonzero = np.nonzero(shares)
        mixtures = build_struct_lists(
            nonzero[0],
            len(texts),
            lang=labels.take(ranked[nonzero]),
            share=shares[nonzero],
        )
        return labels.take(ranked[:, 0]), shares[:, 0], mixtures

    return annotate(
        docs,
        detect_batch,
        "lang_pred string, score double, languages array<struct<lang:string,share:double>>",
    )


def _iter_ngram_buckets(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-gram hash buckets and the word index of each position.

    Buckets are indexed by n-gram length and start position in the space-padded words.
    """
    text = " " + strings_to_buffers(words)[0].tobytes().decode()
    word_offset = 0
    for start in range(0, len(text) - 1, _CHARS_PER_BATCH):
        size = min(_CHARS_PER_BATCH, len(text) - 1 - start)
        chunk = text[start : start + size + MAX_NGRAM_LENGTH].ljust(
            size + MAX_NGRAM_LENGTH
        )
        characters = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.zeros(size, np.uint32)
        within_word = np.ones(size, bool)
        buckets = np.empty((MAX_NGRAM_LENGTH, size), np.intp)
        for length in range(MAX_NGRAM_LENGTH):
            last_chars = characters[length : length + size]
            hashes = ((hashes ^ (hashes >> 15)) + last_chars) * _HASH_FACTOR
            buckets[length] = np.where(
                within_word, hashes >> (32 - BUCKET_BITS), _NUM_BUCKETS
            )
            if length:
                within_word &= last_chars != SPACE
        word_ids = word_offset + np.cumsum(characters[:size] == SPACE) - 1
        word_offset = word_ids[-1] + 1
        yield buckets, word_ids


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    words, _, word_ids, counts = Words.of_letters(texts).bags()
    word_counts = np.bincount(word_ids, counts)
    totals = np.zeros(_NUM_BUCKETS + 1)
    for buckets, ngram_word_ids in _iter_ngram_buckets(words):
        totals += np.bincount(
            buckets.ravel(),
            np.tile(word_counts[ngram_word_ids], MAX_NGRAM_LENGTH),
            len(totals),
        )
    return totals[:_NUM_BUCKETS].astype(np.int64)


def _rank_languages(
    likelihoods: np.ndarray,
    log_priors: np.ndarray,
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Rank languages per text: the best single language, then the rest by expected word count in a uniform mixture."""
    scores = (
        np.stack(
            [
                np.bincount(text_ids, counts * row[word_ids])
                for row in np.log(likelihoods)
            ]
        )
        + log_priors[:, None]
    )
    expected_words = np.stack(
        [
            np.bincount(text_ids, counts * row[word_ids])
            for row in likelihoods / likelihoods.sum(axis=0)
        ]
    )
    np.put_along_axis(expected_words, scores.argmax(axis=0)[None], np.inf, 0)
    return np.argsort(-expected_words, axis=0, kind="stable")


def _select_mixtures(
    likelihoods: np.ndarray,
    candidates: np.ndarray,
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    counts: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return each candidate's share per text, adding candidates while the log likelihood gain exceeds the penalty."""
    shares = np.zeros(candidates.shape)
    shares[0] = 1
    best_scores = np.bincount(
        text_ids, counts * np.log(likelihoods[candidates[0, text_ids], word_ids])
    )
    active = np.ones(len(penalties), bool)
    for size in range(2, len(candidates) + 1):
        active_ids = np.flatnonzero(active)
        word_mask = active[text_ids]
        if not len(active_ids):
            break
        word_likelihoods = likelihoods[
            candidates[:size, text_ids[word_mask]], word_ids[word_mask]
        ]
        new_shares, scores = _fit_mixture_em(
            word_likelihoods, counts[word_mask], np.bincount(text_ids)[active_ids]
        )
        improved = active[active_ids] = (
            scores > best_scores[active_ids] + penalties[active_ids]
        )
        shares[:size, active_ids[improved]], best_scores[active_ids[improved]] = (
            new_shares[:, improved],
            scores[improved],
        )
    return shares


def _fit_mixture_em(
    likelihoods: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture proportions and log likelihood after EM. ``lengths`` counts its distinct words."""
    starts = np.cumsum(lengths) - lengths
    joint = likelihoods = np.ascontiguousarray(likelihoods, np.float64)
    for _ in range(EM_STEPS):
        expected_words = np.add.reduceat(
            joint * (counts / joint.sum(axis=0)), starts, axis=1
        )
        shares = expected_words / expected_words.sum(axis=0)
        joint = likelihoods * np.repeat(shares, lengths, axis=1)
    return shares, np.add.reduceat(counts * np.log(joint.sum(axis=0)), starts)
