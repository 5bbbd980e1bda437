"""Score toxicity as expected severity using ordinal regression on sparse text features.

Features are hashed words and word prefixes; the prefixes group inflected forms of an insult. There is no built-in
word list: features are selected from the labels. Weights are non-negative, so benign words cannot offset
toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count_if,
    desc,
    inline,
    sqrt,
    xxhash64,
)

from feedloom.llm import ordinal
from feedloom.llm.batches import (
    annotate,
    strings_to_buffers,
    build_struct_lists,
    row_key,
)
from feedloom.llm.words import RangeHashes, Words
from feedloom.workspace import materialize

PREFIX_BYTES = (5, 6, 7, 8)
# Texts with the same MinHash over shingles of this many words are treated as duplicates.
FAMILY_WORDS = 5
# Minimum z-score for a candidate feature: texts containing it must reach some grade at more than twice the
# baseline odds, by this many standard errors.
MIN_ASSOCIATION = 3.0
MAX_GRADES = 32


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected features and the ordinal regression fitted on them."""

    features: np.ndarray
    regression: ordinal.OrdinalModel


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int | None = None,
) -> ToxicityModel:
    """Train on the documents in ``labels`` (doc_id, grade), where 0 is harmless and higher grades are more toxic.

    Training uses at most ``max_examples`` documents, sampled by id hash, and every feature associated with high
    grades, or the top ``max_features`` if set.
    Labels containing nulls are dropped, and the highest grade is used when an id has several.
    Exact duplicates and most near-duplicates count once, so harmless words in a widely copied toxic text do not
    become toxicity signals. With no labelled documents, the model predicts severity 0 for every text.
    """
    examples = materialize(_sample_examples(docs, labels, max_examples), "examples")
    grade_counts = dict(
        examples.groupBy("grade").count().orderBy("grade").take(MAX_GRADES + 1)
    )
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"the labels have more than {MAX_GRADES} different grades")
    features = (
        _select_features(examples, grade_counts, max_features)
        if len(grade_counts) > 1
        else np.zeros(0, np.int64)
    )

    def vectorize_batch(texts: pa.Array) -> list:
        batch_matrix = _build_design_matrix(texts, features)
        return [
            build_struct_lists(
                batch_matrix.row,
                len(texts),
                column=batch_matrix.column,
                value=batch_matrix.value,
            )
        ]

    vectorized = annotate(
        examples, vectorize_batch, "cells array<struct<column:int,value:double>>"
    ).drop("text")
    sample = vectorized.orderBy("family", "grade").limit(max_examples).toArrow()
    cells = sample["cells"].combine_chunks()
    coo_arrays = [
        array.to_numpy()
        for array in (cells.value_parent_indices(), *cells.flatten().flatten())
    ]
    matrix = ordinal.SparseRows((len(sample), len(features)), *coo_arrays)
    return ToxicityModel(features, ordinal.fit(matrix, sample["grade"].to_numpy()))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (most likely grade) and ``toxic`` (severity >= ``threshold``).

    The full text is scored. Texts with no letters get severity and grade 0. Ties between equally likely grades
    resolve to the lower one.
    """
    grades = model.regression.grades

    def score_batch(texts: pa.Array) -> tuple:
        probabilities = model.regression.probabilities(
            _build_design_matrix(texts, model.features)
        )
        has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        severity = (probabilities * grades).sum(axis=1) * has_letters
        return (
            severity,
            grades[probabilities.argmax(axis=1)] * has_letters,
            severity >= threshold,
        )

    return annotate(docs, score_batch, "severity double, grade int, toxic boolean")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents as (family, grade, text), deduplicated by MinHash (``family``) and grade."""

    def compute_minhashes(texts: pa.Array) -> list:
        words = Words.of_letters(texts)
        shingle_starts, hashes = words.windows(FAMILY_WORDS)
        minhashes = np.full(len(texts), np.iinfo(np.uint64).max)
        np.minimum.at(minhashes, words.text[shingle_starts], hashes)
        word_counts = words.counts
        for text_idx in np.flatnonzero(word_counts < FAMILY_WORDS):
            minhashes[text_idx] = xxhash.xxh64_intdigest(
                words.phrase(words.firsts[text_idx], word_counts[text_idx])
            )
        return [minhashes.view(np.int64)]

    doc_labels = (
        labels.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = annotate(
        docs.select("doc_id", "text").join(broadcast(sampled), "doc_id"),
        compute_minhashes,
        "family bigint",
    )
    row_number = F.row_number().over(
        Window.partitionBy("family", "grade").orderBy(row_key())
    )
    return (
        labelled.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("family", "grade", "text")
    )


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], max_features: int | None
) -> np.ndarray:
    """Select features whose texts reach some grade significantly more often than the examples overall."""

    def extract_features(texts: pa.Array) -> list:
        text_idx, feature_hashes, _ = _count_features(Words.of_letters(texts))
        return [build_struct_lists(text_idx, len(texts), feature=feature_hashes)]

    def compute_z_score(min_grade: int) -> Column:
        base_rate = sum(
            count for grade, count in grade_counts.items() if grade >= min_grade
        ) / sum(grade_counts.values())
        # A pseudocount of 2 in the denominator penalizes features that occur in only one text.
        std_error = sqrt((F.count("*") + 2) * base_rate * (1 - base_rate))
        doubled_odds_rate = 2 * base_rate / (1 + base_rate)
        return (
            count_if(col("grade") >= min_grade) - F.count("*") * doubled_odds_rate
        ) / std_error

    occurrences = annotate(
        examples, extract_features, "uses array<struct<feature:int>>"
    ).select("grade", inline("uses"))
    association = array_max(F.array(*map(compute_z_score, list(grade_counts)[1:])))
    selected = occurrences.groupBy("feature").agg(association.alias("association"))
    selected = selected.filter(col("association") >= MIN_ASSOCIATION)
    if max_features is not None:
        selected = selected.orderBy(desc("association"), "feature").limit(max_features)
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy()).astype(
        np.int64
    )


def _count_features(
    words: Words, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, 31-bit feature hash, count) arrays sorted by text, limited to ``vocabulary`` if given."""
    distinct_words, text_idx, word_idx, word_counts = words.bags()
    data, offsets = strings_to_buffers(distinct_words)
    # Offsets of each word's start, prefix ends and end. A prefix that covers the whole word counts as the word.
    bounds = np.minimum(
        offsets[:-1, None] + [0, *PREFIX_BYTES, max(len(data), *PREFIX_BYTES)],
        offsets[1:, None],
    )
    hashes = RangeHashes(data, bounds.ravel())
    starts = np.arange(0, bounds.size, bounds.shape[1])
    keys, counts = [], []
    for i in range(1, bounds.shape[1]):
        features = (hashes.between(starts, starts + i) >> np.uint64(33)).astype(
            np.int64
        )
        is_new_prefix = bounds[:, i] > bounds[:, i - 1]
        mask = (
            is_new_prefix
            if vocabulary is None
            else is_new_prefix & np.isin(features, vocabulary)
        )[word_idx]
        keys.append(text_idx[mask] << 32 | features[word_idx[mask]])
        counts.append(word_counts[mask])
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return (
        unique_keys >> 32,
        unique_keys & 0xFFFFFFFF,
        np.bincount(inverse, np.concatenate(counts)),
    )


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> ordinal.SparseRows:
    """Build the sparse feature matrix, with the square root of each feature's frequency as its value.

    Frequencies are per 100 words, smoothed by adding 100 to each text's word count, and capped at 2.
    """
    words = Words.of_letters(texts)
    text_idx, feature_hashes, counts = _count_features(words, features)
    values = np.sqrt(np.minimum(100 * counts / (words.counts[text_idx] + 100), 2))
    return ordinal.SparseRows(
        (len(texts), len(features)),
        text_idx,
        np.searchsorted(features, feature_hashes),
        values,
    )
