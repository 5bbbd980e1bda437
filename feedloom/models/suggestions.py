"""Suggest hashtags for a post based on word and hashtag co-occurrence in earlier posts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    explode,
    lit,
    size,
    sort_array,
)

from feedloom.functions import clock, text
from feedloom.functions.posts import post_text
from feedloom.models import classifier
from feedloom.operators import hashtags, loads, ranking
from feedloom.workspace import materialize

_LINE_KEYS = ["folder", "file_name", "line_no"]


def suggest_for_recent_posts(
    posts: DataFrame,
    theme: str = hashtags.THEME,
    num_candidates: int = 50,
    num_suggestions: int = 5,
    holdout: timedelta = clock.WEEK,
    max_weights: int = classifier.MAX_WEIGHTS,
) -> DataFrame:
    """Train on lines that landed before the ``holdout`` period and suggest tags for the lines within it.

    Candidates are limited to the most frequent off-theme tags. Each holdout line containing a candidate is
    returned with its ``actual`` candidate tags and the ``suggested`` tags for evaluation.
    """
    cutoff = clock.timestamp_literal(
        loads.compute_cutoff_time(posts, "landed_at", holdout)
    )
    lines = (
        posts.filter(post_text().contains("#"))
        .select(*_LINE_KEYS, "landed_at", post_text())
        .distinct()
    )
    lines = lines.select(
        *_LINE_KEYS,
        (col("landed_at") < cutoff).alias("for_training"),
        text.extract_hashtags(col("text")).alias("tags"),
        array_distinct(text.extract_prose_words(col("text"))).alias("terms"),
    )
    lines = materialize(lines, "tagged-lines")
    examples = lines.filter("for_training").select(
        "terms", explode("tags").alias("label")
    )
    tag_counts = ranking.count_values(
        examples.select("label").filter(hashtags.is_off_theme(col("label"), theme))
    )
    labels = [row.label for row in tag_counts.take(num_candidates)]

    actual = sort_array(array_intersect("tags", lit(labels).cast("array<string>")))
    holdout_lines = (
        lines.filter(~col("for_training"))
        .withColumn("actual", actual)
        .filter(size("actual") > 0)
    )
    if not labels:
        return holdout_lines.select(
            *_LINE_KEYS, "actual", col("actual").alias("suggested")
        )
    model = classifier.fit(
        examples.filter(col("label").isin(labels)), labels, True, max_weights
    )
    suggested = classifier.top_labels(labels, num_suggestions)
    return model.transform(holdout_lines).select(
        *_LINE_KEYS, "actual", suggested.alias("suggested")
    )
