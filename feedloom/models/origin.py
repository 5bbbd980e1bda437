"""Predict a post's country of origin with a classifier trained on the small geo-tagged subset."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, concat_ws, lit, struct

from feedloom.functions import clock, text
from feedloom.functions.posts import (
    has_origin_country,
    is_geo_tagged,
    origin_country,
    post_text,
)
from feedloom.models import classifier
from feedloom.operators import loads
from feedloom.workspace import materialize

# Sanity limit, far above the real number of countries. Exceeding it means the country field holds other data.
MAX_COUNTRIES = 2000

_LINE_KEYS = ["folder", "file_name", "line_no"]


def train(
    posts: DataFrame,
    max_countries: int = MAX_COUNTRIES,
    max_weights: int = classifier.MAX_WEIGHTS,
) -> PipelineModel | None:
    """Fit a model on the words and language of posts with a known origin, or return None if there are none.

    Raises ``ValueError`` if there are more than ``max_countries`` distinct origins.
    """
    geo_tagged_posts = posts.filter(
        is_geo_tagged() & has_origin_country() & post_text().isNotNull()
    )
    lines = geo_tagged_posts.select(
        *_LINE_KEYS,
        struct("data.text", "data.lang").alias("data"),
        origin_country().alias("label"),
    )
    examples = materialize(
        lines.distinct().select(_terms().alias("terms"), "label"), "origin-examples"
    )
    countries = sorted(
        row.label for row in examples.select("label").distinct().take(max_countries + 1)
    )
    if len(countries) > max_countries:
        raise ValueError(
            f"the places name more than {max_countries} countries; raise max_countries to go on"
        )
    return (
        classifier.fit(examples, countries, max_weights=max_weights)
        if countries
        else None
    )


def predict(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return the ``predicted`` origin and, if known, the ``actual`` origin of each distinct line with text."""
    inputs = posts.filter(post_text().isNotNull()).select(
        *_LINE_KEYS, origin_country().alias("actual"), _terms().alias("terms")
    )
    predictions = (
        model.transform(inputs)
        if model
        else inputs.withColumn("predicted", lit(None).cast("string"))
    )
    return predictions.select(*_LINE_KEYS, "actual", "predicted").distinct()


def split(
    posts: DataFrame, holdout: timedelta = clock.WEEK
) -> tuple[DataFrame, DataFrame]:
    """Split posts into a training set (known origin, landed before the ``holdout`` period) and the remainder."""
    cutoff = clock.timestamp_literal(
        loads.compute_cutoff_time(posts, "landed_at", holdout)
    )
    is_training = has_origin_country() & (col("landed_at") < cutoff)
    return posts.filter(is_training), posts.filter(~is_training.eqNullSafe(True))


def _terms() -> Column:
    language_token = concat_ws("", lit("lang:"), "data.lang")
    return concat(text.words(post_text()), array(language_token))
