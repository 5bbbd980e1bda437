"""Counts and rankings of individual hashtags.

A row's tags are its distinct lower-cased hashtags. The ``theme`` of a filtered feed is the keyword used to
select its posts, so hashtags that contain it are uninformative and are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    lower,
    unix_date,
)

from feedloom.functions import clock, text
from feedloom.functions.posts import (
    has_origin_country,
    is_geo_tagged,
    place_field,
    post_text,
)
from feedloom.operators import ranking
from feedloom.workspace import materialize_measured

# The keyword that the hashtag feed is filtered on.
THEME = "america"

_ALL_ROWS_KEY = ""


def explode_tags() -> Column:
    """Explode a post's tags into one row each, as ``tag``."""
    return explode(text.extract_hashtags(post_text())).alias("tag")


def is_off_theme(hashtag: Column, theme: str) -> Column:
    """Check that a hashtag does not contain the theme, ignoring case."""
    return ~lower(hashtag).contains(theme.lower())


def count_off_theme_hashtags(posts: DataFrame, theme: str = THEME) -> DataFrame:
    """Count occurrences of each off-theme hashtag, exactly as written, most frequent first."""
    return ranking.count_values(
        _explode_raw_hashtags(posts).filter(is_off_theme(col("Hashtags"), theme))
    )


def count_cooccurring_hashtags(posts: DataFrame, tag: str) -> DataFrame:
    """Count the other hashtags, as written, in posts containing ``tag`` (ignoring case), most frequent first."""
    hashtags = _explode_raw_hashtags(posts.filter(text.has_token(post_text(), tag)))
    return ranking.count_values(hashtags.filter(lower("Hashtags") != lower(lit(tag))))


def _explode_raw_hashtags(posts: DataFrame) -> DataFrame:
    return posts.select(
        explode(text.extract_hashtag_tokens(post_text())).alias("Hashtags")
    )


def compute_lift(
    feed: DataFrame, sample: DataFrame, theme: str = THEME, min_rows: int = 3
) -> DataFrame:
    """Compute each tag's lift: its frequency in the filtered ``feed`` relative to the ``sample``.

    Add-one smoothing of the sample counts keeps the lift finite for tags missing from the sample. An empty
    sentinel tag is appended to every row to count the size of both feeds, so the text is scanned only once.
    """
    combined = feed.select(post_text(), lit(True).alias("in_feed")).union(
        sample.select(post_text(), lit(False))
    )
    tags = array_append(
        coalesce(text.extract_hashtags(col("text")), array()), _ALL_ROWS_KEY
    )
    counts, totals = materialize_measured(
        combined.filter(col("text").isNotNull())
        .select("in_feed", explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(
            count_if("in_feed").alias("feed_rows"),
            count_if(~col("in_feed")).alias("sample_rows"),
        )
        .filter(col("feed_rows") >= min_rows),
        "tag-counts",
        feed=F.max("feed_rows"),
        sample=F.max("sample_rows"),
    )
    feed_frequency = col("feed_rows") / lit(totals["feed"])
    sample_frequency = (col("sample_rows") + 1) / (lit(totals["sample"]) + 1)
    is_eligible_tag = (col("tag") != _ALL_ROWS_KEY) & is_off_theme(col("tag"), theme)
    return counts.filter(is_eligible_tag).withColumn(
        "lift", feed_frequency / sample_frequency
    )


def get_top_tags_by_country(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tags by row count for each country."""
    geo_posts = posts.filter(is_geo_tagged() & has_origin_country())
    counts = (
        geo_posts.select(place_field("country").alias("country"), explode_tags())
        .groupBy("country", "tag")
        .count()
    )
    return ranking.top_n_per_group(
        counts, "country", ranking.count_desc_order("tag"), limit
    )


def find_trending_tags(
    posts: DataFrame, limit: int = 10, lookback_days: int = 7, min_rows: int = 3
) -> DataFrame:
    """Return each day's top tags, scored as count / (1 + mean daily count over the preceding ``lookback_days``)."""
    daily_tags = posts.filter(col("created_at").isNotNull()).select(
        clock.utc_date("created_at").alias("day"), explode_tags()
    )
    lookback_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    scored = (
        daily_tags.groupBy("day", "tag")
        .count()
        .withColumn(
            "prior_count", coalesce(F.sum("count").over(lookback_window), lit(0))
        )
        .filter(col("count") >= min_rows)
        .withColumn(
            "score", lookback_days * col("count") / (lookback_days + col("prior_count"))
        )
    )
    return ranking.top_n_per_group(
        scored, "day", [desc("score"), *ranking.count_desc_order("tag")], limit
    )
