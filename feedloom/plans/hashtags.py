"""Jobs that analyze hashtags and their co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from feedloom.functions.posts import post_text
from feedloom.operators import cooccurrence, feeds, hashtags
from feedloom.operators.hashtags import THEME
from feedloom.plans.job import job
from feedloom.sources.tables import (
    Source,
    read_containing,
    read_geo_tagged,
    read_table,
    require_event_times,
)


@job("hashtag_posts", shows_schema=True)
def hashtags_with(spark: SparkSession, source: Source, theme: str = THEME) -> DataFrame:
    """Count the other hashtags in the filtered #America feed, without normalizing them.

    Counts every occurrence of a token starting with ``#``, unless it contains ``theme`` (case-insensitive).
    Results are sorted by count descending.
    """
    return hashtags.count_off_theme_hashtags(
        _read_posts_with_hashtags(spark, source, "hashtag_posts"), theme
    )


@job("posts")
def hashtags_with_rule(
    spark: SparkSession, source: Source, theme: str = THEME
) -> DataFrame:
    """Count the hashtags that co-occur with a given hashtag in the sampled feed, so no filtered feed is needed.

    Filters to posts tagged ``#<theme>`` (case-insensitive) and counts all their other hashtags without normalizing
    them, including those that contain the theme.
    """
    return hashtags.count_cooccurring_hashtags(
        _read_posts_with_hashtags(spark, source, "posts"), f"#{theme}"
    )


@job("hashtag_posts", "posts", shown_by=["-lift", "tag"])
def hashtag_lift(spark: SparkSession, source: Source, theme: str = THEME) -> DataFrame:
    """Compute each hashtag's lift in the #America feed relative to the sampled feed.

    ``lift`` is the tag's share of rows in the filtered feed divided by its share in the sampled feed. Tags are
    lowercased; those containing the theme or with fewer than three rows in the filtered feed are excluded.
    """
    return hashtags.compute_lift(
        read_table(spark, source, "hashtag_posts"),
        read_table(spark, source, "posts"),
        theme,
    )


@job("posts", shown_by=["country", "position"])
def top_hashtags_by_country(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the most frequent hashtags per country.

    Tags are lowercased and deduplicated within each row. Ties are broken by tag.
    """
    return hashtags.get_top_tags_by_country(
        read_geo_tagged(spark, source, "posts"), limit
    )


@job("posts", shown_by=["-day", "position"])
def trending_hashtags(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each day's top trending hashtags relative to the previous seven days.

    ``score`` is ``count / (1 + prior_count / 7)``, where ``count`` is the day's row count and ``prior_count`` is
    the total for the previous seven days. Tags with fewer than three rows on the day are excluded.
    """
    require_event_times(spark, source, "posts")
    return hashtags.find_trending_tags(
        _read_posts_with_hashtags(spark, source, "posts"), limit
    )


@job("posts", shown_by=["-together", "tag", "position"])
def related_hashtags(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Return each hashtag's most closely related hashtags, ranked by Jaccard similarity.

    Pairs must co-occur in at least two rows. ``jaccard`` is the co-occurrence count (``together``) divided by the
    number of rows with either tag.
    """
    return cooccurrence.find_related_tags(
        _read_posts_with_hashtags(spark, source, "posts"), limit
    )


@job("posts", shown_by=["-support", "-confidence"])
def hashtag_rules(
    spark: SparkSession,
    source: Source,
    min_support: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules in which a pair of hashtags implies a third.

    ``support`` counts the rows with all three tags, ``confidence`` is their share of the rows with the pair, and
    ``lift`` is the confidence divided by the ``implied`` tag's share of all tagged rows.
    """
    return cooccurrence.mine_association_rules(
        _read_posts_with_hashtags(spark, source, "posts"), min_support, min_confidence
    )


@job("posts", shown_by=["-family_size", "-links", "tag"])
def hashtag_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the hashtag co-occurrence graph.

    Two tags share an edge if they co-occur in at least two rows. Each tag with an edge is returned with its
    component (``family``, labeled by the tag that sorts first), the component size and its degree (``links``).
    """
    return cooccurrence.find_tag_components(
        _read_posts_with_hashtags(spark, source, "posts")
    )


@job("posts", shown_by=["-strength", "tag"])
def hashtag_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities in the hashtag co-occurrence graph.

    Uses the edges of ``hashtag_components``, weighted by co-occurrence count. ``strength`` is a tag's weighted
    degree. Each ``community`` is connected, chosen for high modularity and labeled by the tag that sorts first.
    """
    return cooccurrence.detect_tag_communities(
        _read_posts_with_hashtags(spark, source, "posts")
    )


@job("posts", "hashtag_posts", shown_by=["hops", "tag"])
def hashtag_hops(
    spark: SparkSession, source: Source, start: str = f"#{THEME}"
) -> DataFrame:
    """Compute each hashtag's shortest-path distance from #America in the co-occurrence graph.

    Edges are defined as in ``hashtag_components``, over the union of the sampled and hashtag feeds. ``via`` is the
    predecessor on a shortest path from ``start``, with ties broken by tag ascending. Unreachable tags are omitted.
    """
    return cooccurrence.find_shortest_tag_paths(
        _read_combined_texts(spark, source), start
    )


@job("posts", "hashtag_posts", shown_by=["-score", "tag"])
def hashtag_affinity(
    spark: SparkSession, source: Source, start: str = f"#{THEME}"
) -> DataFrame:
    """Score each hashtag's direct and indirect association with #America using personalized PageRank.

    ``score`` is the probability that a 20-step random walk over the weighted edges of both feeds ends on the tag,
    restarting at ``start`` with probability 0.15 per step. The result is empty if ``start`` has no edges.
    """
    return cooccurrence.compute_tag_affinity(_read_combined_texts(spark, source), start)


def _read_posts_with_hashtags(
    spark: SparkSession, source: Source, feed: str
) -> DataFrame:
    return read_containing(spark, source, feed, ["#"])


def _read_combined_texts(spark: SparkSession, source: Source) -> DataFrame:
    tables = (
        _read_posts_with_hashtags(spark, source, name)
        for name in ("posts", "hashtag_posts")
    )
    return feeds.union_all(
        *(posts.select(struct(post_text()).alias("data")) for posts in tables)
    )
