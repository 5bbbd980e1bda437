"""Jobs that analyze the words and handles in posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import handles, ranking, terms
from feedloom.plans.job import job
from feedloom.sources.tables import (
    Source,
    read_containing,
    read_geo_tagged,
    read_table,
    require_event_times,
)


@job("keyword_posts")
def keyword_counts(
    spark: SparkSession, source: Source, keywords: Sequence[str] = terms.KEYWORDS
) -> DataFrame:
    """Count exact, case-sensitive matches of each keyword in the keyword feed.

    Text is split on single spaces only, so a keyword adjacent to punctuation or a line break does not match.
    Every occurrence is counted, and keywords with no matches are omitted.
    """
    return terms.keyword_counts(
        read_containing(spark, source, "keyword_posts", keywords), keywords
    )


@job("keyword_posts")
def keyword_count_single(
    spark: SparkSession, source: Source, keyword: str = "soccer"
) -> DataFrame:
    """Count occurrences of a single keyword in the keyword feed.

    Matching follows ``keyword_counts``; the result is empty if there are no matches.
    """
    return keyword_counts(spark, source, [keyword]).withColumnRenamed("Word", "value")


@job("keyword_posts", shown_by=["rank", "Word", "Country"])
def term_by_country(
    spark: SparkSession, source: Source, keywords: Sequence[str] = terms.KEYWORDS
) -> DataFrame:
    """Rank countries by the number of posts containing each keyword.

    Keywords are matched as in ``keyword_counts``, but each row counts once per keyword. Ties share a
    ``rank``.
    """
    return terms.count_keywords_by_country(
        read_geo_tagged(spark, source, "keyword_posts"), keywords
    )


@job("keyword_posts", shown_by=["keyword", "position"], shown_rows=40)
def keyword_companion_words(
    spark: SparkSession,
    source: Source,
    keywords: Sequence[str] = terms.KEYWORDS,
    limit: int = 20,
) -> DataFrame:
    """Find each keyword's most distinctive co-occurring words, as candidates for new feed rules.

    Words are lowercased. ``count`` is the number of rows containing both words, ``expected`` is that count if all
    keywords had the same co-occurrence distribution, and ``surprise`` is the Pearson residual.
    """
    return terms.find_distinctive_words(
        read_table(spark, source, "keyword_posts"), keywords, limit
    )


@job("posts", shown_by=["-rate", "country"])
def term_rate_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each country's share of posts containing soccer or fútbol, and its more frequent term.

    Case, accents and punctuation are ignored. Every country of origin has a row; ``rate`` is the share of its
    posts with either word, and ``main_term`` is null on a tie.
    """
    return terms.compare_word_rates_by_country(read_geo_tagged(spark, source, "posts"))


@job("posts", shown_by=["-count", "lang", "token"])
def token_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count tokens per language in the sampled feed to find terms worth tracking.

    Text is split on ASCII whitespace without normalization. ``count`` is the total number of occurrences, and
    ``posts`` is the number of rows containing the token.
    """
    return terms.token_counts(read_table(spark, source, "posts"))


@job("posts")
def handle_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count handles in a completed capture, at most one per post.

    This is the batch equivalent of ``handle_counts_stream`` and uses the same extraction rule.
    """
    return ranking.count_values(
        handles.extract_last_handles(_read_posts_with_mentions(spark, source))
    )


@job("posts", shown_by=["-mentions", "handle"])
def mention_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count mentions per handle, broken down into reposts, replies and inline mentions.

    Every ``@name`` is lowercased and counted. It is a repost if it follows a leading ``RT``, and a reply if it
    starts the text. ``posts`` is the number of rows that mention the handle at least once.
    """
    return handles.mention_counts(_read_posts_with_mentions(spark, source))


@job("posts", shown_rows=100)
def most_reposted(spark: SparkSession, source: Source, limit: int = 100) -> DataFrame:
    """Return the most reposted messages with their authors and repost time ranges.

    A repost starts with ``RT @author:`` and a space, followed by its ``message``. ``reposts`` counts distinct
    post ids; ``first_at`` and ``last_at`` are their earliest and latest event times.
    """
    return handles.most_reposted(_read_posts_with_mentions(spark, source), limit)


@job("posts", shown_by=["-score", "handle"])
def handle_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each handle's PageRank in the mention graph of reposted messages.

    A reposted message's author has one edge to every other handle in it. ``mentioned_by`` is the in-degree, and
    ``score`` is the PageRank after 20 iterations with a damping factor of 0.85. Scores sum to 1.
    """
    return handles.compute_handle_pagerank(_read_posts_with_mentions(spark, source))


@job("posts", "account_lookups", shown_by=["-mentions", "account_id", "day"])
def mentions_vs_follower_gain(spark: SparkSession, source: Source) -> DataFrame:
    """Join each account's daily follower gain and posting activity to its mention count.

    A day is included if the account has observations on both that day and the previous one. ``mentions`` counts
    the distinct posts created that day that mention the account's latest username of the day.
    """
    require_event_times(spark, source, "posts")
    posts = _read_posts_with_mentions(spark, source)
    lookups = read_table(spark, source, "account_lookups")
    return handles.join_mentions_to_daily_gain(posts, lookups)


@job("posts", "account_lookups", shown_by=["-followers", "post_id"])
def mention_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Join each mention of a looked-up account to its follower count as of the post's event time.

    Returns one row per post and handle, with the handle's latest observation at or before that time, or nulls if
    the handle was only looked up later.
    """
    require_event_times(spark, source, "posts")
    return handles.join_mentions_to_readings_asof(
        _read_posts_with_mentions(spark, source),
        read_table(spark, source, "account_lookups"),
    )


def _read_posts_with_mentions(spark: SparkSession, source: Source) -> DataFrame:
    return read_containing(spark, source, "posts", ["@"])
