"""Handle analytics: mentions, reposts and their relationship to account follower counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    instr,
    lower,
    size,
    struct,
    substr,
    when,
)

from feedloom.functions import clock, text
from feedloom.functions.posts import post_text
from feedloom.operators import graph, growth, ranking, skew, snapshots
from feedloom.workspace import materialize


def explode_mentions() -> Column:
    """Explode a post's mentions into one row each, as ``handle``."""
    return explode(text.extract_mentions(post_text())).alias("handle")


def extract_last_handles(posts: DataFrame) -> DataFrame:
    """Extract at most one handle per batch or streaming row, as ``value``; see :func:`text.extract_last_handle`."""
    return posts.select(explode(text.extract_last_handle(post_text())).alias("value"))


def mention_counts(posts: DataFrame) -> DataFrame:
    """Count each handle's mentions, split into reposts, replies and others, and the rows that mention it."""
    posts_with_mentions = posts.filter(post_text().contains("@")).select(
        text.extract_mentions(post_text()).alias("handles"),
        post_text().rlike(r"\ART @\w").alias("repost"),
        post_text().rlike(r"\A@\w").alias("reply"),
    )
    is_first_mention = col("first") & (col("handle") == get("handles", 0))
    reposts = count_if(is_first_mention & col("repost"))
    replies = count_if(is_first_mention & col("reply"))
    return (
        ranking.explode_occurrences(posts_with_mentions, col("handles"), "handle")
        .groupBy("handle")
        .agg(
            count("*").alias("mentions"),
            reposts.alias("reposts"),
            replies.alias("replies"),
            (count("*") - reposts - replies).alias("others"),
            count_if("first").alias("posts"),
        )
    )


def most_reposted(posts: DataFrame, limit: int) -> DataFrame:
    """Return the messages with the most distinct reposts, with their author and first and last repost times."""
    reposts = _filter_reposts(posts, " ").filter(col("data.id").isNotNull())
    message = substr(post_text(), instr(post_text(), ":") + 2)
    messages = reposts.groupBy(
        text.extract_repost_author(post_text()).alias("author"),
        message.alias("message"),
    ).agg(
        count_distinct("data.id").alias("reposts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return ranking.top_n_overall(
        messages, [desc("reposts"), "author", "message"], limit
    )


def compute_handle_pagerank(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over edges from the author of each reposted message to the other handles it mentions."""
    edges = (
        _filter_reposts(posts, "[^@]*+@")
        .select(array_distinct(text.extract_mentions(post_text())).alias("handles"))
        .select(
            get("handles", 0).alias("src"),
            explode(F.slice("handles", 2, size("handles"))).alias("dst"),
        )
        .distinct()
    )
    return graph.pagerank(edges, iterations, damping).toDF(
        "handle", "mentioned_by", "score"
    )


def join_mentions_to_daily_gain(posts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each account's daily gain and activity to the number of distinct posts mentioning it that day."""
    readings = growth.extract_readings(lookups, "username").withColumn(
        "handle", lower("username")
    )
    daily_mentions = (
        _extract_timestamped_mentions(posts)
        .groupBy("handle", clock.utc_date("created_at").alias("day"))
        .agg(count_distinct("post_id").alias("mentions"))
    )
    joined = skew.lookup_join(
        growth.compute_daily_deltas(readings, "handle"),
        daily_mentions,
        ["handle", "day"],
        "left",
    )
    return joined.fillna(0, "mentions")


def join_mentions_to_readings_asof(posts: DataFrame, lookups: DataFrame) -> DataFrame:
    """As-of join each mention of a handle in ``lookups`` to that handle's latest reading at the time of the post.

    Mentions and readings are unioned into one timeline per handle, and the latest reading is
    forward-filled. This avoids joining each mention to every reading of its handle.
    """
    reading_columns = ["taken_at", "followers", "account_id"]
    readings = (
        snapshots.explode_accounts(
            lookups.select("taken_at", "data"),
            "account_id",
            "username",
            "followers_count",
        )
        .dropna()
        .withColumnRenamed("followers_count", "followers")
        .select(
            lower("username").alias("handle"),
            col("taken_at").alias("at"),
            *reading_columns
        )
    )
    mentions = skew.lookup_join(
        _extract_timestamped_mentions(posts),
        readings.select("handle").distinct(),
        ["handle"],
        "left_semi",
    )
    events = mentions.withColumnRenamed("created_at", "at").unionByName(
        readings, allowMissingColumns=True
    )

    def deduplicate_events(df: DataFrame) -> DataFrame:
        return df.groupBy("handle", "post_id", *reading_columns).agg(
            F.min("at").alias("at")
        )

    # Readings have a null post id, so they sort before mentions with the same timestamp.
    timelines = skew.Timelines.of(
        materialize(events, "handle-events"),
        "handle",
        ["at", "post_id"],
        deduplicate_events,
    )
    is_reading = col("post_id").isNull()
    forward_filled = timelines.running(
        "known", F.max, when(is_reading, struct(*reading_columns))
    ).rows()
    return forward_filled.filter(~is_reading).select(
        "post_id", "handle", col("at").alias("created_at"), "known.*"
    )


def _filter_reposts(posts: DataFrame, suffix_pattern: str) -> DataFrame:
    """Keep posts starting with ``RT @name:`` followed by ``suffix_pattern``. The prefix filter can be pushed down."""
    return posts.filter(
        post_text().startswith("RT @")
        & post_text().rlike(text.REPOST_AUTHOR_PATTERN + suffix_pattern)
    )


def _extract_timestamped_mentions(posts: DataFrame) -> DataFrame:
    valid_posts = posts.filter(
        col("data.id").isNotNull() & col("created_at").isNotNull()
    )
    return valid_posts.select(
        col("data.id").alias("post_id"), "created_at", explode_mentions()
    )
