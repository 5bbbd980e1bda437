"""Topic detection for a filtered feed, based on hashtag co-occurrence.

Posts are short and multilingual, so a word-based topic model mostly clusters them by language.
Hashtags are shared across languages, so their communities are used as topics. A word is assigned to a topic if it
mainly co-occurs with that topic's hashtags. These words then also classify posts that have no such hashtag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    md5,
    sort_array,
    struct,
    unhex,
    when,
)

from feedloom.functions import clock, text
from feedloom.functions.posts import post_text
from feedloom.operators import graph, hashtags, ranking, skew
from feedloom.operators.cooccurrence import TagSets
from feedloom.workspace import materialize, materialize_measured

# Minimum number of a topic's distinct texts that must contain a word for it to be assigned to the topic.
MIN_WORD_TEXTS = 3
# Minimum ratio of the word's relative document frequency in the topic to that in all other topics.
MIN_WORD_LIFT = 5


def topics_by_day(
    posts: DataFrame, theme: str = hashtags.THEME, num_terms: int = 10
) -> DataFrame:
    """Return the distinct ``posts`` count, daily ``share`` and top ``words`` and ``hashtags`` per day and topic.

    Each community is a topic, named after the tag that sorts first. Posts with no topic terms get a null topic.
    The day comes from ``created_at``, falling back to ``landed_at``.
    """
    texts = materialize(_tokenize_distinct_texts(posts), "topic-texts")
    tags = materialize(_topic_tags(texts, theme), "topic-tags")
    lexicon = materialize(tags.unionByName(_topic_words(texts, tags)), "topic-terms")

    day = clock.utc_date(F.min(coalesce("created_at", "landed_at")))
    valid_posts = posts.filter(col("data.id").isNotNull() & post_text().isNotNull())
    distinct_posts = valid_posts.groupBy("data.id").agg(
        day.alias("day"), F.max(_text_id()).alias("text_id")
    )
    post_topics = skew.lookup_join(
        distinct_posts,
        _assign_topics(texts, concat("tags", "words"), lexicon),
        ["text_id"],
        "left",
    )
    counts = post_topics.groupBy("day", "topic").agg(count("*").alias("posts"))
    with_totals = skew.lookup_join(
        counts, counts.groupBy("day").agg(F.sum("posts").alias("total")), ["day"]
    )
    term_cols = [coalesce(name, array()).alias(name) for name in ("words", "hashtags")]
    with_terms = skew.lookup_join(
        with_totals, _describe_topics(lexicon, num_terms), ["topic"], "left"
    )
    return with_terms.select(
        "topic",
        "day",
        "posts",
        (col("posts") / col("total")).alias("share"),
        *term_cols
    )


def _text_id() -> Column:
    return unhex(md5(post_text()))


def _tokenize_distinct_texts(posts: DataFrame) -> DataFrame:
    """Return the ``text_id``, ``rows`` count and distinct ``tags`` and ``words`` of each distinct text."""
    text_counts = (
        posts.filter(post_text().isNotNull())
        .groupBy(struct(post_text()).alias("data"))
        .count()
    )
    tags = coalesce(text.extract_hashtags(post_text()), array())
    words = array_distinct(text.extract_prose_words(post_text()))
    return text_counts.select(_text_id(), "count", tags, words).toDF(
        "text_id", "rows", "tags", "words"
    )


def _topic_tags(texts: DataFrame, theme: str) -> DataFrame:
    """Return (term, topic, weight) for each tag in the off-theme co-occurrence graph."""
    edges = (
        TagSets(texts)
        .links()
        .filter(hashtags.is_off_theme(concat_ws(" ", "src", "dst"), theme))
    )
    communities = graph.label_groups_by_min_node(
        graph.detect_communities(edges), "community"
    )
    return communities.select("node", "community", "strength").toDF(
        "term", "topic", "weight"
    )


def _topic_words(texts: DataFrame, tags: DataFrame) -> DataFrame:
    """Return (term, topic, weight) for each topic's characteristic words. Reposts of a text count once."""
    text_topics, metrics = materialize_measured(
        _assign_topics(texts, col("tags"), tags), "topic-votes"
    )
    grouped_terms = (
        texts.join(text_topics, "text_id")
        .select("topic", explode("words").alias("term"))
        .groupBy("term", "topic")
    )
    weight = col("count")
    other_topics_count = col("total") - col("count")
    dominant_topics = ranking.top_label_per_group(
        grouped_terms.count(), "term", "topic"
    ).filter((weight >= MIN_WORD_TEXTS) & (weight > other_topics_count))
    with_topic_sizes = skew.lookup_join(
        dominant_topics,
        text_topics.groupBy("topic").agg(count("*").alias("texts")),
        ["topic"],
    )
    lift = (weight / col("texts")) / (
        (other_topics_count + 1) / (metrics["rows"] - col("texts") + 1)
    )
    return with_topic_sizes.filter(lift >= MIN_WORD_LIFT).select(
        "term", "topic", weight.alias("weight")
    )


def _assign_topics(texts: DataFrame, terms: Column, lexicon: DataFrame) -> DataFrame:
    """Assign each text with lexicon matches to the topic with the most matches, breaking ties by total weight."""
    matched_terms = skew.lookup_join(
        texts.select("text_id", explode(terms).alias("term")), lexicon, ["term"]
    )
    votes = matched_terms.groupBy("text_id", "topic").agg(
        struct(count("*"), F.sum("weight")).alias("support")
    )
    return votes.groupBy("text_id").agg(
        F.max(struct("support", "topic"))["topic"].alias("topic")
    )


def _describe_topics(lexicon: DataFrame, num_terms: int) -> DataFrame:
    """Return each topic's top words and hashtags by weight."""
    is_tag = col("term").startswith("#")
    keyed_terms = lexicon.withColumn("kind", struct("topic", is_tag))
    top_terms = ranking.top_n_per_group(
        keyed_terms, "kind", [desc("weight"), "term"], num_terms
    )

    def collect_terms(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("position", "term"))))[
            "term"
        ]

    return top_terms.groupBy("topic").agg(
        collect_terms(~is_tag).alias("words"), collect_terms(is_tag).alias("hashtags")
    )
