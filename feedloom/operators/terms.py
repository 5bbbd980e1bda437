"""Text analysis of posts: token and keyword counts, usage by country, and filtered feed rule matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    when,
)

from feedloom.functions import text
from feedloom.functions.posts import (
    has_origin_country,
    is_geo_tagged,
    place_field,
    post_text,
)
from feedloom.operators import ranking

# Filter terms for the keyword feed; the ú is precomposed (NFC).
KEYWORDS = ("fútbol", "soccer")


def select_texts(posts: DataFrame) -> DataFrame:
    """Select the post text from a batch or streaming DataFrame. The text is null for notices."""
    return posts.select(post_text().alias("text"))


def token_counts(posts: DataFrame) -> DataFrame:
    """Count each case-sensitive token's occurrences and the rows containing it, per language."""
    texts = posts.select("data.lang", "data.text")
    tokens = ranking.explode_occurrences(
        texts, text.split_on_whitespace(col("text")), "token"
    )
    return tokens.groupBy("lang", "token").agg(
        count("*").alias("count"), count_if("first").alias("posts")
    )


def keyword_counts(posts: DataFrame, terms: Sequence[str] = KEYWORDS) -> DataFrame:
    """Count exact matches of each term among space-delimited tokens, in a single scan."""
    candidates = posts.filter(text.contains_any(post_text(), terms))
    tokens = candidates.select(explode(text.split_on_space(post_text())).alias("Word"))
    return ranking.count_values(tokens.filter(col("Word").isin(*terms)))


def count_keywords_by_country(
    posts: DataFrame, terms: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count the posts containing each term by country, and rank the countries within each term."""
    matched_terms = array_intersect(
        array(*map(lit, terms)), text.split_on_space(post_text())
    )
    counts = (
        posts.filter(
            is_geo_tagged()
            & has_origin_country()
            & text.contains_any(post_text(), terms)
        )
        .select(
            place_field("country").alias("Country"),
            explode(matched_terms).alias("Word"),
        )
        .groupBy("Country", "Word")
        .count()
    )
    return ranking.rank_by_count(counts, "Word")


def compare_word_rates_by_country(
    posts: DataFrame, word: str = "soccer", other_word: str = "futbol"
) -> DataFrame:
    """Count the posts containing each of two normalized words per country, and report the more frequent word."""
    flagged = posts.filter(
        is_geo_tagged() & has_origin_country() & post_text().isNotNull()
    ).select(
        place_field("country").alias("country"),
        text.has_normalized_word(post_text(), word).alias("word"),
        text.has_normalized_word(post_text(), other_word).alias("rival"),
    )
    word_count = count_if("word")
    other_count = count_if("rival")
    return flagged.groupBy("country").agg(
        count("*").alias("posts"),
        word_count.alias(word),
        other_count.alias(other_word),
        (count_if(col("word") | col("rival")) / count("*")).alias("rate"),
        when(word_count > other_count, word)
        .when(word_count < other_count, other_word)
        .alias("main_term"),
    )


def find_distinctive_words(
    posts: DataFrame, terms: Sequence[str] = KEYWORDS, limit: int = 20
) -> DataFrame:
    """Return the words most associated with each term relative to the other terms, by Pearson residual."""
    keywords = array(*(lower(lit(term)) for term in terms))
    counts = (
        posts.select(text.words(post_text()).alias("words"))
        .withColumn("keyword", explode(array_intersect("words", keywords)))
        .select("keyword", explode(array_except("words", keywords)).alias("word"))
        .groupBy("keyword", "word")
        .count()
    )
    scored = ranking.with_pearson_residual(counts, "keyword", "word")
    return ranking.top_n_per_group(scored, "keyword", [desc("surprise"), "word"], limit)


def match_rules(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each post row once per rule whose term matches one of its tokens, case-insensitively.

    This is an equi-join on the token, so the cost does not grow with the number of rules.
    """
    tokens = array_distinct(text.split_on_whitespace(lower(post_text())))
    terms = rules.select(lower("term").alias("term"), "rule_id", "rule_tag")
    candidates = posts.filter(col("data.id").isNotNull()).withColumn(
        "term", explode(tokens)
    )
    return candidates.join(terms, "term").drop("term")


def count_deliveries_per_rule(matches: DataFrame) -> DataFrame:
    """Count deliveries per rule and post from the output of :func:`match_rules`."""
    keys = "rule_id", col("data.id").alias("post_id"), "rule_tag"
    return matches.groupBy(*keys).agg(count("*").alias("deliveries"))


def rule_yield(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the distinct posts each rule matches, and how many of them match no other rule."""
    counts = (
        match_rules(posts, rules)
        .select("rule_id", "data.id")
        .distinct()
        .withColumn("alone", count("*").over(Window.partitionBy("id")) == 1)
        .groupBy("rule_id")
        .agg(count("*").alias("posts"), count_if("alone").alias("exclusive_posts"))
    )
    return rules.join(counts, "rule_id", "left").fillna(0, ["posts", "exclusive_posts"])
