"""Country-level analysis of mentions, post origins and withheld posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    size,
    sort_array,
    split_part,
    when,
)

from feedloom.functions import text
from feedloom.functions.posts import (
    has_origin_country,
    is_geo_tagged,
    place_field,
    post_text,
)
from feedloom.operators import ranking, significance


def with_mentioned_country(posts: DataFrame, country_names: DataFrame) -> DataFrame:
    """Explode each row of a batch or streaming DataFrame into one row per ``mentioned`` country.

    A text's distinct words are joined to the first word of each country name, and candidates are then checked
    against the full name. Only the first matching name per country is kept, so a row counts once per
    country without requiring an ID, a shuffle of the posts or any streaming state.
    """
    candidates = (
        posts.withColumn("_words", text.words(post_text()))
        .withColumn("_first_word", explode(array_distinct("_words")))
        .join(_build_country_phrases(country_names), "_first_word")
    )
    padded_text = concat(lit(" "), array_join("_words", " "), lit(" "))
    first_match = get(F.filter("_phrases", padded_text.contains), 0)
    matched_country = when(first_match == col("_phrase"), array("mentioned"))
    return candidates.select(
        *posts.columns, explode(matched_country).alias("mentioned")
    )


def _build_country_phrases(country_names: DataFrame) -> DataFrame:
    """Build one row per country and distinct name, with the space-padded name and all of the country's names."""
    words = col("words")
    return (
        country_names.select(
            col("country").alias("mentioned"), text.words(col("name")).alias("words")
        )
        .filter(size(words) > 0)
        .groupBy("mentioned")
        .agg(
            sort_array(
                collect_set(concat(lit(" "), array_join(words, " "), lit(" ")))
            ).alias("_phrases")
        )
        .withColumn("_phrase", explode("_phrases"))
        .withColumn("_first_word", split_part("_phrase", lit(" "), lit(2)))
    )


def rank_countries_by_mentions(posts: DataFrame, country_names: DataFrame) -> DataFrame:
    """Rank countries by the number of rows that mention them."""
    counts = (
        with_mentioned_country(posts, country_names)
        .groupBy(col("mentioned").alias("country"))
        .count()
    )
    return ranking.rank_by_count(counts)


def count_mentions_by_origin(posts: DataFrame, country_names: DataFrame) -> DataFrame:
    """Return the count, share and rank of each mentioned country per origin country."""
    counts = (
        _get_origin_mention_pairs(posts, country_names)
        .groupBy("origin", "mentioned")
        .count()
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("origin"))
    return ranking.rank_by_count(counts.withColumn("share", share), "origin")


def compute_attention_bias(
    posts: DataFrame, country_names: DataFrame, significance_level: float = 0.05
) -> DataFrame:
    """Measure how far each origin's mention rate for each country deviates from the rate across all origins."""
    counts = (
        _get_origin_mention_pairs(posts, country_names)
        .groupBy("origin", "mentioned")
        .count()
    )
    return significance.with_exact_tests(
        counts, "origin", "mentioned", significance_level
    )


def count_domestic_and_foreign_mentions(
    posts: DataFrame, country_names: DataFrame
) -> DataFrame:
    """Count the domestic and foreign mentions of each mentioned country."""
    is_domestic = col("origin") == col("mentioned")
    return (
        _get_origin_mention_pairs(posts, country_names)
        .groupBy("mentioned")
        .agg(
            count_if(is_domestic).alias("residents"),
            count_if(~is_domestic).alias("foreigners"),
            (count_if(is_domestic) / count("*")).alias("resident_share"),
        )
    )


def _get_origin_mention_pairs(posts: DataFrame, country_names: DataFrame) -> DataFrame:
    geo_tagged_posts = posts.filter(is_geo_tagged() & has_origin_country()).withColumn(
        "origin", place_field("country")
    )
    return with_mentioned_country(geo_tagged_posts, country_names).select(
        "origin", "mentioned"
    )


def count_withheld_posts(posts: DataFrame) -> DataFrame:
    """Count distinct withheld posts per country code, both in total and for copyright reasons."""
    country_codes = col("data.withheld.country_codes")
    return (
        posts.filter(country_codes.isNotNull() & col("data.id").isNotNull())
        .select(country_codes, "data.id", "data.withheld.copyright")
        .withColumn("country_code", explode("country_codes"))
        .filter(col("country_code").isNotNull())
        .groupBy("country_code", "id")
        .agg(F.max("copyright").alias("copyright"))
        .groupBy("country_code")
        .agg(count("*").alias("posts"), count_if("copyright").alias("copyright_posts"))
    )
