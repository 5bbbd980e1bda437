"""Jobs that analyze post locations and country mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from feedloom.operators import countries, feeds, places
from feedloom.plans.job import job
from feedloom.sources import records
from feedloom.sources.tables import (
    Source,
    read_geo_tagged,
    read_table,
    require_event_times,
)
from feedloom.workspace import materialize


@job("feed_lines", shown_rows=None)
def top_places(
    spark: SparkSession, source: Source, folder: str | None = None, limit: int = 20
) -> DataFrame:
    """Return the most tagged places in each daily capture folder, or in the given folder.

    Posts are counted by their first place, without deduplication. Geo-tagged posts without a place name form a
    null group. Ties are broken by name.
    """
    lines = read_table(spark, source, "feed_lines")
    if folder is not None:
        lines = lines.filter(col("folder") == folder)
    return places.get_top_places_per_folder(
        records.parse_geo_tagged_posts(lines, ["includes.places.full_name"]), limit
    )


@job("posts")
def top_place_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most tagged place for each day of the week, across all weeks.

    The weekday (1 is Monday) comes from the UTC capture start time in the file name. ``total`` counts all rows
    with a named place on that weekday. Ties are broken by name, ascending.
    """
    return places.get_top_place_per_weekday(read_geo_tagged(spark, source, "posts"))


@job("posts", shown_by=["-day", "position"])
def place_surges(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Detect places tagged far more often than expected on each day.

    ``expected`` assumes a place follows the daily distribution of all places, and ``surprise`` is the excess in
    standard deviations. A place needs at least three rows on a day to be included.
    """
    require_event_times(spark, source, "posts")
    return places.detect_surges(read_geo_tagged(spark, source, "posts"), limit)


@job("posts")
def second_place_counts(
    spark: SparkSession, source: Source, position: int = 2
) -> DataFrame:
    """Count geo-tagged posts by the name of their second place; most have none and form the null group.

    ``position`` is the 1-based index into the places array. Results are sorted by count, descending.
    """
    return places.count_by_place(read_geo_tagged(spark, source, "posts"), position)


@job("keyword_posts")
def country_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count geo-tagged posts in the keyword feed by country.

    Rows are grouped by the country of their first place; null and empty countries form their own groups. Results
    are sorted by count, descending.
    """
    return places.country_counts(read_geo_tagged(spark, source, "keyword_posts"))


@job("posts")
def country_language(spark: SparkSession, source: Source) -> DataFrame:
    """Count geo-tagged posts by country and language.

    Rows with a missing or undetermined language are excluded. Results are sorted by country, descending.
    """
    return places.count_by_country_and_language(read_geo_tagged(spark, source, "posts"))


@job("posts", shown_by=["-posts", "country"])
def country_language_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each country's dominant language and language entropy, to assess language as a predictor of origin.

    Only rows with a country and a known language are counted. ``entropy`` is in bits, and is 0 for a single language.
    """
    return places.compute_language_mix(read_geo_tagged(spark, source, "posts"))


@job("posts", shown_by=["-count", "suffix"])
def place_suffix_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count geo-tagged posts by the region or country suffix of their place name.

    ``suffix`` is the text after the last comma and space followed by an ASCII letter or digit, or the full name if
    there is no such separator. ``places`` is the number of distinct names contributing to ``count``.
    """
    return places.count_by_suffix(read_geo_tagged(spark, source, "posts"))


@job("posts", "place_suffixes", shown_by=["-count", "Country"])
def country_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Count posts by country, backfilling the country from the place name if the capture did not request it.

    ``tagged`` counts rows that already had a country, and ``inferred`` those resolved through ``place_suffixes``.
    Unresolved rows form a null group.
    """
    posts = read_geo_tagged(spark, source, "posts")
    suffixes = read_table(spark, source, "place_suffixes")
    return places.count_by_backfilled_country(posts, suffixes)


@job("posts", shown_by=["-count", "country", "place"])
def geo_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up geo-tagged post counts by place, by country and overall into one drill-down table.

    ``level`` (place, country or all) distinguishes subtotals from groups with a null name. Each group has its row
    count, its number of distinct ``post_ids`` and its ``share`` of all geo-tagged rows.
    """
    return places.rollup(read_geo_tagged(spark, source, "posts"))


@job("posts", "keyword_posts", shown_by=["-posts", "cell_x", "cell_y"])
def geo_hotspots(spark: SparkSession, source: Source, min_posts: int = 3) -> DataFrame:
    """Find hotspots by binning post coordinates into a 0.1-degree grid and merging adjacent dense cells.

    Points that are out of range or at (0, 0) are ignored. A cell is dense if it has at least ``min_posts`` distinct
    posts. Each hotspot is identified by its minimum cell and reports its ``cells``, ``posts`` and ``peak`` cell.
    """
    geo_dfs = [
        read_table(spark, source, feed).select(
            struct("data.id", "data.geo").alias("data")
        )
        for feed in ("posts", "keyword_posts")
    ]
    return places.cluster_hotspots(
        materialize(
            places.find_dense_cells(feeds.union_all(*geo_dfs), min_posts), "cells"
        )
    )


@job("posts", "keyword_posts", shown_by=["-posts", "place_id"])
def place_map(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each tagged place's coordinates from its posts so that its counts can be plotted on a map.

    ``lon`` and ``lat`` are the medians of its distinct points, making them robust to outliers. ``radius_km`` is the
    median distance of the points from that center. All three are null for places with no valid points.
    """
    feed_dfs = (read_table(spark, source, feed) for feed in ("posts", "keyword_posts"))
    geo_dfs = (
        posts.select(struct("data.id", "data.geo").alias("data")) for posts in feed_dfs
    )
    return places.estimate_place_coordinates(feeds.union_all(*geo_dfs))


@job("posts", shown_by=["-posts", "country_code"])
def withheld_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count the posts withheld in each country, in total and for copyright.

    Both counts use distinct post ids, so duplicate deliveries and duplicate country codes do not affect them.
    """
    return countries.count_withheld_posts(read_table(spark, source, "posts"))


@job("posts", "country_names", shown_by=["rank", "country"])
def country_mentions(spark: SparkSession, source: Source) -> DataFrame:
    """Rank countries by how often they are mentioned in post text.

    A post mentions a country if the words of one of its ``country_names`` appear consecutively, ignoring case and
    punctuation between them. Each row counts once per country, and ties share a ``rank``.
    """
    posts = read_table(spark, source, "posts")
    country_names = read_table(spark, source, "country_names")
    return countries.rank_countries_by_mentions(posts, country_names)


@job("posts", "country_names", shown_by=["rank", "-count", "origin"])
def country_mentions_by_origin(spark: SparkSession, source: Source) -> DataFrame:
    """Count country mentions by origin country, to show whether the most mentioned country varies.

    ``origin`` is the country of a post's first place, and mentions are matched as in ``country_mentions``.
    ``share`` and ``rank`` are computed within each origin.
    """
    posts = read_geo_tagged(spark, source, "posts")
    country_names = read_table(spark, source, "country_names")
    return countries.count_mentions_by_origin(posts, country_names)


@job("posts", "country_names", shown_by=["p_value", "-surprise", "origin"])
def country_attention_bias(
    spark: SparkSession, source: Source, level: float = 0.05
) -> DataFrame:
    """Test for statistically significant differences in country mentions between origins.

    ``expected`` is a pair's count if mentions were independent of origin, and ``surprise`` is the residual in standard
    deviations. Every origin is paired with every mentioned country, so under-representation is also detected.
    ``p_value`` is from Fisher's exact test, and ``significant`` keeps the family-wise error rate below ``level``.
    """
    posts = read_geo_tagged(spark, source, "posts")
    country_names = read_table(spark, source, "country_names")
    return countries.compute_attention_bias(posts, country_names, level)


@job("posts", "country_names", shown_by=["-resident_share", "mentioned"])
def residents_vs_foreigners(spark: SparkSession, source: Source) -> DataFrame:
    """Count domestic and foreign mentions of each country.

    A mention is domestic if the post's first place is in the mentioned country. Posts without an origin country
    are excluded.
    """
    posts = read_geo_tagged(spark, source, "posts")
    country_names = read_table(spark, source, "country_names")
    return countries.count_domestic_and_foreign_mentions(posts, country_names)
