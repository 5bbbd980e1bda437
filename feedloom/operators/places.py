"""Geographic analysis of posts: counts by place, country and language, and spatial clustering.

The projections support both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    concat,
    cos,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    grouping,
    inline,
    least,
    lit,
    log2,
    min_by,
    nullif,
    radians,
    sin,
    sqrt,
    struct,
    substr,
    when,
)

from feedloom.functions import clock
from feedloom.functions.posts import (
    capture_day,
    has_determined_language,
    has_origin_country,
    is_geo_tagged,
    origin_country,
    place_field,
    place_suffix,
    geo_point,
    post_text,
)
from feedloom.operators import graph, ranking, skew
from feedloom.workspace import materialize, materialize_measured

CELLS_PER_DEGREE = 10
EARTH_RADIUS_KM = 6371


def select_place_names(posts: DataFrame, position: int = 1) -> DataFrame:
    """Select the name of the place at ``position`` for each geo-tagged post, or null if there is none."""
    return posts.filter(is_geo_tagged()).select(
        place_field("full_name", position).alias("Place")
    )


def select_place_texts(posts: DataFrame) -> DataFrame:
    """Select the place name and text of each geo-tagged post."""
    return posts.filter(is_geo_tagged()).select(
        place_field("full_name").alias("Place"), post_text().alias("Tweet")
    )


def count_by_place(posts: DataFrame, position: int = 1) -> DataFrame:
    """Count geo-tagged posts by the name of the place at ``position``, most common first."""
    return ranking.count_values(select_place_names(posts, position))


def country_counts(posts: DataFrame) -> DataFrame:
    """Count geo-tagged posts by country, most common first. Null and empty countries form their own groups."""
    return ranking.count_values(
        posts.filter(is_geo_tagged()).select(place_field("country").alias("Country"))
    )


def select_country_languages(posts: DataFrame) -> DataFrame:
    """Select the country and language of each geo-tagged post."""
    columns = place_field("country").alias("Country"), col("data.lang").alias(
        "Language"
    )
    return posts.filter(is_geo_tagged()).select(*columns)


def count_by_country_and_language(posts: DataFrame) -> DataFrame:
    """Count geo-tagged posts with a determined language by country and language, sorted by country descending."""
    counts = (
        select_country_languages(posts.filter(has_determined_language()))
        .groupBy("Country", "Language")
        .count()
    )
    return counts.orderBy(desc("Country"), "Language")


def get_top_places_per_folder(posts: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most tagged places in each capture folder."""
    counts = (
        posts.filter(is_geo_tagged())
        .groupBy("folder", place_field("full_name").alias("Place"))
        .count()
    )
    top_places = ranking.top_n_per_group(
        counts, "folder", ranking.count_desc_order("Place"), limit
    )
    return top_places.orderBy("folder", "position")


def get_top_place_per_weekday(posts: DataFrame) -> DataFrame:
    """Return the most tagged place per weekday (1 is Monday), based on the capture start date."""
    weekday = F.weekday(capture_day(col("file_name"))) + 1
    place = place_field("full_name")
    with_place = posts.filter(is_geo_tagged() & place.isNotNull())
    counts = with_place.groupBy(weekday.alias("weekday"), place.alias("Place")).count()
    return (
        ranking.top_label_per_group(counts, "weekday", "Place")
        .dropna()
        .orderBy("weekday")
    )


def detect_surges(posts: DataFrame, limit: int, min_count: int = 3) -> DataFrame:
    """Return each day's top places by Pearson residual, so that consistently busy cities do not dominate."""
    day_places = posts.filter(is_geo_tagged()).select(
        clock.utc_date("created_at").alias("day"),
        place_field("full_name").alias("Place"),
    )
    scored = ranking.with_pearson_residual(
        day_places.dropna().groupBy("day", "Place").count(), "day", "Place"
    )
    return ranking.top_n_per_group(
        scored.filter(col("count") >= min_count),
        "day",
        [desc("surprise"), "Place"],
        limit,
    )


def count_by_suffix(posts: DataFrame) -> DataFrame:
    """Count posts and distinct place names per suffix. Names are aggregated first, so each is parsed only once."""
    place_counts = select_place_names(posts).dropna().groupBy("Place").count()
    return place_counts.groupBy(place_suffix(col("Place")).alias("suffix")).agg(
        F.sum("count").alias("count"), count("*").alias("places")
    )


def count_by_backfilled_country(
    posts: DataFrame, suffix_lookup: DataFrame
) -> DataFrame:
    """Count geo-tagged posts by country, backfilling missing countries from the place name's suffix."""
    name_if_no_country = when(col("own").isNull(), col("name"))
    counts = (
        posts.filter(is_geo_tagged())
        .select(origin_country().alias("own"), place_field("full_name").alias("name"))
        .groupBy("own", place_suffix(name_if_no_country).alias("suffix"))
        .count()
        .join(
            suffix_lookup.select("suffix", col("country").alias("looked_up")),
            "suffix",
            "left",
        )
    )
    return counts.groupBy(coalesce("own", "looked_up").alias("Country")).agg(
        F.sum("count").alias("count"),
        F.sum(when(col("own").isNotNull(), col("count")).otherwise(0)).alias("tagged"),
        F.sum(when(col("looked_up").isNotNull(), col("count")).otherwise(0)).alias(
            "inferred"
        ),
    )


def rollup(posts: DataFrame) -> DataFrame:
    """Compute the row count, distinct posts and share of all geo-tagged rows per place, per country and overall."""
    geo_tagged = posts.filter(is_geo_tagged()).select(
        place_field("country").alias("country"),
        place_field("full_name").alias("place"),
        "data.id",
    )
    level = (
        when(grouping("country") == 1, "all")
        .when(grouping("place") == 1, "country")
        .otherwise("place")
    )
    counts = geo_tagged.rollup("country", "place").agg(
        level.alias("level"),
        count("*").alias("count"),
        count_distinct("id").alias("post_ids"),
    )
    counts, metrics = materialize_measured(counts, "geo-groups", total=F.max("count"))
    share = col("count") / lit(metrics["total"])
    return counts.select(
        "level", "country", "place", "count", "post_ids", share.alias("share")
    )


def compute_language_mix(posts: DataFrame) -> DataFrame:
    """Compute each country's main language, its share, and the entropy of the language distribution in bits."""
    counts = (
        posts.filter(is_geo_tagged() & has_origin_country() & has_determined_language())
        .groupBy(
            place_field("country").alias("country"), col("data.lang").alias("lang")
        )
        .count()
        .withColumn(
            "share", col("count") / F.sum("count").over(Window.partitionBy("country"))
        )
    )
    return counts.groupBy("country").agg(
        F.sum("count").alias("posts"),
        count("*").alias("languages"),
        min_by("lang", struct(-col("count"), "lang")).alias("main_language"),
        F.max("share").alias("main_share"),
        F.sum(col("share") * log2(1 / col("share"))).alias("entropy"),
    )


def catalog(posts: DataFrame) -> DataFrame:
    """Return one row per place id, with its latest name and country and its usage statistics."""
    variants = (
        posts.filter(is_geo_tagged())
        .select("landed_at", inline("includes.places"))
        .filter(col("id").isNotNull())
        .groupBy(
            col("id").alias("place_id"),
            "full_name",
            nullif("country", lit("")).alias("country"),
        )
        .agg(
            count("*").alias("uses"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )

    def get_latest_non_null(column: str) -> Column:
        return F.max(when(col(column).isNotNull(), struct("last", column)))[
            column
        ].alias(column)

    return variants.groupBy("place_id").agg(
        get_latest_non_null("full_name"),
        get_latest_non_null("country"),
        count_distinct("full_name").alias("names"),
        F.sum("uses").alias("uses"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def estimate_place_coordinates(posts: DataFrame) -> DataFrame:
    """Compute distinct post and point counts, the median centre, and the median distance from it per place id."""
    tags = posts.select(
        "data.geo.place_id", "data.id", geo_point().alias("point")
    ).dropna(subset=["place_id", "id"])
    tags = materialize(
        tags.select("place_id", "id", "point.*").distinct(), "place-tags"
    )
    points = tags.dropna()
    unpivoted = points.unpivot("place_id", ["lon", "lat"], "axis", "value")
    medians = skew.compute_lower_medians(
        unpivoted.withColumn("key", concat("axis", "place_id")), "key", "value"
    )
    centres = medians.groupBy(substr("key", lit(4)).alias("place_id")).agg(
        *(
            F.max(when(col("key").startswith(axis), col("value"))).alias(axis)
            for axis in ("lon", "lat")
        )
    )
    centres = materialize(centres, "place-centres")
    joined = skew.lookup_join(
        points, centres.toDF("place_id", "centre_lon", "centre_lat"), ["place_id"]
    )
    radii = skew.compute_lower_medians(
        joined.withColumn("radius_km", _distance_from_centre_km()),
        "place_id",
        "radius_km",
    )
    counts = tags.groupBy("place_id").agg(
        count_distinct("id").alias("posts"), count("lon").alias("points")
    )
    return counts.join(centres, "place_id", "left").join(radii, "place_id", "left")


def _distance_from_centre_km() -> Column:
    """Compute the great-circle distance from a point to its place's centre using the haversine formula."""
    hav_lon, hav_lat = (
        sin(radians(col(axis) - col(f"centre_{axis}")) / 2) ** 2
        for axis in ("lon", "lat")
    )
    haversine = hav_lat + cos(radians("lat")) * cos(radians("centre_lat")) * hav_lon
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def find_dense_cells(posts: DataFrame, min_posts: int) -> DataFrame:
    """Return the grid cells (x, y) containing at least ``min_posts`` distinct posts with valid coordinates."""
    x, y = (
        floor(geo_point()[axis] * CELLS_PER_DEGREE).cast("int")
        for axis in ("lon", "lat")
    )
    return (
        posts.filter(
            col("data.geo.coordinates.coordinates").isNotNull()
            & col("data.id").isNotNull()
        )
        .filter(geo_point().isNotNull())
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(count_distinct("data.id").alias("weight"))
        .filter(col("weight") >= min_posts)
    )


def cluster_hotspots(cells: DataFrame) -> DataFrame:
    """Cluster cells from :func:`find_dense_cells` that share a side or corner, keyed by the minimum (x, y) cell."""
    nodes = cells.select(struct("x", "y").alias("node"), "weight")
    forward_neighbours = [
        struct((col("node.x") + dx).alias("x"), (col("node.y") + dy).alias("y"))
        for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = nodes.select(
        col("node").alias("src"), explode(array(*forward_neighbours)).alias("dst")
    )
    edges = edges.join(nodes.select(col("node").alias("dst")), "dst", "left_semi")
    return (
        nodes.join(graph.connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min("node").alias("lowest"),
            count("*").alias("cells"),
            F.sum("weight").alias("posts"),
            F.max("weight").alias("peak"),
        )
        .select(
            col("lowest.x").alias("cell_x"),
            col("lowest.y").alias("cell_y"),
            "cells",
            "posts",
            "peak",
        )
    )
