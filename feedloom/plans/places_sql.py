"""DuckDB SQL equivalents of the jobs in ``places``."""

from feedloom.plans.common_sql import (
    CAPTURE_MS,
    COUNTRY,
    COUNTRY_MENTIONS_CTE,
    ORIGIN,
    PARSED_LINES_CTE,
    PLACE,
    PEARSON_RESIDUALS_CTE,
)

_SUFFIX = rf"coalesce(nullif(regexp_extract({PLACE}, '(?s)^.*,[ \t\n\x0b\f\r](\w.*)$', 1), ''), {PLACE})"

TOP_PLACES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT folder,
       row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, full_name NULLS LAST)::INT AS position,
       full_name AS Place, count(*) AS count
FROM parsed WHERE is_post AND has_places
GROUP BY folder, full_name
QUALIFY position <= 20
"""

TOP_PLACE_PER_DAY_SQL = f"""
WITH counts AS (
    SELECT isodow(epoch_ms({CAPTURE_MS}))::INTEGER AS weekday, {PLACE} AS Place, count(*) AS count
    FROM posts GROUP BY ALL
)
SELECT *, sum(count) OVER (PARTITION BY weekday)::BIGINT AS total
FROM counts WHERE weekday IS NOT NULL AND Place IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY weekday ORDER BY count DESC, Place) = 1
"""

PLACE_SURGES_SQL = f"""
WITH counts AS (
    SELECT created_at::DATE AS part, {PLACE} AS label, count(*) AS count
    FROM posts WHERE part IS NOT NULL AND label IS NOT NULL GROUP BY ALL
),{PEARSON_RESIDUALS_CTE}
SELECT part AS day, row_number() OVER (PARTITION BY part ORDER BY surprise DESC, label)::INT AS position,
       label AS Place, count, expected, surprise
FROM surprises WHERE count >= 3 QUALIFY position <= 5
"""

SECOND_PLACE_COUNTS_SQL = """
SELECT includes.places[2].full_name AS Place, count(*) AS count
FROM posts WHERE includes.places IS NOT NULL GROUP BY ALL
"""

COUNTRY_COUNTS_SQL = f"""
SELECT {COUNTRY} AS Country, count(*) AS count FROM keyword_posts WHERE includes.places IS NOT NULL GROUP BY ALL
"""

COUNTRY_LANGUAGE_SQL = f"""
SELECT {COUNTRY} AS Country, data.lang AS Language, count(*) AS count
FROM posts WHERE includes.places IS NOT NULL AND NOT contains(data.lang, 'und') GROUP BY ALL
"""

COUNTRY_LANGUAGE_MIX_SQL = f"""
WITH counts AS (
    SELECT {ORIGIN} AS country, data.lang, count(*) AS n
    FROM posts WHERE {ORIGIN} IS NOT NULL AND NOT contains(data.lang, 'und') GROUP BY ALL
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY country) AS share FROM counts)
SELECT country, sum(n)::BIGINT AS posts, count(*) AS languages,
       first(lang ORDER BY n DESC, lang) AS main_language, max(share) AS main_share,
       abs(sum(share * log2(share))) AS entropy
FROM shares GROUP BY country
"""

PLACE_SUFFIX_COUNTS_SQL = f"""
SELECT {_SUFFIX} AS suffix, count(*) AS count, count(DISTINCT {PLACE}) AS places
FROM posts WHERE {PLACE} IS NOT NULL GROUP BY ALL
"""

COUNTRY_BACKFILL_SQL = f"""
WITH located AS (SELECT {ORIGIN} AS own, {_SUFFIX} AS suffix FROM posts WHERE includes.places IS NOT NULL)
SELECT coalesce(own, known.country) AS Country, count(*) AS count, count(own) AS tagged,
       count(known.country) FILTER (own IS NULL) AS inferred
FROM located LEFT JOIN place_suffixes known USING (suffix) GROUP BY 1
"""

GEO_ROLLUP_SQL = f"""
WITH located AS (
    SELECT {COUNTRY} AS country, {PLACE} AS place, data.id FROM posts WHERE includes.places IS NOT NULL
),
levels AS (
    SELECT 'place' AS level, country, place, id FROM located
    UNION ALL SELECT 'country', country, NULL, id FROM located
    UNION ALL SELECT 'all', NULL, NULL, id FROM located
)
SELECT level, country, place, count(*) AS count, count(DISTINCT id) AS post_ids,
       count(*) / (SELECT count(*) FROM located) AS share
FROM levels GROUP BY level, country, place
"""

GEO_HOTSPOTS_SQL = """
WITH RECURSIVE points AS (
    SELECT data.id, data.geo.coordinates.coordinates AS point FROM posts
    UNION ALL SELECT data.id, data.geo.coordinates.coordinates FROM keyword_posts
),
dense AS (
    SELECT floor(point[1] * 10)::INTEGER AS x, floor(point[2] * 10)::INTEGER AS y, count(DISTINCT id) AS weight
    FROM points
    WHERE len(point) = 2 AND abs(point[1]) <= 180 AND abs(point[2]) <= 90 AND (point[1] <> 0 OR point[2] <> 0)
    GROUP BY ALL HAVING weight >= 3
),
reached AS (
    SELECT x, y, weight, x AS other_x, y AS other_y FROM dense
    UNION
    SELECT reached.x, reached.y, reached.weight, dense.x, dense.y
    FROM reached JOIN dense ON abs(dense.x - other_x) <= 1 AND abs(dense.y - other_y) <= 1
),
labelled AS (SELECT weight, min([other_x, other_y]) AS lowest FROM reached GROUP BY x, y, weight)
SELECT lowest[1] AS cell_x, lowest[2] AS cell_y, count(*) AS cells, sum(weight)::BIGINT AS posts,
       max(weight) AS peak
FROM labelled GROUP BY lowest
"""

PLACE_MAP_SQL = """
WITH pooled AS (
    SELECT data.geo.place_id, data.id, data.geo.coordinates.coordinates AS pair FROM posts
    UNION ALL SELECT data.geo.place_id, data.id, data.geo.coordinates.coordinates FROM keyword_posts
),
tags AS (SELECT * FROM pooled WHERE place_id IS NOT NULL AND id IS NOT NULL),
points AS (
    SELECT DISTINCT place_id, id, pair[1] AS x, pair[2] AS y FROM tags
    WHERE len(pair) = 2 AND x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND (x <> 0 OR y <> 0)
),
centres AS (SELECT place_id, quantile_disc(x, 0.5) AS lon, quantile_disc(y, 0.5) AS lat FROM points GROUP BY ALL),
located AS (
    SELECT place_id, count(*) AS points, lon, lat, quantile_disc(2 * 6371 * asin(sqrt(least(
        sin(radians(y - lat) / 2) ** 2 + cos(radians(y)) * cos(radians(lat)) * sin(radians(x - lon) / 2) ** 2, 1
    ))), 0.5) AS radius_km
    FROM points JOIN centres USING (place_id) GROUP BY place_id, lon, lat
)
SELECT place_id, posts, coalesce(points, 0) AS points, lon, lat, radius_km
FROM (SELECT place_id, count(DISTINCT id) AS posts FROM tags GROUP BY ALL) LEFT JOIN located USING (place_id)
"""

WITHHELD_BY_COUNTRY_SQL = """
SELECT country_code, count(DISTINCT id) AS posts, count(DISTINCT id) FILTER (copyright) AS copyright_posts
FROM (SELECT unnest(data.withheld.country_codes) AS country_code, data.id, data.withheld.copyright FROM posts)
WHERE country_code IS NOT NULL AND id IS NOT NULL GROUP BY ALL
"""

COUNTRY_MENTIONS_SQL = f"""
WITH {COUNTRY_MENTIONS_CTE}
SELECT mentioned AS country, count(*) AS count, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS rank
FROM named GROUP BY mentioned
"""

COUNTRY_MENTIONS_BY_ORIGIN_SQL = f"""
WITH {COUNTRY_MENTIONS_CTE}
SELECT origin, mentioned, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share,
       rank() OVER (PARTITION BY origin ORDER BY count(*) DESC)::INTEGER AS rank
FROM named WHERE origin IS NOT NULL GROUP BY origin, mentioned
"""

COUNTRY_ATTENTION_BIAS_SQL = f"""
WITH {COUNTRY_MENTIONS_CTE},
counts AS (
    SELECT origin, mentioned, count(*) AS count FROM named WHERE origin IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT origin, mentioned, coalesce(count, 0) AS count, g, l, n, l * (g / n) AS expected
    FROM (SELECT origin, sum(count)::BIGINT AS g FROM counts GROUP BY ALL)
    CROSS JOIN (SELECT mentioned, sum(count)::BIGINT AS l FROM counts GROUP BY ALL)
    CROSS JOIN (SELECT sum(count)::BIGINT AS n FROM counts)
    LEFT JOIN counts USING (origin, mentioned)
),
tested AS (
    SELECT origin, mentioned, count, expected, (count - expected) / sqrt(expected) AS surprise,
           least(1, 2 * sum(exp(
               lgamma(g + 1) + lgamma(n - g + 1) + lgamma(l + 1) + lgamma(n - l + 1) - lgamma(n + 1)
               - lgamma(k + 1) - lgamma(g - k + 1) - lgamma(l - k + 1) - lgamma(n - g - l + k + 1)
           ))) AS p_value
    FROM grid, unnest(generate_series(greatest(g + l - n, 0), least(g, l))) AS possible(k)
    WHERE CASE WHEN count * n < g * l THEN k <= count ELSE k >= count END
    GROUP BY origin, mentioned, count, expected
)
SELECT *, p_value * count(*) OVER () < 0.05 AND greatest(count, expected) > 1 AS significant FROM tested
"""

RESIDENTS_VS_FOREIGNERS_SQL = f"""
WITH {COUNTRY_MENTIONS_CTE}
SELECT mentioned, count(*) FILTER (origin = mentioned) AS residents,
       count(*) FILTER (origin <> mentioned) AS foreigners, residents / count(*) AS resident_share
FROM named WHERE origin IS NOT NULL GROUP BY mentioned
"""
