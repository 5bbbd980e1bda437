"""DuckDB SQL batch queries that compute the final results of the jobs in ``streams`` over the full tables."""

from feedloom.plans.common_sql import (
    COUNTRY_MENTIONS_CTE,
    OBSERVATIONS_CTE,
    IS_ON_TIME,
    PARSED_LINES_CTE,
    PLACE,
    TAGS,
)
from feedloom.plans.text_sql import HANDLE_COUNTS_SQL

INGEST_LINES_STREAM_SQL = rf"""
WITH {PARSED_LINES_CTE}
SELECT folder, NOT is_post AS quarantined, count(*) AS count
FROM parsed WHERE NOT regexp_full_match(line_text, '[ \t\n\x0b\f\r]*') GROUP BY ALL
"""

COUNTRY_LANGUAGE_STREAM_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT country AS Country, lang AS Language, count(*) AS count
FROM parsed WHERE is_post AND has_places GROUP BY ALL
"""

PLACE_FEED_STREAM_SQL = f"WITH {PARSED_LINES_CTE} SELECT full_name AS Place FROM parsed WHERE is_post AND has_places"

PLACE_TEXT_FEED_STREAM_SQL = f"""
SELECT {PLACE} AS Place, data.text AS Tweet FROM posts WHERE includes.places IS NOT NULL
"""

TEXT_FEED_STREAM_SQL = "SELECT data.text FROM hashtag_posts"

HANDLE_COUNTS_STREAM_SQL = HANDLE_COUNTS_SQL

DAILY_TOP_PLACE_STREAM_SQL = f"""
WITH counts AS (
    SELECT created_at::DATE AS day, {PLACE} AS Place, count(*) AS count FROM posts WHERE {IS_ON_TIME} GROUP BY ALL
)
SELECT *, sum(count) OVER (PARTITION BY day)::BIGINT AS total FROM counts WHERE Place IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day ORDER BY count DESC, Place) = 1
"""

COUNTRY_MENTIONS_STREAM_SQL = f"""
WITH {COUNTRY_MENTIONS_CTE},
counts AS (
    SELECT date_trunc('hour', created_at) AS hour_start, mentioned AS country, count(*) AS count
    FROM named WHERE {IS_ON_TIME} GROUP BY ALL
)
SELECT *, sum(count) OVER (PARTITION BY hour_start)::BIGINT AS total FROM counts
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, country) = 1
"""

HASHTAG_WINDOW_STREAM_SQL = f"""
WITH uses AS (SELECT created_at, unnest({TAGS}) AS tag FROM hashtag_posts WHERE {IS_ON_TIME}),
windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start, tag
    FROM uses WHERE NOT contains(tag, 'america')
)
SELECT window_start, tag, count(*) AS count FROM windowed GROUP BY ALL
"""

HASHTAG_BURSTS_STREAM_SQL = f"""
WITH moments AS (
    SELECT tag, created_at, count(*) AS n
    FROM (SELECT created_at, unnest({TAGS}) AS tag FROM posts WHERE {IS_ON_TIME}) GROUP BY ALL
),
paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY tag ORDER BY created_at) + INTERVAL 2 HOUR AS opens
    FROM moments
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tag ORDER BY created_at) AS burst FROM paused)
SELECT tag, min(created_at) AS first_at, max(created_at) AS last_at, sum(n)::BIGINT AS count
FROM numbered GROUP BY tag, burst HAVING sum(n) >= 3
"""

FEED_OVERLAP_STREAM_SQL = """
SELECT feed.landed_at::DATE AS day, count(DISTINCT feed.data.id) AS feed_posts,
       count(DISTINCT sampled.data.id) AS matched_posts, matched_posts / feed_posts AS share
FROM hashtag_posts feed LEFT JOIN posts sampled
    ON sampled.data.id = feed.data.id AND abs(epoch_us(sampled.landed_at) - epoch_us(feed.landed_at)) <= 86400e6
WHERE feed.data.id IS NOT NULL GROUP BY 1
"""

ACCOUNT_GROWTH_STREAM_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT account_id, min(taken_at) AS first_at, max(taken_at) AS last_at,
       arg_max(followers, taken_at) AS followers,
       arg_max(followers, taken_at) - arg_min(followers, taken_at) AS gain,
       arg_max(tweet_count, taken_at) - arg_min(tweet_count, taken_at) AS activity
FROM observations GROUP BY account_id
"""
