"""DuckDB SQL equivalents of the jobs in ``ingest``."""

from feedloom.plans.common_sql import (
    CAPTURE_MS,
    CHUNK_NUMBER,
    COUNTRY,
    ENTRIES_CTE,
    LOWER_TOKENS,
    ORIGIN,
    PARSED_LINES_CTE,
)

_RESPONSE_ENTRIES_CTE = """
bodies AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]') AS accounts
    FROM lookup_responses
),
response_entries AS (
    SELECT list_id, taken_ms, position::INTEGER AS position, account ->> '$.id' AS account_id,
           account ->> '$.name' AS name, account ->> '$.username' AS username,
           (account ->> '$.public_metrics.followers_count')::BIGINT AS followers_count,
           (account ->> '$.public_metrics.following_count')::BIGINT AS following_count,
           (account ->> '$.public_metrics.listed_count')::BIGINT AS listed_count,
           (account ->> '$.public_metrics.tweet_count')::BIGINT AS tweet_count
    FROM (SELECT *, unnest(accounts) AS account, generate_subscripts(accounts, 1) AS position FROM bodies)
)"""

LAND_FEED_CHUNKS_SQL = """
SELECT folder, capture_ms, seq, concat_ws('-', folder, capture_ms, seq) AS chunk_name, count(*) AS lines,
       sum(length(line_text))::BIGINT AS chars
FROM (SELECT *, floor(line_no / 1000)::BIGINT + 1 AS seq FROM feed_lines) GROUP BY ALL
"""

INGEST_POST_FILES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT folder, capture_ms, line_no, post_id, lang, text, place_id, country, full_name FROM parsed WHERE is_post
"""

LAND_ACCOUNT_LOOKUPS_SQL = f"""
WITH {_RESPONSE_ENTRIES_CTE}
SELECT list_id, 'follower-' || taken_ms || '-0' AS snapshot_name, * EXCLUDE (list_id, taken_ms)
FROM response_entries
"""

SELECT_POST_FIELDS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT folder, capture_ms, line_no, post_id, place_id,
       (document ->> '$.data.geo.coordinates.coordinates[0]')::DOUBLE AS lon,
       (document ->> '$.data.geo.coordinates.coordinates[1]')::DOUBLE AS lat
FROM parsed WHERE post_id IS NOT NULL
"""

SAMPLE_POSTS_SQL = """
SELECT folder, file_name, line_no, data.id AS post_id, data.lang, data.text
FROM posts WHERE regexp_full_match(data.id, '0|[0-9]*00')
"""

MATCH_FEED_RULES_SQL = f"""
SELECT rule_id, post_id, rule_tag, count(*) AS deliveries
FROM (SELECT data.id AS post_id, unnest({LOWER_TOKENS}) AS token FROM posts)
JOIN feed_rules ON token = lower(term)
WHERE post_id IS NOT NULL GROUP BY ALL
"""

RULE_YIELD_SQL = f"""
WITH matches AS (SELECT rule_id, post_id FROM ({MATCH_FEED_RULES_SQL}))
SELECT rule_id, rule_tag, term, count(post_id) AS posts,
       count(post_id) FILTER (post_id IN (SELECT post_id FROM matches GROUP BY ALL HAVING count(*) = 1))
           AS exclusive_posts
FROM feed_rules LEFT JOIN matches USING (rule_id) GROUP BY rule_id, rule_tag, term
"""

UNION_FEEDS_SQL = f"""
WITH combined AS (
    SELECT 'sampled' AS feed, data.id, landed_at, data.lang, {COUNTRY} AS country FROM posts
    UNION ALL SELECT 'hashtag', data.id, landed_at, NULL, NULL FROM hashtag_posts
    UNION ALL SELECT 'keyword', data.id, landed_at, NULL, {COUNTRY} FROM keyword_posts
)
SELECT id AS post_id, count(*) FILTER (feed = 'sampled') AS sampled_rows,
       count(*) FILTER (feed = 'hashtag') AS hashtag_rows, count(*) FILTER (feed = 'keyword') AS keyword_rows,
       min(landed_at) AS first_landed_at, min(lang) AS lang, min(country) AS country
FROM combined WHERE id IS NOT NULL GROUP BY id
"""

COMPACT_POSTS_BY_DAY_SQL = f"""
SELECT epoch_ms({CAPTURE_MS})::DATE AS capture_day, count(*) AS kept_rows,
       count(DISTINCT (folder, file_name)) AS source_files, count(DISTINCT data.id) AS post_ids,
       count(includes.places) AS geo_tagged
FROM (SELECT DISTINCT ON (folder, file_name, line_no) * FROM posts WHERE data IS NOT NULL) GROUP BY ALL
"""

BACKFILL_POST_TIMES_SQL = f"""
WITH {PARSED_LINES_CTE},
taken AS (
    SELECT 'posts' AS source, data.id AS id, created_at AS own FROM posts
    UNION ALL SELECT 'feed_lines', post_id, NULL FROM parsed
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(id, '[0-9]+') THEN epoch_ms(try_cast(id AS BIGINT) // 4194304) END AS of_id,
           coalesce(own, of_id) AS created_at
    FROM taken WHERE id IS NOT NULL
)
SELECT source, created_at::DATE AS day, count(*) AS records, count(of_id) FILTER (own IS NULL) AS recovered,
       count(*) FILTER (abs(epoch_us(own) - epoch_us(of_id)) >= 1e6) AS conflicts,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM dated GROUP BY ALL
"""

POST_ARCHIVE_UPSERT_SQL = f"""
SELECT data.id AS post_id, min(landed_at) OVER post AS first_landed_at, landed_at AS last_landed_at,
       count(*) OVER post AS deliveries, data.lang, data.text, {COUNTRY} AS country,
       data.withheld IS NOT NULL AS withheld
FROM (SELECT DISTINCT ON (folder, file_name, line_no) * FROM posts WHERE data.id IS NOT NULL)
WINDOW post AS (PARTITION BY data.id)
QUALIFY row_number() OVER (post ORDER BY landed_at DESC, folder DESC, file_name DESC, line_no DESC) = 1
"""

DAILY_COUNTS_REFRESH_SQL = f"""
SELECT created_at::DATE AS day, {ORIGIN} AS country, count(*) AS count,
       count(*) FILTER (landed_at >= (SELECT max(landed_at) - INTERVAL 7 DAY FROM posts)) AS added
FROM posts WHERE created_at IS NOT NULL AND {ORIGIN} IS NOT NULL GROUP BY 1, 2
"""

EXPIRE_OLD_POSTS_SQL = """
WITH stored AS (
    SELECT DISTINCT ON (folder, file_name, line_no) *,
           landed_at < (SELECT max(landed_at) - INTERVAL 14 DAY FROM posts) AS is_expired
    FROM posts
)
SELECT landed_at::DATE AS day, includes.places[1].country AS country, includes.places[1].full_name AS place,
       count(*) FILTER (NOT is_expired) AS kept, count(*) FILTER (is_expired) AS expired
FROM stored GROUP BY 1, 2, 3
"""

ACCOUNT_LATEST_UPSERT_SQL = f"""
WITH {ENTRIES_CTE}, {_RESPONSE_ENTRIES_CTE},
readings AS (
    SELECT account_id, taken_at, username, followers, tweet_count, true AS was_stored FROM entries
    UNION ALL
    SELECT account_id, epoch_ms(taken_ms), username, followers_count, tweet_count, false FROM response_entries
)
SELECT * EXCLUDE (was_stored),
       CASE WHEN was_stored THEN 'kept' WHEN bool_or(was_stored) OVER account THEN 'updated' ELSE 'inserted' END
           AS action
FROM readings WHERE account_id IS NOT NULL AND followers IS NOT NULL AND tweet_count IS NOT NULL
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (
    account ORDER BY taken_at DESC, followers DESC, tweet_count DESC, username DESC NULLS LAST, was_stored DESC
) = 1
"""

PLACE_CATALOG_SQL = """
WITH tagged AS (
    SELECT landed_at, unnest(includes.places) AS place FROM posts
    UNION ALL SELECT landed_at, unnest(includes.places) FROM keyword_posts
)
SELECT place.id AS place_id,
       last(place.full_name ORDER BY landed_at, place.full_name) FILTER (place.full_name IS NOT NULL)
           AS full_name,
       last(place.country ORDER BY landed_at, place.country) FILTER (place.country <> '') AS country,
       count(DISTINCT place.full_name) AS names, count(*) AS uses,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM tagged WHERE place.id IS NOT NULL GROUP BY place.id
"""

CAPTURE_HEALTH_SQL = rf"""
WITH {PARSED_LINES_CTE}
SELECT folder, capture_ms, count(*) AS lines, count(*) FILTER (is_post) AS posts,
       count(*) FILTER (regexp_full_match(line_text, '[ \t\n\x0b\f\r]*')) AS blank,
       count(*) FILTER (is_object AND NOT is_post) AS notices, lines - posts - blank - notices AS malformed,
       posts - count(DISTINCT post_id) FILTER (is_post) AS repeated,
       count(*) FILTER (is_post AND has_places) AS geo_tagged, count(lang) FILTER (is_post) AS with_lang
FROM parsed GROUP BY folder, capture_ms
"""

LOOKUP_HEALTH_SQL = r"""
WITH outcomes AS (
    SELECT epoch_ms(taken_ms)::DATE AS day, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           coalesce(json_array_length(document, '$.data'), 0) AS returned,
           CASE WHEN returned > 0 THEN 'valid'
                WHEN json_type(document) = 'OBJECT' THEN 'refused'
                WHEN regexp_full_match(body, '[ \t\n\x0b\f\r]*') THEN 'empty'
                ELSE 'broken' END AS outcome
    FROM lookup_responses
)
SELECT day, count(*) AS responses, count(*) FILTER (outcome = 'valid') AS valid,
       count(*) FILTER (outcome = 'refused') AS refused, count(*) FILTER (outcome = 'empty') AS empty,
       count(*) FILTER (outcome = 'broken') AS broken, sum(returned)::BIGINT AS accounts
FROM outcomes GROUP BY day
"""

FEED_SCHEMA_REPORT_SQL = rf"""
WITH {PARSED_LINES_CTE},
objects AS (SELECT *, count(*) OVER (PARTITION BY folder) AS total FROM parsed WHERE is_object),
leaves AS (
    SELECT DISTINCT folder, capture_ms, line_no, total,
           replace(regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g'), '"', '') AS field,
           CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
    FROM objects, json_tree(objects.document) node WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT folder, field AS path, kind AS json_type, count(*) AS lines, count(*) / total AS share
FROM leaves GROUP BY folder, field, kind, total
"""

MISSING_CHUNKS_SQL = f"""
WITH names AS (
    SELECT 'posts' AS feed, folder, file_name FROM posts
    UNION SELECT 'hashtag_posts', folder, file_name FROM hashtag_posts
    UNION SELECT 'keyword_posts', folder, file_name FROM keyword_posts
),
landed AS (SELECT DISTINCT feed, folder, {CAPTURE_MS} AS capture_ms, {CHUNK_NUMBER} AS seq FROM names)
SELECT feed, folder, capture_ms,
       lag(seq, 1, 0) OVER (PARTITION BY feed, folder, capture_ms ORDER BY seq) + 1 AS first_missing,
       seq - 1 AS last_missing, seq - first_missing AS missing
FROM landed QUALIFY missing > 0
"""
