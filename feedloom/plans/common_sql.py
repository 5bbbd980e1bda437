"""Shared DuckDB SQL expressions and CTEs. Each input table is available as a view of the same name."""

PLACE = "includes.places[1].full_name"
COUNTRY = "includes.places[1].country"
ORIGIN = f"nullif({COUNTRY}, '')"
IS_ON_TIME = "landed_at <= created_at + INTERVAL 24 HOUR"
CAPTURE_MS = (
    "try_cast(regexp_extract(file_name, '-([0-9]{13})-([0-9]{1,9})$', 1) AS BIGINT)"
)
CHUNK_NUMBER = (
    "try_cast(regexp_extract(file_name, '-([0-9]{13})-([0-9]{1,9})$', 2) AS BIGINT)"
)

TOKENS = r"regexp_extract_all(data.text, '[^ \t\n\x0b\f\r]+')"
LOWER_TOKENS = f"list_distinct([lower(token) FOR token IN {TOKENS}])"
TAGS = (
    f"[token FOR token IN {LOWER_TOKENS} IF starts_with(token, '#') AND token <> '#']"
)
HANDLES = r"[lower(handle) FOR handle IN regexp_extract_all(data.text, '@(\w+)', 1)]"

PARSED_LINES_CTE = """
documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS document FROM feed_lines
),
parsed AS (
    SELECT *,
           coalesce(json_type(document) = 'OBJECT', false) AS is_object,
           document ->> '$.data.id' AS post_id,
           document ->> '$.data.lang' AS lang,
           document ->> '$.data.text' AS text,
           document ->> '$.data.geo.place_id' AS place_id,
           document ->> '$.includes.places[0].country' AS country,
           document ->> '$.includes.places[0].full_name' AS full_name,
           coalesce(json_type(document, '$.includes.places') = 'ARRAY', false) AS has_places,
           post_id IS NOT NULL AND text IS NOT NULL AS is_post
    FROM documents
)"""

COUNTRY_MENTIONS_CTE = rf"""
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, {ORIGIN} AS origin, created_at, landed_at,
           lower(array_to_string(regexp_extract_all(data.text, '[\pL\pM\p{{Nd}}]+'), ' ')) AS words
    FROM posts
),
phrases AS (
    SELECT country, lower(array_to_string(regexp_extract_all(name, '[\pL\pM\p{{Nd}}]+'), ' ')) AS phrase
    FROM country_names
),
named AS (
    SELECT DISTINCT row_id, origin, created_at, landed_at, country AS mentioned
    FROM worded JOIN phrases ON phrase <> '' AND contains(' ' || words || ' ', ' ' || phrase || ' ')
)"""

ENTRIES_CTE = """
entries AS (
    SELECT list_id, taken_at, position::INTEGER AS position, account.id AS account_id, account.name,
           account.username, account.public_metrics.followers_count AS followers,
           account.public_metrics.following_count, account.public_metrics.listed_count,
           account.public_metrics.tweet_count
    FROM (SELECT *, unnest(data) AS account, generate_subscripts(data, 1) AS position FROM account_lookups)
)"""

OBSERVATIONS_CTE = f"""{ENTRIES_CTE},
observations AS (
    SELECT account_id, taken_at, followers, tweet_count, lower(username) AS handle
    FROM entries
    WHERE account_id IS NOT NULL AND followers IS NOT NULL AND tweet_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, taken_at ORDER BY followers DESC, tweet_count DESC, handle DESC NULLS LAST
    ) = 1
)"""

CHANGES_CTE = f"""{OBSERVATIONS_CTE},
changes AS (
    SELECT account_id, taken_at, followers, tweet_count, lag(taken_at) OVER in_time AS previous_at,
           followers - lag(followers) OVER in_time AS gain,
           tweet_count - lag(tweet_count) OVER in_time AS activity
    FROM observations
    WINDOW in_time AS (PARTITION BY account_id ORDER BY taken_at)
),
intervals AS (
    SELECT *, (epoch_us(taken_at) - epoch_us(previous_at)) / 86400e6 AS days
    FROM changes WHERE previous_at IS NOT NULL
)"""

DAILY_CHANGES_CTE = f"""{OBSERVATIONS_CTE},
closes AS (
    SELECT *, taken_at::DATE AS day FROM observations
    QUALIFY taken_at = max(taken_at) OVER (PARTITION BY account_id, taken_at::DATE)
),
daily_changes AS (
    SELECT today.account_id, today.day, today.handle, today.followers - eve.followers AS gain,
           today.tweet_count - eve.tweet_count AS activity
    FROM closes today JOIN closes eve ON eve.account_id = today.account_id AND eve.day = today.day - 1
)"""

PEARSON_RESIDUALS_CTE = """
expectations AS (
    SELECT *, sum(count) OVER (PARTITION BY label) * (sum(count) OVER (PARTITION BY part) / sum(count) OVER ())
              AS expected
    FROM counts
),
surprises AS (SELECT *, (count - expected) / sqrt(expected) AS surprise FROM expectations)"""
