"""DuckDB SQL equivalents of the jobs in ``text``."""

from feedloom.plans.common_sql import (
    DAILY_CHANGES_CTE,
    ENTRIES_CTE,
    HANDLES,
    ORIGIN,
    PEARSON_RESIDUALS_CTE,
    TOKENS,
)

_NON_NEWLINE_PATTERN = r"[^\n\r\x{85}\x{2028}\x{2029}]*"

KEYWORD_COUNTS_SQL = """
SELECT Word, count(*) AS count FROM (SELECT unnest(string_split(data.text, ' ')) AS Word FROM keyword_posts)
WHERE Word IN ('fútbol', 'soccer') GROUP BY ALL
"""

KEYWORD_COUNT_SINGLE_SQL = (
    f"SELECT Word AS value, count FROM ({KEYWORD_COUNTS_SQL}) WHERE Word = 'soccer'"
)

TERM_BY_COUNTRY_SQL = f"""
SELECT Country, Word, count(*) AS count, rank() OVER (PARTITION BY Word ORDER BY count(*) DESC)::INT AS rank
FROM (SELECT {ORIGIN} AS Country, unnest(list_distinct(string_split(data.text, ' '))) AS Word FROM keyword_posts)
WHERE Country IS NOT NULL AND Word IN ('fútbol', 'soccer') GROUP BY Country, Word
"""

TERM_RATE_BY_COUNTRY_SQL = rf"""
WITH worded AS (
    SELECT {ORIGIN} AS country,
           regexp_extract_all(lower(regexp_replace(strip_accents(data.text), '\pM', '', 'g')), '[\pL\p{{Nd}}]+')
               AS words
    FROM posts WHERE {ORIGIN} IS NOT NULL AND data.text IS NOT NULL
)
SELECT country, count(*) AS posts, count(*) FILTER ('soccer' IN words) AS soccer,
       count(*) FILTER ('futbol' IN words) AS futbol,
       count(*) FILTER ('soccer' IN words OR 'futbol' IN words) / count(*) AS rate,
       CASE WHEN soccer > futbol THEN 'soccer' WHEN futbol > soccer THEN 'futbol' END AS main_term
FROM worded GROUP BY country
"""

KEYWORD_COMPANION_WORDS_SQL = rf"""
WITH worded AS (
    SELECT list_distinct(regexp_extract_all(lower(data.text), '[\pL\pM\p{{Nd}}]+')) AS words FROM keyword_posts
),
counts AS (
    SELECT part, label, count(*) AS count FROM worded, unnest(words) AS one(part), unnest(words) AS other(label)
    WHERE part IN ('fútbol', 'soccer') AND label NOT IN ('fútbol', 'soccer') GROUP BY ALL
),{PEARSON_RESIDUALS_CTE}
SELECT part AS keyword, row_number() OVER (PARTITION BY part ORDER BY surprise DESC, label)::INT AS position,
       label AS word, count, expected, surprise
FROM surprises QUALIFY position <= 20
"""

TOKEN_COUNTS_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, data.lang, {TOKENS} AS tokens FROM posts)
SELECT lang, token, count(*) AS count, count(DISTINCT row_id) AS posts
FROM (SELECT row_id, lang, unnest(tokens) AS token FROM numbered) GROUP BY ALL
"""

HANDLE_COUNTS_SQL = rf"""
SELECT regexp_extract(data.text, '^{_NON_NEWLINE_PATTERN}(@\w+)[ \t\n\x0b\f\r]+{_NON_NEWLINE_PATTERN}$', 1) AS value, count(*) AS count
FROM posts WHERE value <> '' GROUP BY ALL
"""

MENTION_COUNTS_SQL = rf"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, data.text, {HANDLES} AS handles FROM posts),
listed AS (SELECT *, unnest(handles) AS handle, generate_subscripts(handles, 1) AS nth FROM numbered)
SELECT handle, count(*) AS mentions,
       count(*) FILTER (nth = 1 AND regexp_matches(text, '^RT @\w')) AS reposts,
       count(*) FILTER (nth = 1 AND regexp_matches(text, '^@\w')) AS replies,
       mentions - reposts - replies AS others, count(DISTINCT row_id) AS posts
FROM listed GROUP BY handle
"""

MOST_REPOSTED_SQL = r"""
WITH messages AS (
    SELECT lower(regexp_extract(data.text, '^RT @(\w+): ', 1)) AS author,
           regexp_replace(data.text, '^RT @\w+: ', '') AS message,
           count(DISTINCT data.id) AS reposts, min(created_at) AS first_at, max(created_at) AS last_at
    FROM posts WHERE data.id IS NOT NULL AND author <> '' GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY reposts DESC, author, message)::INTEGER AS position, *
FROM messages QUALIFY position <= 100
"""

MENTIONS_VS_FOLLOWER_GAIN_SQL = f"""
WITH {DAILY_CHANGES_CTE},
mentioned AS (SELECT data.id, created_at::DATE AS day, unnest({HANDLES}) AS handle FROM posts)
SELECT account_id, day, handle, gain, activity, count(DISTINCT id) AS mentions
FROM daily_changes LEFT JOIN mentioned USING (day, handle) GROUP BY ALL
"""

MENTION_AUDIENCE_SQL = f"""
WITH {ENTRIES_CTE},
readings AS (
    SELECT lower(username) AS handle, taken_at, followers, account_id FROM entries
    WHERE account_id IS NOT NULL AND username IS NOT NULL AND followers IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY handle, taken_at ORDER BY followers DESC, account_id DESC) = 1
),
mentions AS (
    SELECT post_id, handle, min(created_at) AS created_at
    FROM (SELECT data.id AS post_id, created_at, unnest({HANDLES}) AS handle FROM posts)
    WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND handle IN (SELECT handle FROM readings)
    GROUP BY ALL
)
SELECT mentions.*, taken_at, followers, account_id
FROM mentions ASOF LEFT JOIN readings ON readings.handle = mentions.handle AND created_at >= taken_at
"""
