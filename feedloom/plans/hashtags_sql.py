"""DuckDB reference queries for the jobs in ``hashtags``."""

from feedloom.plans.common_sql import LOWER_TOKENS, ORIGIN, TAGS, TOKENS

_LINKS_CTE = f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, {TAGS} AS tags FROM texts),
carried AS MATERIALIZED (SELECT row_id, unnest(tags) AS tag FROM numbered),
singles AS (SELECT tag, count(*) AS n FROM carried GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one.tag, other.tag AS partner, count(*) AS together
    FROM carried one JOIN carried other ON one.row_id = other.row_id AND one.tag <> other.tag
    GROUP BY ALL HAVING together >= 2
)"""
SAMPLED_LINKS_CTE = f"texts AS (SELECT data FROM posts), {_LINKS_CTE}"
COMBINED_LINKS_CTE = f"""
texts AS (
    SELECT struct_pack(text := data.text) AS data FROM posts
    UNION ALL SELECT struct_pack(text := data.text) FROM hashtag_posts
), {_LINKS_CTE}"""

HASHTAGS_WITH_SQL = f"""
SELECT Hashtags, count(*) AS count FROM (SELECT unnest({TOKENS}) AS Hashtags FROM hashtag_posts)
WHERE starts_with(Hashtags, '#') AND NOT contains(lower(Hashtags), 'america') GROUP BY ALL
"""

HASHTAGS_WITH_RULE_SQL = f"""
SELECT Hashtags, count(*) AS count
FROM (SELECT unnest({TOKENS}) AS Hashtags FROM posts WHERE list_contains({LOWER_TOKENS}, '#america'))
WHERE starts_with(Hashtags, '#') AND lower(Hashtags) <> '#america' GROUP BY ALL
"""

HASHTAG_LIFT_SQL = f"""
WITH feed AS (SELECT tag, count(*) AS n FROM (SELECT unnest({TAGS}) AS tag FROM hashtag_posts) GROUP BY ALL),
at_large AS (SELECT tag, count(*) AS n FROM (SELECT unnest({TAGS}) AS tag FROM posts) GROUP BY ALL)
SELECT tag, feed.n AS feed_rows, coalesce(at_large.n, 0) AS sample_rows,
       (feed.n / (SELECT count(data.text) FROM hashtag_posts))
           / ((coalesce(at_large.n, 0) + 1) / (SELECT count(data.text) + 1 FROM posts)) AS lift
FROM feed LEFT JOIN at_large USING (tag) WHERE feed.n >= 3 AND NOT contains(tag, 'america')
"""

TOP_HASHTAGS_BY_COUNTRY_SQL = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, tag)::INTEGER AS position,
       tag, count(*) AS count
FROM (SELECT {ORIGIN} AS country, unnest({TAGS}) AS tag FROM posts) WHERE country IS NOT NULL
GROUP BY country, tag QUALIFY position <= 10
"""

TRENDING_HASHTAGS_SQL = f"""
WITH daily AS (
    SELECT day, tag, count(*) AS count
    FROM (SELECT created_at::DATE AS day, unnest({TAGS}) AS tag FROM posts) WHERE day IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT today.day, today.tag, today.count, coalesce(sum(earlier.count), 0)::BIGINT AS prior_count
    FROM daily today
    LEFT JOIN daily earlier ON earlier.tag = today.tag AND today.day - earlier.day BETWEEN 1 AND 7
    WHERE today.count >= 3 GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, count DESC, tag)::INTEGER AS position,
       tag, count, prior_count, score
FROM (SELECT *, 7 * count / (7 + prior_count) AS score FROM compared) QUALIFY position <= 10
"""

RELATED_HASHTAGS_SQL = f"""
WITH {SAMPLED_LINKS_CTE},
scored AS (
    SELECT links.*, together / (own.n + theirs.n - together) AS jaccard
    FROM links JOIN singles own ON own.tag = links.tag JOIN singles theirs ON theirs.tag = partner
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, together DESC, partner)::INT AS position,
       partner, together, jaccard
FROM scored QUALIFY position <= 5
"""

HASHTAG_RULES_SQL = f"""
WITH {SAMPLED_LINKS_CTE},
triples AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, c.tag AS implied, count(*) AS support
    FROM carried a JOIN carried b USING (row_id) JOIN carried c USING (row_id)
    WHERE a.tag < b.tag AND c.tag NOT IN (a.tag, b.tag) GROUP BY ALL HAVING support >= 5
)
SELECT triples.*, support / together AS confidence,
       support / together * (SELECT count(DISTINCT row_id) FROM carried) / n AS lift
FROM triples JOIN links ON links.tag = tag_a AND partner = tag_b JOIN singles ON singles.tag = implied
WHERE support / together >= 0.5
"""

HASHTAG_COMPONENTS_SQL = f"""
WITH RECURSIVE {SAMPLED_LINKS_CTE},
reached AS (
    SELECT tag, tag AS root FROM links GROUP BY tag HAVING tag < min(partner)
    UNION SELECT partner, root FROM reached JOIN links USING (tag) WHERE root < partner
),
families AS (SELECT tag, min(root) AS family FROM reached GROUP BY ALL)
SELECT tag, family, count(*) OVER (PARTITION BY family) AS family_size, count(*) AS links
FROM families JOIN links USING (tag) GROUP BY tag, family
"""

HASHTAG_HOPS_SQL = f"""
WITH RECURSIVE {COMBINED_LINKS_CTE},
reached (tag, hops, via) USING KEY (tag) AS (
    SELECT DISTINCT tag, 0, NULL::VARCHAR FROM links WHERE tag = '#america'
    UNION ALL
    SELECT partner, min(hops) + 1, min(tag) FROM reached JOIN links USING (tag)
    WHERE partner NOT IN (SELECT tag FROM recurring.reached) GROUP BY partner
)
SELECT * FROM reached
"""
