"""DuckDB reference SQL for the query results, or for the parts of them that do not depend on a model."""

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS trained,
        sum(length('### : </turn>') + 1
            + length(regexp_replace(role, '\\|###|</turn>', '..', 'g'))
            + length(regexp_replace(text, '\\|###|</turn>', '..', 'g'))) AS formatted_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
    formatted_chars::BIGINT AS formatted_chars
FROM joined
"""

BASE_QUALITY_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
triples AS (
    SELECT row, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS triple
    FROM words WINDOW later AS (PARTITION BY row ORDER BY place)
),
repeated AS (SELECT row, place FROM triples WHERE triple NOT NULL QUALIFY count(*) OVER (PARTITION BY row, triple) > 1),
covered AS (SELECT row, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY row)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT DISTINCT item, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
runs AS (
    SELECT row, place, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
doc_windows AS (
    SELECT row, size, place, array_to_string(run[:size], ' ') AS phrase
    FROM runs, (SELECT DISTINCT size FROM item_windows)
),
hits AS (
    SELECT row, item, unnest(range(place, place + size)) AS word FROM doc_windows JOIN item_windows USING (size, phrase)
),
found AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (row)
"""
