"""DuckDB reference queries for the jobs in ``accounts``."""

from feedloom.plans.common_sql import (
    CHANGES_CTE,
    DAILY_CHANGES_CTE,
    ENTRIES_CTE,
    OBSERVATIONS_CTE,
)

SNAPSHOT_ARRAYS_SQL = """
SELECT [account.username FOR account IN data] AS username,
       [account.public_metrics.followers_count FOR account IN data] AS followers_count,
       [account.public_metrics.tweet_count FOR account IN data] AS Tweet_count
FROM account_lookups
"""

SNAPSHOT_ARRAYS_SORTED_SQL = f"""
SELECT rank() OVER (
           ORDER BY [(n IS NOT NULL, coalesce(n, 0)) FOR n IN Tweet_count] NULLS FIRST,
                    [(n IS NOT NULL, coalesce(n, 0)) FOR n IN followers_count] NULLS FIRST
       ) AS rank,
       username, followers_count AS Followers, Tweet_count
FROM ({SNAPSHOT_ARRAYS_SQL})
"""

ACCOUNT_WIDE_SQL = f"""
SELECT username, followers_count[1] AS Followers_1, Tweet_count[1] AS Tweet_count_1,
       followers_count[2] AS Followers_2, Tweet_count[2] AS Tweet_count_2
FROM ({SNAPSHOT_ARRAYS_SQL})
"""

ACCOUNT_LEADERBOARD_SQL = f"""
WITH {ENTRIES_CTE},
ranked AS (
    SELECT row_number() OVER (
               ORDER BY followers DESC NULLS LAST, tweet_count DESC NULLS LAST, username NULLS LAST
           )::INTEGER AS position,
           username AS Username, followers AS Followers, tweet_count AS Tweet_count
    FROM entries
)
SELECT * FROM ranked WHERE position <= 100
"""

TRACKED_ACCOUNT_SNAPSHOTS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT DISTINCT entries.list_id, taken_at, position, account_id, entries.username,
       followers AS followers_count, following_count, listed_count, tweet_count
FROM entries JOIN tracked_accounts tracked
    ON tracked.list_id = entries.list_id AND lower(tracked.username) = lower(entries.username)
"""

LOOKUP_COVERAGE_SQL = """
WITH names AS (SELECT DISTINCT list_id, lower(username) AS username FROM tracked_accounts),
successful AS (
    SELECT DISTINCT list_id, taken_at, [lower(account.username) FOR account IN data] AS returned
    FROM account_lookups WHERE data IS NOT NULL
)
SELECT list_id, username, count(taken_at) AS lookups,
       count(*) FILTER (list_contains(returned, username)) AS found,
       max(taken_at) FILTER (list_contains(returned, username)) AS last_found_at,
       CASE WHEN found = 0 THEN 'never' WHEN last_found_at = max(taken_at) THEN 'present' ELSE 'gone' END
           AS status
FROM names LEFT JOIN successful USING (list_id) GROUP BY list_id, username
"""

ACCOUNT_NAME_HISTORY_SQL = f"""
WITH {ENTRIES_CTE},
named AS (
    SELECT account_id, taken_at, username, name FROM entries
    WHERE account_id IS NOT NULL AND username IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, taken_at ORDER BY username DESC, name DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY taken_at)
              - row_number() OVER (PARTITION BY account_id, username, name ORDER BY taken_at) AS run
    FROM named
),
periods AS (
    SELECT account_id, username, name, run, min(taken_at) AS valid_from, count(*) AS readings
    FROM runs GROUP BY ALL
)
SELECT account_id, row_number() OVER in_time::INTEGER AS version, username, name, valid_from,
       lead(valid_from) OVER in_time AS valid_to, readings
FROM periods WINDOW in_time AS (PARTITION BY account_id ORDER BY valid_from)
"""

USERNAME_HANDOVERS_SQL = f"""
WITH {ENTRIES_CTE},
holders AS (
    SELECT lower(username) AS username, taken_at, max(account_id) AS account_id
    FROM entries WHERE username IS NOT NULL AND account_id IS NOT NULL GROUP BY ALL
)
SELECT username, lag(account_id) OVER in_turn AS from_account_id, lag(taken_at) OVER in_turn AS last_seen_at,
       account_id AS to_account_id, taken_at AS first_seen_at
FROM holders
WINDOW in_turn AS (PARTITION BY username ORDER BY taken_at)
QUALIFY from_account_id <> to_account_id
"""

FOLLOWER_GROWTH_SQL = f"WITH {CHANGES_CTE} SELECT * FROM changes"

ACTIVITY_FOLLOWER_CORRELATION_SQL = f"""
WITH {CHANGES_CTE}
SELECT account_id, count(*) AS intervals, sum(gain)::BIGINT AS total_gain,
       sum(activity)::BIGINT AS total_activity,
       CASE WHEN count(DISTINCT gain) > 1 AND count(DISTINCT activity) > 1 THEN corr(activity, gain) END
           AS correlation
FROM intervals GROUP BY account_id
"""

ACTIVE_VS_IDLE_GROWTH_SQL = f"""
WITH {CHANGES_CTE}
SELECT account_id, count(*) FILTER (activity > 0) AS active_intervals,
       count(*) FILTER (activity <= 0) AS idle_intervals,
       sum(gain) FILTER (activity > 0) / sum(days) FILTER (activity > 0) AS active_rate,
       sum(gain) FILTER (activity <= 0) / sum(days) FILTER (activity <= 0) AS idle_rate
FROM intervals GROUP BY account_id
"""

POSTING_LAG_EFFECT_SQL = f"""
WITH {DAILY_CHANGES_CTE},
fits AS (
    SELECT account_id, (gained.day - posted.day)::INTEGER AS lag_days, corr(gained.gain, posted.activity) AS r,
           count(*) * covar_pop(gained.gain, posted.activity) AS products,
           count(*) * var_pop(posted.activity) AS squares
    FROM daily_changes posted JOIN daily_changes gained USING (account_id)
    WHERE abs(gained.day - posted.day) <= 3 GROUP BY ALL
    HAVING count(*) >= 7 AND count(DISTINCT gained.gain) > 1 AND count(DISTINCT posted.activity) > 1
)
SELECT lag_days, count(*) AS accounts, avg(r) AS mean_correlation, sum(products) / sum(squares) AS per_post
FROM fits GROUP BY lag_days
"""

ACCOUNT_DAILY_SERIES_SQL = f"""
WITH {OBSERVATIONS_CTE},
calendar AS (
    SELECT account_id,
           unnest(generate_series(min(taken_at::DATE), max(taken_at::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM observations GROUP BY account_id
)
SELECT calendar.*, followers, tweet_count, taken_at::DATE < day AS carried,
       followers - lag(followers) OVER (PARTITION BY calendar.account_id ORDER BY day) AS gain
FROM calendar ASOF JOIN observations
    ON observations.account_id = calendar.account_id AND (day + 1)::TIMESTAMP > taken_at
"""

ACCOUNT_RANK_CHANGES_SQL = f"""
WITH ranked AS (
    SELECT day, account_id, followers, rank() OVER (PARTITION BY day ORDER BY followers DESC) AS rank
    FROM ({ACCOUNT_DAILY_SERIES_SQL})
)
SELECT *, lag(rank) OVER (PARTITION BY account_id ORDER BY day) AS previous_rank FROM ranked QUALIFY rank <= 100
"""

FOLLOWER_SPIKES_SQL = f"""
WITH {DAILY_CHANGES_CTE},
medians AS (
    SELECT account_id, median(gain::DOUBLE) AS median_gain FROM daily_changes GROUP BY ALL HAVING count(*) >= 7
),
spreads AS (
    SELECT account_id, median_gain, median(abs(gain - median_gain)) AS mad
    FROM daily_changes JOIN medians USING (account_id) GROUP BY ALL
)
SELECT account_id, day, gain, activity, median_gain, mad
FROM daily_changes JOIN spreads USING (account_id) WHERE abs(gain - median_gain) > 6 * greatest(mad, 1)
"""
