"""DuckDB SQL equivalent of ``run_named_jobs`` with the default jobs."""

from feedloom.plans import accounts_sql, hashtags_sql, places_sql, text_sql

RUN_NAMED_JOBS_SQL = f"""
SELECT 'top_places' AS job, count(*) AS result_rows FROM ({places_sql.TOP_PLACES_SQL})
UNION ALL SELECT 'hashtags_with', count(*) FROM ({hashtags_sql.HASHTAGS_WITH_SQL})
UNION ALL SELECT 'keyword_counts', count(*) FROM ({text_sql.KEYWORD_COUNTS_SQL})
UNION ALL SELECT 'country_counts', count(*) FROM ({places_sql.COUNTRY_COUNTS_SQL})
UNION ALL SELECT 'snapshot_arrays_sorted', count(*) FROM ({accounts_sql.SNAPSHOT_ARRAYS_SORTED_SQL})
UNION ALL SELECT 'snapshot_arrays', count(*) FROM ({accounts_sql.SNAPSHOT_ARRAYS_SQL})
UNION ALL SELECT 'account_leaderboard', count(*) FROM ({accounts_sql.ACCOUNT_LEADERBOARD_SQL})
"""
