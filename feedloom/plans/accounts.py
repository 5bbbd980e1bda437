"""Jobs that analyze account metric snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import growth, snapshots
from feedloom.plans.job import job
from feedloom.sources.tables import Source, read_table


def _read_lookups(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "account_lookups")


@job("account_lookups")
def snapshot_arrays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each snapshot's usernames, follower counts and post counts as parallel arrays.

    Missing values become null elements, and failed lookups produce null arrays.
    """
    return snapshots.to_arrays(_read_lookups(spark, source))


@job("account_lookups", shown_by=["rank"])
def snapshot_arrays_sorted(spark: SparkSession, source: Source) -> DataFrame:
    """Sort and rank the snapshot arrays by post counts, then follower counts.

    Arrays are compared element by element, nulls first, and tied rows share a ``rank``.
    """
    return snapshots.to_ranked_arrays(_read_lookups(spark, source))


@job("account_lookups")
def account_wide(spark: SparkSession, source: Source, accounts: int = 2) -> DataFrame:
    """Return the first accounts of each snapshot in wide format.

    Each position has a ``Followers_<n>`` and a ``Tweet_count_<n>`` column, null if the snapshot has fewer accounts.
    """
    return snapshots.to_wide_format(_read_lookups(spark, source), accounts)


@job("account_lookups", shown_rows=100)
def account_leaderboard(
    spark: SparkSession,
    source: Source,
    limit: int = 100,
    usernames: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top account readings by follower count across all snapshots, optionally filtered by username.

    Readings are not deduplicated, so one account can occupy many positions. Ties are broken by post count
    descending, then username ascending.
    """
    return snapshots.build_leaderboard(_read_lookups(spark, source), limit, usernames)


@job(
    "account_lookups", "tracked_accounts", shown_by=["-taken_at", "list_id", "position"]
)
def tracked_account_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per snapshot and account for each list's currently tracked usernames.

    Usernames are matched case-insensitively, and snapshots loaded more than once are deduplicated. ``position`` is
    the account's position in the unfiltered snapshot.
    """
    return snapshots.get_tracked_readings(
        _read_lookups(spark, source), read_table(spark, source, "tracked_accounts")
    )


@job("account_lookups", "tracked_accounts", shown_by=["status", "list_id", "username"])
def lookup_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report lookup coverage for each tracked username.

    ``lookups`` counts the list's successful lookups and ``found`` counts those that returned the username.
    ``status`` is ``present`` (still returned), ``gone`` (no longer returned) or ``never`` (never returned).
    """
    return snapshots.compute_lookup_coverage(
        _read_lookups(spark, source), read_table(spark, source, "tracked_accounts")
    )


@job("account_lookups", shown_by=["account_id", "version"])
def account_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each account's username and display name.

    Any change starts a new ``version``, including a case change or a revert to an earlier name. ``valid_to`` is
    the start of the next version, or null for the current one.
    """
    return snapshots.build_name_history(_read_lookups(spark, source))


@job("account_lookups", shown_by=["-first_seen_at", "username"])
def username_handovers(spark: SparkSession, source: Source) -> DataFrame:
    """Detect username transfers, which leave a list tracking a different account.

    Returns one row per ownership change, including transfers back to an earlier owner. ``last_seen_at`` refers to
    the previous owner and ``first_seen_at`` to the new one. If owners share a timestamp, the highest id is used.
    """
    return snapshots.detect_username_transfers(_read_lookups(spark, source))


@job("account_lookups", shown_by=["account_id", "taken_at"])
def follower_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's follower and post count deltas between consecutive snapshots.

    Entries from all lists are combined by account id. Those missing either count are dropped, and the rest are
    deduplicated per timestamp, keeping the highest counts. ``gain`` and ``activity`` are the deltas since
    ``previous_at``, and are null on an account's first row.
    """
    return growth.compute_deltas(_read_lookups(spark, source))


@job("account_lookups", shown_by=["-intervals", "account_id"])
def activity_follower_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate posting activity with follower gain for each account.

    ``correlation`` is the Pearson correlation of the ``follower_growth`` deltas, or null if either is constant.
    """
    return growth.correlate_activity_and_gain(
        growth.compute_intervals(_read_lookups(spark, source))
    )


@job("account_lookups", shown_by=["-active_rate", "account_id"])
def active_vs_idle_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each account's follower growth in active and idle intervals.

    An interval between two readings is active if the post count increased. Rates are in followers per day, and
    are null if the account has no intervals of that type.
    """
    return growth.compute_active_and_idle_rates(
        growth.compute_intervals(_read_lookups(spark, source))
    )


@job("account_lookups", shown_by=["lag_days"])
def posting_lag_effect(
    spark: SparkSession, source: Source, max_lag: int = 3
) -> DataFrame:
    """Correlate daily posting activity with follower gain at negative, zero and positive lags.

    For each ``lag_days`` offset from posting to gain, returns the number of ``accounts`` with at least seven day
    pairs, their ``mean_correlation``, and the within-account follower gain ``per_post``.
    """
    return growth.compute_lagged_effects(
        growth.compute_daily_deltas(
            growth.extract_readings(_read_lookups(spark, source))
        ),
        max_lag,
    )


@job("account_lookups", shown_by=["account_id", "day"])
def account_daily_series(spark: SparkSession, source: Source) -> DataFrame:
    """Resample irregular snapshots to one reading per account and day, forward-filling gaps.

    Each day uses its latest reading, and ``carried`` flags forward-filled days. The series runs from the account's
    first reading to its last, and ``gain`` is the day-over-day change.
    """
    return growth.forward_fill_daily_series(
        growth.extract_readings(_read_lookups(spark, source))
    )


@job("account_lookups", shown_by=["-day", "rank", "account_id"])
def account_rank_changes(
    spark: SparkSession, source: Source, limit: int = 100
) -> DataFrame:
    """Return each day's top accounts by follower count, with their previous day's rank.

    Follower counts come from ``account_daily_series``, and ties share a ``rank``. ``previous_rank`` is exact even
    outside the top ``limit``, and is null on an account's first day.
    """
    return growth.compute_rank_changes(account_daily_series(spark, source), limit)


@job("account_lookups", shown_by=["-day", "account_id"])
def follower_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect outliers in each account's daily follower gains and losses.

    A day is an outlier if its gain is more than six median absolute deviations (``mad``, floored at 1) from the
    account's ``median_gain``. Accounts with fewer than seven daily deltas are excluded.
    """
    return growth.detect_spikes(
        growth.compute_daily_deltas(
            growth.extract_readings(_read_lookups(spark, source))
        )
    )


@job("account_lookups", shown_by=["band"])
def follower_gain_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quantiles of daily follower gain for days with no, light and heavy posting.

    Light days have 1 to 9 new posts and heavy days have 10 or more. ``p10``, ``p50`` and ``p90`` are approximate.
    """
    return growth.compute_gain_quantiles(
        growth.compute_daily_deltas(
            growth.extract_readings(_read_lookups(spark, source))
        )
    )
