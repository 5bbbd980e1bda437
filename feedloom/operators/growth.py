"""Follower growth between snapshots and between days, and its relationship to posting activity.

A *reading* is an account's follower and post counts at one timestamp; conflicting readings resolve to the greatest
pair. An *interval* spans two consecutive readings, and a *daily close* is the last reading of a UTC day.
``gain`` is the change in followers and ``activity`` is the change in post count.

One account can appear in a large share of all lookups, which skews the data. Readings therefore go through
:class:`skew.Timelines`; plain per-account windows run only over daily closes, which have one row per account and day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lead,
    lit,
    max_by,
    median,
    percentile_approx,
    posexplode,
    rank,
    regr_sxx,
    regr_sxy,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from feedloom.functions import clock
from feedloom.operators import skew, snapshots

# Maximum number of distinct follower counts that one task ranks at a time.
FOLLOWER_BUCKET_WIDTH = 4096
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Minimum number of posts for a day to count as a heavy posting day.
HEAVY_POSTING_THRESHOLD = 10


def extract_readings(lookups: DataFrame, *extra_fields: str) -> DataFrame:
    """Extract (account_id, taken_at, followers, tweet_count) from entries with an id and both counts.

    Duplicates are kept.
    """
    entries = snapshots.explode_accounts(
        lookups, "account_id", "followers_count", "tweet_count", *extra_fields
    )
    return entries.dropna(
        subset=["account_id", "followers_count", "tweet_count"]
    ).select(
        "account_id",
        "taken_at",
        col("followers_count").alias("followers"),
        "tweet_count",
        *extra_fields,
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate :func:`extract_readings` output by account and timestamp, keeping the greatest pair of counts."""
    max_counts = F.max(struct("followers", "tweet_count")).alias("counts")
    return (
        readings.groupBy("account_id", "taken_at")
        .agg(max_counts)
        .select("account_id", "taken_at", "counts.*")
    )


def compute_deltas(lookups: DataFrame) -> DataFrame:
    """Return each reading with the previous timestamp and the gain and activity since (null for the first)."""
    timelines = skew.Timelines.of(
        extract_readings(lookups),
        "account_id",
        ["taken_at"],
        condense=deduplicate_readings,
    )
    lagged = timelines.running("previous", F.max, _reading_struct()).rows()
    return lagged.withColumns(
        {"previous_at": col("previous.taken_at"), **_deltas_since("previous")}
    ).drop("previous")


def compute_intervals(lookups: DataFrame) -> DataFrame:
    """Return the :func:`compute_deltas` rows that have a previous reading, with their duration in ``days``."""
    duration_days = clock.days_between(col("previous_at"), col("taken_at"))
    return (
        compute_deltas(lookups)
        .filter(col("previous_at").isNotNull())
        .withColumn("days", duration_days)
    )


def compute_growth_totals(lookups: DataFrame) -> DataFrame:
    """Compute each account's latest follower count and growth since its first reading, for a batch or stream."""
    negated_time = clock.timestamp_literal(clock.EPOCH) - col("taken_at")
    earliest = max_by(
        _reading_struct(), struct(negated_time, "followers", "tweet_count")
    )
    first_and_last = (
        extract_readings(lookups)
        .groupBy("account_id")
        .agg(earliest.alias("first"), F.max(_reading_struct()).alias("last"))
    )
    return (
        first_and_last.select("account_id", "first", "last.*")
        .withColumns(
            {
                "first_at": col("first.taken_at"),
                "last_at": col("taken_at"),
                **_deltas_since("first"),
            }
        )
        .select("account_id", "first_at", "last_at", "followers", "gain", "activity")
    )


def correlate_activity_and_gain(intervals: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of activity and gain per account; null if either is constant."""
    return intervals.groupBy("account_id").agg(
        count("*").alias("intervals"),
        F.sum("gain").alias("total_gain"),
        F.sum("activity").alias("total_activity"),
        _pearson_correlation().alias("correlation"),
    )


def has_multiple_values(column: str) -> Column:
    """Whether a group has different values; exact, whereas a variance can come out just above zero."""
    return F.min(column) < F.max(column)


def compute_active_and_idle_rates(intervals: DataFrame) -> DataFrame:
    """Compute each account's followers gained per day, separately for intervals with and without new posts."""
    is_active = col("activity") > 0

    def gain_per_day(condition: Column) -> Column:
        return F.sum(when(condition, col("gain"))) / F.sum(when(condition, col("days")))

    return intervals.groupBy("account_id").agg(
        count_if(is_active).alias("active_intervals"),
        count_if(~is_active).alias("idle_intervals"),
        gain_per_day(is_active).alias("active_rate"),
        gain_per_day(~is_active).alias("idle_rate"),
    )


def get_latest_daily_readings(readings: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest reading per account and ``day``, with the preceding daily close as ``previous``."""
    latest_reading = F.max(
        struct("taken_at", "followers", "tweet_count", *tie_breakers)
    ).alias("close")
    daily = readings.groupBy("account_id", clock.utc_date("taken_at").alias("day")).agg(
        latest_reading
    )
    return daily.select(
        "account_id",
        "day",
        "close.*",
        F.lag("close").over(_account_day_window()).alias("previous"),
    )


def compute_daily_deltas(readings: DataFrame, *tie_breakers: str) -> DataFrame:
    """Compute the gain and activity between each account's daily closes on consecutive calendar days."""
    is_consecutive = datediff("day", clock.utc_date("previous.taken_at")) == 1
    deltas = (
        get_latest_daily_readings(readings, *tie_breakers)
        .filter(is_consecutive)
        .withColumns(_deltas_since("previous"))
    )
    return deltas.select("account_id", "day", *tie_breakers, "gain", "activity")


def forward_fill_daily_series(readings: DataFrame) -> DataFrame:
    """Forward-fill missing days between each account's first and last daily close, flagging them as ``carried``."""
    last_day = coalesce(date_sub(lead("day").over(_account_day_window()), 1), "day")
    date_ranges = get_latest_daily_readings(readings).withColumns(
        {"close_day": col("day"), "last_day": last_day, **_deltas_since("previous")}
    )
    is_filled = col("day") > col("close_day")
    return date_ranges.withColumn(
        "day", explode(sequence("close_day", "last_day"))
    ).select(
        "account_id",
        "day",
        "followers",
        "tweet_count",
        is_filled.alias("carried"),
        when(is_filled, 0).otherwise(col("gain")).alias("gain"),
    )


def compute_rank_changes(series: DataFrame, limit: int) -> DataFrame:
    """Return each day's accounts ranked in the top ``limit`` by followers, with their previous day's rank.

    The previous rank can exceed ``limit``, so it is derived from a running sum over each day's follower histogram.
    """
    histogram = series.groupBy("day", "followers").count()
    bucket = -floor(col("followers") / FOLLOWER_BUCKET_WIDTH)
    cumulative_counts = skew.running(
        histogram,
        "ahead",
        F.sum,
        col("count"),
        keys=["day"],
        order=[desc("followers")],
        stretch=bucket,
    )
    previous_ranks = cumulative_counts.select(
        date_add("day", 1).alias("day"),
        col("followers").alias("previous_followers"),
        (coalesce("ahead", lit(0)) + 1).alias("previous_rank"),
    )
    return (
        series.withColumn(
            "rank", rank().over(Window.partitionBy("day").orderBy(desc("followers")))
        )
        .filter(col("rank") <= limit)
        .withColumn("previous_followers", col("followers") - col("gain"))
        .join(previous_ranks, ["day", "previous_followers"], "left")
        .select(
            "day",
            "account_id",
            "followers",
            col("rank").cast("bigint"),
            "previous_rank",
        )
    )


def detect_spikes(
    daily_deltas: DataFrame, mad_threshold: float = 6, min_days: int = 7
) -> DataFrame:
    """Find days whose gain is more than ``mad_threshold`` median absolute deviations from the account's median."""
    account_window = Window.partitionBy("account_id")
    abs_deviation = F.abs(col("gain") - col("median_gain"))
    return (
        daily_deltas.withColumns(
            {
                "days": count("*").over(account_window),
                "median_gain": median("gain").over(account_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("mad", median(abs_deviation).over(account_window))
        .filter(abs_deviation > mad_threshold * greatest("mad", lit(1.0)))
        .drop("days")
    )


def compute_lagged_effects(
    daily_deltas: DataFrame, max_lag: int, min_days: int = 7
) -> DataFrame:
    """Correlate daily activity with the same account's gain at each lag in days, aggregated across accounts.

    ``per_post`` is the within-account regression slope, which controls for account size. At a negative lag the gain
    precedes the activity, so an effect there indicates reverse causality or a confounder.
    """
    day_window = Window.partitionBy("account_id").orderBy(unix_date("day"))
    lagged_gains = array(
        *(
            F.max("gain").over(day_window.rangeBetween(lag, lag))
            for lag in range(-max_lag, max_lag + 1)
        )
    )
    account_stats = (
        daily_deltas.withColumn("gains", lagged_gains)
        .select("account_id", "activity", posexplode("gains").alias("index", "gain"))
        .filter(col("gain").isNotNull())
        .groupBy("account_id", (col("index") - max_lag).alias("lag_days"))
        .agg(
            count("*").alias("days"),
            _pearson_correlation().alias("correlation"),
            regr_sxy("gain", "activity").alias("products"),
            regr_sxx("gain", "activity").alias("squares"),
        )
        .filter((col("days") >= min_days) & col("correlation").isNotNull())
    )
    return account_stats.groupBy("lag_days").agg(
        count("*").alias("accounts"),
        avg("correlation").alias("mean_correlation"),
        (F.sum("products") / F.sum("squares")).alias("per_post"),
    )


def compute_gain_quantiles(daily_deltas: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the daily gain on silent, light and heavy posting days."""
    activity = col("activity")
    band = (
        when(activity <= 0, "silent")
        .when(activity < HEAVY_POSTING_THRESHOLD, "light")
        .otherwise("heavy")
    )
    quantiles = percentile_approx("gain", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return daily_deltas.groupBy(band.alias("band")).agg(
        count("*").alias("account_days"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p10", "p50", "p90"))
        ),
    )


def _pearson_correlation() -> Column:
    stddev_product = stddev_pop("activity") * stddev_pop("gain")
    return when(
        has_multiple_values("activity") & has_multiple_values("gain"),
        try_divide(covar_pop("activity", "gain"), stddev_product),
    )


def _reading_struct() -> Column:
    return struct("taken_at", "followers", "tweet_count")


def _deltas_since(baseline_col: str) -> dict[str, Column]:
    return {
        "gain": col("followers") - col(f"{baseline_col}.followers"),
        "activity": col("tweet_count") - col(f"{baseline_col}.tweet_count"),
    }


def _account_day_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("day")
