"""Follower growth models: gain-per-post regression, per-account forecasts and account clustering."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    greatest,
    least,
    length,
    lit,
    log1p,
    ltrim,
    max_by,
    median,
    signum,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from feedloom.functions import clock
from feedloom.operators import growth, loads, skew
from feedloom.workspace import materialize_measured

MIN_INTERVALS = 30
# Activity and days are treated as collinear if their squared correlation is within this tolerance of 1.
COLLINEARITY_TOLERANCE = 1e-12
# A daily rate is capped at this many median absolute deviations from the account's median rate.
RATE_CAP = 3
# Number of k-means runs; the model with the lowest training cost is selected.
NUM_INITIALIZATIONS = 4

_FEATURES = ("size", "posting", "growth")


def fit_gain_regression(
    intervals: DataFrame, min_intervals: int = MIN_INTERVALS
) -> DataFrame:
    """Fit gain = intercept + per_post * activity + per_day * days per size band (digits in the follower count).

    Least squares with two predictors has a closed form in their covariances, so one aggregation fits all
    bands. A band with too few intervals, a constant gain or no unique solution gets nulls.
    """
    size_band = length(ltrim((col("followers") - col("gain")).cast("string"), lit("-")))
    cov = covar_pop
    posts_var = var_pop("activity")
    days_var = var_pop("days")
    posts_days_cov = cov("activity", "days")
    determinant = posts_var * days_var - posts_days_cov * posts_days_cov
    per_post = try_divide(
        days_var * cov("activity", "gain") - posts_days_cov * cov("days", "gain"),
        determinant,
    )
    per_day = try_divide(
        posts_var * cov("days", "gain") - posts_days_cov * cov("activity", "gain"),
        determinant,
    )
    estimates = {
        "intercept": avg("gain") - per_post * avg("activity") - per_day * avg("days"),
        "per_post": per_post,
        "per_day": per_day,
        "r2": try_divide(
            per_post * cov("activity", "gain") + per_day * cov("days", "gain"),
            var_pop("gain"),
        ),
    }
    has_variance = (
        growth.has_multiple_values("gain")
        & growth.has_multiple_values("activity")
        & growth.has_multiple_values("days")
    )
    is_solvable = (
        (count("*") >= min_intervals)
        & has_variance
        & (determinant > COLLINEARITY_TOLERANCE * posts_var * days_var)
    )
    return intervals.groupBy(size_band.alias("size_band")).agg(
        count("*").alias("intervals"),
        *(when(is_solvable, value).alias(name) for name, value in estimates.items())
    )


def compute_trends(readings: DataFrame) -> DataFrame:
    """Return each account's latest reading (``baseline``, ``baseline_at``) and daily follower growth ``rate``.

    The rate is a time-weighted mean over each day's last reading, capped to limit spikes and stale counts.
    """
    account_window = Window.partitionBy("account_id")
    days = clock.days_between(col("previous.taken_at"), col("taken_at"))
    rate, median_rate = col("rate"), col("usual")
    max_deviation = RATE_CAP * greatest(
        median(F.abs(rate - median_rate)).over(account_window), lit(1.0)
    )
    mean_rate = F.sum(col("capped") * col("days")) / greatest(F.sum("days"), lit(1.0))
    return (
        growth.get_latest_daily_readings(readings)
        .withColumns(
            {
                "days": days,
                "rate": (col("followers") - col("previous.followers")) / days,
            }
        )
        .withColumn("usual", median(rate).over(account_window))
        .withColumn(
            "capped",
            least(
                greatest(rate, median_rate - max_deviation), median_rate + max_deviation
            ),
        )
        .groupBy("account_id")
        .agg(
            max_by("followers", "taken_at").alias("baseline"),
            F.max("taken_at").alias("baseline_at"),
            coalesce(mean_rate, lit(0.0)).alias("rate"),
        )
    )


def forecast(targets: DataFrame, trends: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``predicted`` follower counts to (account_id, taken_at) rows."""
    days_ahead = clock.days_between(col("baseline_at"), col("taken_at"))
    predicted = greatest(col("baseline") + col("rate") * days_ahead, lit(0.0))
    with_trends = skew.lookup_join(targets, trends, ["account_id"])
    return with_trends.select(
        *targets.columns, "baseline", predicted.alias("predicted")
    )


def backtest(
    lookups: DataFrame, horizon: timedelta = clock.WEEK, min_observations: int = 5
) -> DataFrame:
    """Forecast the last ``horizon`` from earlier observations and return the predicted and ``actual`` values."""
    is_training = col("taken_at") < clock.timestamp_literal(
        loads.compute_cutoff_time(lookups, "taken_at", horizon)
    )
    history = growth.extract_readings(lookups.filter(is_training))
    observation_counts = history.groupBy("account_id").agg(
        count_distinct("taken_at").alias("observations")
    )
    trends = compute_trends(history).join(
        observation_counts.filter(col("observations") >= min_observations),
        "account_id",
        "left_semi",
    )
    holdout_readings = growth.deduplicate_readings(
        growth.extract_readings(lookups.filter(~is_training))
    )
    return forecast(
        holdout_readings.select(
            "account_id", "taken_at", col("followers").alias("actual")
        ),
        trends,
    )


def cluster_accounts(lookups: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster accounts observed for at least a day by follower count, posts per day and gain per day.

    All three features are signed-log transformed and standardized so that they carry equal weight.
    """
    days = clock.days_between(col("first_at"), col("last_at"))
    raw_features = (col("followers"), col("activity") / days, col("gain") / days)
    features = [
        _signed_log(feature).alias(name)
        for name, feature in zip(_FEATURES, raw_features)
    ]
    feature_stats = {
        name: array(avg(name), when(growth.has_multiple_values(name), stddev_pop(name)))
        for name in _FEATURES
    }
    accounts, metrics = materialize_measured(
        growth.compute_growth_totals(lookups)
        .filter(days >= 1)
        .select("account_id", *features),
        "account-features",
        **feature_stats
    )
    if not metrics["rows"]:
        return accounts.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = metrics[name]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    account_vectors = accounts.withColumn(
        "features", array_to_vector(array(*map(standardize, _FEATURES)))
    )

    @inheritable_thread_target(lookups.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, tol=0.01, solver="row", predictionCol="segment"
        ).fit(account_vectors)

    with ThreadPoolExecutor(NUM_INITIALIZATIONS) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(NUM_INITIALIZATIONS)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(account_vectors).drop("features")


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))
