"""Account metric snapshots: array, wide and long formats, name history and lookup coverage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from feedloom.functions.accounts import account_value_at, account_values
from feedloom.operators import ranking, skew

METRICS = ("followers_count", "following_count", "listed_count", "tweet_count")


def explode_accounts(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Explode ``data`` into one row per account, with the snapshot's other columns, ``position`` and ``fields``.

    The fields are zipped before exploding, so that unused nested columns are pruned from the Parquet scan.
    """
    other_cols = [column for column in snapshots.columns if column != "data"]
    zipped = arrays_zip(*(account_values(field).alias(field) for field in fields))
    exploded = snapshots.select(
        *other_cols, posexplode(zipped).alias("index", "account")
    )
    return exploded.select(
        *other_cols, (col("index") + 1).alias("position"), "account.*"
    )


def to_arrays(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's usernames, follower counts and post counts as parallel arrays."""
    return snapshots.select(
        account_values("username").alias("username"),
        account_values("followers_count").alias("followers_count"),
        account_values("tweet_count").alias("Tweet_count"),
    )


def to_ranked_arrays(snapshots: DataFrame) -> DataFrame:
    """Rank the output of :func:`to_arrays` lexicographically by post counts, then follower counts.

    The result is not sorted by rank, because that would send all failed lookups to a single task.
    """
    arrays = to_arrays(snapshots).withColumnRenamed("followers_count", "Followers")
    return ranking.rank_globally(arrays, ["Tweet_count", "Followers"])


def to_wide_format(snapshots: DataFrame, num_accounts: int) -> DataFrame:
    """Return each snapshot's usernames, plus follower and post count columns for its first ``num_accounts``."""
    columns = [account_values("username").alias("username")]
    for position in range(1, num_accounts + 1):
        columns.append(
            account_value_at("followers_count", position).alias(f"Followers_{position}")
        )
        columns.append(
            account_value_at("tweet_count", position).alias(f"Tweet_count_{position}")
        )
    return snapshots.select(*columns)


def build_leaderboard(
    snapshots: DataFrame, limit: int, usernames: Iterable[str] | None = None
) -> DataFrame:
    """Return the top readings by follower count across all snapshots. An account may appear more than once.

    If ``usernames`` is given, only those accounts are included, matched case-insensitively.
    """
    readings = explode_accounts(snapshots, "username", "followers_count", "tweet_count")
    if usernames is not None:
        readings = readings.filter(
            lower("username").isin([username.lower() for username in usernames])
        )
    readings = readings.select(
        col("username").alias("Username"),
        col("followers_count").alias("Followers"),
        col("tweet_count").alias("Tweet_count"),
    )
    order = [
        desc_nulls_last("Followers"),
        desc_nulls_last("Tweet_count"),
        asc_nulls_last("Username"),
    ]
    return ranking.top_n_overall(skew.bound_fan_in(readings), order, limit)


def get_tracked_readings(snapshots: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the distinct readings of accounts still tracked by their list, matched case-insensitively."""
    readings = explode_accounts(snapshots, "account_id", "username", *METRICS)
    handles = tracked.select("list_id", lower("username").alias("handle")).distinct()
    matched = skew.lookup_join(
        readings.withColumn("handle", lower("username")),
        handles,
        handles.columns,
        "left_semi",
    )
    return matched.select(*readings.columns).distinct()


def compute_lookup_coverage(snapshots: DataFrame, tracked: DataFrame) -> DataFrame:
    """Report how many of a list's successful lookups returned each tracked username, and whether the latest did."""
    successful = snapshots.filter(account_values("username").isNotNull())
    list_stats = successful.groupBy("list_id").agg(
        count_distinct("taken_at").alias("lookups"),
        F.max("taken_at").alias("last_lookup_at"),
    )
    user_stats = (
        explode_accounts(successful, "username")
        .groupBy("list_id", lower("username").alias("username"))
        .agg(
            count_distinct("taken_at").alias("found"),
            F.max("taken_at").alias("last_found_at"),
        )
    )
    usernames = tracked.select(
        "list_id", lower("username").alias("username")
    ).distinct()
    joined = skew.lookup_join(
        usernames.join(user_stats, ["list_id", "username"], "left"),
        list_stats,
        ["list_id"],
        "left",
    )
    status = (
        when(col("found").isNull(), "never")
        .when(col("last_found_at") == col("last_lookup_at"), "present")
        .otherwise("gone")
    )
    count_cols = [coalesce(name, lit(0)).alias(name) for name in ("lookups", "found")]
    return joined.select(
        "list_id", "username", *count_cols, "last_found_at", status.alias("status")
    )


def build_name_history(snapshots: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) history of each account's username and display name."""

    def deduplicate_names(df: DataFrame) -> DataFrame:
        return df.groupBy("account_id", "taken_at").agg(
            F.max(struct("username", "name")).alias("names")
        )

    accounts = explode_accounts(
        snapshots.select("taken_at", "data"), "account_id", "username", "name"
    ).dropna()
    is_renamed = ~col("names").eqNullSafe(col("previous.names"))
    readings = (
        skew.Timelines.of(
            accounts, "account_id", ["taken_at"], condense=deduplicate_names
        )
        .running("previous", F.max, struct("taken_at", "names"))
        .running("own", F.sum, is_renamed.cast("bigint"), inclusive=True)
        .rows()
    )
    # The first reading of a version is also emitted for the previous version, to set its valid_to.
    row_version = col("own")
    versions = when(
        is_renamed & (row_version > 1), array(row_version - 1, row_version)
    ).otherwise(array(row_version))
    is_in_version = col("version") == row_version
    return (
        readings.withColumn("version", explode(versions.cast("array<int>")))
        .groupBy("account_id", "version")
        .agg(
            F.max(when(is_in_version, col("names"))).alias("names"),
            F.min("taken_at").alias("valid_from"),
            F.max(when(~is_in_version, col("taken_at"))).alias("valid_to"),
            count_if(is_in_version).alias("readings"),
        )
        .select(
            "account_id", "version", "names.*", "valid_from", "valid_to", "readings"
        )
    )


def detect_username_transfers(snapshots: DataFrame) -> DataFrame:
    """Return one row each time a username moves to a different account, matching case-insensitively.

    If a username appears on several accounts at the same timestamp, the highest account id is treated as its owner.
    """

    def resolve_owners(df: DataFrame) -> DataFrame:
        return df.groupBy("username", "taken_at").agg(
            F.max("account_id").alias("account_id")
        )

    accounts = explode_accounts(
        snapshots.select("taken_at", "data"), "account_id", "username"
    ).dropna()
    accounts = accounts.withColumn("username", lower("username"))
    return (
        skew.Timelines.of(accounts, "username", ["taken_at"], condense=resolve_owners)
        .running("previous", F.max, struct("taken_at", "account_id"))
        .rows()
        .filter(col("previous.account_id") != col("account_id"))
        .select(
            "username",
            col("previous.account_id").alias("from_account_id"),
            col("previous.taken_at").alias("last_seen_at"),
            col("account_id").alias("to_account_id"),
            col("taken_at").alias("first_seen_at"),
        )
    )
