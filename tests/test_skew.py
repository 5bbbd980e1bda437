"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from feedloom.operators import ranking, skew
from feedloom.plans import runner
from tests import made_up
from tests.compare import SQL, assert_matches_sql, assert_same_rows, collect_rows

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame in which a third of the rows have key 0 and some have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 50 > 0, row_id % 400)
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("combine", [F.sum, F.max, F.min])
def test_running_aggregate_matches_standard_window(spark, combine, inclusive):
    df = make_skewed_df(spark, 2000).withColumn(
        "value", when(col("id") % 7 > 2, F.hash("id") % 100)
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    running_kwargs = {
        "keys": ["key"],
        "order": ["id"],
        "stretch": floor(col("id") / 90),
        "inclusive": inclusive,
    }
    result_df = skew.running(df, "so_far", combine, col("value"), **running_kwargs)
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(df.withColumn("so_far", combine("value").over(window))),
    )


def test_hot_key_is_split_into_balanced_ranges_despite_identical_timestamps(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        make_skewed_df(spark, 90_000)
        .dropna()
        .withColumn("moment", when(col("key") == 0, 7).otherwise(col("id")))
    )
    timelines = skew.Timelines.of(
        df.union(df),
        "key",
        ["moment", "id"],
        condense=lambda subset_df: subset_df.distinct(),
    )
    range_sizes = [
        row["count"] for row in timelines.hot.groupBy("_range").count().collect()
    ]
    assert sum(range_sizes) == 30_000
    assert max(range_sizes) < 6000
    expected_df = df.withColumn(
        "so_far", F.sum("id").over(Window.partitionBy("key").orderBy("moment", "id"))
    )
    result_df = timelines.running("so_far", F.sum, col("id"), inclusive=True).rows()
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))


@pytest.mark.parametrize(
    "name",
    [
        "follower_growth",
        "account_name_history",
        "username_handovers",
        "mention_audience",
        "place_map",
    ],
)
def test_hot_key_handling_does_not_change_job_results(
    spark, odd_tables, configure, monkeypatch, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    assert_matches_sql(runner.JOBS[name].plan(spark, odd_tables), odd_tables, SQL[name])


def test_hashtag_rules_use_skew_join_for_hot_pair(spark, configure, tmp_path):
    configure(
        LARGE_TABLE_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    pairs = (
        "#a #b" if index % 3 == 0 else f"#c{index % 97} #d{index % 97}"
        for index in range(30_000)
    )
    posts = [
        made_up.make_post(f"{pair} #x{index}") for index, pair in enumerate(pairs)
    ] + [made_up.make_post("#p #q #r")] * 5
    rules_df = runner.JOBS["hashtag_rules"].plan(
        spark, made_up.write_tables(tmp_path, posts=posts)
    )
    assert sorted(row.implied for row in rules_df.collect()) == ["#p", "#q", "#r"]
    assert re.search(
        r"skew=true.*LeftSemi", rules_df._jdf.queryExecution().executedPlan().toString()
    )


def test_failed_lookups_span_partitions_and_report_stays_sorted(
    spark, configure, tmp_path
):
    configure(
        LARGE_TABLE_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    lookups = [
        made_up.make_lookup(hours, made_up.make_account(tweets=hours))
        for hours in range(9000)
    ]
    lookups[::3] = [lookup | {"data": None} for lookup in lookups[::3]]
    job = runner.JOBS["snapshot_arrays_sorted"]
    ranked_df = job.plan(spark, made_up.write_tables(tmp_path, account_lookups=lookups))
    failures_by_partition = Counter(
        partition_id
        for rank, partition_id in collect_rows(
            ranked_df.select("rank", spark_partition_id())
        )
        if rank == 1
    )
    assert failures_by_partition.total() == 3000
    assert max(failures_by_partition.values()) <= 1500
    assert [row.rank for row in job.in_report_order(ranked_df).collect()] == [
        1
    ] * 3000 + list(range(3001, 9001))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_hot_key_when_lookup_is_aggregated(spark, configure, how):
    configure(LARGE_TABLE_SETTINGS)
    df = make_skewed_df(spark, 60_000)
    joined_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"], how)
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("distinct_values", [1, 3, 500])
def test_global_rank_handles_ties_across_range_partitions(
    spark, configure, distinct_values
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    df = make_skewed_df(spark, 3000).withColumn("key", col("key") % distinct_values)
    expected_df = df.select(F.rank().over(Window.orderBy("key")), "*")
    assert_same_rows(
        collect_rows(ranking.rank_globally(df, ["key"])), collect_rows(expected_df)
    )
