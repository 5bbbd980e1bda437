"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import concat, length

from feedloom.plans import accounts, ingest
from feedloom.plans.common_sql import DAILY_CHANGES_CTE, HANDLES, TAGS
from feedloom.schemas import FEEDS
from feedloom.sources.store import StoredTable
from tests.compare import query, collect_rows


@pytest.fixture(params=["large_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    estimates: dict[float, float], values: list, rank_error: float
) -> None:
    def exact_quantile(probability: float):
        return sorted(values)[
            min(math.ceil(probability * len(values)), len(values)) - 1
        ]

    for probability, estimate in estimates.items():
        assert (
            exact_quantile(probability - rank_error)
            <= estimate
            <= exact_quantile(probability + rank_error)
        )


def test_distinct_reach_within_error_bounds(spark, tables, tmp_path):
    sql = f"SELECT created_at::DATE, [data.id], {HANDLES}, {TAGS} FROM posts WHERE created_at IS NOT NULL"
    rows_by_period = defaultdict(list)
    for day, *items in query(tables, sql):
        rows_by_period["day", day].append(items)
        rows_by_period["week", day - timedelta(day.weekday())].append(items)
    rows = collect_rows(ingest.distinct_reach_approx(spark, tables, str(tmp_path)))
    assert sorted(row[:2] for row in rows) == sorted(rows_by_period)
    for period, start, total_rows, *estimates in rows:
        assert total_rows == len(rows_by_period[period, start])
        for estimate, column_values in zip(
            estimates, zip(*rows_by_period[period, start]), strict=True
        ):
            exact_count = len(
                {item for items in column_values for item in items or []} - {None}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    sketch_sizes_df = (
        StoredTable(spark, str(tmp_path))
        .read()
        .select(length(concat("post_ids", "handles", "tags")))
    )
    assert all(size < 50_000 for (size,) in sketch_sizes_df.collect())


def test_landing_delay_quantiles_within_error_bounds(spark, tables):
    delay_expr = "(epoch_us(landed_at) - epoch_us(created_at)) / 1e6"
    delays = {
        feed: query(
            tables, f"SELECT {delay_expr} FROM {feed} WHERE created_at IS NOT NULL"
        )
        for feed in FEEDS
    }
    rows = ingest.landing_delay_quantiles(spark, tables).collect()
    assert sorted(row.feed for row in rows) == sorted(
        feed for feed in FEEDS if delays[feed]
    )
    for row in rows:
        values = [value for (value,) in delays[row.feed]]
        assert (row.timed_rows, row.late_rows) == (
            len(values),
            sum(value > 86_400 for value in values),
        )
        assert_quantiles({0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, values, 0.005)


def test_follower_gain_quantiles_within_error_bounds(spark, tables):
    gains_by_band = defaultdict(list)
    for gain, activity in query(
        tables, f"WITH {DAILY_CHANGES_CTE} SELECT gain, activity FROM daily_changes"
    ):
        gains_by_band[
            "silent" if activity <= 0 else "light" if activity <= 9 else "heavy"
        ].append(gain)
    rows = accounts.follower_gain_quantiles(spark, tables).collect()
    assert {row.band: row.account_days for row in rows} == {
        band: len(values) for band, values in gains_by_band.items()
    }
    for row in rows:
        assert_quantiles(
            {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}, gains_by_band[row.band], 0.01
        )
