"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from feedloom.plans import runner
from tests.compare import SQL, assert_matches_sql


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(name: str) -> str:
        runner.JOBS[name].plan(spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "fields"),
    [
        ("country_counts", "country"),
        ("country_language", "lang country"),
        ("second_place_counts", "full_name"),
        ("top_place_per_day", "file_name full_name"),
        ("top_places", "folder line_text"),
        ("hashtags_with", "text"),
        ("keyword_counts", "text"),
        ("mention_counts", "text"),
        ("token_counts", "lang text"),
        ("term_rate_by_country", "text country"),
        ("trending_hashtags", "created_at text"),
        ("account_leaderboard", "username followers_count tweet_count"),
        ("follower_growth", "taken_at id followers_count tweet_count"),
    ],
)
def test_job_uses_single_scan_with_nested_schema_pruning(plan_of, name, fields):
    plan = plan_of(name)
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):(?!struct|array<struct)", read_schema) == fields.split()
    assert not [operator for operator in parse_operators(plan) if "Python" in operator]


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("country_counts", "IsNotNull(includes.places)"),
        ("keyword_counts", "StringContains(data.text,soccer)"),
        ("most_reposted", "StringStartsWith(data.text,RT @)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, condition):
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", plan_of(name))
    assert condition in pushed_filters


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("account_leaderboard", 0),
        ("account_wide", 0),
        ("sample_posts", 0),
        ("select_post_fields", 0),
        ("token_counts", 1),
        ("mention_counts", 1),
        ("account_name_history", 1),
        ("activity_follower_correlation", 1),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert parse_operators(plan_of(name)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["top_places", "top_hashtags_by_country", "account_rank_changes"]
)
def test_rank_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit\n.*\n.*, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["capture_health", "select_post_fields", "top_places"])
def test_each_line_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["country_mentions", "country_backfill", "rule_yield", "related_hashtags"]
)
def test_job_does_not_require_broadcast_join(
    spark, odd_tables, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not {"BroadcastExchange", "CartesianProduct"} & set(
        parse_operators(plan_of(name))
    )
    assert_matches_sql(runner.JOBS[name].plan(spark, odd_tables), odd_tables, SQL[name])
