"""Tests that run jobs on small synthetic inputs and compare against hand-calculated results."""

import math
from datetime import date

import pytest

from feedloom.plans import runner
from tests import made_up
from tests.compare import assert_same_rows, collect_rows

MONDAY = date(2021, 3, 8)
TUESDAY = date(2021, 3, 9)


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(
        name: str, parameters: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        return collect_rows(
            runner.JOBS[name].plan(
                spark, made_up.write_tables(tmp_path, **tables), **parameters or {}
            )
        )

    return run_job


def posts(*texts: str, **fields) -> list[dict]:
    return [
        made_up.make_post(text, post_id=str(index), **fields)
        for index, text in enumerate(texts)
    ]


def test_reclaimed_username_counts_as_two_handovers(result_of):
    username_history = [
        (1, "A", "ann"),
        (2, "A", "Ann"),
        (3, "B", "ann"),
        (3, "A", "ann"),
        (4, "B", "ANN"),
        (5, "A", "ann"),
    ]
    lookups = [
        made_up.make_lookup(hours, made_up.make_account(account_id, username=username))
        for hours, account_id, username in username_history
    ]
    expected = [
        ("ann", "A", made_up.hours_after_start(2), "B", made_up.hours_after_start(3)),
        ("ann", "B", made_up.hours_after_start(4), "A", made_up.hours_after_start(5)),
    ]
    assert sorted(result_of("username_handovers", account_lookups=lookups)) == expected


def test_attention_bias_is_significant_for_unmentioned_country_but_not_single_post(
    result_of,
):
    country_names = [
        {"name": name, "country": name} for name in ("Aria", "Boria", "Coria")
    ]
    texts_by_origin = {
        "North": ["Aria"] * 30,
        "South": ["Aria"] * 10 + ["Boria"] * 20,
        "Tiny": ["Coria"],
    }
    rows = [
        row
        for origin, texts in texts_by_origin.items()
        for row in posts(*texts, places=[made_up.make_place(country=origin)])
    ]
    stats_by_pair = {
        row[:2]: row[2:]
        for row in result_of(
            "country_attention_bias", posts=rows, country_names=country_names
        )
    }
    zero_mentions_p_value = 2 * math.comb(41, 30) / math.comb(61, 30)
    assert len(stats_by_pair) == 9
    assert stats_by_pair["North", "Boria"] == pytest.approx(
        (0, 600 / 61, -math.sqrt(600 / 61), zero_mentions_p_value, True)
    )
    assert stats_by_pair["Tiny", "Coria"] == pytest.approx(
        (1, 1 / 61, 60 / math.sqrt(61), 2 / 61, False)
    )


def test_cooccurring_hashtags_containing_theme_as_substring_are_retained(result_of):
    rows = posts("#art #party #earth #paint", "#ART #party", "#artist #alone")
    expected = [("#party", 2), ("#earth", 1), ("#paint", 1)]
    assert result_of("hashtags_with_rule", {"theme": "art"}, posts=rows) == expected


def test_greek_country_name_matches_before_space_or_punctuation(result_of):
    country_names = [{"name": "Ελλας", "country": "Hellas"}]
    rows = posts("ΕΛΛΑΣ ΝΑΙ", "ΕΛΛΑΣ.ΝΑΙ", "ΕΛΛΑΣΝΑΙ")
    assert result_of("country_mentions", posts=rows, country_names=country_names) == [
        ("Hellas", 2, 1)
    ]


def test_handle_counts_use_last_handle_followed_by_whitespace_per_post(result_of):
    rows = posts("@a @b c", "@a @b", "hi @b\nthere", "RT @c: x", "@d")
    assert result_of("handle_counts", posts=rows) == [("@b", 2), ("@a", 1)]


def test_ingested_lines_are_counted_by_folder_and_validation_result(result_of):
    lines = made_up.make_numbered_lines(
        [made_up.make_post_line(), "", "{}", made_up.make_post_line(), " "]
    )
    assert sorted(result_of("ingest_lines_stream", feed_lines=lines)) == [
        ("mon", False, 2),
        ("mon", True, 1),
    ]


def test_lookups_are_counted_by_outcome(result_of):
    bodies = ['{"data":[{"id":"1"},{"id":"2"}]}', *made_up.BAD_BODIES]
    responses = [
        {"list_id": 1, "taken_ms": made_up.START_MS + offset_ms, "body": body}
        for offset_ms, body in enumerate(bodies)
    ]
    assert result_of("lookup_health", lookup_responses=responses) == [
        (MONDAY, 6, 1, 2, 1, 2, 2)
    ]


def test_rule_yield_counts_exclusive_matches(result_of):
    rules = [
        {"rule_id": rule_id, "rule_tag": None, "term": term}
        for rule_id, term in enumerate(["cat", "DOG", "emu"])
    ]
    rows = posts("cat", "Cat dog", "cat!") * 2
    expected = [(0, None, "cat", 2, 1), (1, None, "DOG", 1, 0), (2, None, "emu", 0, 0)]
    assert sorted(result_of("rule_yield", posts=rows, feed_rules=rules)) == expected


def test_surging_low_volume_place_outranks_high_volume_place(result_of):
    def make_geotagged_posts(place_name: str, day: int, count: int) -> list[dict]:
        return posts(
            *["x"] * count,
            places=[made_up.make_place(place_name)],
            created_at=made_up.hours_after_start(24 * day)
        )

    rows = (
        make_geotagged_posts("City", 0, 10)
        + make_geotagged_posts("City", 1, 6)
        + make_geotagged_posts("Village", 1, 4)
    )
    expected = [
        (MONDAY, 1, "City", 10, 8.0, 2 / math.sqrt(8)),
        (TUESDAY, 1, "Village", 4, 2.0, 2 / math.sqrt(2)),
    ]
    assert_same_rows(result_of("place_surges", {"limit": 1}, posts=rows), expected)


def test_most_distinctive_cooccurring_word_ranks_first_per_keyword(result_of):
    rows = posts(
        "soccer the goal", "Soccer the goal", "fútbol the gol", "fútbol the gol"
    )
    expected = [("soccer", 1, "goal", 2, 1.0, 1.0), ("fútbol", 1, "gol", 2, 1.0, 1.0)]
    assert_same_rows(
        result_of("keyword_companion_words", {"limit": 1}, keyword_posts=rows), expected
    )


def test_place_coordinates_are_lower_medians_of_distinct_points(result_of):
    points = {
        "1": [1.0, 0.0],
        "2": [2.0, 0.0],
        "3": [4.0, 0.0],
        "4": [90.0, 0.0],
        "5": [0.0, 0.0],
    }
    rows = [
        made_up.make_post(post_id=post_id, point=point)
        for post_id, point in points.items()
    ]
    actual = result_of("place_map", posts=rows, keyword_posts=rows[2:] * 3)
    assert_same_rows(actual, [("p1", 5, 4, 2.0, 0.0, 6371 * math.pi / 180)])


def test_next_day_follower_growth_correlates_with_posting_at_lag_one(result_of):
    daily_post_counts = [0, 3, 0, 1, 4, 0, 0, 2, 5, 1, 0]
    account_metrics = [
        (100 + 5 * sum(daily_post_counts[:day]), sum(daily_post_counts[: day + 1]))
        for day in range(len(daily_post_counts))
    ]
    lookups = [
        made_up.make_lookup(24 * day, made_up.make_account("1", *counts))
        for day, counts in enumerate(account_metrics)
    ]
    *other_lag_rows, lag_one_row = sorted(
        result_of("posting_lag_effect", {"max_lag": 1}, account_lookups=lookups)
    )
    assert lag_one_row == pytest.approx((1, 1, 1.0, 5.0))
    assert [correlation < 0.5 for _, _, correlation, _ in other_lag_rows] == [
        True,
        True,
    ]
