"""Tests that check models against exact solutions where available, and otherwise by holdout accuracy."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from feedloom.models import classifier, followers, origin, topics
from feedloom.operators import growth
from feedloom.plans import models
from feedloom.plans.common_sql import CHANGES_CTE, OBSERVATIONS_CTE, ORIGIN, TAGS
from feedloom.sources.tables import read_table
from tests import brute_force, made_up
from tests.compare import SQL, assert_same_rows, query, collect_rows

TRAINING_PREDICATE = "landed_at < max(landed_at) OVER () - INTERVAL 7 DAY"


def test_gain_model_matches_least_squares(spark, tables):
    samples_by_band = defaultdict(list)
    statement = f"WITH {CHANGES_CTE} SELECT followers - gain, 1, activity, days, gain FROM intervals"
    for start_followers, *values in query(tables, statement):
        samples_by_band[len(str(abs(start_followers)))].append(values)
    expected = []
    for band, values in samples_by_band.items():
        design_matrix = np.array(values)[:, :3]
        gain = np.array(values)[:, 3]
        fit = [None] * 4
        if (
            len(gain) >= 30
            and gain.std() > 0
            and np.linalg.matrix_rank(design_matrix) == 3
        ):
            coefficients = np.linalg.lstsq(design_matrix, gain)[0]
            fit = [
                *coefficients.tolist(),
                float(1 - (gain - design_matrix @ coefficients).var() / gain.var()),
            ]
        expected.append((band, len(gain), *fit))
    assert_same_rows(
        collect_rows(models.follower_gain_model(spark, tables)),
        expected,
        tolerance=1e-7,
    )


@pytest.mark.parametrize(
    "reading",
    [
        lambda step: (step * step, 500, step),
        lambda step: (step * 7, 500 + step % 3, step * step),
        lambda step: (step * step, 500 + step % 3, 4),
        lambda step: (step * step * 7, 500 + step % 3, step * step * 3),
    ],
    ids=["constant gain", "constant length", "constant activity", "collinear"],
)
def test_gain_model_returns_nulls_for_degenerate_bands(spark, reading):
    rows = [
        made_up.make_lookup(hours, made_up.make_account("1", *counts))
        for hours, *counts in map(reading, range(41))
    ]
    intervals_df = growth.compute_intervals(
        made_up.make_dataframe(spark, "account_lookups", rows)
    )
    assert collect_rows(followers.fit_gain_regression(intervals_df)) == [
        (3, 40, None, None, None, None)
    ]


def test_forecast_is_no_worse_than_last_value_baseline(spark, tables):
    expected = query(
        tables,
        f"""
        WITH {OBSERVATIONS_CTE},
        split AS (
            SELECT *, taken_at < (SELECT max(taken_at) - INTERVAL 7 DAY FROM account_lookups) AS known
            FROM observations
        ),
        history AS (
            SELECT account_id, arg_max(followers, taken_at) AS baseline
            FROM split WHERE known GROUP BY ALL HAVING count(*) >= 5
        )
        SELECT account_id, taken_at, followers, baseline FROM split JOIN history USING (account_id) WHERE NOT known
        """,
    )
    rows = models.follower_forecast(spark, tables).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.predicted < math.inf for row in rows)
    errors = {
        column: sum(
            abs(row[column] - row.actual) / (abs(row.actual) + 100) for row in rows
        )
        for column in ("predicted", "baseline")
    }
    assert errors["predicted"] <= errors["baseline"]


def test_forecast_halves_baseline_error_on_typical_accounts(spark, sample_tables):
    actual = col("actual")
    error_exprs = [
        avg(F.abs(col(column) - actual) / (actual + 100))
        for column in ("predicted", "baseline")
    ]
    forecast_error, baseline_error = (
        models.follower_forecast(spark, sample_tables).agg(*error_exprs).first()
    )
    assert forecast_error <= baseline_error / 2


def test_forecast_follows_trend_without_holdout_leakage(spark):
    def get_follower_count(day: int) -> int:
        return 1000 + 10 * day + (5000 if day >= 4 else 0) if day < 13 else 0

    rows = [
        made_up.make_lookup(
            24 * day, made_up.make_account("1", get_follower_count(day))
        )
        for day in range(21)
    ]
    forecast_df = followers.backtest(
        made_up.make_dataframe(spark, "account_lookups", rows)
    ).orderBy("taken_at")
    assert [row.predicted for row in forecast_df.collect()] == pytest.approx(
        range(6130, 6210, 10), abs=3
    )


def test_segment_cost_is_close_to_best_k_means_cost(spark, tables):
    def signed_log(value: float) -> float:
        return math.copysign(math.log1p(abs(value)), value)

    expected = []
    for account_id, first_at, last_at, follower_count, gain, activity in query(
        tables, SQL["account_growth_stream"]
    ):
        days = (last_at - first_at).total_seconds() / 86_400
        if days >= 1:
            expected.append(
                (
                    account_id,
                    signed_log(follower_count),
                    signed_log(activity / days),
                    signed_log(gain / days),
                )
            )
    rows = models.account_segments(spark, tables).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.segment for row in rows} == set(range(min(5, len(rows))))
    if rows:
        points = np.array([row[1:4] for row in rows])
        points = (points - points.mean(0)) / points.std(0)
        cost = brute_force.within_cluster_cost(
            points, np.array([row.segment for row in rows])
        )
        assert cost <= 1.2 * brute_force.best_k_means_cost(points, 5)


def test_accounts_with_identical_features_share_segment(spark):
    rows = [
        made_up.make_lookup(hours, made_up.make_account("1"), made_up.make_account("2"))
        for hours in (0, 24)
    ]
    segments_df = followers.cluster_accounts(
        made_up.make_dataframe(spark, "account_lookups", rows)
    )
    assert [row.segment for row in segments_df.collect()] == [0, 0]


def lines_with_origin(directory: str) -> tuple[Counter, list[tuple]]:
    """Return training line counts by origin country, and all non-training lines with their origin."""
    statement = f"""
        SELECT DISTINCT folder, file_name, line_no, {ORIGIN} AS origin, origin IS NOT NULL AND {TRAINING_PREDICATE}
        FROM posts QUALIFY data.text IS NOT NULL
    """
    rows = query(directory, statement)
    return Counter(row[3] for row in rows if row[4]), [
        row[:4] for row in rows if not row[4]
    ]


def test_predicts_known_country_for_every_non_training_line(spark, tables):
    training_counts, holdout_rows = lines_with_origin(tables)
    rows = models.predict_post_country(spark, tables).collect()
    assert_same_rows([row[:4] for row in rows], holdout_rows)
    assert {row.predicted for row in rows} <= set(training_counts)


def test_saved_country_model_beats_majority_class_baseline(
    spark, sample_tables, tmp_path
):
    rows = models.predict_post_country(spark, sample_tables, str(tmp_path)).collect()
    [(majority_class, _)] = lines_with_origin(sample_tables)[0].most_common(1)
    labeled_rows = [row for row in rows if row.actual]
    assert (
        np.mean(
            [
                (row.predicted == row.actual) - (majority_class == row.actual)
                for row in labeled_rows
            ]
        )
        >= 0.25
    )
    _, holdout_df = origin.split(read_table(spark, sample_tables, "posts"))
    assert_same_rows(
        collect_rows(origin.predict(holdout_df, classifier.load(spark, str(tmp_path)))),
        list(map(tuple, rows)),
    )


def test_saved_model_scores_new_capture_without_retraining(spark, odd_tables, tmp_path):
    models.predict_post_country(spark, odd_tables, str(tmp_path / "model"))
    new_source = made_up.write_tables(
        tmp_path / "later", posts=[made_up.make_post("no place")]
    )
    [row] = models.predict_post_country(
        spark, new_source, stored_model=str(tmp_path / "model")
    ).collect()
    assert row.predicted in lines_with_origin(odd_tables)[0]
    with pytest.raises(FileNotFoundError, match="no model"):
        models.predict_post_country(
            spark, new_source, stored_model=str(tmp_path / "nowhere")
        )


@pytest.mark.parametrize(
    ("places", "predicted"), [(None, None), ([made_up.make_place()], "Norland")]
)
def test_country_prediction_with_zero_or_one_training_example(
    spark, tmp_path, places, predicted
):
    posts = [
        made_up.make_post(places=places),
        made_up.make_post(
            "", line_no=2, lang=None, landed_at=made_up.hours_after_start(500)
        ),
    ]
    result_df = models.predict_post_country(
        spark, made_up.write_tables(tmp_path, posts=posts)
    )
    assert {row.predicted for row in result_df.collect()} == {predicted}


def candidate_tags(directory: str) -> tuple[list[str], list[tuple]]:
    """Return the top 50 candidate hashtags, most frequent first, and the holdout lines with their matching tags."""
    rows = query(
        directory,
        f"SELECT DISTINCT folder, file_name, line_no, {TAGS}, {TRAINING_PREDICATE} FROM hashtag_posts",
    )
    counts = Counter(
        tag
        for *_, tags, is_training in rows
        if is_training
        for tag in tags or []
        if "america" not in tag
    )
    candidates = sorted(counts, key=lambda tag: (-counts[tag], tag))[:50]
    holdout_rows = [
        (*line_key, sorted(set(tags or []) & set(candidates)))
        for *line_key, tags, is_training in rows
        if not is_training
    ]
    return candidates, [row for row in holdout_rows if row[3]]


def test_holdout_lines_with_candidate_tags_get_five_suggestions(spark, tables):
    candidates, expected = candidate_tags(tables)
    rows = models.suggest_hashtags(spark, tables).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        len(row.suggested) == len(set(row.suggested) & set(candidates)) == 5
        for row in rows
    )


def test_hashtag_suggestions_beat_popularity_baseline(spark, large_tables):
    top_tags = set(candidate_tags(large_tables)[0][:5])
    rows = models.suggest_hashtags(spark, large_tables).collect()
    hit_deltas = [
        top_tags.isdisjoint(row.actual) - set(row.suggested).isdisjoint(row.actual)
        for row in rows
    ]
    assert np.mean(hit_deltas) >= 0.2


def test_daily_topics_cover_all_posts(spark, tables):
    expected = query(
        tables,
        """
        SELECT day, count(*), 1.0::DOUBLE FROM (
            SELECT min(coalesce(created_at, landed_at))::DATE AS day FROM hashtag_posts
            WHERE data.id IS NOT NULL AND data.text IS NOT NULL GROUP BY data.id
        ) GROUP BY day
        """,
    )
    daily_totals_df = (
        models.hashtag_feed_topics(spark, tables)
        .groupBy("day")
        .agg(F.sum("posts"), F.sum("share"))
    )
    assert_same_rows(collect_rows(daily_totals_df), expected)


def test_each_synthetic_hashtag_group_becomes_a_topic(spark):
    texts = [
        f"#America #t{topic}a #t{topic}b #t{topic}c"
        for topic in range(40)
        for _ in range(3)
    ]
    posts = [
        made_up.make_post(text, post_id=str(index)) for index, text in enumerate(texts)
    ]
    topics_df = topics.topics_by_day(
        made_up.make_dataframe(spark, "hashtag_posts", posts)
    ).select("topic", "posts")
    assert_same_rows(
        collect_rows(topics_df), [(f"#t{topic}a", 3) for topic in range(40)]
    )


def test_classifier_uses_rare_term_outside_top_40k(spark):
    common_term_groups = [
        [f"w{index}" for index in range(start, start + 1000)]
        for start in range(0, 40_000, 1000)
    ]
    rows = (
        [(terms, label) for terms in common_term_groups * 2 for label in "ab"]
        + [(["rare"], "b")] * 2
        + [(["w1"], "a")] * 3
    )
    model = classifier.fit(spark.createDataFrame(rows, ["terms", "label"]), ["a", "b"])
    scored_df = model.transform(
        spark.createDataFrame([(["w7"],), (["w7", "rare"],)], ["terms"])
    )
    assert [row.predicted for row in scored_df.collect()] == ["a", "b"]


def test_country_limit_is_configurable(spark, odd_tables):
    with pytest.raises(ValueError, match="more than 2 countries"):
        models.predict_post_country(spark, odd_tables, max_countries=2)


def test_synthetic_topics_are_recovered_across_languages(spark):
    rng = random.Random(6)
    posts = []
    topic_counts = Counter()
    for post_id in range(900):
        topic, language = rng.choice("aabc"), rng.choice("xy")
        tokens = [f"{language}filler{rng.randrange(9)}" for _ in range(8)] + [
            "#America",
            f"{topic}word{post_id % 3}",
        ]
        tokens += [
            f"#{topic}tag{index}"
            for index in rng.sample(range(4), rng.choice([0, 1, 3]))
        ]
        posts.append(made_up.make_post(" ".join(tokens), post_id=str(post_id)))
        topic_counts[topic] += 1
    rows = topics.topics_by_day(
        made_up.make_dataframe(spark, "hashtag_posts", posts)
    ).collect()
    expected = [
        (
            count,
            [f"{topic}word{index}" for index in range(3)],
            [f"#{topic}tag{index}" for index in range(4)],
        )
        for topic, count in topic_counts.items()
    ]
    assert_same_rows(
        [(row.posts, sorted(row.words), sorted(row.hashtags)) for row in rows], expected
    )
