"""Tests that expired rows are removed from the stored feed and counted exactly once."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedloom.operators import retention
from feedloom.plans import ingest
from feedloom.sources import files
from feedloom.sources.tables import read_table
from tests import made_up
from tests.compare import SQL, assert_matches_sql, collect_rows

HOURS_PER_DAY = 24
TWO_WEEK_RETENTION_SQL = SQL["expire_old_posts"]


def make_landed_posts(*hours: int) -> list[dict]:
    """Build one synthetic post per landing hour, each in its own file and with the hour as its ID."""
    return [
        made_up.make_post(
            post_id=str(hour),
            places=[made_up.make_place()],
            file_name=f"f{hour}",
            landed_at=made_up.hours_after_start(hour),
        )
        for hour in hours
    ]


def read_stored_ids(*folders: Path) -> list[int]:
    tables = (
        pq.ParquetFile(path).read()
        for folder in folders
        for path in folder.rglob("*.parquet")
    )
    return sorted(
        int(post["id"])
        for table in tables
        if "data" in table.column_names
        for post in table["data"].to_pylist()
    )


def test_expired_rows_are_purged_and_retained_rows_are_unchanged(spark, tmp_path):
    retained_posts = make_landed_posts(5, 14 * HOURS_PER_DAY + 5)
    notice = made_up.make_post(data=None, landed_at=made_up.hours_after_start(2))
    source = made_up.write_tables(
        tmp_path / "in",
        posts=[*make_landed_posts(3, 4, 4), notice, *retained_posts, *retained_posts],
    )
    assert set(
        collect_rows(ingest.expire_old_posts(spark, source, str(tmp_path / "out")))
    ) == {
        (date(2021, 3, 8), "Norland", "Alba, Norland", 1, 2),
        (date(2021, 3, 8), None, None, 0, 1),
        (date(2021, 3, 22), "Norland", "Alba, Norland", 1, 0),
    }
    assert read_stored_ids(tmp_path / "out") == [5, 14 * HOURS_PER_DAY + 5]
    expected_df = made_up.make_dataframe(spark, "posts", retained_posts)
    stored_df = (
        retention.open_feed(spark, str(tmp_path / "out"))
        .read()
        .select(*expected_df.columns)
    )
    assert stored_df.orderBy("landed_at").collect() == expected_df.collect()
    assert read_table(spark, source, "posts").count() == 8


def test_expiry_is_idempotent_and_unaffected_by_prior_longer_retention(spark, tmp_path):
    source = made_up.write_tables(
        tmp_path / "in", posts=make_landed_posts(*range(0, 30 * HOURS_PER_DAY, 17))
    )
    output = tmp_path / "out"
    ingest.expire_old_posts(spark, source, str(output), retention_days=21)
    assert_matches_sql(
        ingest.expire_old_posts(spark, source, str(output)),
        source,
        TWO_WEEK_RETENTION_SQL,
    )
    paths_before_rerun = set(output.rglob("*"))
    assert_matches_sql(
        ingest.expire_old_posts(spark, source, str(output)),
        source,
        TWO_WEEK_RETENTION_SQL,
    )
    assert set(output.rglob("*")) == paths_before_rerun


def test_late_file_past_retention_is_counted_and_purged(spark, tmp_path):
    for index, posts in enumerate(
        [
            make_landed_posts(1, 20 * HOURS_PER_DAY),
            make_landed_posts(1, 2, 20 * HOURS_PER_DAY, 21 * HOURS_PER_DAY),
        ]
    ):
        source = made_up.write_tables(tmp_path / str(index), posts=posts)
        assert_matches_sql(
            ingest.expire_old_posts(spark, source, str(tmp_path / "out")),
            source,
            TWO_WEEK_RETENTION_SQL,
        )
    assert read_stored_ids(tmp_path / "out") == [20 * HOURS_PER_DAY, 21 * HOURS_PER_DAY]


def test_expired_files_from_earlier_runs_are_reported_but_not_deleted(
    spark, tmp_path, caplog
):
    output = str(tmp_path / "out")
    ingest.expire_old_posts(
        spark,
        made_up.write_tables(
            tmp_path / "old", posts=make_landed_posts(1, 10 * HOURS_PER_DAY)
        ),
        output,
    )
    assert "feedloom unused" not in caplog.text
    ingest.expire_old_posts(
        spark,
        made_up.write_tables(
            tmp_path / "new", posts=make_landed_posts(20 * HOURS_PER_DAY)
        ),
        output,
    )
    feed = retention.open_feed(spark, output)
    assert feed.read().count() == 2
    assert read_stored_ids(*map(Path, feed.unused_folders())) == [1]
    assert "feedloom unused" in caplog.text


def test_expiry_replaces_only_affected_date_partitions(spark, tmp_path, monkeypatch):
    source = made_up.write_tables(
        tmp_path / "in",
        posts=make_landed_posts(
            1, HOURS_PER_DAY + 1, HOURS_PER_DAY + 5, 3 * HOURS_PER_DAY + 3
        ),
    )
    ingest.expire_old_posts(spark, source, str(tmp_path / "out"))
    feed = retention.open_feed(spark, str(tmp_path / "out"))
    replaced_partitions = []
    original_replace = feed.replace_partitions

    def spy_replace_partitions(rows, load, emptied) -> None:
        replaced_partitions.append(sorted(emptied))
        original_replace(rows, load, emptied)

    monkeypatch.setattr(feed, "replace_partitions", spy_replace_partitions)
    retention.expire_old_rows(feed, timedelta(days=2))
    assert replaced_partitions == [["2021-03-08", "2021-03-09"]]
    assert sorted(int(row.data.id) for row in feed.read().collect()) == [
        HOURS_PER_DAY + 5,
        3 * HOURS_PER_DAY + 3,
    ]


@pytest.mark.parametrize(
    "commit",
    ["out/_commits/0000000002", "_expired/_commits", "out/_commits/0000000003"],
)
def test_failure_before_any_commit_causes_no_loss_or_duplicates(
    spark, tmp_path, monkeypatch, commit
):
    source = made_up.write_tables(
        tmp_path / "in",
        posts=make_landed_posts(1, 2, 10 * HOURS_PER_DAY, 20 * HOURS_PER_DAY),
    )
    output = str(tmp_path / "out")
    create_text = files.create_text

    def fail_before_commit(session, path: str, text: str) -> None:
        if commit in path:
            raise InterruptedError
        create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", fail_before_commit)
        ingest.expire_old_posts(spark, source, output, retention_days=3)
    assert_matches_sql(
        ingest.expire_old_posts(spark, source, output), source, TWO_WEEK_RETENTION_SQL
    )


def test_negative_retention_is_rejected(spark, empty_tables):
    with pytest.raises(ValueError, match="retention"):
        ingest.expire_old_posts(spark, empty_tables, retention_days=-1)
