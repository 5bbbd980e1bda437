"""Tests that incremental runs process each line exactly once, regardless of file timestamps."""

import os
from datetime import date

import pytest

from feedloom.operators import ledger, loads
from feedloom.plans import ingest, runner
from feedloom.sources import files, store
from feedloom.sources.store import StoredTable
from tests import made_up
from tests.compare import SQL, assert_matches_sql, collect_rows

MERGE_JOBS = ["post_archive_upsert", "daily_counts_refresh"]


def make_chunk(
    seq: int, landed_hour: float, line_numbers=(1, 2), day: int = 0
) -> list[dict]:
    file_fields = {
        "file_name": f"mon-{made_up.START_MS}-{seq}",
        "landed_at": made_up.hours_after_start(landed_hour),
    }
    post_fields = {
        "created_at": made_up.hours_after_start(24 * day),
        "places": [made_up.make_place()],
    }
    return [
        made_up.make_post(
            f"#t{seq}",
            post_id=str(line_no),
            line_no=line_no,
            **file_fields,
            **post_fields,
        )
        for line_no in line_numbers
    ]


@pytest.mark.parametrize("name", MERGE_JOBS)
def test_incremental_runs_match_full_recompute(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(store, "MAX_APPENDS", 3)
    plan = runner.JOBS[name].plan
    output = tmp_path / "out"
    posts = []
    batches = {
        "first": make_chunk(1, 1) + make_chunk(2, 500, (1, 3)),
        "equal, older and future times": make_chunk(3, 500)
        + make_chunk(4, 0)
        + make_chunk(5, 90_000),
        "after the future": make_chunk(6, 501, day=1),
        "a missing line and a copy": make_chunk(2, 500, (2, 3)),
    }
    for label, rows in batches.items():
        posts += rows
        source = made_up.write_tables(tmp_path / label.replace(",", ""), posts=posts)
        result_df = plan(spark, source, str(output)).drop("added")
        assert_matches_sql(
            result_df,
            source,
            f"SELECT {', '.join(result_df.columns)} FROM ({SQL[name]})",
        )
    paths_before_rerun = set(output.rglob("*"))
    plan(spark, source, str(output))
    assert set(output.rglob("*")) == paths_before_rerun


def test_late_arriving_chunk_is_upserted_into_archive(spark, tmp_path):
    (tmp_path / "posts").mkdir()
    for seq, mtime in enumerate([1_700_000_000, 1_600_000_000, 1_700_000_000], 1):
        path = tmp_path / "posts" / f"feed-{made_up.START_MS}-{seq}"
        path.write_text(
            made_up.make_post_line(post_id=str(seq))
            + "\n"
            + made_up.make_post_line(post_id="0")
        )
        os.utime(path, (mtime, mtime))
        archive_df = ingest.post_archive_upsert(spark, tmp_path, str(tmp_path / "out"))
    assert sorted(collect_rows(archive_df.select("post_id", "deliveries"))) == [
        ("0", 3),
        ("1", 1),
        ("2", 1),
        ("3", 1),
    ]


@pytest.mark.parametrize("name", MERGE_JOBS)
def test_failure_between_ledger_and_table_commits_causes_no_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name
):
    plan = runner.JOBS[name].plan
    output = str(tmp_path / "out")
    create_text = files.create_text
    source = made_up.write_tables(
        tmp_path / "in", posts=make_chunk(1, 1) + make_chunk(2, 500)
    )

    def fail_before_second_commit(session, path: str, text: str) -> None:
        if path.endswith("out/_commits/0000000002.json"):
            raise InterruptedError
        create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", fail_before_second_commit)
        plan(spark, source, output)
    assert_matches_sql(plan(spark, source, output), source, SQL[name])


def test_small_load_writes_only_its_posts_to_single_file(spark, odd_tables, tmp_path):
    output = str(tmp_path / "out")
    ingest.post_archive_upsert(spark, odd_tables, output)
    ingest.post_archive_upsert(
        spark,
        made_up.write_tables(tmp_path / "new", posts=make_chunk(1, 1, range(1, 51))),
        output,
    )
    last_load_df = loads.open_archive(spark, output).read_last_load()
    assert (last_load_df.count(), len(last_load_df.inputFiles())) == (50, 1)


def test_incremental_load_preserves_sketches_of_earlier_days(spark, tmp_path):
    output = str(tmp_path / "out")
    for index, posts in enumerate(
        [
            make_chunk(1, 1) + make_chunk(2, 30, day=1),
            make_chunk(3, 31, (2, 3, 4), day=1),
        ]
    ):
        reach_df = ingest.distinct_reach_approx(
            spark, made_up.write_tables(tmp_path / str(index), posts=posts), output
        )
    monday = date(2021, 3, 8)
    tuesday = date(2021, 3, 9)
    expected = [
        ("day", monday, 2, 2, 0, 1),
        ("day", tuesday, 5, 4, 0, 2),
        ("week", monday, 7, 4, 0, 3),
    ]
    assert sorted(collect_rows(reach_df)) == expected
    assert collect_rows(StoredTable(spark, output).read_last_load().select("day")) == [
        (tuesday,)
    ]


def test_incremental_load_rejects_table_without_ledger(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="new output"):
        next(
            ledger.iter_pending_loads(made_up.make_dataframe(spark, "posts", []), table)
        )
