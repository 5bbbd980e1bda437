"""Tests that streaming jobs match batch results regardless of file order, restarts and micro-batch replays."""

import os
import random
import threading
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedloom import schemas
from feedloom.plans import common_sql, runner, streams
from feedloom.sources import files, store
from feedloom.sources.store import StoredTable
from feedloom.sources.tables import stream_table
from feedloom.streaming import heavy_hitters
from feedloom.streaming.sinks import TriggerConfig, Sink
from tests import made_up
from tests.compare import SQL, assert_matches_sql, query, collect_rows

STREAMING_JOBS = sorted(name for name, job in runner.JOBS.items() if job.takes("pace"))
APPEND_ONLY_JOBS = {
    "ingest_lines_stream",
    "place_feed_stream",
    "place_text_feed_stream",
    "text_feed_stream",
}
COMPACTING_JOBS = [
    "account_growth_stream",
    "feed_overlap_stream",
    "hashtag_bursts_stream",
    "hashtag_window_stream",
]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
NUM_PARTS = 4


class FileArrivalSimulator:
    """Writes the edge-case tables as incremental part files, with feed rows in landing-time order or shuffled."""

    def __init__(self, root: Path, shuffled: bool) -> None:
        self.source = str(root)
        self.rows = made_up.make_edge_case_tables()
        for table, rows in self.rows.items():
            (root / f"{table}.parquet").mkdir(parents=True)
            random.Random(5).shuffle(rows)
            if table in schemas.FEEDS and not shuffled:
                rows.sort(key=lambda row: row["landed_at"])
        self._write("country_names", self.rows.pop("country_names"), 0)

    def land(self, *parts: int) -> None:
        for part in parts:
            for table, rows in self.rows.items():
                self._write(
                    table,
                    rows[
                        len(rows)
                        * part
                        // NUM_PARTS : len(rows)
                        * (part + 1)
                        // NUM_PARTS
                    ],
                    part,
                )

    def _write(self, table: str, rows: list[dict], part: int) -> None:
        pq.write_table(
            made_up.make_arrow_table(table, rows),
            f"{self.source}/{table}.parquet/{part}.parquet",
        )


def run_with_restarts(spark, name: str, base_dir: Path, shuffled: bool):
    """Run the job on an empty source, then restart it twice to process newly landed files."""
    simulator = FileArrivalSimulator(base_dir / "in", shuffled)
    plan = runner.JOBS[name].plan
    assert plan(spark, simulator.source, str(base_dir / "out")).isEmpty()
    simulator.land(0, 1)
    plan(spark, simulator.source, str(base_dir / "out"), ONE_FILE_PER_BATCH)
    simulator.land(2, 3)
    return plan(spark, simulator.source, str(base_dir / "out"))


@pytest.mark.parametrize("name", [name for name in STREAMING_JOBS if name in SQL])
def test_result_is_independent_of_order_batching_and_restarts(
    spark, odd_tables, tmp_path, name
):
    assert_matches_sql(
        run_with_restarts(spark, name, tmp_path, shuffled=True), odd_tables, SQL[name]
    )


@pytest.mark.parametrize("name", COMPACTING_JOBS)
def test_compaction_and_expiry_after_every_batch_cause_no_data_loss(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(store, "MAX_APPENDS", 2)
    monkeypatch.setattr(store, "READER_GRACE", 0)
    assert_matches_sql(
        run_with_restarts(spark, name, tmp_path, shuffled=False), odd_tables, SQL[name]
    )


@pytest.mark.parametrize(
    "name",
    [name for name in STREAMING_JOBS if name in SQL and name not in APPEND_ONLY_JOBS],
)
def test_failure_after_any_commit_creates_no_duplicates(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    simulator = FileArrivalSimulator(tmp_path / "in", shuffled=False)
    plan = runner.JOBS[name].plan
    simulator.land(0, 1)
    plan(spark, simulator.source, str(tmp_path / "out"))
    simulator.land(2, 3)
    original_commit = files.create_text
    commit_calls = []

    def commit_then_fail(*args) -> None:
        original_commit(*args)
        commit_calls.append(args)
        raise InterruptedError("stopped after a commit")

    monkeypatch.setattr(files, "create_text", commit_then_fail)
    result_df = None
    while result_df is None and len(commit_calls) < 5:
        try:
            result_df = plan(spark, simulator.source, str(tmp_path / "out"))
        except StreamingQueryException as error:
            assert "stopped after a commit" in str(error)
    assert commit_calls
    assert_matches_sql(result_df, odd_tables, SQL[name])


def land_posts(root: Path, file_index: int, rows: list[dict]) -> None:
    for feed in ("posts", "hashtag_posts"):
        (root / f"{feed}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            made_up.make_arrow_table(feed, rows),
            root / f"{feed}.parquet" / f"{file_index}.parquet",
        )


def test_redelivered_post_stores_at_most_two_match_rows_per_day(spark, tmp_path):
    for file_index in range(20):
        land_posts(
            tmp_path,
            file_index,
            [made_up.make_post(landed_at=made_up.hours_after_start(2 * file_index))],
        )
    result_df = streams.feed_overlap_stream(
        spark, str(tmp_path), str(tmp_path / "out"), ONE_FILE_PER_BATCH
    )
    assert [row[1:] for row in collect_rows(result_df)] == [(1, 1, 1.0)] * 2
    assert StoredTable(spark, str(tmp_path / "out" / "matches")).read().count() <= 4


@pytest.mark.parametrize(
    ("name", "written"), [("hashtag_bursts_stream", 1), ("hashtag_window_stream", 4)]
)
def test_late_data_writes_rows_only_for_affected_tag(spark, tmp_path, name, written):
    plan = runner.JOBS[name].plan
    source = str(tmp_path)
    output = str(tmp_path / "out")
    initial_posts, late_posts = (
        made_up.make_edge_case_tables()["posts"],
        [made_up.make_post("#sun")] * 50,
    )
    land_posts(tmp_path, 0, initial_posts)
    plan(spark, source, output)
    land_posts(tmp_path, 1, late_posts)
    batch_source = made_up.write_tables(
        tmp_path / "all",
        posts=initial_posts + late_posts,
        hashtag_posts=initial_posts + late_posts,
    )
    assert_matches_sql(plan(spark, source, output), batch_source, SQL[name])
    assert [
        row.tag
        for row in StoredTable(spark, f"{output}/result").read_last_load().collect()
    ] == ["#sun"] * written


def test_running_stream_picks_up_new_json_lines_files(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output = str(tmp_path / "out")
    feed_dir.mkdir()

    def land_file(file_index: int, line: str) -> None:
        temp_file = tmp_path / "feed.tmp"
        temp_file.write_text(line + "\n")
        temp_file.rename(feed_dir / f"feed-{made_up.START_MS}-{file_index}")

    def wait_for_result(expected: list[tuple]) -> None:
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            table = StoredTable(spark, f"{output}/result")
            if table.exists() and collect_rows(table.read()) == expected:
                return
            time.sleep(0.1)
        pytest.fail(f"the result never became {expected}")

    args = (
        spark,
        {"feed_lines": str(feed_dir)},
        output,
        TriggerConfig("100 milliseconds"),
    )
    stream_thread = threading.Thread(target=streams.country_language_stream, args=args)
    stream_thread.start()
    try:
        land_file(1, '{"data":{"id":"1","text":"no place yet"}}')
        wait_for_result([])
        for post_count in (1, 2):
            land_file(
                post_count + 1, made_up.make_post_line(places=[made_up.make_place()])
            )
            wait_for_result([("Norland", "en", post_count)])
    finally:
        for stream in spark.streams.active:
            stream.processAllAvailable()
            stream.stop()
        stream_thread.join()


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    source = {"hashtag_posts": str(tmp_path / "feed")}
    output = str(tmp_path / "out")
    (tmp_path / "feed").mkdir()
    for text, age_in_days in (("new", 0), ("copied in", 30)):
        path = tmp_path / "feed" / text
        path.write_text(made_up.make_post_line(text))
        os.utime(path, (time.time() - age_in_days * 86_400,) * 2)
        result_df = streams.text_feed_stream(spark, source, output)
    assert sorted(collect_rows(result_df)) == [("copied in",), ("new",)]


def assert_one_delivery_per_post(result_df, directory) -> None:
    sql = "SELECT data.id, created_at, data.lang, data.text FROM posts WHERE data.id IS NOT NULL"
    deliveries = query(directory, sql)
    rows = collect_rows(result_df)
    assert sorted(row[0] for row in rows) == sorted({row[0] for row in deliveries})
    assert set(rows) <= set(deliveries)


def test_unique_posts_stream_deduplicates_by_post_id(spark, tables):
    assert_one_delivery_per_post(streams.unique_posts_stream(spark, tables), tables)


def test_unique_posts_stream_deduplicates_across_restarts(spark, odd_tables, tmp_path):
    assert_one_delivery_per_post(
        run_with_restarts(spark, "unique_posts_stream", tmp_path, True), odd_tables
    )


def assert_heavy_hitter_handles(
    rows: list[tuple], exact_counts: Counter, min_share: float, epsilon: float
) -> None:
    total = exact_counts.total()
    assert {
        handle for handle, count in exact_counts.items() if count >= min_share * total
    } <= {row[0] for row in rows}
    for handle, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[handle] >= (min_share - epsilon) * total
        assert 0 <= exact_counts[handle] - estimate <= epsilon * total


@pytest.mark.parametrize("directory", ["large_tables", "odd_tables", "empty_tables"])
def test_heavy_hitter_estimates_are_within_error_bounds(spark, request, directory):
    directory = request.getfixturevalue(directory)
    exact_counts = Counter(
        handle
        for (handle,) in query(
            directory, f"SELECT unnest({common_sql.HANDLES}) FROM posts"
        )
    )
    assert_heavy_hitter_handles(
        collect_rows(streams.heavy_handles_stream(spark, directory)),
        exact_counts,
        0.005,
        0.001,
    )


def test_heavy_hitter_summary_stays_bounded_as_handle_cardinality_grows(
    spark, tmp_path
):
    rng, exact_counts = random.Random(4), Counter()
    (tmp_path / "feed").mkdir()
    sink = Sink(spark, str(tmp_path / "out"))
    for batch_id in range(4):
        handles = [f"h{batch_id}_{int(rng.paretovariate(0.4))}" for _ in range(900)] + [
            "steady"
        ] * 100
        exact_counts.update(handles)
        lines = [made_up.make_post_line(f"@{handle}") for handle in handles]
        (tmp_path / "feed" / str(batch_id)).write_text("\n".join(lines))
        posts_df = stream_table(
            spark, {"posts": str(tmp_path / "feed")}, "posts", files_per_batch=1
        )
        result_df = heavy_hitters.find_heavy_hitter_handles(
            posts_df, sink, min_share=0.1, counters=20
        )
        assert_heavy_hitter_handles(collect_rows(result_df), exact_counts, 0.1, 1 / 20)
        assert sink.table("result").read().count() <= 21


def test_stream_leaves_session_config_unchanged(spark, odd_tables):
    original_conf = dict(spark.conf.getAll)
    streams.handle_counts_stream(spark, odd_tables)
    assert dict(spark.conf.getAll) == original_conf
