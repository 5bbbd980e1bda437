"""Tests for writing to and reading from landing folders."""

import json
from pathlib import Path

import pytest

from feedloom.plans import ingest, places, runner
from feedloom.sources import landing, records
from feedloom.sources.tables import (
    MissingInputError,
    InvalidInputError,
    read_table,
    stream_table,
)
from tests import made_up
from tests.compare import SQL, assert_matches_sql, assert_same_rows, collect_rows


def land(spark, root, texts, **capture_kwargs) -> None:
    rows = made_up.make_numbered_lines(texts, **capture_kwargs)
    landing.land_chunks(
        made_up.make_dataframe(spark, "feed_lines", rows[::-1]).repartition(3),
        str(root),
        lines_per_file=4,
    )


def read_chunk_files(root: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in sorted(root.rglob("part-*"))}


def read_landed_rows(spark, root) -> list[tuple]:
    return collect_rows(
        landing.read_feed_lines(spark.read, str(root), numbered=True, lines_per_file=4)
    )


def make_expected_rows(texts, **capture_kwargs) -> list[tuple]:
    return [
        tuple(row.values())
        for row in made_up.make_numbered_lines(texts, **capture_kwargs)
    ]


def test_chunks_preserve_line_content_and_order(spark, tmp_path):
    land(spark, tmp_path, ["é1", "", " ", "4", "5", "6", "7", "8"])
    assert list(read_chunk_files(tmp_path).values()) == [
        "é1\n\n \n".encode(),
        b"4\n5\n6\n7\n",
        b"8\n",
    ]
    assert (tmp_path / "folder=mon" / f"chunk_name=mon-{made_up.START_MS}-3").is_dir()


@pytest.mark.parametrize("folder", ["mon", "007", "a b+c=d/é%41-1", ""])
def test_landed_lines_round_trip(spark, tmp_path, folder):
    texts = ["\ufeffmark", "", "a\u2028b\u0085", *made_up.BAD_LINES, "", ""]
    land(spark, tmp_path, texts, folder=folder)
    assert_same_rows(
        read_landed_rows(spark, tmp_path), make_expected_rows(texts, folder=folder)
    )


def test_rerun_writes_only_missing_chunks(spark, tmp_path):
    lines_df = made_up.make_dataframe(
        spark, "feed_lines", made_up.make_numbered_lines("abcdefghij")
    )
    landing.land_chunks(
        lines_df.filter("line_no BETWEEN 4 AND 7"), str(tmp_path), lines_per_file=4
    )
    before = read_chunk_files(tmp_path)
    land(spark, tmp_path, "abcdefghij")
    after = read_chunk_files(tmp_path)
    land(spark, tmp_path, "abcdefghij")
    assert before.items() < after.items()
    assert read_chunk_files(tmp_path) == after
    assert_same_rows(
        read_landed_rows(spark, tmp_path), make_expected_rows("abcdefghij")
    )


def test_partial_chunk_is_completed_when_more_lines_arrive(spark, tmp_path):
    land(spark, tmp_path, "abcdé")
    land(spark, tmp_path, "abcdéfghi")
    assert_same_rows(read_landed_rows(spark, tmp_path), make_expected_rows("abcdéfghi"))
    inventory_df = landing.build_chunk_inventory(spark, str(tmp_path)).select(
        "seq", "lines", "chars"
    )
    assert_same_rows(collect_rows(inventory_df), [(1, 3, 3), (2, 4, 4), (3, 2, 2)])


def test_temporary_files_from_interrupted_run_are_ignored(spark, tmp_path):
    partition_path = f"folder=mon/chunk_name=mon-{made_up.START_MS}-1/offset=0"
    stale_dir = (
        tmp_path
        / "_temporary/0/task_202103080000000000000000000000000_0001_m_000000"
        / partition_path
    )
    stale_dir.mkdir(parents=True)
    (stale_dir / "part-00000-stopped.txt").write_text("a\nb\nc\n")
    assert read_landed_rows(spark, tmp_path) == []
    land(spark, tmp_path, "abcde")
    assert_same_rows(read_landed_rows(spark, tmp_path), make_expected_rows("abcde"))


@pytest.fixture(scope="module")
def landing_folders(tmp_path_factory) -> str:
    """Write the edge-case tables in a capture client's raw format, with keep-alive lines between records."""
    root = tmp_path_factory.mktemp("landing")
    rows_by_table = made_up.make_edge_case_tables()

    def append_text(path: Path, text: str) -> None:
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8", newline="") as file:
            file.write(text)

    for table in ("posts", "hashtag_posts", "keyword_posts"):
        for row in rows_by_table[table]:
            record = json.dumps(
                {"data": row["data"], "includes": row["includes"]}, ensure_ascii=False
            )
            append_text(
                root / table / row["folder"] / row["file_name"], record + "\r\n\n"
            )
    for index, row in enumerate(rows_by_table["account_lookups"]):
        taken_at_ms = made_up.START_MS + int(
            (row["taken_at"] - made_up.START).total_seconds() * 1000
        )
        relative_path = f"{row['list_id']}/follower-{taken_at_ms}-{index}"
        append_text(
            root / "account_lookups" / relative_path,
            json.dumps({"data": row["data"]}, indent=1),
        )
    for row in rows_by_table["country_names"]:
        append_text(root / "country_names" / "names.json", json.dumps(row) + "\n")
    return str(root)


@pytest.mark.parametrize(
    "name",
    [
        "second_place_counts",
        "country_language",
        "country_counts",
        "country_mentions",
        "top_place_per_day",
        "missing_chunks",
        "hashtags_with",
        "keyword_counts",
        "keyword_count_single",
        "snapshot_arrays",
        "snapshot_arrays_sorted",
        "account_leaderboard",
        "account_wide",
        "follower_growth",
        "text_feed_stream",
        "place_text_feed_stream",
        "handle_counts_stream",
        "account_growth_stream",
    ],
)
def test_landing_folder_results_match_parquet(spark, landing_folders, odd_tables, name):
    assert_matches_sql(
        runner.JOBS[name].plan(spark, landing_folders), odd_tables, SQL[name]
    )


def test_raw_line_jobs_read_landed_chunks(spark, sample_tables, tmp_path):
    ingest.land_feed_chunks(spark, sample_tables, str(tmp_path / "feed_lines"))
    for name in (
        "top_places",
        "ingest_post_files",
        "capture_health",
        "country_language_stream",
        "place_feed_stream",
    ):
        assert_matches_sql(
            runner.JOBS[name].plan(spark, tmp_path), sample_tables, SQL[name]
        )


def test_stored_output_is_readable_by_downstream_batch_jobs(
    spark, odd_tables, tmp_path
):
    source = {
        "posts": str(tmp_path / "compacted"),
        "account_lookups": str(tmp_path / "snapshots"),
    }
    ingest.compact_posts_by_day(spark, odd_tables, source["posts"])
    assert_matches_sql(
        places.withheld_by_country(spark, source),
        odd_tables,
        SQL["withheld_by_country"],
    )
    ingest.land_account_lookups(spark, odd_tables, source["account_lookups"])
    parsed_df = records.parse_responses(
        read_table(spark, odd_tables, "lookup_responses")
    )
    assert_same_rows(
        collect_rows(read_table(spark, source, "account_lookups")),
        collect_rows(parsed_df),
    )
    with pytest.raises(ValueError, match="stored table"):
        stream_table(spark, source, "posts", files_per_batch=1)


@pytest.mark.parametrize("lines_per_file", [10, 50, 1000])
def test_landing_preserves_line_numbers_for_any_chunk_size(
    spark, odd_tables, tmp_path, lines_per_file
):
    ingest.land_feed_chunks(
        spark, odd_tables, str(tmp_path / "feed_lines"), lines_per_file
    )
    for name in ("ingest_post_files", "select_post_fields"):
        assert_matches_sql(
            runner.JOBS[name].plan(spark, tmp_path), odd_tables, SQL[name]
        )


def test_client_chunk_line_numbers_use_configured_chunk_size(spark, tmp_path):
    for seq, line_numbers in ((1, range(1, 10)), (3, range(20, 23))):
        records_text = "".join(
            made_up.make_post_line(post_id=str(line_no)) + "\n"
            for line_no in line_numbers
        )
        (tmp_path / f"feed-{made_up.START_MS}-{seq}").write_text(records_text)
    rows = ingest.ingest_post_files(
        spark, {"feed_lines": tmp_path}, lines_per_file=10
    ).collect()
    assert sorted((row.line_no, int(row.post_id)) for row in rows) == [
        (n, n) for n in (*range(1, 10), 20, 21, 22)
    ]


@pytest.mark.parametrize(
    ("name", "table"), [("ingest_post_files", ""), ("ingest_lines_stream", "/result")]
)
def test_downstream_jobs_read_ingested_lines_without_quarantined_rows(
    spark, tmp_path, name, table
):
    lines = made_up.make_numbered_lines(
        [made_up.make_post_line(places=[made_up.make_place()]), *made_up.BAD_LINES]
    )
    runner.JOBS[name].plan(
        spark,
        made_up.write_tables(tmp_path / "in", feed_lines=lines),
        str(tmp_path / "out"),
    )
    source = dict.fromkeys(
        ["posts", "keyword_posts", "feed_lines"], f"{tmp_path}/out{table}"
    )
    assert collect_rows(places.country_counts(spark, source)) == [("Norland", 1)]
    assert collect_rows(places.top_place_per_day(spark, source)) == [
        (1, "Alba, Norland", 1, 1)
    ]
    with pytest.raises(InvalidInputError, match="line_text"):
        places.top_places(spark, source)
    with pytest.raises(InvalidInputError, match="when its posts were written"):
        places.place_surges(spark, source)
    if table:
        assert collect_rows(
            runner.JOBS["place_text_feed_stream"].plan(spark, source)
        ) == [("Alba, Norland", "hello")]


def test_parquet_is_detected_without_suffix_and_rejected_on_schema_mismatch(
    spark, odd_tables, tmp_path
):
    read_table(spark, odd_tables, "keyword_posts").write.partitionBy("folder").parquet(
        str(tmp_path / "keyword_posts")
    )
    assert_matches_sql(
        places.country_counts(spark, tmp_path), odd_tables, SQL["country_counts"]
    )
    with pytest.raises(InvalidInputError, match="lacks the columns"):
        read_table(spark, {"feed_rules": tmp_path / "keyword_posts"}, "feed_rules")


@pytest.mark.parametrize(
    "name",
    [
        "daily_top_place_stream",
        "country_mentions_stream",
        "hashtag_window_stream",
        "hashtag_bursts_stream",
        "trending_hashtags",
        "place_surges",
        "daily_counts_refresh",
        "distinct_reach_approx",
        "landing_delay_quantiles",
        "mention_audience",
        "mentions_vs_follower_gain",
    ],
)
def test_event_time_jobs_reject_raw_records(spark, landing_folders, name):
    with pytest.raises(InvalidInputError, match="backfill_post_times"):
        runner.JOBS[name].plan(spark, landing_folders)


def test_backfilled_timestamps_enable_event_time_jobs_on_landed_data(spark, tmp_path):
    (tmp_path / "posts").mkdir()
    post_id = str((made_up.START_MS - 1000) * 2**22 + 17)
    (tmp_path / "posts" / "chunk").write_text(
        made_up.make_post_line(post_id=post_id, places=[made_up.make_place()])
    )
    for _ in range(2):
        summary_df = ingest.backfill_post_times(
            spark, tmp_path, str(tmp_path / "dated"), offset=1000, tables=["posts"]
        )
    assert collect_rows(summary_df) == [
        ("posts", made_up.START.date(), 1, 1, 0, made_up.START, made_up.START)
    ]
    counts_df = ingest.daily_counts_refresh(spark, {"posts": tmp_path / "dated"})
    assert collect_rows(counts_df) == [(made_up.START.date(), "Norland", 1, 1)]


def test_top_places_filters_by_folder(spark, odd_tables):
    assert collect_rows(places.top_places(spark, odd_tables, folder="007")) == [
        ("007", 1, "Esc", 1)
    ]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="posts.parquet"):
        read_table(spark, tmp_path, "posts")
