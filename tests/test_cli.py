"""Tests for the CLI and the job runner."""

import subprocess
import sys
from pathlib import Path

import pytest

import feedloom
from feedloom import cli
from feedloom.plans import runner
from feedloom.sources.store import StoredTable
from tests import made_up
from tests.compare import SQL, assert_matches_sql, query

LONG_NAME = "A place with a name of far more than twenty characters"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def invoke_cli(*args) -> tuple[int, str]:
        exit_code = cli.main(list(map(str, args)))
        return exit_code, "".join(capsys.readouterr())

    return invoke_cli


@pytest.fixture
def capture_folder(tmp_path) -> Path:
    folder = tmp_path / "friday"
    folder.mkdir()
    place_names = [LONG_NAME, "Alba", LONG_NAME]
    lines = [
        made_up.make_post_line("@ann hi", places=[made_up.make_place(name)])
        for name in place_names
    ]
    (folder / f"friday-{made_up.START_MS}-1").write_text("\n".join(lines))
    return folder


def test_list_prints_every_job_and_purpose(run):
    exit_code, output = run("list")
    assert exit_code == 0
    assert all(
        name in output and job.purpose in output for name, job in runner.JOBS.items()
    )


def test_describe_prints_job_rules_and_parameters(run):
    exit_code, output = run("describe", "sample_posts")
    assert exit_code == 0
    assert "last two digits" in output
    assert "percent, by default 1" in output


def test_unknown_job_exits_with_error(tmp_path):
    command = [
        sys.executable,
        "-m",
        "feedloom",
        "run",
        "nonsense",
        "--input",
        tmp_path,
        "--output",
        tmp_path,
    ]
    result = subprocess.run(
        command, cwd=Path(feedloom.__file__).parents[1], capture_output=True, text=True
    )
    assert result.returncode == 2
    assert "unknown job 'nonsense'" in result.stderr


def test_missing_input_fails_before_writing_output(run, capture_folder, tmp_path):
    exit_code, output = run(
        "run", "--table", f"feed_lines={capture_folder}", "--output", tmp_path / "out"
    )
    assert exit_code == 2
    assert "input table hashtag_posts not found" in output
    assert not (tmp_path / "out").exists()


def test_run_writes_each_result_to_its_own_directory(run, spark, odd_tables, tmp_path):
    job_names = ["country_counts", "place_catalog", "text_feed_stream"]
    assert run("run", *job_names, "--input", odd_tables, "--output", tmp_path)[0] == 0
    for name in job_names:
        assert_matches_sql(
            StoredTable(spark, str(tmp_path / name)).read(), odd_tables, SQL[name]
        )


def test_restart_keeps_completed_results_and_recomputes_partial_ones(
    spark, odd_tables, tmp_path
):
    runner.run_named_jobs(spark, odd_tables, str(tmp_path), ["country_counts"])
    completed_paths = set((tmp_path / "country_counts").rglob("*"))
    partial_dir = tmp_path / "top_places" / "version=1-stopped"
    partial_dir.mkdir(parents=True)
    # Invalid Parquet that simulates a file truncated by an interrupted run.
    (partial_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert_matches_sql(
        runner.run_named_jobs(spark, odd_tables, str(tmp_path)),
        odd_tables,
        SQL["run_named_jobs"],
    )
    assert set((tmp_path / "country_counts").rglob("*")) == completed_paths


def test_new_files_are_ingested_only_on_refresh(run, spark, capture_folder, tmp_path):
    job_names = ["handle_counts", "handle_counts_stream"]

    def run_and_get_counts(*flags: str) -> list[int]:
        run(
            "run",
            *job_names,
            "--table",
            f"posts={capture_folder}",
            "--output",
            tmp_path / "out",
            *flags,
        )
        return [
            StoredTable(spark, str(tmp_path / "out" / name)).read().first()["count"]
            for name in job_names
        ]

    assert run_and_get_counts() == [3, 3]
    (capture_folder / f"friday-{made_up.START_MS}-2").write_text(
        made_up.make_post_line("@ann again")
    )
    assert run_and_get_counts() == [3, 3]
    assert run_and_get_counts("--refresh") == [4, 4]


def test_show_prints_schema_and_untruncated_ranking_for_one_folder(run, capture_folder):
    exit_code, output = run(
        "show", "top_places", "--table", f"feed_lines={capture_folder}", "--schema"
    )
    assert exit_code == 0
    assert (
        output.index("line_text: string")
        < output.index(LONG_NAME)
        < output.index("Alba")
    )


def test_show_prints_ranking_for_every_folder(run, tmp_path):
    texts = [
        made_up.make_post_line(places=[made_up.make_place(f"Town {index}")])
        for index in range(20)
    ]
    lines = [
        line
        for day in range(9)
        for line in made_up.make_numbered_lines(texts, folder=f"day-{day}")
    ]
    _, output = run(
        "show",
        "top_places",
        "--input",
        made_up.write_tables(tmp_path, feed_lines=lines),
    )
    assert output.count("Town") == 180


def test_source_without_timestamps_exits_with_error(run, capture_folder):
    exit_code, output = run(
        "show", "trending_hashtags", "--table", f"posts={capture_folder}"
    )
    assert exit_code == 2
    assert "does not say when its posts were written" in output


def test_timestamps_can_be_backfilled_for_a_single_table(run, capture_folder):
    options = ["--table", f"posts={capture_folder}", "--set", 'tables=["posts"]']
    exit_code, output = run("show", "backfill_post_times", *options)
    assert (exit_code, output.count("|posts")) == (0, 1)


def test_unused_lists_partitions_superseded_by_rerun(run, capture_folder, tmp_path):
    for _ in range(2):
        run(
            "run",
            "compact_posts_by_day",
            "--table",
            f"posts={capture_folder}",
            "--output",
            tmp_path,
            "--refresh",
        )
    [stale_partition] = tmp_path.glob(
        "compact_posts_by_day.data/version=1-*/capture_day=*"
    )
    assert run("unused", tmp_path / "compact_posts_by_day.data") == (
        0,
        f"{stale_partition}\n",
    )
    assert run("unused", capture_folder)[0] == 2


def test_show_supports_parameters_row_limit_and_truncation(run, capture_folder):
    options = [
        "--table",
        f"posts={capture_folder}",
        "--set",
        "position=1",
        "--rows",
        1,
        "--truncate",
        20,
    ]
    _, output = run("show", "second_place_counts", *options)
    assert LONG_NAME[:17] + "..." in output
    assert "Alba" not in output


def test_report_shows_top_rows_of_unordered_result(run, odd_tables):
    _, output = run("show", "mention_counts", "--input", odd_tables, "--rows", 3)
    output_rows = [
        (line.split("|")[1].strip(),) for line in output.splitlines() if "|" in line
    ]
    expected = query(
        odd_tables,
        f"SELECT handle FROM ({SQL['mention_counts']}) ORDER BY mentions DESC, handle LIMIT 3",
    )
    assert output_rows[1:] == expected


def test_hashtag_report_starts_with_input_schema(run, odd_tables):
    _, output = run("show", "hashtags_with", "--input", odd_tables)
    assert output.index("text: string") < output.index("|Hashtags")


def test_leaderboard_can_be_filtered_by_username(run, odd_tables):
    _, output = run(
        "show",
        "account_leaderboard",
        "--input",
        odd_tables,
        "--set",
        'usernames=["BOB"]',
    )
    assert {
        line.split("|")[2].strip() for line in output.splitlines() if "|" in line
    } == {"Username", "Bob", "BOB"}


def test_rejects_unknown_parameter(run, odd_tables):
    exit_code, output = run(
        "show", "sample_posts", "--input", odd_tables, "--set", "share=3"
    )
    assert exit_code == 2
    assert "it has: percent" in output


def test_follow_prints_every_batch(run, capture_folder, tmp_path):
    options = [
        "--table",
        f"posts={capture_folder}",
        "--output",
        tmp_path / "out",
        "--once",
    ]
    exit_code, output = run("follow", "handle_counts_stream", *options)
    assert exit_code == 0
    assert "|@ann |3    |" in output
    assert run("follow", "handle_counts", *options)[0] == 2


def test_follow_prints_only_new_rows_in_append_mode(run, capture_folder, tmp_path):
    options = [
        "--table",
        f"posts={capture_folder}",
        "--output",
        tmp_path / "out",
        "--once",
    ]
    assert run("follow", "place_text_feed_stream", *options)[1].count(LONG_NAME) == 2
    (capture_folder / f"friday-{made_up.START_MS}-2").write_text(
        made_up.make_post_line("fútbol", places=[])
    )
    _, output = run("follow", "place_text_feed_stream", *options)
    assert "fútbol" in output
    assert LONG_NAME not in output
