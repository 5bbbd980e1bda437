"""Tests for stored tables, the loads that populate them, and working tables in the shared directory."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, floor, hour, when

from feedloom import schemas, workspace
from feedloom.operators import loads
from feedloom.plans import ingest, runner
from feedloom.sources import store
from feedloom.sources.store import LoadId, StoredTable
from feedloom.sources.tables import read_table
from tests import made_up
from tests.compare import SQL, assert_matches_sql, assert_same_rows, query, collect_rows


def make_range_df(spark, start, end):
    return spark.range(start, end).withColumn(
        "part", when(col("id") > 0, floor(col("id") / 10))
    )


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_reopened_table_retains_loads_and_skips_replayed_load(spark, tmp_path):
    for batch_id in range(6):
        StoredTable(spark, str(tmp_path)).append(
            make_range_df(spark, batch_id, batch_id + 1), LoadId("stream", batch_id)
        )
    table = StoredTable(spark, str(tmp_path))
    table.append(make_range_df(spark, 90, 99), LoadId("stream", 5))
    assert ids(table.read()) == list(range(6))
    assert ids(table.read_last_load()) == [5]


def test_replace_partitions_overwrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by="part")
    table.replace(make_range_df(spark, 0, 32))
    table.replace_partitions(make_range_df(spark, 15, 16), emptied=[0, 2])
    assert ids(table.read()) == [0, 15, 30, 31]
    assert ids(table.read([None, 1, 7])) == [0, 15]
    assert (
        table.read([7]).dtypes
        == table.read().dtypes
        == [("id", "bigint"), ("part", "bigint")]
    )


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_range_df(spark, 0, 3))
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(
            make_range_df(spark, 0, 99).filter(
                assert_true(col("id") < 90, "stopped halfway").isNull()
            )
        )
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [0, 1, 2]


def test_writer_expires_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    def list_versions() -> list[str]:
        return sorted(
            path.name.partition("-")[0] for path in tmp_path.glob("version=*")
        )

    StoredTable(spark, str(tmp_path), partition_by="part").replace(
        make_range_df(spark, 1, 30)
    )
    table = StoredTable(spark, str(tmp_path), partition_by="part")
    table.replace(make_range_df(spark, 8, 12))
    table.replace_partitions(make_range_df(spark, 12, 13))
    table.replace_partitions(make_range_df(spark, 13, 14))
    assert len(list_versions()) == 4
    monkeypatch.setattr(store, "READER_GRACE", 0)
    table.replace_partitions(make_range_df(spark, 14, 15))
    assert list_versions() == ["version=1", "version=2", "version=5"]
    assert ids(table.read()) == [8, 9, 14]


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_APPENDS", 3)
    table = StoredTable(spark, str(tmp_path), partition_by="part")
    for batch_id, start in enumerate((9, 11, 13)):
        table.append(make_range_df(spark, start, start + 2), LoadId("stream", batch_id))
    untouched_files = table.read([0]).inputFiles()
    table.compact()
    assert ids(table.read()) == list(range(9, 15))
    assert (table.read([0]).inputFiles(), len(table.read([1]).inputFiles())) == (
        untouched_files,
        1,
    )
    assert table.has_load(LoadId("stream", 2))


def test_replaced_partition_directories_are_listed_but_not_deleted(spark, tmp_path):
    StoredTable(spark, str(tmp_path), partition_by="part").replace(
        make_range_df(spark, 1, 30)
    )
    table = StoredTable(spark, str(tmp_path), partition_by="part")
    table.replace_partitions(make_range_df(spark, 12, 13))
    [replaced_dir] = tmp_path.glob("version=1-*/part=1")
    assert table.unused_folders() == [str(replaced_dir)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.replace(make_range_df(spark, 0, 1))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_range_df(spark, 1, 2))


@pytest.mark.parametrize(
    "name",
    [
        "land_feed_chunks",
        "ingest_post_files",
        "land_account_lookups",
        "match_feed_rules",
        "union_feeds",
        "compact_posts_by_day",
        "post_archive_upsert",
        "daily_counts_refresh",
        "place_catalog",
    ],
)
def test_rerun_is_idempotent_and_deletes_no_files(spark, odd_tables, tmp_path, name):
    (tmp_path / "_notes.txt").write_text("someone else's file")
    runner.JOBS[name].plan(spark, odd_tables, str(tmp_path))
    first_run_files = set(tmp_path.rglob("*"))
    assert_matches_sql(
        runner.JOBS[name].plan(spark, odd_tables, str(tmp_path)), odd_tables, SQL[name]
    )
    assert first_run_files <= set(tmp_path.rglob("*"))


def test_post_blank_and_quarantine_counts_reconcile_with_input(
    spark, odd_tables, tmp_path
):
    lines_df = read_table(spark, odd_tables, "feed_lines")
    posts_df, quarantine_df = loads.ingest_lines(lines_df, str(tmp_path))
    [(blank_count,)] = query(
        odd_tables, f"SELECT sum(blank) FROM ({SQL['capture_health']})"
    )
    assert posts_df.count() + quarantine_df.count() + blank_count == lines_df.count()
    assert posts_df.select("data", "includes").schema == schemas.POST_SCHEMA
    assert set(collect_rows(quarantine_df.drop("reason"))) <= set(
        collect_rows(lines_df)
    )
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {
        "not a complete JSON object",
        "no data",
        "no data.id",
        "no data.text",
    }


def test_invalid_snapshots_are_quarantined_with_full_body(spark, tmp_path):
    rows = [
        {"list_id": 1, "taken_ms": taken_ms, "body": body}
        for taken_ms, body in enumerate(made_up.BAD_BODIES)
    ]
    loads.land_snapshots(
        made_up.make_dataframe(spark, "lookup_responses", rows[:2]), str(tmp_path)
    )
    valid_df, quarantine_df = loads.land_snapshots(
        made_up.make_dataframe(spark, "lookup_responses", rows[1:]), str(tmp_path)
    )
    malformed_reason = "not a complete JSON object"
    reasons = [
        "empty body",
        malformed_reason,
        "no accounts",
        "no accounts",
        malformed_reason,
    ]
    expected = [
        (1, f"follower-{row['taken_ms']}-0", row["body"], reason)
        for row, reason in zip(rows, reasons)
    ]
    assert_same_rows(collect_rows(quarantine_df), expected)
    assert valid_df.isEmpty()


def test_rule_matches_are_written_as_json_lines_partitioned_by_rule(
    spark, odd_tables, tmp_path
):
    ingest.match_feed_rules(spark, odd_tables, str(tmp_path))
    lines = [
        line
        for path in tmp_path.glob("*/rule_id=1/*.json")
        for line in path.read_bytes().splitlines()
    ]
    [(delivery_count,)] = query(
        odd_tables,
        f"SELECT sum(deliveries) FROM ({SQL['match_feed_rules']}) WHERE rule_id = 1",
    )
    assert len(lines) == delivery_count
    assert all("soccer" in json.loads(line)["data"]["text"].lower() for line in lines)


def test_union_feeds_preserves_all_rows_and_full_schema(spark, odd_tables, tmp_path):
    ingest.union_feeds(spark, odd_tables, str(tmp_path))
    combined_df = StoredTable(spark, str(tmp_path)).read()
    assert combined_df.drop("feed").schema == schemas.TABLE_SCHEMAS["posts"]
    counts_df = combined_df.groupBy("feed").agg(count("*"), count("data"))
    feed_counts_sql = " UNION ".join(
        f"SELECT '{feed}', count(*), count(data) FROM {feed}" for feed in schemas.FEEDS
    )
    assert_same_rows(collect_rows(counts_df), query(odd_tables, feed_counts_sql))


def test_compaction_preserves_values_and_overwrites_only_affected_days(
    spark, odd_tables, tmp_path
):
    posts_df = read_table(spark, odd_tables, "posts")
    table = loads.compact_by_day(posts_df, str(tmp_path))
    assert_same_rows(
        collect_rows(table.read().drop("capture_day")),
        collect_rows(posts_df.dropna(subset="data").distinct()),
    )
    monday = date(2021, 3, 8)
    other_days_row_count = table.read().count() - table.read([monday]).count()
    table = loads.compact_by_day(
        made_up.make_dataframe(spark, "posts", [made_up.make_post()]), str(tmp_path)
    )
    assert (table.read([monday]).count(), table.read().count()) == (
        1,
        other_days_row_count + 1,
    )
    assert all(
        "capture_day=2021-03-08" in path for path in table.read([monday]).inputFiles()
    )


def test_archive_upsert_is_independent_of_batching_and_load_order(
    spark, odd_tables, tmp_path
):
    posts_df = read_table(spark, odd_tables, "posts")
    archive = loads.open_archive(spark, str(tmp_path))
    for part in (2, 0, 1, 0):
        loads.upsert_posts(
            posts_df.filter(hour("landed_at") % 3 == part),
            archive,
            LoadId(f"part {part}"),
        )
    columns = [
        "post_id",
        "first_landed_at",
        "last_landed_at",
        "deliveries",
        "lang",
        "text",
        "country",
        "withheld",
    ]
    assert_matches_sql(
        loads.read_archived_posts(archive).select(*columns),
        odd_tables,
        SQL["post_archive_upsert"],
    )


def test_incremental_run_upserts_newly_landed_posts(spark, odd_tables, tmp_path):
    initial_posts = [
        row
        for row in made_up.make_edge_case_tables()["posts"]
        if row["landed_at"] <= made_up.hours_after_start(100)
    ]
    ingest.post_archive_upsert(
        spark,
        made_up.write_tables(tmp_path / "in", posts=initial_posts),
        str(tmp_path / "out"),
    )
    archive_df = ingest.post_archive_upsert(spark, odd_tables, str(tmp_path / "out"))
    assert_matches_sql(archive_df, odd_tables, SQL["post_archive_upsert"])


def test_refresh_rewrites_only_affected_day_partitions(spark, tmp_path):
    def run_refresh(*created_and_landed_days: tuple[int, int]) -> list[tuple]:
        posts = [
            made_up.make_post(
                places=[made_up.make_place()],
                created_at=made_up.hours_after_start(24 * created_day),
                landed_at=made_up.hours_after_start(24 * landed_day),
            )
            | {"line_no": line_no}
            for line_no, (created_day, landed_day) in enumerate(
                created_and_landed_days, 1
            )
        ]
        source = made_up.write_tables(tmp_path / f"in-{len(posts)}", posts=posts)
        result_df = ingest.daily_counts_refresh(spark, source, str(tmp_path / "out"))
        return [
            (row.day.day, row["count"], row.added)
            for row in sorted(result_df.collect())
        ]

    def get_written_partitions(version: int) -> set[str]:
        return {path.name for path in tmp_path.glob(f"out/version={version}-*/day=*")}

    initial_days = [(0, 0), (1, 1), (1, 13), (20, 20)]
    assert run_refresh(*initial_days) == [(8, 1, 0), (9, 2, 1), (28, 1, 1)]
    assert run_refresh(*initial_days, (1, 21), (1, 22)) == [
        (8, 1, 0),
        (9, 4, 2),
        (28, 1, 0),
    ]
    assert (get_written_partitions(2), get_written_partitions(3)) == (
        {"day=2021-03-09", "day=2021-03-28"},
        {"day=2021-03-09"},
    )


def test_account_upsert_is_idempotent(spark, odd_tables, tmp_path):
    first_run_df = ingest.account_latest_upsert(spark, odd_tables, str(tmp_path))
    rerun_df = ingest.account_latest_upsert(spark, odd_tables, str(tmp_path))
    assert_same_rows(
        collect_rows(rerun_df.drop("action")), collect_rows(first_run_df.drop("action"))
    )
    assert {row.action for row in rerun_df.collect()} == {"kept"}


def test_working_tables_are_written_to_shared_directory(spark):
    df, metrics = workspace.materialize_measured(
        spark.range(5), "numbers", total=F.sum("id")
    )
    assert metrics == {"rows": 5, "total": 10}
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(path.startswith(shared_uri) for path in df.inputFiles())


def test_dropped_working_table_is_deleted_immediately(spark):
    dropped_df, retained_df = (
        workspace.materialize(spark.range(5), "numbers") for _ in range(2)
    )
    workspace.drop_working_table(dropped_df)
    assert [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in (dropped_df, retained_df)
    ] == [False, True]


def test_bucketed_working_table_is_not_shuffled_in_join_and_leaves_no_catalog_entry(
    spark, capsys
):
    bucketed_df = workspace.materialize_bucketed(spark.range(100), "numbers", "id")
    joined_df = bucketed_df.join(spark.range(90, 200).hint("merge"), "id")
    joined_df.explain()
    assert (ids(joined_df), capsys.readouterr().out.count("Exchange")) == (
        list(range(90, 100)),
        1,
    )
    assert spark.catalog.listTables() == []


def test_exit_cleanup_deletes_only_working_tables(spark, tmp_path, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr(workspace, "shared_root", lambda session: str(tmp_path))
    monkeypatch.setattr(
        workspace.atexit, "register", lambda *call: exit_handlers.append(call)
    )
    spark.range(1).write.parquet(workspace.new_output_path(spark, "output"))
    output_paths = set(tmp_path.rglob("*"))
    for _ in range(2):
        workspace.materialize(spark.range(5), "numbers")
    assert output_paths < set(tmp_path.rglob("*"))
    [(clean_up, *args)] = exit_handlers
    clean_up(*args)
    assert output_paths == set(tmp_path.rglob("*"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(cluster_session)


def test_materialize_step_drops_only_its_own_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda session: str(tmp_path))
    input_df = workspace.materialize(spark.range(5), "given")
    result_df = workspace.materialize_step(
        spark,
        lambda: workspace.materialize(input_df, "inner").union(input_df),
        "result",
    )
    assert sorted(
        table_dir.name.partition("-")[0] for table_dir in tmp_path.glob("*/*")
    ) == ["given", "result"]
    assert result_df.count() == 10
