"""Ingestion jobs that land, validate, combine and store post feeds and account lookups."""

import logging
from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from feedloom import schemas
from feedloom.functions import clock
from feedloom.functions.posts import place_field
from feedloom.operators import captures, feeds, ledger, loads, places, retention, terms
from feedloom.plans.job import job
from feedloom.sources import landing, records
from feedloom.sources.store import LoadId, StoredTable
from feedloom.sources.tables import (
    Source,
    list_landed_files,
    read_chunk_names,
    read_feeds,
    read_geo_tagged,
    read_table,
    require_event_times,
)
from feedloom.workspace import new_output_path

_log = logging.getLogger(__name__)

_LINE_KEYS = ["folder", "capture_ms", "line_no"]


@job("feed_lines", shown_by=["folder", "capture_ms", "seq"])
def land_feed_chunks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    lines_per_file: int = landing.LINES_PER_FILE,
) -> DataFrame:
    """Write each connection's raw lines to rotated chunk files and return the chunk inventory.

    All lines are written unchanged, including blank or malformed lines and the final partial chunk. The result has
    the ``lines`` and ``chars`` of each chunk on disk. A rerun writes only missing data.
    """
    output = output or new_output_path(spark, "chunks")
    landing.land_chunks(
        read_table(spark, source, "feed_lines", numbered=True), output, lines_per_file
    )
    return landing.build_chunk_inventory(spark, output)


@job("feed_lines")
def ingest_post_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    lines_per_file: int = landing.LINES_PER_FILE,
) -> DataFrame:
    """Ingest posts from raw lines, quarantine invalid lines and return the stored posts.

    A post is a valid JSON object with an id and text. The table stores the full nested record; the result has its
    line key, main fields and first place. Blank lines are dropped, and all other lines are quarantined with a reason.
    ``lines_per_file`` is the capture client's chunk rotation size, which is used to derive line numbers.
    """
    lines = read_table(
        spark, source, "feed_lines", numbered=True, lines_per_file=lines_per_file
    )
    posts, _ = loads.ingest_lines(lines, output or new_output_path(spark, "ingested"))
    place_columns = [place_field(name).alias(name) for name in ("country", "full_name")]
    return posts.select(
        *_LINE_KEYS,
        _post_id(),
        "data.lang",
        "data.text",
        "data.geo.place_id",
        *place_columns,
    )


@job("lookup_responses")
def land_account_lookups(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each lookup response as a snapshot, quarantine invalid ones and return the accounts.

    A valid snapshot is a well-formed JSON object with at least one account. The result has one row per
    ``position`` in each valid snapshot, with the account's name, username and four public metrics.
    """
    responses = read_table(spark, source, "lookup_responses")
    valid_snapshots, _ = loads.land_snapshots(
        responses, output or new_output_path(spark, "snapshots")
    )
    return loads.explode_snapshot_accounts(valid_snapshots)


@job("feed_lines")
def select_post_fields(
    spark: SparkSession,
    source: Source,
    fields: Sequence[str] = ("data.id", "data.geo"),
    lines_per_file: int = landing.LINES_PER_FILE,
) -> DataFrame:
    """Select fields from the raw feed, by default the id and the geo-tag with its coordinates.

    ``data.geo`` is flattened to place_id, lon and lat. Other fields are aliased to their path, with underscores
    replacing dots. Lines are numbered as in ``ingest_post_files``.
    """
    point = col("data.geo.coordinates.coordinates")
    columns_by_path = {
        "data.id": [],
        "data.geo": [
            col("data.geo.place_id"),
            get(point, 0).alias("lon"),
            get(point, 1).alias("lat"),
        ],
    }
    columns = [_post_id()]
    for path in fields:
        columns += columns_by_path.get(path, [col(path).alias(path.replace(".", "_"))])
    lines = read_table(
        spark, source, "feed_lines", numbered=True, lines_per_file=lines_per_file
    )
    return records.select_fields(lines, fields).select(*_LINE_KEYS, *columns)


@job("posts")
def sample_posts(spark: SparkSession, source: Source, percent: int = 1) -> DataFrame:
    """Return a deterministic percentage sample of the feed, keyed on post id.

    Sampling uses the last two digits of the id, so all deliveries of a post are sampled together and a larger sample
    is a superset of a smaller one. Non-numeric ids are never sampled.
    """
    sample = feeds.sample(read_table(spark, source, "posts", numbered=True), percent)
    return sample.select(
        "folder", "file_name", "line_no", _post_id(), "data.lang", "data.text"
    )


@job("posts", "feed_rules", shown_by=["rule_id", "post_id"])
def match_feed_rules(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply filter rules to a full feed and store the matching posts as JSON Lines, partitioned by rule.

    A rule matches if its term equals a token in the text, ignoring case but not punctuation. The result
    has the number of ``deliveries`` per rule and post id.
    """
    matches = terms.match_rules(
        read_table(spark, source, "posts"), read_table(spark, source, "feed_rules")
    )
    table = StoredTable(
        spark,
        output or new_output_path(spark, "rules"),
        partition_by="rule_id",
        file_format="json",
    )
    table.replace(matches)
    return terms.count_deliveries_per_rule(table.read())


@job("posts", "feed_rules", shown_by=["exclusive_posts", "rule_id"], shown_rows=100)
def rule_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Count each rule's total and exclusive matches to identify redundant rules.

    Rules with no matches are included. ``posts`` and ``exclusive_posts`` count distinct ids.
    """
    return terms.rule_yield(
        read_table(spark, source, "posts"), read_table(spark, source, "feed_rules")
    )


@job(*schemas.FEEDS)
def union_feeds(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Union the three feeds into one stored table and count each post's deliveries by feed.

    Fields missing from a feed are stored as null. The result has one row per post id, with its row count per feed,
    its earliest landing time, and the minimum language and country across its deliveries.
    """
    table = StoredTable(spark, output or new_output_path(spark, "feeds"))
    table.replace(feeds.combine(read_feeds(spark, source, numbered=True)))
    return feeds.count_deliveries_by_feed(table.read())


@job("posts", shown_by=["capture_day"])
def compact_posts_by_day(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compact small chunk files into a Parquet table partitioned by capture day and summarize each day.

    Notices are dropped and reloaded lines are deduplicated. The day is parsed from the file name, and is null if the
    name has an unexpected format. A rerun overwrites only the partitions present in its input.
    """
    posts = read_table(spark, source, "posts", numbered=True)
    return loads.summarize_compaction(
        loads.compact_by_day(
            posts, output or new_output_path(spark, "compacted")
        ).read()
    )


@job("feed_lines", "posts", shown_by=["source", "day"])
def backfill_post_times(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    offset: int = 0,
    tables: Sequence[str] = ("feed_lines", "posts"),
) -> DataFrame:
    """Backfill creation times from post ids so that event-time jobs can also process raw captures.

    The upper bits of a numeric id encode milliseconds since ``offset``, which is 1288834974657 in the live feed.
    All records with an id in ``tables`` are stored as one feed, and existing timestamps are preserved.
    Per table and day, ``recovered`` counts backfilled records, and ``conflicts`` counts those whose timestamp differs
    from the id-derived one by a second or more. Raw lines have no landing time, so zero landing delay is assumed.
    """
    inputs = {name: read_table(spark, source, name, numbered=True) for name in tables}
    posts_by_table = {
        name: records.lines_to_posts(df) if name == "feed_lines" else df
        for name, df in inputs.items()
    }
    table = StoredTable(spark, output or new_output_path(spark, "dated"))
    table.replace(feeds.backfill_created_at(feeds.combine(posts_by_table), offset))
    return feeds.summarize_backfill(table.read(), offset)


@job("posts")
def post_archive_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert newly landed posts into an archive that holds the latest delivery of each post.

    A later delivery overwrites all values, even with nulls; the first landing time and delivery count are tracked.
    Subsequent runs on the same ``output`` merge only unprocessed lines, regardless of their timestamps.
    """
    archive = loads.open_archive(spark, output or new_output_path(spark, "archive"))
    for posts, load_id in _iter_pending_post_loads(
        spark, source, archive, recent=clock.WEEK
    ):
        loads.upsert_posts(posts.filter(~col("repeat")), archive, load_id)
    return loads.read_archived_posts(archive).select(
        "post_id",
        "first_landed_at",
        "last_landed_at",
        "deliveries",
        "lang",
        "text",
        "country",
        "withheld",
    )


@job("posts", shown_by=["-day", "-count", "country"])
def daily_counts_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally update stored daily country counts from new files, including all late-arriving posts.

    ``added`` is the latest load's contribution to a count. On the first run, that load is the last week's files;
    on subsequent runs on the same ``output``, it is all unprocessed lines, regardless of their timestamps.
    """
    require_event_times(spark, source, "posts")
    table = StoredTable(
        spark, output or new_output_path(spark, "daily-counts"), partition_by="day"
    )
    for posts, load_id in _iter_pending_post_loads(
        spark, source, table, recent=clock.WEEK
    ):
        loads.increment_counts(table, loads.count_by_day_and_country(posts), load_id)
    added = when(
        col("load") == table.last_number(ledger.LANDED_LOAD_NAME), col("added")
    ).otherwise(0)
    return table.read().select("day", "country", "count", added.alias("added"))


@job("posts", shown_by=["-day", "-kept", "-expired", "country", "place"])
def expire_old_posts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    retention_days: float = 14,
) -> DataFrame:
    """Store the feed and delete rows past the retention period, keeping their daily counts per country and place.

    Each line, including notices, is stored once and expires if it landed over ``retention_days`` before the latest.
    Only its position remains in the ledger, so later runs do not count it again. Files written by this run are deleted
    with their expired rows. Files from earlier runs are only dereferenced, and a warning prompts for their cleanup.
    """
    if retention_days < 0:
        raise ValueError(f"a retention cannot last {retention_days} days")
    feed = retention.open_feed(spark, output or new_output_path(spark, "retained"))
    period = timedelta(days=retention_days)
    for posts, load_id in _iter_pending_post_loads(spark, source, feed, recent=period):
        retention.append_lines(
            posts.filter(~col("repeat")).drop("copies", "repeat"), feed, load_id
        )
    retention.expire_old_rows(feed, period)
    if unused := feed.unused_folders():
        _log.warning(
            "%d folders may still hold expired rows; list them by: feedloom unused %s",
            len(unused),
            feed.root,
        )
    return retention.count_retained_and_expired(feed)


@job("account_lookups", "lookup_responses", shown_by=["-followers", "account_id"])
def account_latest_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert raw lookup responses into a table of each account's latest metrics, seeded from the snapshots.

    The latest record with both counts is kept, with ties broken by the higher counts. Malformed responses are
    skipped. ``action`` indicates whether this run inserted, updated or kept the account's row.
    """
    table = StoredTable(spark, output or new_output_path(spark, "accounts"))
    if not table.exists():
        loads.upsert_accounts(read_table(spark, source, "account_lookups"), table)
    loads.upsert_accounts(
        records.parse_responses(read_table(spark, source, "lookup_responses")), table
    )
    return table.read()


@job("posts", "keyword_posts", shown_by=["-uses", "place_id"])
def place_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store a catalog of all places in the feeds, with their current name and country.

    Places can be renamed, so each id uses the most recently landed name and country. ``names`` counts its distinct
    names, and ``uses`` counts its occurrences at any position in the places array.
    """
    geo_tagged_dfs = (
        read_geo_tagged(spark, source, feed) for feed in ("posts", "keyword_posts")
    )
    place_dfs = [posts.select("landed_at", "includes") for posts in geo_tagged_dfs]
    table = StoredTable(spark, output or new_output_path(spark, "places"))
    table.replace(places.catalog(feeds.union_all(*place_dfs)))
    return table.read()


@job("posts", shown_by=["-period", "-period_start"])
def distinct_reach_approx(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store compact daily sketches and use them to estimate distinct post, handle and hashtag counts.

    Returns one row per creation day and per week (starting Monday); weekly estimates merge the daily sketches.
    ``total_rows`` is exact, and the estimates have a standard error below 1%. Subsequent runs on the same ``output``
    merge only new lines into the daily sketches, so their input does not need to include earlier days.
    """
    require_event_times(spark, source, "posts")
    table = StoredTable(
        spark,
        output or new_output_path(spark, "sketches"),
        partition_by="day",
        rebalance=False,
    )
    for posts, load_id in _iter_pending_post_loads(spark, source, table):
        loads.merge_into_partitions(
            table, feeds.build_daily_sketches(posts), feeds.merge_sketches, load_id
        )
    return feeds.estimate_distinct_counts(table.read())


@job("feed_lines", shown_by=["folder", "capture_ms"])
def capture_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report blank, malformed and duplicate lines and post completeness for each capture.

    ``posts``, ``blank``, ``notices`` and ``malformed`` sum to ``lines``. Among posts, ``repeated`` counts duplicate
    ids within the capture, ``geo_tagged`` those with a places array, and ``with_lang`` those with a language.
    """
    return captures.summarize_capture_health(read_table(spark, source, "feed_lines"))


@job("lookup_responses", shown_by=["-day"])
def lookup_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid, refused, empty and malformed lookup responses per day to explain gaps in account time series.

    A refused response is well-formed JSON with no accounts, such as a quota-exceeded notice.
    """
    return captures.lookup_health(read_table(spark, source, "lookup_responses"))


@job("feed_lines", shown_by=["share", "folder", "path"])
def feed_schema_report(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the JSON fields in each capture folder to detect drift from the declared schema.

    ``path`` uses dot notation with ``[]`` for arrays; undeclared fields are included. ``lines`` counts valid objects
    with a string, number or boolean at that path, and ``share`` is their fraction of the folder's valid objects.
    """
    return captures.profile_json_fields(read_table(spark, source, "feed_lines"))


@job(*schemas.FEEDS, shown_by=["-missing", "capture_ms", "first_missing"])
def missing_chunks(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing chunk files from gaps in each capture's sequence numbers.

    Each row is a contiguous range of missing numbers. Chunks missing after the highest landed number are undetectable.
    """
    chunks_by_feed = {
        feed: read_chunk_names(spark, source, feed) for feed in schemas.FEEDS
    }
    return captures.missing_chunks(feeds.combine(chunks_by_feed))


@job(*schemas.FEEDS, shown_by=["feed"])
def landing_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute landing delay quantiles per feed to help choose streaming watermarks.

    ``p50``, ``p90`` and ``p99`` are approximate quantiles of the seconds from creation to landing. ``late_rows``
    is the exact count of rows delayed by more than a day, which the windowed streams drop.
    """
    require_event_times(spark, source, *schemas.FEEDS)
    return captures.summarize_landing_delays(feeds.combine(read_feeds(spark, source)))


def _iter_pending_post_loads(
    spark: SparkSession,
    source: Source,
    table: StoredTable,
    recent: timedelta | None = None,
) -> Iterator[tuple[DataFrame, LoadId]]:
    posts = read_table(spark, source, "posts", numbered=True)
    return ledger.iter_pending_loads(
        posts, table, list_landed_files(spark, source, "posts"), recent
    )


def _post_id() -> Column:
    return col("data.id").alias("post_id")
