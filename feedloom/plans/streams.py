"""Structured Streaming jobs that process feed files as they arrive.

Each job returns its stored result when the query terminates, by default after processing all available data; see
:class:`TriggerConfig`. Pass the same ``output`` again to resume from the checkpoint.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import growth, handles, places, terms
from feedloom.plans.job import job
from feedloom.sources import landing, records
from feedloom.sources.tables import (
    Source,
    read_table,
    require_event_times,
    stream_table,
)
from feedloom.streaming import bursts, heavy_hitters, overlap, unique, windows
from feedloom.streaming.sinks import AVAILABLE_NOW, TriggerConfig, Sink
from feedloom.workspace import new_output_path


def _open_stream_and_sink(
    spark: SparkSession,
    source: Source,
    table: str,
    output: str | None,
    pace: TriggerConfig,
    **numbering: int
) -> tuple[DataFrame, Sink]:
    sink = Sink(spark, output or new_output_path(spark, "stream"), pace)
    return stream_table(spark, source, table, pace.files_per_batch, **numbering), sink


@job("feed_lines", shown_by=["folder", "quarantined"])
def ingest_lines_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    lines_per_file: int = landing.LINES_PER_FILE,
) -> DataFrame:
    """Parse each new chunk once into a table of posts and quarantined lines, and count both per folder.

    Lines are validated and numbered as in ``ingest_post_files``, but the table is appended to instead of rebuilt.
    """
    lines, sink = _open_stream_and_sink(
        spark,
        source,
        "feed_lines",
        output,
        pace,
        numbered=True,
        lines_per_file=lines_per_file,
    )
    return (
        sink.append(records.validate_lines(lines))
        .groupBy("folder", "quarantined")
        .count()
    )


@job("feed_lines")
def country_language_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running count of geo-tagged posts per country and language.

    Null and undetermined values form their own groups. The full result is written after every micro-batch.
    """
    lines, sink = _open_stream_and_sink(spark, source, "feed_lines", output, pace)
    posts = records.parse_geo_tagged_posts(
        lines, ["data.lang", "includes.places.country"]
    )
    return sink.running_counts(places.select_country_languages(posts))


@job("feed_lines")
def place_feed_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the place name of every geo-tagged post.

    The name comes from the post's first place, or is null if there is none. Posts are not deduplicated.
    """
    lines, sink = _open_stream_and_sink(spark, source, "feed_lines", output, pace)
    return sink.append(
        places.select_place_names(
            records.parse_geo_tagged_posts(lines, ["includes.places.full_name"])
        )
    )


@job("posts")
def place_text_feed_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the place name and text of every geo-tagged post.

    The full text is passed through unchanged. Posts are not deduplicated.
    """
    posts, sink = _open_stream_and_sink(spark, source, "posts", output, pace)
    return sink.append(places.select_place_texts(posts))


@job("hashtag_posts", shows_schema=True)
def text_feed_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the text of every record in the hashtag feed.

    Records are not filtered, so feed notices produce null text.
    """
    posts, sink = _open_stream_and_sink(spark, source, "hashtag_posts", output, pace)
    return sink.append(terms.select_texts(posts))


@job("posts")
def handle_counts_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running count of handles, at most one per post. State grows with handle cardinality.

    Each post contributes the last ``@handle`` on its first line that is followed by whitespace, with case preserved.
    Posts with a later line break are skipped. The full result is written after every micro-batch.
    """
    posts, sink = _open_stream_and_sink(spark, source, "posts", output, pace)
    return sink.running_counts(handles.extract_last_handles(posts))


@job("posts")
def heavy_handles_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Estimate the most mentioned handles with a bounded-size heavy-hitters sketch.

    Every handle with at least 0.5% of the ``total`` mentions is reported. An ``estimate`` never overcounts, and
    undercounts by at most 0.05% of that total.
    """
    return heavy_hitters.find_heavy_hitter_handles(
        *_open_stream_and_sink(spark, source, "posts", output, pace)
    )


@job("posts")
def unique_posts_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate redelivered posts so that each is stored exactly once.

    The stored row is an arbitrary delivery from the first micro-batch containing the id.
    """
    posts, sink = _open_stream_and_sink(spark, source, "posts", output, pace)
    return sink.append(unique.deduplicate_posts(posts))


@job("posts")
def daily_top_place_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the most tagged place per calendar day, accepting posts up to one day late.

    Days are based on event time, and the current day shows partial results. ``total`` counts all of the day's
    rows that have a place name.
    """
    require_event_times(spark, source, "posts")
    return windows.daily_top_place(
        *_open_stream_and_sink(spark, source, "posts", output, pace)
    )


@job("posts", "country_names")
def country_mentions_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the most mentioned country per hour.

    Names are matched as in ``country_mentions``, and ``total`` sums the hour's mentions across all countries.
    Posts that arrive more than a day after their event time are dropped.
    """
    require_event_times(spark, source, "posts")
    posts, sink = _open_stream_and_sink(spark, source, "posts", output, pace)
    return windows.hourly_top_country(
        posts, read_table(spark, source, "country_names"), sink
    )


@job("hashtag_posts", shown_by=["-window_start", "-count", "tag"])
def hashtag_window_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count hashtags that co-occur with #America in one-day windows sliding every six hours.

    ``count`` is the number of rows in the window with the lowercased tag. Posts that arrive more than a day after
    their event time are dropped.
    """
    require_event_times(spark, source, "hashtag_posts")
    return windows.sliding_tag_counts(
        *_open_stream_and_sink(spark, source, "hashtag_posts", output, pace)
    )


@job("posts", shown_by=["-count", "tag"])
def hashtag_bursts_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    pause_hours: float = 2,
) -> DataFrame:
    """Sessionize each hashtag's occurrences into bursts of activity.

    An inactivity gap longer than ``pause_hours`` ends a burst. Bursts with at least three rows are returned,
    including those still open. Posts that arrive more than a day late are dropped.
    """
    require_event_times(spark, source, "posts")
    return bursts.detect_tag_bursts(
        *_open_stream_and_sink(spark, source, "posts", output, pace),
        timedelta(hours=pause_hours)
    )


@job("hashtag_posts", "posts", shown_by=["-day"])
def feed_overlap_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute the daily share of hashtag feed posts that also appear in the sampled feed.

    A post matches if its id arrives in both feeds at most a day apart. Posts are grouped by their arrival date in
    the hashtag feed.
    """
    hashtag_posts, sink = _open_stream_and_sink(
        spark, source, "hashtag_posts", output, pace
    )
    return overlap.daily_overlap(
        hashtag_posts, stream_table(spark, source, "posts", pace.files_per_batch), sink
    )


@job("account_lookups", shown_by=["-gain", "account_id"])
def account_growth_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each account's current follower count and cumulative growth as snapshots arrive.

    ``gain`` and ``activity`` are the follower and post count deltas between the earliest and latest observations,
    regardless of arrival order.
    """
    lookups, sink = _open_stream_and_sink(
        spark, source, "account_lookups", output, pace
    )
    return sink.upsert(growth.compute_growth_totals(lookups), "account_id")
