"""Edge-case tests for column functions. All text is synthetic."""

import itertools
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, explode, lit

from feedloom.functions import accounts, clock, posts, text
from tests import made_up
from tests.compare import collect_rows


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.range(1).select(
        explode(lit(list(values)).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_results(
    spark, function, expected: dict, data_type="string"
) -> None:
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_only_ascii_whitespace_splits_tokens(spark):
    expected = {
        " a\t\tb\r\nc\vd\fe ": list("abcde"),
        "a\u3000b\xa0c": ["a\u3000b\xa0c"],
        "": [],
        None: None,
    }
    assert_function_results(spark, text.split_on_whitespace, expected)


def test_split_on_space_preserves_line_breaks(spark):
    assert_function_results(
        spark, text.split_on_space, {"a\nsoccer  b": ["a\nsoccer", "", "b"]}
    )


def test_has_token_ignores_case_but_not_punctuation(spark):
    expected = {"go\n#AMERICA": True, "#America!": False, "x#America": False}
    assert_function_results(
        spark, lambda value: text.has_token(value, "#America"), expected
    )


def test_hashtag_tokens_are_extracted_verbatim(spark):
    assert_function_results(
        spark,
        text.extract_hashtag_tokens,
        {" #Hi #hi # a#b ＃c\n#d#e #Hi": ["#Hi", "#hi", "#", "#d#e", "#Hi"]},
    )


def test_hashtags_are_deduplicated_and_lowercased(spark):
    assert_function_results(
        spark,
        text.extract_hashtags,
        {
            "#Hi #hi # ## #ÉTÉ!": ["#hi", "##", "#été!"],
            "\U0001f600#glued": [],
            "none": None,
        },
    )


def test_mentions_are_ascii_and_match_at_any_position(spark):
    expected = {
        "RT @Ann: a@b.example\n@@c @ann": ["ann", "b", "c", "ann"],
        "@\u212aay @": [],
        "@aé": ["a"],
    }
    assert_function_results(spark, text.extract_mentions, expected)


def test_last_handle_requires_trailing_whitespace_and_single_line_prefix(spark):
    expected = {
        "a @bob\nfoo": ["@bob"],
        "x\ny @bob z": [],
        "@a @b c": ["@b"],
        "@a @b": ["@a"],
        "@a\n": ["@a"],
        "p @q r\n": [],
        "@a b\u2028c": [],
        "RT @x: hi": [],
    }
    assert_function_results(spark, text.extract_last_handle, expected)


def test_words_preserve_combining_marks(spark):
    assert_function_results(
        spark,
        text.words,
        {"Ve\u0301ra's 2nd-best_x": ["ve\u0301ra", "s", "2nd", "best", "x"]},
    )


def test_prose_words_exclude_hashtags_handles_and_urls(spark):
    assert_function_results(
        spark,
        text.extract_prose_words,
        {"RT @ann: Hi #a x#b ＃c https://l.example/1 there": ["hi", "there"]},
    )


@pytest.mark.parametrize("word", ["fútbol", "soccer"])
def test_has_normalized_word_matches_unicode_normalization(spark, word):
    def normalize_and_tokenize(value: str) -> list[str]:
        decomposed = unicodedata.normalize("NFD", value)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        ).lower()
        return "".join(
            char if char.isalpha() or char.isdecimal() else " " for char in unaccented
        ).split()

    affixes = [
        "",
        " ",
        "#",
        "_",
        "a",
        "7",
        "é",
        "\u0301",
        "é",
        "!\u0301",
        "\U0001d400",
        "\U0001f600",
        "あ",
    ]
    spellings = [
        "futbol",
        "FÚTBOL",
        "fu\u0301tbol",
        "fǘṭbøl",
        "fǘṭböl",
        "fut bol",
        "ŞOÇCER",
        "ſoccer",
        "ｓoccer",
    ]
    values = [
        "".join(parts) for parts in itertools.product(affixes, spellings, affixes)
    ]
    expected = {
        value: normalize_and_tokenize(word)[0] in normalize_and_tokenize(value)
        for value in values
    }
    assert_function_results(
        spark, lambda value: text.has_normalized_word(value, word), expected
    )


def test_place_suffix(spark):
    expected = {
        "A, B": "B",
        "E": "E",
        "A, B, C": "C",
        "A,B": "A,B",
        "A, Île": "A, Île",
        "A, B, Î": "B, Î",
        None: None,
    }
    assert_function_results(spark, posts.place_suffix, expected)


def test_malformed_chunk_names_return_null(spark):
    expected = {
        "a-b-1615161600000-12": 12,
        "a-161516160000-1": None,
        "a-1615161600000-1\n": None,
        "a.tmp": None,
    }
    assert_function_results(spark, posts.chunk_number, expected)
    assert_function_results(
        spark,
        posts.capture_day,
        {"a-1615161599999-1": date(2021, 3, 7), "a-1615161600000-1": date(2021, 3, 8)},
    )


def test_in_sample_accepts_numeric_ids_of_any_length(spark):
    expected = {
        "4": True,
        "105": False,
        "9" * 40 + "04": True,
        "-04": False,
        "04\n": False,
        "x04": False,
    }
    assert_function_results(spark, lambda value: posts.in_sample(value, 5), expected)


def test_out_of_bounds_positions_return_null(spark):
    post_df = made_up.make_dataframe(
        spark, "posts", [made_up.make_post(places=[made_up.make_place()])]
    )
    snapshot_df = made_up.make_dataframe(
        spark, "account_lookups", [made_up.make_lookup(0, made_up.make_account())]
    )
    assert collect_rows(
        post_df.select(*(posts.place_field("country", n) for n in (1, 2)))
    ) == [("Norland", None)]
    assert collect_rows(
        snapshot_df.select(*(accounts.account_value_at("name", n) for n in (1, 4)))
    ) == [("Ann", None)]


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_timestamp = clock.from_millis(lit(1615689000123))
    hour = clock.period_start(
        clock.period_number(dst_gap_timestamp, clock.HOUR), clock.HOUR
    )
    seconds_since_midnight = clock.seconds_between(
        clock.timestamp_literal(datetime(2021, 3, 14)), dst_gap_timestamp
    )
    assert collect_rows(
        spark.range(1).select(dst_gap_timestamp, hour, seconds_since_midnight)
    ) == [(datetime(2021, 3, 14, 2, 30, 0, 123000), datetime(2021, 3, 14, 2), 9000.123)]


@pytest.mark.parametrize(
    "build",
    [
        lambda: posts.place_field("country", 0),
        lambda: accounts.account_value_at("name", -1),
        lambda: posts.in_sample(lit("1"), 101),
        lambda: clock.period_number(col("time"), timedelta(0)),
    ],
)
def test_rejects_invalid_parameters(spark, build):
    with pytest.raises(ValueError):
        build()
