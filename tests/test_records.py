"""Tests for raw line parsing. The malformed lines are deliberately corrupted for these tests."""

import pytest

from feedloom import schemas
from feedloom.operators import captures
from feedloom.plans import ingest
from feedloom.sources import records
from tests import made_up
from tests.compare import collect_rows

POST_LINE = '{"data":{"id":"1","text":"a"}}'


def make_feed_lines_df(spark, texts):
    return made_up.make_dataframe(
        spark, "feed_lines", made_up.make_numbered_lines(texts)
    )


def test_record_must_be_single_strict_json_object(spark):
    expected = {
        POST_LINE: "post",
        f" \t{POST_LINE} ": "post",
        '{"extra":[1,{}],"data":{"text":"","id":""}}': "post",
        '{"data":{"id":"1"}}': "notice",
        '{"Data":{"id":"1","text":"a"}}': "notice",
        "{}": "notice",
        "": "blank",
        " \t\v\f": "blank",
        "\xa0": "malformed",
        POST_LINE[:-1]: "malformed",
        POST_LINE + "}": "malformed",
        POST_LINE + "]}": "malformed",
        POST_LINE + '],"end":true}': "malformed",
        POST_LINE + '],"more":[{}': "malformed",
        POST_LINE + ',{"end":true}]}': "malformed",
        POST_LINE + POST_LINE: "malformed",
        POST_LINE + " x": "malformed",
        f"[{POST_LINE}]": "malformed",
        POST_LINE.replace('"', "'"): "malformed",
        POST_LINE.replace('"a"', '"a",'): "malformed",
        POST_LINE.replace('"a"', '"a","n":NaN'): "malformed",
        "null": "malformed",
    }
    assert (
        dict(
            collect_rows(
                records.parse_lines(make_feed_lines_df(spark, expected)).select(
                    "line_text", "kind"
                )
            )
        )
        == expected
    )


def test_truncated_records_are_malformed(spark):
    full_line = made_up.make_post_line(
        'a "quoted" ]} text', places=[made_up.make_place()], point=[1.5, 2.5]
    )
    kinds_df = records.parse_lines(
        make_feed_lines_df(spark, [full_line[:end] for end in range(1, len(full_line))])
    ).select("kind")
    assert collect_rows(kinds_df.distinct()) == [("malformed",)]


def test_escapes_are_decoded_and_missing_fields_are_null(spark):
    parsed_df = records.parse_lines(
        make_feed_lines_df(
            spark, [r'{"data":{"id":"1","text":"f\u00fatbol\n\ud83d\ude00"}}']
        )
    )
    assert collect_rows(parsed_df.select("data.text", "data.lang", "includes")) == [
        ("fútbol\n\U0001f600", None, None)
    ]


@pytest.mark.parametrize(
    "fragment", ["#", "@", "soccer", "fútbol", "a/B_1", "サッカー"]
)
def test_raw_line_prefilter_matches_json_escaped_text(spark, fragment):
    escaped = [
        f"{fragment[:i]}\\u{ord(fragment[i]):04X}{fragment[i + 1 :]}"
        for i in range(len(fragment))
    ]
    variants = [fragment, fragment.replace("/", "\\/"), *escaped]
    lines_df = make_feed_lines_df(
        spark, [POST_LINE.replace('"a"', f'"{variant}"') for variant in variants]
    )
    matched_df = records.parse_lines(
        lines_df.filter(records.may_hold(lines_df.line_text, [fragment]))
    )
    assert collect_rows(matched_df.select("data.text")) == [(fragment,)] * len(variants)


def test_raw_line_prefilter_excludes_non_matching_lines(spark):
    lines_df = make_feed_lines_df(
        spark, [POST_LINE, made_up.make_post_line("é サッカー")]
    )
    assert lines_df.filter(
        records.may_hold(lines_df.line_text, ["#", "@", "fútbol", "places"])
    ).isEmpty()


def test_schema_is_pruned_to_requested_fields():
    pruned_schema = schemas.prune_post_schema(
        ["includes.places.country", "data.withheld", "data.withheld.copyright"]
    )
    assert pruned_schema.simpleString() == (
        "struct<data:struct<withheld:struct<copyright:boolean,country_codes:array<string>>>,"
        "includes:struct<places:array<struct<country:string>>>>"
    )


def test_selected_post_fields_are_configurable(spark, odd_tables):
    selected_df = ingest.select_post_fields(
        spark, odd_tables, ["data.lang", "includes.places.country"]
    )
    assert selected_df.columns == [
        "folder",
        "capture_ms",
        "line_no",
        "post_id",
        "data_lang",
        "includes_places_country",
    ]
    assert selected_df.count() == ingest.select_post_fields(spark, odd_tables).count()


@pytest.mark.parametrize("field", ["data.author", "data.id.more", "text", ""])
def test_unknown_post_field_is_rejected(spark, odd_tables, field):
    with pytest.raises(ValueError, match="unknown post fields"):
        ingest.select_post_fields(spark, odd_tables, [field])


def test_field_profile_handles_arbitrary_keys_and_deep_nesting(spark):
    nested_json = '{"a":' * 40 + "1" + "}" * 40
    mixed_json = r'{"k 1":[[-1.5E+3,"x\\"],[{"B":false,"b":null}],[]], "q\"" : "\":{", "A":{"":true}}'
    long_text_json = '{"t":"' + "\\n x" * 50_000 + '"}'
    profile_df = captures.profile_json_fields(
        make_feed_lines_df(
            spark, [nested_json, mixed_json, long_text_json, "{}", "[1]"]
        )
    )
    assert set(collect_rows(profile_df.select("path", "json_type", "share"))) == {
        (".".join("a" * 40), "number", 0.25),
        ("k 1[][]", "number", 0.25),
        ("k 1[][]", "string", 0.25),
        ("k 1[][].B", "boolean", 0.25),
        ('q"', "string", 0.25),
        ("A.", "boolean", 0.25),
        ("t", "string", 0.25),
    }
