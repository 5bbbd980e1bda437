"""Factories for small test input tables. All posts, accounts and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedloom import schemas

START = datetime(2021, 3, 8)
START_MS = 1615161600000


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_place(full_name="Alba, Norland", country="Norland", place_id="p1") -> dict:
    return {"country": country, "full_name": full_name, "id": place_id}


def make_post(
    text="hello",
    *,
    post_id="1",
    lang="en",
    places=None,
    point=None,
    withheld=None,
    **overrides,
) -> dict:
    geo = (
        None
        if point is None
        else {"place_id": "p1", "coordinates": {"type": "Point", "coordinates": point}}
    )
    return {
        "folder": "mon",
        "file_name": f"mon-{START_MS}-1",
        "line_no": 1,
        "landed_at": hours_after_start(1),
        "created_at": hours_after_start(0),
        "data": {
            "id": post_id,
            "lang": lang,
            "text": text,
            "geo": geo,
            "withheld": withheld,
        },
        "includes": None if places is None else {"places": places},
    } | overrides


def make_post_line(*text, **fields) -> str:
    row = make_post(*text, **fields)
    return json.dumps({"data": row["data"], "includes": row["includes"]})


def make_account(
    account_id="1", followers=10, tweets=5, username="ann", name="Ann"
) -> dict:
    metrics = {
        "followers_count": followers,
        "following_count": 1,
        "listed_count": 0,
        "tweet_count": tweets,
    }
    return {
        "id": account_id,
        "name": name,
        "username": username,
        "public_metrics": metrics,
    }


def make_lookup(hours: float, *accounts: dict, list_id: int = 1) -> dict:
    return {
        "list_id": list_id,
        "taken_at": hours_after_start(hours),
        "data": list(accounts),
    }


def make_numbered_lines(texts, folder="mon", capture_ms=START_MS) -> list[dict]:
    return [
        {
            "folder": folder,
            "capture_ms": capture_ms,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(texts, 1)
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(schemas.TABLE_SCHEMAS[table_name])
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLE_SCHEMAS[table_name]
    )


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet, leaving each empty unless rows are provided for it."""
    directory.mkdir(exist_ok=True)
    for table_name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


_TAG_GROUPS = [
    ["#America", "#AMERICA", "#sun", "#Sun", "#sea", "#sand"],
    ["#sand", "#ÉTÉ", "#été", "#\U0001f600", "#～"],
    ["#ice", "#snow", "#ski", "#AmericaFirst"],
    ["#ski", "#lift"],
    ["#x", "#y"],
    ["#", "##", "#América", "＃wide", "glued#tag", "#a#b", "#sun,", "#tag\u3000more"],
]
_WORDS = [
    *[
        "soccer",
        "Soccer",
        "soccer!",
        "SÓCCER",
        "2soccer",
        "fútbol",
        "fu\u0301tbol",
        "#Fútbol,",
        "futbolista",
    ],
    *["Norland", "NORLAND's", "New-Norland", "norlandic", "Норланд", "Twin"],
    *["new", "Isle of", "Vé", "Ve\u0301", "isle  of\nvé", "RT", "hi", "hi", ""],
    *[
        "@ann",
        "@Ann:",
        "@BOB",
        "@cy_1",
        "@",
        "@@dee",
        "mail@ann.example",
        "@\u212aay",
        "@eve",
    ],
]
_WORD_SEPARATORS = [" "] * 12 + [
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\v",
    "\f",
    "\u00a0",
    "\u2028",
    "\u3000",
    "\u0085",
]
_TEXT_PREFIXES = [""] * 5 + [
    "RT @ann: ",
    "RT @Bob: ",
    "RT @cy_1:",
    "RT @dee ",
    "RT @: ",
    "@eve ",
    " ",
]
_PLACE_NAMES = [
    "Alba, Norland",
    "Bri, NL",
    "Bri,NL",
    "A, B, C",
    "A, Île",
    "A, B, Île",
    "Cor,\nNL",
    "Dun",
    "",
    None,
]
_COUNTRIES = ["Norland", "Norland", "New Norland", "Isle of Vé", "", None]
_EDGE_CASE_IDS = [None, "", "0", "x00", "9" * 25 + "00"]
# Lines that are intentionally not valid posts; most are malformed.
BAD_LINES = [
    "",
    " \t",
    "\u00a0",
    "null",
    "17",
    "{}",
    '{"errors":[{"title":"slow","status":503,"retry":[[true],[1.5e3,"x",null],[]]}],"Meta":{"a":{}}}',
    '{"data":null}',
    '{"data":{"id":"5"},"includes":{"places":[{"full_name":"No text"}]}}',
    '{"data":{"text":"no id"}}',
    '{"data":{"id":"5","text":"cut"},"includes":{"places":[{"full_name":"Cut"}]}',
    '{"data":{"id":"5","text":"glued"},"includes":{"places":[]}}{"data":{"id',
    '{"data":{"id":"5","text":"two"}},{"data":{"id":"6","text":"two"}}',
    '[{"data":{"id":"5","text":"in an array"}}]',
    "{'data':{'id':'5','text':'single quotes'}}",
]
# Response bodies that are intentionally not valid snapshots.
BAD_BODIES = [
    "",
    "<html>\n<b>down</b>\n</html>",
    '{"status":429}',
    '{"data":[]}',
    '{"data":[{"id":"1","na',
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties and boundary values for every rule."""
    rng = random.Random(7)
    feeds = {
        name: _make_edge_case_posts(rng, name, count)
        for name, count in zip(schemas.FEEDS, (1500, 500, 400))
    }
    lookups = _make_edge_case_lookups(rng, 400)
    json_lines = [
        json.dumps(
            {"includes": row["includes"], "data": row["data"]},
            ensure_ascii=rng.random() < 0.5,
        )
        for row in _make_edge_case_posts(rng, "raw", 1100)
    ]
    escaped_key_line = '{"data":{"id":"9","text":"a \\"b\\": \\\\"},"includes":{"pl\\u0061ces":[{"full_name":"Esc"}]}}'
    bodies = [
        json.dumps({"data": row["data"]}, indent=rng.choice([None, 1]))
        for row in _make_edge_case_lookups(rng, 60)
    ]
    bodies += [json.dumps({"data": [make_account("new")], "errors": [{}]}), *BAD_BODIES]
    country_names = [
        ("Norland",) * 2,
        ("NORLAND", "Norland"),
        ("Норланд", "Norland"),
        ("New Norland",) * 2,
        ("...", "Dots"),
    ]
    country_names += [
        ("Isle of Vé",) * 2,
        ("Vé", "Isle of Vé"),
        ("Twin", "Norland"),
        ("Twin", "Isle of Vé"),
        country_names[0],
    ]
    rules = [
        ("a", "#America"),
        ("a", "soccer"),
        (None, "SOCCER"),
        ("b", "fútbol"),
        ("b", "@ann"),
        ("c", ""),
    ]
    return feeds | {
        "feed_lines": make_numbered_lines(json_lines + BAD_LINES)
        + make_numbered_lines([escaped_key_line, *BAD_LINES], folder="007")
        + make_numbered_lines(
            json_lines[:30] + [""], folder="a b+c=d/é%41-1", capture_ms=5
        ),
        "account_lookups": lookups + lookups[:20],
        "lookup_responses": [
            {
                "list_id": index % 3,
                "taken_ms": START_MS + index * 18_000_000,
                "body": body,
            }
            for index, body in enumerate(bodies)
        ],
        "tracked_accounts": [
            {"list_id": list_id, "username": name}
            for list_id in (0, 1, 99)
            for name in ("ann", "ANN", "Bob", " bob", "cy_1", "dee", "nobody")
        ],
        "country_names": [
            {"name": name, "country": country} for name, country in country_names
        ],
        "place_suffixes": [
            {"suffix": "NL", "country": "Norland"},
            {"suffix": "Dun", "country": "Dunia"},
        ],
        "feed_rules": [
            {"rule_id": index, "rule_tag": tag, "term": term}
            for index, (tag, term) in enumerate(rules)
        ],
    }


def _make_edge_case_text(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(
            [None, "", "RT @ann: ", "RT @Ann: same\n@bob", "@a @b", "@a\n", "p @q r\n"]
        )
    tag_group = rng.choice(_TAG_GROUPS)
    tokens = rng.choices(_WORDS, k=rng.randrange(6)) + rng.choices(
        tag_group, k=rng.randrange(7)
    )
    rng.shuffle(tokens)
    return (
        rng.choice(_TEXT_PREFIXES)
        + "".join(token + rng.choice(_WORD_SEPARATORS) for token in tokens)[:-1]
    )


def _make_edge_case_posts(rng: random.Random, feed: str, count: int) -> list[dict]:
    points = [
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [1.0, 1.0, 1.0],
        [181.0, 0.0],
        [180.0, 90.0],
        [-180.0, 90.0],
        [],
    ]
    points += [[0.0, 0.05], [-0.05, -0.05], [0.15, -0.05], [0.35, 0.05]]
    rows = []
    for line_no in range(1, count + 1):
        day = rng.randrange(14)
        chunk_number = rng.choice([1, 2, 5, 6, 9, 5000, 9000])
        landed_hours = day * 24 + rng.randrange(24)
        delay_hours = rng.choice([0, 0, 0, 1, 2, 24, 24.001, 100, -3, None])
        places = [
            rng.choice(
                [
                    None,
                    *[
                        make_place(
                            rng.choice(_PLACE_NAMES), rng.choice(_COUNTRIES), place_id
                        )
                    ]
                    * 9,
                ]
            )
            for place_id in rng.choices(
                ["p1", "p2", "p3", None], k=rng.choice([0, 1, 1, 1, 2])
            )
        ]
        withheld = {
            "copyright": rng.choice([True, False, None]),
            "country_codes": rng.choice([None, [], ["XA", "XA"], ["XB", None, "xa"]]),
        }
        row = make_post(
            _make_edge_case_text(rng),
            post_id=rng.choice(
                [str(rng.randrange(400) * 10**13 + 50)] * 20 + _EDGE_CASE_IDS
            ),
            lang=rng.choice(["en", "en", "es", "und", "x-und", "UND", "", None]),
            places=rng.choice([None, places, places]),
            point=rng.choice([None, rng.choice(points)]),
            withheld=rng.choice([None] * 5 + [withheld]),
            folder=f"{feed}-{day % 7}",
            file_name=rng.choice(
                [f"a-b-{START_MS + day * 86_400_000}-{chunk_number}"] * 20
                + ["tail.tmp", "x-123-4"]
            ),
            line_no=line_no,
            landed_at=hours_after_start(landed_hours),
            created_at=(
                None
                if delay_hours is None
                else hours_after_start(landed_hours - delay_hours)
            ),
        )
        row |= rng.choice([{}] * 20 + [{"data": None}, {"includes": {"places": None}}])
        rows += [row] * rng.choice([1] * 15 + [2, 3])
    return rows


def _make_edge_case_lookups(rng: random.Random, count: int) -> list[dict]:
    def make_random_account(hours: float) -> dict | None:
        account_index = rng.randrange(6)
        followers = (
            10**account_index
            + int(hours) // 6 * account_index
            + rng.choice([0] * 12 + [1, -2, 9000])
        )
        base_username = ["ann", "Bob", "cy_1", "dee", "ann", "zed"][account_index]
        row = make_account(
            str(account_index + 7),
            rng.choice([followers] * 15 + [None]),
            rng.choice(
                [
                    int(hours) // 5 * (account_index % 4)
                    + rng.randrange(account_index + 1)
                ]
                * 15
                + [None]
            ),
            rng.choice([base_username] * 12 + [base_username.upper(), None]),
            rng.choice(["Name"] * 12 + ["Other", None]),
        )
        return rng.choice(
            [row] * 20 + [None, row | {"id": None}, row | {"public_metrics": None}]
        )

    lookup_keys = rng.sample(
        [(list_id, step / 2) for list_id in range(3) for step in range(14 * 48)], count
    )
    rows = [
        make_lookup(
            hours,
            *(make_random_account(hours) for _ in range(rng.randrange(5))),
            list_id=list_id,
        )
        | rng.choice([{}] * 12 + [{"data": None}])
        for list_id, hours in lookup_keys
    ]
    sparse_snapshots = [
        (3, make_account("once")),
        (5, make_account("gap", -5, 0)),
        (200, make_account("gap", 7, 0)),
    ]
    return rows + [
        make_lookup(hours, account, list_id=50) for hours, account in sparse_snapshots
    ]
