"""Tests for reply trees against a brute-force search and for template round trips. All chat data is synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit, transform

from feedloom.llm import chat, queries, reply_trees
from feedloom.llm.tables import read_table
from tests.compare import collect_rows

MESSAGES_SCHEMA = "tree_id string, message_id bigint, parent_id int, role string, text string, score int"


def collect_conversation_paths(
    spark, rows: list[tuple], max_branches: int
) -> dict[tuple, list[str]]:
    paths: dict[tuple, list[str]] = {}
    for row in (
        reply_trees.select_best_paths(
            spark.createDataFrame(rows, MESSAGES_SCHEMA), max_branches
        )
        .orderBy("turn")
        .collect()
    ):
        path = paths.setdefault((row.tree_id, row.branch), [])
        assert row.turn == len(path)
        path.append(row.text)
    return paths


def test_best_paths_match_brute_force(spark):
    rng, rows, expected = random.Random(8), [], {}
    for tree_id in ("a", "b", None):
        parents = {
            node: rng.randrange(max(node - 4, 0), node) if node else None
            for node in range(60)
        }
        scores = [rng.randrange(3) for _ in parents]
        rows += [
            (tree_id, node, parent, "user", f"m{node}", scores[node])
            for node, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents.keys() - set(parents.values())]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, rank): [f"m{node}" for node in path]
            for rank, path in enumerate(paths[:7], 1)
        }
    assert collect_conversation_paths(spark, rows, 7) == expected


def test_handles_orphans_cycles_and_duplicate_messages(spark):
    rows = [
        ("t", 1, 404, "user", "orphan", None),
        ("t", 2, 1, "assistant", "worse version", 1),
        *[("t", 2, 1, "assistant", "reply", 5)] * 2,
        ("t", None, 1, None, None, 0),
        ("t", 3, 4, "user", "in a cycle", 9),
        ("t", 4, 3, "user", "in a cycle", 9),
        ("t", 5, 4, "user", "below a cycle", 9),
        ("u", 1, 1, "user", "its own parent", 9),
    ]
    assert collect_conversation_paths(spark, rows, 9) == {
        ("t", 1): ["orphan", "reply"],
        ("t", 2): ["orphan", ""],
    }


def test_long_thread_preserves_all_turns_with_logarithmic_self_joins(
    spark, monkeypatch
):
    original_fn = reply_trees.materialize_measured
    calls = []
    monkeypatch.setattr(
        reply_trees,
        "materialize_measured",
        lambda *a, **k: calls.append(1) or original_fn(*a, **k),
    )
    turns_df = spark.range(3000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    [row] = chat.format_trees(reply_trees.turns_to_messages(turns_df)).collect()
    assert [row.formatted[start:end] for start, end in row.loss_spans] == list(
        map(str, range(3000))
    )
    assert len(calls) == 12


@pytest.mark.parametrize("template", [chat.HEADINGS, chat.CHATML])
def test_escapes_template_delimiters_in_text_and_roles(spark, template):
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.controls,
    ]
    fragments = [
        *markers,
        *(m[:2] for m in markers),
        *(m[2:] for m in markers),
        *"\\\\0123#\n\U0001f600",
    ]
    rng = random.Random(9)
    samples = [
        ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(400)
    ]
    expected = [
        [(role, question), ("assistant", answer)] for role, question, answer in samples
    ]
    rows = [
        (f"{i:03}", turn, turn - 1, *turns[turn], 0)
        for i, turns in enumerate(expected)
        for turn in (0, 1)
    ]
    formatted_df = chat.format_trees(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), template
    ).orderBy("tree_id")
    loss_texts_col = transform(
        chat.extract_span_texts(col("formatted"), col("loss_spans")), template.unescape
    )
    parsed_rows = formatted_df.select(
        template.parse(col("formatted")), loss_texts_col, "formatted"
    ).collect()
    for (turns, loss_texts, text), expected_turns in zip(
        parsed_rows, expected, strict=True
    ):
        assert (turns, loss_texts) == (expected_turns, [expected_turns[1][1]])
        assert [text.count(control) for control in template.controls] == [2, 2]


def test_formatted_text_and_loss_spans_match_documented_format(spark):
    rows = [("t", 1, None, "user", "a ### b", 0), ("t", 2, 1, "assistant", "é\\", 0)]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(
        dict.fromkeys(["turn", "node", "branch"], lit("x"))
    )
    expected_text = "### user: a \\1 b</turn>\n### assistant: é\\0</turn>\n"
    assert collect_rows(chat.format_trees(messages_df)) == [
        ("t", 1, 0.0, expected_text, [(39, 42)])
    ]


@pytest.mark.parametrize(
    "parts",
    [{"closing": "\n"}, {"separator": "::"}, {"controls": ("###", "</turn>", "\\n")}],
)
def test_rejects_unparseable_template(parts):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**parts)
