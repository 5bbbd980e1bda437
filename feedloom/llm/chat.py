"""Chat formatting with a loss mask, and its exact inverse, in built-in expressions only."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    get,
    instr,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from feedloom.llm import reply_trees

ESCAPE = "\\"
TRAINED_ROLES = ("assistant",)

_PATH_KEYS = ("tree_id", "branch")
# Spans are cut from pieces of this many characters, because a substring scans its text from the start.
_PIECE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, its role, ``separator``, its text and ``closing``.

    Within a text, the backslash becomes ``\\0`` and the n-th of the ``controls`` becomes ``\\n``, counting from 1.
    Within a role, the separator is replaced too. No text can therefore imitate the start or end of a turn.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")

    def __post_init__(self) -> None:
        if not all(
            any(control in mark for control in self.controls)
            for mark in (self.opening, self.closing)
        ):
            raise ValueError(
                "the opening and the closing must each hold a control string"
            )
        marks = (*self.controls, self.separator)
        if len(marks) > 9 or any(
            not mark or ESCAPE in mark or mark[0].isdigit() for mark in marks
        ):
            raise ValueError(
                "at most eight control strings are possible, without backslashes or leading digits"
            )
        for mark in (self.separator, self.closing):
            if any(mark.startswith(mark[at:]) for at in range(1, len(mark))):
                raise ValueError(
                    f"{mark!r} ends as it begins, so the text before it could be taken for its start"
                )

    def header(self, role: Column) -> Column:
        return concat(
            lit(self.opening),
            _escape(role, [*self.controls, self.separator]),
            lit(self.separator),
        )

    def escape(self, text: Column) -> Column:
        return _escape(text, self.controls)

    def unescape(self, text: Column) -> Column:
        for code, plain in reversed(
            list(enumerate([ESCAPE, *self.controls, self.separator]))
        ):
            text = F.replace(text, lit(f"{ESCAPE}{code}"), lit(plain))
        return text

    def parse(self, formatted: Column) -> Column:
        """The (role, text) of each turn of a formatted conversation, as they were before formatting."""

        def turn(written: Column) -> Column:
            role_end = instr(written, self.separator)
            role = written.substr(
                lit(len(self.opening) + 1), role_end - len(self.opening) - 1
            )
            text = substr(written, role_end + len(self.separator))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.closing}\E"), ""), turn
        )


HEADINGS = ChatTemplate()
CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)


def format_turns(
    messages: DataFrame,
    template: ChatTemplate = HEADINGS,
    branches: int = 1,
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """Each turn on the best ``branches`` of every reply tree; see :func:`reply_trees.best_paths`.

    Returns tree_id, branch, path_score, turn, the ``written`` turn and, for one by the ``trained_roles``, the
    ``loss_span``: the (start, end) of its text within that, also of an empty one. No path is gathered in one task.
    """
    header = template.header(col("role"))
    body = template.escape(col("text"))
    turns = reply_trees.select_best_paths(messages, branches).withColumns(
        {"header": header, "body": body}
    )
    span = struct(
        length("header").alias("start"),
        (length("header") + length("body")).alias("end"),
    )
    return turns.select(
        *_PATH_KEYS,
        "path_score",
        "turn",
        concat("header", "body", lit(template.closing)).alias("written"),
        when(col("role").isin(*trained_roles), span).alias("loss_span"),
    )


def format_trees(
    messages: DataFrame,
    template: ChatTemplate = HEADINGS,
    branches: int = 1,
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """The :func:`format_turns` of each path as one conversation.

    Returns tree_id, branch, path_score, the ``formatted`` text, and the ``loss_spans`` within it. No turn is cut
    or left out, so a path must fit into one string. No messages give no rows.
    """
    before = F.sum(length("written")).over(
        Window.partitionBy(*_PATH_KEYS).orderBy("turn")
    ) - length("written")
    shifted = struct(
        *(
            (col("before") + col("loss_span")[edge]).alias(edge)
            for edge in ("start", "end")
        )
    )
    return (
        format_turns(messages, template, branches, trained_roles)
        .withColumn("before", before)
        .groupBy(*_PATH_KEYS)
        .agg(
            F.max("path_score").alias("path_score"),
            array_join(
                sort_array(collect_list(struct("turn", "written")))["written"], ""
            ).alias("formatted"),
            sort_array(collect_list(when(col("loss_span").isNotNull(), shifted))).alias(
                "loss_spans"
            ),
        )
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """What each of the (start, end) ``spans`` covers in a formatted conversation, still escaped."""

    def cut(pieces: Column) -> Column:
        def covered(span: Column) -> Column:
            first, last = (
                (span[edge] / _PIECE_CHARS).cast("int") for edge in ("start", "end")
            )
            around = array_join(
                transform(sequence(first, last), lambda at: get(pieces, at)), ""
            )
            return around.substr(
                (span["start"] % _PIECE_CHARS + 1).cast("int"),
                span["end"] - span["start"],
            )

        return transform(spans, covered)

    all_pieces = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PIECE_CHARS}}}"), 0)
    return transform(array(all_pieces), cut)[0]


def _escape(text: Column, controls: Sequence[str]) -> Column:
    def replace(escaped: Column, coded: tuple[int, str]) -> Column:
        return F.replace(escaped, lit(coded[1]), lit(f"{ESCAPE}{coded[0]}"))

    return functools.reduce(replace, enumerate([ESCAPE, *controls]), text)
