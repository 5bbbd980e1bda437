"""Remove or replace matched spans in text."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, size, when

from feedloom.llm.batches import sanitized_text


def replace_spans(spans_col: str, replacement: str = "") -> Column:
    """Replace each region of ``text`` covered by the (start, end) spans in ``spans_col`` with ``replacement``.

    Spans may overlap and need not be sorted. Texts without spans, including null texts, stay in the JVM unchanged.
    """

    @arrow_udf("string")
    def replace_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [
                text and replacement.join(_split_around_spans(text, zip(*bounds)))
                for text, *bounds in rows
            ],
            pa.string(),
        )

    text_with_spans = when(size(spans_col) > 0, sanitized_text())
    return coalesce(
        replace_batch(text_with_spans, col(spans_col)["start"], col(spans_col)["end"]),
        "text",
    )


def _split_around_spans(text: str, spans: Iterable[tuple[int, int]]) -> list[str]:
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return [*segments, text[cursor:]]
