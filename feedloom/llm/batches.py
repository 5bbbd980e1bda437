"""Helpers for running vectorized functions on Arrow batches of text and returning the results as columns."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Target slice size. Vectorized code needs roughly a dozen bytes of memory per byte of text.
SLICE_BYTES = 1 << 20

BatchAnalyzer = Callable[[pa.Array], Sequence]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def row_key() -> Column:
    """Build a compact, non-null key that sorts by ``doc_id`` and distinguishes different texts with the same id."""
    return F.struct(
        col("doc_id").alias("doc_id"), xxhash64(sanitized_text()).alias("variant")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``target_bytes``. Texts are never split, so a long one can exceed it."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    boundaries = np.flatnonzero(
        np.diff(end_offsets // target_bytes, prepend=-1, append=-1)
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers outlive their tasks and would retain peak memory while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(analyzer: BatchAnalyzer, schema: StructType) -> Column:
    """Compute a struct for each text. ``analyzer`` takes a slice of texts and returns an array or list per field."""
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def analyze_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(analyzer(texts[row_slice]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        release_memory()

    return analyze_batches(sanitized_text())


def annotate(docs: DataFrame, analyzer: BatchAnalyzer, schema_ddl: str) -> DataFrame:
    """Apply ``analyzer`` to the texts and add its results as the columns declared in ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    return with_struct_fields(docs, apply_text_udf(analyzer, schema), schema.names)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any existing columns in ``field_names``.

    The ``inline`` generator makes downstream filters read the fields instead of re-evaluating the struct.
    """
    return df.drop(*field_names).select("*", inline(array(struct)))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_struct_lists(
    parent_indices: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group field arrays into ``count`` lists of structs. Elements must be sorted by ``parent_indices``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)), structs
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``. Inverse of :func:`strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
