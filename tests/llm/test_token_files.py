"""Tests for token datasets: lossless round trips against the tokenizers library, and file layout."""

import itertools
import zlib

import numpy as np
import pyarrow.fs
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import planes, queries


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(0, 32),
    st.sampled_from([planes.BIT, planes.BYTE]),
)
def test_plane_compression_round_trip_is_lossless(numbers, shift, plane_bits):
    values = np.array([number >> shift for number in numbers], np.uint32)
    assert (
        planes.decompress_planes(
            planes.compress_planes(values, plane_bits), len(values), plane_bits
        ).tolist()
        == values.tolist()
    )


def test_each_plane_stores_one_byte_or_bit_per_value():
    assert list(
        map(zstandard.decompress, planes.compress_planes(np.array([0x0102, 0x0304])))
    ) == [b"\x02\x04", b"\x01\x03"]
    assert list(
        map(
            zstandard.decompress,
            planes.compress_planes(np.array([1, 2, 3]), planes.BIT),
        )
    ) == [b"\xa0", b"\x60"]
