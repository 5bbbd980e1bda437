"""Store integers as compressed bit or byte planes.

The high bits of token ids are mostly zero and the low bits nearly random. Splitting them into planes lets
the compressor model them separately.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

BIT, BYTE = 1, 8


def compress_planes(values: np.ndarray, plane_bits: int = BYTE) -> list[bytes]:
    """Compress unsigned 32-bit values into one zstandard frame per plane, from the lowest to the highest in use."""
    if plane_bits not in (BIT, BYTE):
        raise ValueError("a plane is one bit or one byte wide")
    n_planes = -(-int(values.max(initial=0)).bit_length() // plane_bits)
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if plane_bits == BIT:
        planes = np.packbits(
            np.unpackbits(planes, axis=0, count=n_planes, bitorder="little"), axis=1
        )
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    return [
        compressor.compress(np.ascontiguousarray(plane)) for plane in planes[:n_planes]
    ]


def decompress_planes(
    frames: Sequence[bytes], count: int, plane_bits: int = BYTE
) -> np.ndarray:
    """Restore the ``count`` values passed to :func:`compress_planes`. Corrupt frames raise ``zstandard.ZstdError``."""
    values = np.zeros(count, "<u4")
    for plane_idx, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        digits = np.unpackbits(plane, count=count) if plane_bits == BIT else plane
        values |= digits.astype("<u4") << (plane_idx * plane_bits)
    return values
