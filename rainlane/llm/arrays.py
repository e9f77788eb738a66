"""NumPy and Arrow helpers for the work inside tasks.

Many sequences are held as one flat array and their ``bounds``: sequence ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# How much text a task works on at once. A longer text is never cut; it ends its slice.
SLICE_BYTES = 4 << 20
_BYTES_PER_ROW = 64


def lengths_to_offsets(lengths) -> np.ndarray:
    """The bounds of sequences with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def iter_batch_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array of texts or lists into runs of about ``limit`` bytes or elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    numbers = lengths_to_offsets(sizes.astype(np.int64) + _BYTES_PER_ROW)[:-1] // limit
    starts = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values, end to end, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`, without a copy. ``bounds`` count elements of ``data``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One Arrow list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit numbers that spreads every bit over all others (the SplitMix64 finaliser)."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The hash of two hashes in this order."""
    return mix64(earlier * 0x9E3779B97F4A7C15 + later)


def compress_integers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes of equal significance are alike, so they are stored together."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """The reverse of :func:`pack`, as unsigned 64-bit numbers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    digits = np.zeros((planes.shape[1], 8), np.uint8)
    for place, plane in enumerate(planes):
        digits[:, place] = plane
    return digits.view("<u8").ravel()
