"""Words and hashes of whole Arrow text columns as numpy arrays.

A text column is read in blocks of neighbouring documents. Within a block all documents
lie in one byte array, so words, word hashes and rolling windows take a few passes over
the array instead of a loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)

#: Words are separated by space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64; those for a block are kept, longer ones made anew."""
    powers = _powers.get(base, ())
    if not len(powers) or len(powers) < n:
        powers = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = powers
    return powers[:n]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES):
    """Yield (first row, end row, bytes, offsets) for runs of rows of about ``size`` bytes.

    A document is never cut: a longer one is a block of its own. Null texts are empty.
    """
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the word offsets of each document."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    change = np.empty(len(data) + 1, bool)
    change[0], change[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    joints = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    joints = np.unique(joints[inside[joints - 1] & inside[joints]])  # words that meet where documents do
    edges = np.flatnonzero(change)
    if len(joints):
        edges = np.sort(np.concatenate([edges, joints, joints]))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each byte."""
    return _BYTE_CODES[data]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts])


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the given runs of codes, equal for equal runs."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(codes) + 1)[starts])


def rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of ``width`` codes, whatever documents they cross."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    n = len(codes) - width + 1
    return mix((sums[width:] - sums[:-width]) * _power(_BASE_INVERSE, n))


def whole_windows(bounds: np.ndarray, width: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``n`` windows lie in one document, and how many each document has."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    inside = np.zeros(n + 1, np.int32)
    has = counts > 0
    np.add.at(inside, bounds[:-1][has], 1)
    np.add.at(inside, (bounds[:-1] + counts)[has], -1)
    return np.cumsum(inside[:-1]) > 0, counts


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the slices ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    ends = (bounds.astype(np.int64) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)])
