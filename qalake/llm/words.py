"""Words of whole Arrow string columns as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D; A-Z count as a-z.
A word's hash is a polynomial over its bytes, read off a running sum, and then scrambled, so equal
words have equal hashes wherever they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 8 << 20
LONG_RUN = 128

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits; distinct values stay distinct."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A 64-bit value for each byte; in `LOWER_VALUES` A-Z have those of a-z.
BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * _BASE)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least `n` of each."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `max_bytes` of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hashes of the byte runs `data[start:end]`, which are in order and don't overlap.

    `values` gives bytes of equal value equal hashes.  Polynomials modulo 2^64 collide for some
    pairs of runs from about 500 bytes on, whatever the base, so long runs get a real digest.
    """
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        block = data[starts[at] : ends[upto - 1]]
        power, inverse = _powers_up_to(len(block) + 1)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * power[: len(block)], out=total[1:])
        first, last = starts[at:upto] - starts[at], ends[at:upto] - starts[at]
        hashes[at:upto] = scramble((total[last] - total[first]) * inverse[first])
        at = upto
    for k in np.flatnonzero(ends - starts > LONG_RUN):
        digest = hashlib.blake2b(values[data[starts[k] : ends[k]]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column in order, and the number of words of each text."""
    data, offsets = text_bytes(column)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    word = ~IS_SPACE[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1] | first[1:-1]
    ends[:-1] &= ~word[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return hash_runs(data, starts, ends, LOWER_VALUES), np.diff(np.searchsorted(starts, offsets))


def join_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` neighbouring words; the last `size - 1` words start none."""
    n = max(len(hashes) - size + 1, 0)
    joined = np.full(n, size, np.uint64)
    for k in range(size):
        joined = joined * _BASE + hashes[k : k + n]
    return scramble(joined)
