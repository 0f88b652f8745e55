"""Vectorised hashing of the words of an Arrow text column.

A word is a run of bytes other than the six ASCII white-space characters
(``[^\\x20\\x09-\\x0D]+``).  Those bytes never occur inside a longer UTF-8
sequence, so the work is done on the column's bytes without making a Python
object for any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Text that a step with many arrays per character takes at once: they then need
# tens of megabytes in each worker, whatever a batch holds.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64, kept for the next call."""
    if len(_powers.get(base, ())) <= n:
        t = np.full(max(n + 1, 1 << 20), base, U64)
        t[0] = 1
        _powers[base] = np.multiply.accumulate(t)
    return _powers[base]


@dataclass
class Words:
    """Words of consecutive rows: a hash for each, its byte span in ``data``
    and the row limits (row ``r`` owns words ``first[r]:first[r + 1]``)."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one row, and the
        position of each run's first word."""
        if len(self.hashes) < size:
            return np.empty(0, U64), np.empty(0, np.int64)
        h = run_hashes(self.hashes, size)
        whole = np.ones(len(self.hashes), bool)
        last = np.repeat(self.first[1:], np.diff(self.first)) - size
        whole &= np.arange(len(self.hashes)) <= last
        at = np.flatnonzero(whole)
        return h[at], at


def run_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbours, by doubling the run length."""
    n = len(h) - size + 1
    out, done, power = np.zeros(n, U64), 0, 1
    block, length, step = h, 1, _STEP
    while True:
        if size & length:
            out = out + U64(power) * block[done:done + n]
            power, done = power * step % (1 << 64), done + length
        if done == size:
            return mix(out)
        block = block[:-length] + U64(step) * block[length:]
        length, step = 2 * length, step * step % (1 << 64)


def split_rows(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``max_bytes`` of text each (one row at least)."""
    offsets = text_offsets(column)
    lo, n = 0, len(column)
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi
        lo = hi


def text_offsets(column: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(column.type)
    o = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    return o[column.offset:column.offset + len(column) + 1].astype(np.int64)


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of strings, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.fill_null("") if column.null_count else column


def words_of(column: pa.Array, lo: int = 0, hi: int | None = None) -> Words:
    """The words of rows ``lo:hi`` of a text column without nulls."""
    hi = len(column) if hi is None else hi
    if hi <= lo:
        e = np.empty(0, np.int64)
        return Words(np.empty(0, U64), e, e, np.zeros(1, np.int64), np.empty(0, np.uint8))
    offsets = text_offsets(column)[lo:hi + 1]
    n = int(offsets[-1] - offsets[0])
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if n else np.empty(0, np.uint8)
    limits = offsets - offsets[0]
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = limits[(limits > 0) & (limits < n)]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * _power_table(_BASE, n)[:n], out=total[1:])
    h = (total[end] - total[start]) * _power_table(_INVERSE, n)[start]
    h = mix(h + (end - start).astype(U64))
    return Words(h, start, end, np.searchsorted(start, limits), data)
