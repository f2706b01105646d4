"""Vectorised text kernels that run inside Spark tasks on whole Arrow columns.

Texts are handled as UTF-8 bytes in one buffer with offsets, so a task never
loops over characters in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEED = np.random.Generator(np.random.PCG64(20170601))
BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))
SEGMENT = 1 << 18

# Bytes that stay in a word; every other byte separates words.
WHITESPACE = np.array([c == 0x20 or 0x09 <= c <= 0x0D for c in range(256)])
NOT_ALPHANUMERIC = np.array([not (0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80) for c in range(256)])
LOWER = np.array([c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)], np.uint8)


def utf8(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its values; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks]) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0xC2B2AE3D27D4EB4F)
    codes ^= codes >> np.uint64(32)
    return codes


_POWERS: dict[str, np.ndarray] = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR and INVERSE to the powers 0, 1, 2, ..."""
    if "up" not in _POWERS or len(_POWERS["up"]) < length:
        up, down = np.full(length, FACTOR), np.full(length, INVERSE)
        up[0] = down[0] = 1
        _POWERS["up"], _POWERS["down"] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS["up"], _POWERS["down"]


def words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE, lower: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split every text into words.

    Returns the first byte and the end of each word, a 64-bit code of its
    bytes, and per text the number of its first word (with one entry more for the end).
    """
    starts, ends, codes = [], [], []
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    at = 0
    while at < len(data):
        end = min(len(data), at + SEGMENT)
        while end < len(data) and not edges[end] and not separators[data[end]]:
            end += 1  # never cut a word
        part = LOWER[data[at:end]] if lower else data[at:end]
        inside = ~separators[part]
        border = edges[at:end]
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        first = np.flatnonzero(inside & (~before | border))
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:] & ~border[1:]
        last = np.flatnonzero(inside & ~after) + 1
        if len(first):
            up, down = _powers(max(len(part) + 1, SEGMENT + 64))
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(BYTE_CODES[part] * up[: len(part)], out=total[1:])
            codes.append(mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)))
            starts.append(first + at)
            ends.append(last + at)
        at = end
    if not starts:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    start = np.concatenate(starts)
    return start, np.concatenate(ends), np.concatenate(codes), np.searchsorted(start, offsets)


def shingles(units: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for every run of ``size`` consecutive units, built by doubling."""
    if len(units) < size:
        return np.zeros(0, np.uint64)
    n = len(units) - size + 1
    power, width, rest, done, out = FACTOR, 1, size, 0, None
    run = units
    with np.errstate(over="ignore"):
        while rest:
            if rest & 1:
                out = run[done: done + n] if out is None else out * power + run[done: done + n]
                done += width
            rest >>= 1
            if rest:
                run = run[:-width] * power + run[width:]
                power, width = power * power, width * 2
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... inside each of several runs of the given sizes."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
