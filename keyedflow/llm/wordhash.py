"""Vectorised word hashing over Arrow string columns.

Words are the maximal runs of bytes other than space and the control characters
0x09 to 0x0D, with A-Z lower-cased. All functions work on the UTF-8 bytes of many
texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# An odd multiplier has an inverse modulo 2**64, so a word's polynomial hash can be
# cut out of the running sum of the whole buffer.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES,
                chunk_rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``chunk_bytes`` bytes and at most ``chunk_rows`` rows.

    Yields (first row, row after the last, bytes, offsets); nulls count as empty. A text
    longer than the limit is a chunk of its own and is never cut.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + chunk_rows, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes that are no separators; no run crosses two texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~separator[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    before = np.concatenate(([True], ~inside[:-1]))
    after = np.concatenate((~inside[1:], [True]))
    return np.flatnonzero(inside & (before | breaks[:-1])), np.flatnonzero(inside & (after | breaks[1:])) + 1


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of ``values`` (bytes, or hashes of smaller parts), by content and length."""
    if not len(values):
        return np.zeros(len(starts), np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(values.astype(np.uint64) * _power_table(BASE, len(values)))))
    at = np.minimum(starts, len(values) - 1)
    return mix((sums[ends] - sums[starts]) * _power_table(BASE_INVERSE, len(values))[at] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for every text (plus one) the index of its first word."""
    starts, ends = word_spans(data, offsets)
    return span_hashes(LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each text's first index.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_first = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(out_first[-1]) - np.repeat(out_first[:-1] - first[:-1], n)
    left = np.repeat(np.minimum(counts, size), n)
    value = left.astype(np.uint64)
    for k in range(size):
        here = k < left
        step = words[np.minimum(at + k, len(words) - 1)] if len(words) else value
        value = np.where(here, mix(value * np.uint64(BASE) + step), value)
    return value, out_first


def list_column(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each row."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
