"""Hash words, lines and n-grams of whole Arrow string batches with NumPy.

Texts are scanned as UTF-8 bytes, many documents at a time, so no Python loop
runs per word. Hashes have 64 bits; equal byte runs always hash alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WHITE = b"\x09\x0a\x0b\x0c\x0d\x20"
SLICE_BYTES = 4_000_000
PIECE = 1 << 17
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def table(marked: bytes) -> np.ndarray:
    """A lookup over byte values, true for those in ``marked``."""
    found = np.zeros(256, bool)
    found[list(marked)] = True
    return found


IN_WORD = ~table(WHITE)
IN_LINE = ~table(b"\n")


def lower_case() -> np.ndarray:
    """Byte values with A-Z mapped to a-z."""
    values = np.arange(256, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    return values


AS_IS = np.arange(256, dtype=np.uint64)
LOWER = lower_case()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row; nulls count as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(text: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of ``inside`` bytes; runs end with their document."""
    marked = np.zeros(len(text) + 2, bool)
    marked[1:-1] = inside[text]
    first, last = marked[1:-1] & ~marked[:-2], marked[1:-1] & ~marked[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(text))]
    first[cuts] |= marked[1:-1][cuts]
    last[cuts - 1] |= marked[1:-1][cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (in place)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


STEPS, BACK = powers(BASE, PIECE + 1), powers(BASE_INVERSE, PIECE + 1)


def run_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = AS_IS) -> np.ndarray:
    """A hash of the bytes of each run, from differences of one running polynomial sum."""
    at_start, at_end, shift = (np.zeros(len(starts), np.uint64) for _ in range(3))
    before, scale, inverse = np.uint64(0), 1, 1
    for low in range(0, len(text), PIECE):
        part = values[text[low : low + PIECE]] + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * STEPS[: len(part)], out=sums[1:])
        sums = sums * np.uint64(scale) + before
        here = slice(*np.searchsorted(starts, (low, low + len(part))))
        at_start[here] = sums[starts[here] - low]
        shift[here] = BACK[starts[here] - low] * np.uint64(inverse)
        here = slice(*np.searchsorted(ends, (low, low + len(part)), side="right"))
        at_end[here] = sums[ends[here] - low]
        before = sums[-1]
        scale = scale * int(STEPS[PIECE]) % (1 << 64)
        inverse = inverse * int(BACK[PIECE]) % (1 << 64)
    return mix((at_end - at_start) * shift)


def words(text: np.ndarray, bounds: np.ndarray, values: np.ndarray = AS_IS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the offset of each document's first word."""
    starts, ends = runs(text, bounds, IN_WORD)
    return run_hashes(text, starts, ends, values), np.searchsorted(starts, bounds)


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on (windows may cross documents)."""
    count = max(0, len(hashes) - size + 1)
    found = np.full(count, size, np.uint64)
    for k in range(size):
        found *= np.uint64(BASE)
        found += hashes[k : k + count]
    return mix(found)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a few megabytes of text, or one longer document."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def add_columns(
    df: DataFrame, text: str, fields: list[T.StructField], compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """Add columns computed from a text column; columns of the same names are replaced."""
    df = df.drop(*(f.name for f in fields))
    schema = T.StructType([*df.schema.fields, *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = compute(batch.column(batch.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=names)

    return df.mapInArrow(run, schema)
