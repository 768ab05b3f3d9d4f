"""Text columns as flat byte arrays: word bounds, span hashes and repeats without a Python loop per word.

Kernels run inside ``mapInArrow``. A batch is cut into slices of about ``SLICE_BYTES`` bytes of whole
rows, so working memory depends on the slice, or on a single text where that is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 21
_SPAN_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def byte_class(spans: Iterable[tuple[int, int]]) -> np.ndarray:
    """A lookup table over byte values, true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low:high + 1] = True
    return table


SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)])


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` less any columns called like the given ones, in any letter case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, with as many underscores behind it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def append_measures(df: DataFrame, kernel: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
                    fields: list[StructField], text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the columns that ``kernel`` computes from the bytes and row offsets of the text column.

    A null text counts as empty. New columns replace input columns of the same name.
    """
    df = without(df, [f.name for f in fields if f.name.lower() != text.lower()])
    kept = [f for f in df.schema.fields if keep_text or f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for first, last, data, offsets in text_slices(column):
                part = batch.slice(first, last - first)
                columns = [part.column(part.schema.get_field_index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays(columns + kernel(data, offsets),
                                                 names=[f.name for f in kept + fields])

    return df.mapInArrow(run, StructType(kept + fields))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, UTF-8 bytes, row offsets from 0) for runs of whole rows."""
    if not len(column):
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offset_buffer, value_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(value_buffer, np.uint8) if value_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, values[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (one more entry at the end)."""
    size = len(data)
    here, before, edge = np.zeros(size + 1, bool), np.zeros(size + 1, bool), np.zeros(size + 1, bool)
    here[:-1] = in_word[data]
    before[1:] = here[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(here & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~here))
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_STEP, _SPAN_BYTES)
_DOWN = _powers(pow(_STEP, -1, 1 << 64), _SPAN_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are ascending and do not overlap.

    Prefix sums of byte values times powers give every span's polynomial at once; the inverse power
    shifts it to the span's own start. Multiplication modulo 2**64 keeps this exact.
    """
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SPAN_BYTES, "left")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = (_UP, _DOWN) if high - low <= _SPAN_BYTES else (_powers(_STEP, high - low), _DOWN)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes (``width - 1`` fewer than there are words)."""
    count = max(0, len(words) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out *= np.uint64(_STEP)
        out += words[k:k + count]
    return mix(out)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of every item, from the index of each row's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the items of every row."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal items of the same row."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def found_twice(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
    return repeated[at] == keys


def earlier_equals(keys: np.ndarray) -> np.ndarray:
    """For every key, how many equal keys stand before it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.arange(len(keys))
    out = np.empty(len(keys), np.int64)
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out
