"""Runs of repeated words: stretches of a text in which the same few words come again and again.

Periods are searched octave by octave, P up to 2P. For each octave a text is laid out in overlapping tiles around
anchors 3P words apart. A run of four or more periods is at least 3P words longer than its period, so it has an anchor,
and two Z-functions, forwards and backwards from the anchor, tell for every period how far words one period apart are
equal there. Tiles are solved by themselves, wherever they are. Their findings meet again by text and period, where
neighbouring pieces of one run are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loadex.llm.text import SPACE, found_twice, row_of, span_hashes, text_slices, unused_name, window_hashes, without, word_bounds
from loadex.operators.joins import broadcast_if_small

MIN_PERIODS = 4
MIN_WORDS = 6
# Words between the anchors of an octave, and before and after each anchor in its tile, in units of P.
_REACH = MIN_PERIODS - 1
# Words that must come again beside an anchor before its tile is solved.
_SEED = 16
_WORD = re.compile(r"[^ \t-\r]+")

RUN = "struct<start: long, length: long, period: long>"
RUNS = f"array<{RUN}>"
TILES = "text_key string, octave int, anchor long, words binary, middle int"


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    ``runs`` lists all stretches of words that repeat with a smallest period q, have at least ``MIN_PERIODS`` * q and
    ``MIN_WORDS`` words and can't be extended, by start and period. ``collapsed`` is the text with single spaces, in which
    each run is cut down to its first period. Words are what stands between white space (ASCII). A null or empty text
    has no runs and an empty ``collapsed``. Equal texts are solved once. Columns of these names are replaced.
    """
    docs = without(docs, ["runs", "collapsed"])
    key = unused_name(docs, "text_key")
    docs = docs.withColumn(key, F.md5(F.col(f"`{text}`")))
    tiles = docs.select(F.col(key).alias("text_key"), F.col(f"`{text}`").alias("text")).mapInArrow(_tiles, TILES)
    tiles = tiles.dropDuplicates(["text_key", "octave", "anchor"])
    runs = _joined(tiles.mapInArrow(_solve, "text_key string, period long, first long, last long")).withColumnRenamed("text_key", key)
    docs = docs.join(broadcast_if_small(runs), key, "left").drop(key)
    looped = F.when(F.col("runs").isNotNull(), F.col(f"`{text}`"))
    return (docs.withColumn("collapsed", F.coalesce(_collapse(looped, "runs"), _single_spaces(F.col(f"`{text}`"))))
            .withColumn("runs", F.coalesce("runs", F.array().cast(RUNS))))


def _single_spaces(text: Column) -> Column:
    return F.coalesce(F.trim(F.regexp_replace(text, r"[ \t-\r]+", " ")), F.lit(""))


def _joined(pieces: DataFrame) -> DataFrame:
    """Runs per text. A piece says that words ``first`` to ``last`` (exclusive) equal those one period later."""
    by_period = Window.partitionBy("text_key", "period").orderBy("first", "last")
    before = by_period.rowsBetween(Window.unboundedPreceding, -1)
    stretches = (pieces
                 .withColumn("new", (F.col("first") > F.coalesce(F.max("last").over(before), F.lit(-1))).cast("long"))
                 .withColumn("stretch", F.sum("new").over(by_period.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("text_key", "period", "stretch").agg(F.min("first").alias("start"), F.max("last").alias("last")))
    length = F.col("last") - F.col("start") + F.col("period")
    long_enough = (length >= MIN_PERIODS * F.col("period")) & (length >= MIN_WORDS)
    by_start = F.array_sort(F.collect_list(F.struct("start", "period", length.alias("length"))))
    return (stretches.where(long_enough).groupBy("text_key")
            .agg(F.transform(by_start, lambda run: F.struct(run.start, run.length, run.period)).cast(RUNS).alias("runs")))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tiles in which a run may lie: those with some words beside the anchor that come again one period on."""
    for batch in batches:
        for first, _, data, offsets in text_slices(batch.column(1)):
            starts, ends, of_row = word_bounds(data, offsets, ~SPACE)
            words = span_hashes(data, starts, ends)
            rows = row_of(of_row)
            seeds: dict[int, Seeds] = {}
            octave = 0
            while MIN_PERIODS << octave <= np.diff(of_row).max(initial=0):
                # half of what must be equal around an anchor stands on one side of it
                width = min(_SEED, ((_REACH << octave) + 1) // 2)
                seeds[width] = seeds.get(width) or Seeds(words, width)
                anchors, before, after = _anchors(seeds[width], of_row, octave)
                new = np.array([not seeds[width].repeat_sooner(words[a:b], anchor, 1 << octave)
                                for anchor, a, b in zip(anchors, before, after)], bool)
                anchors, before, after = anchors[new], before[new], after[new]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + rows[anchors])), pa.array(np.full(len(anchors), octave, np.int32)),
                     pa.array(anchors - of_row[rows[anchors]]), pa.array([words[a:b].tobytes() for a, b in zip(before, after)], pa.binary()),
                     pa.array((anchors - before).astype(np.int32))],
                    names=["text_key", "octave", "anchor", "words", "middle"])
                octave += 1


class Seeds:
    """Windows of a few words, and where they come again."""

    def __init__(self, words: np.ndarray, width: int):
        self.width = width
        self.hashes = window_hashes(words, width)
        self.repeated = found_twice(self.hashes)

    def come_again(self, places: np.ndarray, low: int) -> np.ndarray:
        """Whether the window at each place equals one that begins ``low`` to ``2 * low - 1`` words later."""
        hit = np.zeros(len(places), bool)
        inside = np.flatnonzero((places >= 0) & (places + low < len(self.hashes)))
        inside = inside[self.repeated[places[inside]]]
        if low <= _SEED:
            for period in range(low, 2 * low):
                some = inside[places[inside] + period < len(self.hashes)]
                hit[some] |= self.hashes[places[some]] == self.hashes[places[some] + period]
        else:
            for i in inside:
                place = places[i]
                hit[i] = (self.hashes[place + low:place + 2 * low] == self.hashes[place]).any()
        return hit

    def repeat_sooner(self, tile: np.ndarray, anchor: int, low: int) -> bool:
        """Whether a whole tile repeats with a period below ``low``; all its runs then belong to another octave."""
        near = self.hashes[anchor + 1:anchor + low]
        period = int((near == self.hashes[anchor]).argmax()) + 1 if len(near) else 0
        return 0 < period < len(tile) and bool((tile[period:] == tile[:-period]).all())


def _anchors(seeds: Seeds, of_row: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of an octave beside which words come again, and the bounds of their tiles."""
    low, reach = 1 << octave, _REACH << octave
    sizes = np.diff(of_row)
    counts = np.where(sizes >= MIN_PERIODS * low, -(-sizes // reach), 0)
    first, end = np.repeat(of_row[:-1], counts), np.repeat(of_row[1:], counts)
    anchors = first + reach * (np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts))
    hit = seeds.come_again(anchors, low) | seeds.come_again(anchors - seeds.width, low)
    anchors, first, end = anchors[hit], first[hit], end[hit]
    return anchors, np.maximum(anchors - reach, first), np.minimum(anchors + reach + 2 * low, end)


def z_function(words: list) -> list[int]:
    """For every position, how many words from there on equal the first ones."""
    size = len(words)
    out = [size] + [0] * (size - 1)
    left = right = 0
    for i in range(1, size):
        n = min(right - i, out[i - left]) if i < right else 0
        while i + n < size and words[n] == words[i + n]:
            n += 1
        out[i] = n
        if i + n > right:
            left, right = i, i + n
    return out


def is_repeated(words: list) -> bool:
    """Whether the words are a shorter sequence several times over."""
    size = rest = len(words)
    factor = 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        if words[size // factor:] == words[:size - size // factor]:
            return True
        while rest % factor == 0:
            rest //= factor
    return False


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, periods, firsts, lasts = [], [], [], []
        for key, octave, anchor, data, middle in zip(*[column.to_pylist() for column in batch.columns]):
            for period, back, ahead in tile_repeats(np.frombuffer(data, np.uint64).tolist(), middle, 1 << octave):
                keys.append(key)
                periods.append(period)
                firsts.append(anchor - back)
                lasts.append(anchor + ahead)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *[pa.array(x, pa.int64()) for x in (periods, firsts, lasts)]],
                                         names=["text_key", "period", "first", "last"])


def tile_repeats(words: list, middle: int, low: int) -> Iterator[tuple[int, int, int]]:
    """Periods from ``low`` to twice that with enough equal words around the anchor ``middle``: (period, words back, words ahead).

    A stretch that also repeats with a part of its period belongs to that part, so the period is left out here.
    """
    reach = _REACH * low
    ahead = z_function(words[middle:])
    # the words before the anchor, and all that they are compared with, both read backwards
    compared = words[:middle + 2 * low - 1]
    back = z_function([*words[:middle][::-1], None, *compared[::-1]])
    for period in range(low, min(2 * low, len(ahead))):
        forward, backward = min(ahead[period], reach), back[len(compared) + 1 - period]
        if forward + backward >= reach and not is_repeated(words[middle - backward:middle - backward + period]):
            yield period, backward, forward


@F.arrow_udf(StringType())
def _collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text without the repeats of its runs; null for a null text."""
    return pa.array([None if text is None else _without_repeats(text, found) for text, found in zip(texts.to_pylist(), runs.to_pylist())],
                    pa.string())


def _without_repeats(text: str, runs: list[dict]) -> str:
    words = _WORD.findall(text)
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return " ".join([words[i] for i in np.flatnonzero(keep)])


def strongest(runs: Column) -> Column:
    """The run with most repeats of its period, the first of equals; null if there is none."""
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
