"""Find passages of test items in documents with a Wu-Manber search over words.

The search looks at pairs of words. A shift table says how far the window may move from a given pair
without missing a passage, so most of a text is never looked at. Where the shift is zero, the pair selects
a bucket of passages, and comparing all words decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from loadex.llm import text as T
from loadex.sources.datasets import load

PASSAGE_WORDS = 13
# Bytes of test items searched for in one pass over the documents; more items take more passes.
PASS_BYTES = 8 << 20
_SEGMENT_WORDS = 256

_IN_WORD = T.byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = T.word_bounds(data, offsets, _IN_WORD)
    return T.span_hashes(_LOWER[data], starts, ends), first


def _pairs(words: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """A hash of the last ``width`` words (two, or one for passages of one word) up to each position."""
    out = words[last]
    return out if width == 1 else T.mix(out * np.uint64(3) + words[last - 1])


class _Passages:
    """Passages of one length: the shift table, and the passages ordered by their last pair."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        self.length = words.shape[1]
        self.width = min(2, self.length)
        self.words, which = np.unique(words, axis=0, return_inverse=True)
        which = which.ravel()
        suffix = _pairs(self.words.ravel(), np.arange(len(self.words)) * self.length + self.length - 1, self.width)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.words = suffix[order], self.words[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        owners = np.unique(np.stack([place[which], items], 1), axis=0)
        self.items = owners[:, 1]
        self.first_item = np.searchsorted(owners[:, 0], np.arange(len(order) + 1))
        self.mask = np.uint64((1 << max(16, int(16 * self.words.size).bit_length())) - 1)
        self.shift = np.full(int(self.mask) + 1, self.length - self.width + 1, np.int64)
        base = np.arange(len(order)) * self.length
        for end in range(self.width - 1, self.length):
            slots = (_pairs(self.words.ravel(), base + end, self.width) & self.mask).astype(np.int64)
            self.shift[slots] = np.minimum(self.shift[slots], self.length - 1 - end)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word and number of every passage that occurs inside a row. All segments of all rows advance together."""
        counts = np.maximum(0, np.diff(first) - self.length + 1)
        pieces = -(-counts // _SEGMENT_WORDS)
        rows = np.repeat(np.arange(len(counts)), pieces)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = first[rows] + self.length - 1 + nth * _SEGMENT_WORDS
        stop = np.minimum(at + _SEGMENT_WORDS, first[rows + 1])
        found = []
        while len(at):
            pair = _pairs(words, at, self.width)
            shift = self.shift[(pair & self.mask).astype(np.int64)]
            found.append(self._compare(words, at[shift == 0], pair[shift == 0]))
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])

    def _compare(self, words: np.ndarray, at: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.searchsorted(self.suffix, pair, "left"), np.searchsorted(self.suffix, pair, "right")
        ends, passages = [at[:0]], [low[:0]]
        while len(at := at[low < high]):
            low, high = low[low < high], high[low < high]
            same = np.ones(len(at), bool)
            for k in range(self.length):
                same &= words[at - k] == self.words[low, self.length - 1 - k]
            ends.append(at[same])
            passages.append(low[same])
            low = low + 1
        return np.concatenate(ends), np.concatenate(passages)


def _tables(items: list[tuple[str | None, str]], length: int) -> list[_Passages]:
    """Search tables for the passages of some test items, one for each passage length that occurs."""
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for number, (_, text) in enumerate(items):
        data = np.frombuffer(text.encode(), np.uint8)
        words, _ = _words(data, np.array([0, len(data)]))
        if width := min(length, len(words)):
            windows = np.lib.stride_tricks.sliding_window_view(words, width)
            by_length.setdefault(width, []).append((windows, number))
    return [_Passages(np.concatenate([w for w, _ in group]), np.concatenate([np.full(len(w), n) for w, n in group]))
            for group in by_length.values()]


def _blocks(items: DataFrame, item_id: str, text: str, size: int) -> Iterator[list[tuple[str | None, str]]]:
    block, held = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1].encode())
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


FIELDS = [StructField("n_words", LongType()), StructField("n_hit", LongType()),
          StructField("hit_runs", ArrayType(LongType())), StructField("item_ids", ArrayType(StringType()))]


def mark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  length: int = PASSAGE_WORDS, pass_bytes: int = PASS_BYTES, keep_text: bool = True) -> DataFrame:
    """``docs`` with the words that stand inside a passage of a test item, and the items found.

    A passage is ``length`` consecutive words of an item, or all words of a shorter item; an item without
    words has none. Words are runs of ASCII letters and digits and of all other characters beyond ASCII,
    compared without regard to the case of A-Z. New columns: ``n_words``; ``n_hit``, the words inside any
    occurrence; ``hit_runs``, their positions as first, end, first, end and so on (end exclusive); and
    ``item_ids`` in string order. A null text has no words. An item without an id marks words but is not listed.

    Test items are a query set: they are read in blocks of ``pass_bytes``, and every block is searched for in
    all documents.
    """
    docs = T.without(docs, [f.name for f in FIELDS if f.name != text])
    names = [f.name for f in docs.schema.fields]
    docs = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                       F.array().cast("array<bigint>").alias("hit_runs"), F.array().cast("array<string>").alias("item_ids"))
    blocks = _blocks(items, item_id, item_text, pass_bytes)
    block = next(blocks, [])
    while block is not None:
        following = next(blocks, None)
        kept = names if keep_text or following is not None else [n for n in names if n != text]
        docs = _search(docs, kept, text, block, length)
        block = following
    return docs


def _search(docs: DataFrame, names: list[str], text: str, block: list[tuple[str | None, str]], length: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    schema = docs.select(*[F.col(f"`{n}`") for n in names], *[f.name for f in FIELDS]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(shared.value, length)
        ids = [x[0] for x in shared.value]
        for batch in batches:
            for start, end, data, offsets in T.text_slices(batch.column(batch.schema.get_field_index(text))):
                part = batch.slice(start, end - start)
                earlier = [part.column(part.schema.get_field_index(n)) for n in ("hit_runs", "item_ids")]
                columns = [part.column(part.schema.get_field_index(n)) for n in names]
                yield pa.RecordBatch.from_arrays(columns + _mark(data, offsets, tables, ids, *earlier),
                                                 names=names + [f.name for f in FIELDS])

    return docs.mapInArrow(run, schema)


def _mark(data: np.ndarray, offsets: np.ndarray, tables: list[_Passages], ids: list[str | None],
          runs: pa.Array, items: pa.Array) -> list[pa.Array]:
    words, first = _words(data, offsets)
    change = np.zeros(len(words) + 1, np.int64)
    for row in np.flatnonzero(np.asarray(runs.value_lengths()) > 0):
        bounds = np.array(runs[row].as_py()) + first[row]
        np.add.at(change, bounds[::2], 1)
        np.add.at(change, bounds[1::2], -1)
    found = {int(row): set(items[int(row)].as_py()) for row in np.flatnonzero(np.asarray(items.value_lengths()) > 0)}
    for table in tables:
        last, passage = table.find(words, first)
        change += np.bincount(last - table.length + 1, minlength=len(change))
        change -= np.bincount(last + 1, minlength=len(change))
        rows = np.searchsorted(first, last, "right") - 1
        for row, number in np.unique(np.stack([rows, passage], 1), axis=0) if len(rows) else ():
            listed = table.items[table.first_item[number]:table.first_item[number + 1]]
            found.setdefault(int(row), set()).update(ids[i] for i in listed if ids[i] is not None)
    hit = np.cumsum(change)[:-1] > 0
    rows = T.row_of(first)
    edge = np.ones(len(hit), bool)
    edge[1:] = (hit[1:] != hit[:-1]) | (rows[1:] != rows[:-1])
    begins = np.flatnonzero(edge & hit)
    edges = np.append(np.flatnonzero(edge), len(hit))
    stops = edges[np.searchsorted(edges, begins, "right")]
    run_rows = rows[begins]
    flat = np.stack([begins - first[run_rows], stops - first[run_rows]], 1).ravel()
    run_offsets = 2 * np.searchsorted(run_rows, np.arange(len(first)))
    return [pa.array(np.diff(first).astype(np.int64)), pa.array(T.row_sums(hit, first)),
            pa.ListArray.from_arrays(pa.array(run_offsets.astype(np.int32)), pa.array(flat.astype(np.int64))),
            pa.array([sorted(found.get(r, ())) for r in range(len(first) - 1)], pa.list_(pa.string()))]


def is_contaminated(share: int = 20):
    """True where at least one word in ``share`` stands inside a passage of a test item."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how much of each document that is."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = mark_passages(docs, load(spark, data_dir, "benchmark"), keep_text=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
