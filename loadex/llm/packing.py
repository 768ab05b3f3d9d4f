"""Documents packed into training sequences of a fixed capacity, by the harmonic rule.

Class k holds pieces of about capacity / k tokens, and k of them fill a sequence. How many pieces a sequence takes
is known beforehand, so no search for a fitting gap is needed and every task packs its own documents without asking
another. A length that would waste much of its place is cut: the largest whole place is filled, and the rest goes on
to a finer class. Pieces below the finest class, and what stays in unfilled sequences at the end of a task, are laid
one after another and cut where a sequence is full.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.llm.pieces import encoder, text_groups, tokenizer_file
from loadex.sources.datasets import load

CAPACITY = 2048
END_ID = 1
# Shorter pieces than capacity / CLASSES have no class of their own.
CLASSES = 16
# Share of its place that a piece may leave empty.
SLACK = 1 / 64

SEQUENCE_SCHEMA = ("sequence_id long, ids binary, "
                   "pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>")
_PIECES = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "offset", "doc_tokens")])


class Piece(NamedTuple):
    """Ids of one document from its token ``start`` on, as little-endian 32-bit integers."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int


@functools.lru_cache(maxsize=1 << 16)
def places(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> tuple[tuple[int, int], ...]:
    """How a length below the capacity is cut: (class, tokens) of each part, class 0 for a part without a class."""
    parts = []
    while length * CLASSES > capacity:
        k = capacity // length
        place = capacity // k
        if place - length > slack * place:
            k += 1
            place = capacity // k
        part = min(place, length)
        parts.append((k, part))
        length -= part
    return (*parts, (0, length)) if length else tuple(parts)


def deal(pieces: Iterable[Piece], sizes: Iterable[int]) -> Iterator[list[Piece]]:
    """Lay pieces one after another into sequences of exactly the given sizes, cutting them where one is full."""
    pieces, sizes = iter(pieces), iter(sizes)
    room, filled = next(sizes, 0), []
    for piece in pieces:
        while len(piece.ids) >= 4 * room > 0:
            filled.append(piece._replace(ids=piece.ids[:4 * room]))
            yield filled
            piece = piece._replace(start=piece.start + room, ids=piece.ids[4 * room:])
            room, filled = next(sizes, 0), []
        if piece.ids:
            filled.append(piece)
            room -= len(piece.ids) // 4


class Packer:
    """The open sequences of one task: fewer than ``CLASSES``, and one for pieces without a class."""

    def __init__(self, capacity: int = CAPACITY, slack: float = SLACK):
        self.capacity, self.slack = capacity, slack
        self.open: dict[int, list[Piece]] = {}
        self.loose: list[Piece] = []
        self.n_loose = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that are full with it."""
        size, start = len(ids) // 4, 0
        while size - start >= self.capacity:
            yield [Piece(doc_id, start, ids[4 * start:4 * (start + self.capacity)], size)]
            start += self.capacity
        for k, length in places(size - start, self.capacity, self.slack):
            piece = Piece(doc_id, start, ids[4 * start:4 * (start + length)], size)
            start += length
            if k:
                held = self.open.setdefault(k, [])
                held.append(piece)
                if len(held) == k:
                    yield self.open.pop(k)
            else:
                yield from self._lay(piece)

    def _lay(self, piece: Piece) -> Iterator[list[Piece]]:
        self.loose.append(piece)
        self.n_loose += len(piece.ids) // 4
        if self.n_loose >= self.capacity:
            self.n_loose -= self.capacity
            full, *rest = deal(self.loose, [self.capacity, self.n_loose])
            self.loose = rest[0] if rest else []
            yield full

    def close(self) -> Iterator[list[Piece]]:
        """The rest of the task. Its last tokens form sequences of powers of two, which need no padding."""
        for k in sorted(self.open):
            for piece in self.open[k]:
                yield from self._lay(piece)
        yield from deal(self.loose, [1 << bit for bit in reversed(range(self.n_loose.bit_length())) if self.n_loose >> bit & 1])
        self.open, self.loose, self.n_loose = {}, [], 0


def _sequences(first_id: int, sequences: list[list[Piece]]) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    counts = np.array([len(sequence) for sequence in sequences], np.int64)
    lengths = np.array([len(piece.ids) // 4 for piece in pieces], np.int64)
    ends = np.cumsum(lengths)
    first = np.append(0, np.cumsum(counts)[:-1])
    offsets = ends - lengths
    offsets -= np.repeat(offsets[first], counts)
    columns = [pa.array([piece.doc_id for piece in pieces], pa.int64()), pa.array([piece.start for piece in pieces], pa.int64()),
               pa.array(lengths), pa.array(offsets), pa.array([piece.doc_tokens for piece in pieces], pa.int64())]
    return pa.RecordBatch.from_arrays(
        [pa.array(first_id + np.arange(len(sequences))), pa.array([b"".join([piece.ids for piece in sequence]) for sequence in sequences]),
         pa.ListArray.from_arrays(pa.array(np.append(first, len(pieces)), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_PIECES)))],
        names=["sequence_id", "ids", "pieces"])


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, slack: float = SLACK) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``), close each with ``end_id`` and pack all ids into sequences.

    One row per sequence: ``sequence_id``, ``ids`` (little-endian 32-bit integers) and ``pieces``, which says what part
    of which document lies where. Every id stands in exactly one piece. A sequence holds ``capacity`` tokens less at
    most ``slack`` of them and the remainder of dividing by its class; shorter ones have a power of two of tokens, up
    to one of each power per task. A null or empty text is its end id alone, rows with equal or null ids are documents
    of their own, other columns are ignored, and an empty table gives no sequence. Nothing is shuffled: a task that is
    repeated packs its input in the same way.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, packer = encoder(tokenizer), Packer(capacity, slack)
        end, next_id = end_id.to_bytes(4, "little"), TaskContext.get().partitionId() << 33
        for doc_ids, texts in text_groups(batches):
            full = [sequence for doc_id, ids in zip(doc_ids, pieces.encode(texts)) for sequence in packer.add(doc_id, ids + end)]
            if full:
                yield _sequences(next_id, full)
                next_id += len(full)
        if full := list(packer.close()):
            yield _sequences(next_id, full)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SEQUENCE_SCHEMA)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of every document stands in the packed sequences, with a checksum of its ids."""
    ids = F.substr("ids", (F.col("piece.offset") * 4 + 1).cast("int"), (F.col("piece.length") * 4).cast("int"))
    return (pack(load(spark, data_dir, "documents"), tokenizer_file())
            .select("sequence_id", "ids", F.explode("pieces").alias("piece"))
            .select("piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"), "piece.doc_tokens", "sequence_id",
                    "piece.offset"))
