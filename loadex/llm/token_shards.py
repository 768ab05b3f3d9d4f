"""Token ids of a corpus as searchable compressed files.

Documents are encoded in order, each closed by an end id, and written as shards of one Parquet file each.
A shard's rows are blocks: the wavelet matrix of about ``BLOCK_TOKENS`` ids with the documents they belong
to. Blocks hold whole documents, so each can be read, searched and checked by itself. Spark commits the
files, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadex.llm.pieces import encoder, text_groups, tokenizer_file
from loadex.llm.scratch import Scratch
from loadex.llm.wavelet import WaveletMatrix
from loadex.sources.datasets import load

BLOCK_TOKENS = 1 << 18
END_ID = 2

SHARD_SCHEMA = ("shard int, first_token long, n_tokens long, bits int, doc_ids array<bigint>, doc_ends array<bigint>, "
                "planes binary, ranks binary")


def write_shards(docs: DataFrame, path: str, tokenizer: str, order: list[Column] | None = None, end_id: int = END_ID,
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to the new folder ``path``.

    ``order`` defaults to ascending ``doc_id``, nulls first; rows with the same id stand in the order of
    their texts' hashes. A null or empty text is a document of the end id alone.
    """
    order = order or [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        shard, first, size = TaskContext.get().partitionId(), 0, 0
        ids, ends, held = [], [], []
        for doc_ids, texts in text_groups(batches):
            for doc_id, encoded in zip(doc_ids, pieces.encode(texts)):
                ids.append(doc_id)
                held += [encoded, end]
                size += len(encoded) // 4 + 1
                ends.append(size)
                if size >= block_tokens:
                    yield _block(shard, first, ids, ends, b"".join(held), pieces.bits)
                    first, size = first + size, 0
                    ids, ends, held = [], [], []
        if ids:
            yield _block(shard, first, ids, ends, b"".join(held), pieces.bits)

    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def _block(shard: int, first: int, ids: list[int | None], ends: list[int], tokens: bytes, bits: int) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(tokens, "<u4"), bits)
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), pa.array([first]), pa.array([matrix.size]), pa.array([bits], pa.int32()),
         pa.array([ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
         pa.array([matrix.planes.tobytes()]), pa.array([matrix.ranks.tobytes()])],
        names=["shard", "first_token", "n_tokens", "bits", "doc_ids", "doc_ends", "planes", "ranks"])


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for row in range(len(batch)):
            block = batch.slice(row, 1).to_pylist()[0]
            yield block, WaveletMatrix.load(block["n_tokens"], block["bits"], block["planes"], block["ranks"])


def _place(per_shard: DataFrame, shards: DataFrame, position: str) -> DataFrame:
    """Turn positions inside a shard into positions in the whole corpus. There is one row to add per file."""
    sizes = shards.groupBy("shard").agg(F.sum("n_tokens").alias("_size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (per_shard.join(F.broadcast(offsets), "shard")
            .withColumn(position, F.col(position) + F.col("_offset")).drop("shard", "_offset"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    with the end id, and ``ids_crc32`` over its ids as little-endian 32-bit integers."""
    shards = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, matrix in _matrices(batches):
            tokens = matrix.tokens().astype("<u4")
            ends = np.array(block["doc_ends"], np.int64)
            starts = np.append(0, ends[:-1])
            sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["shard"]] * len(ends), pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                 pa.array(starts + block["first_token"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = shards.mapInArrow(decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return _place(found, shards, "start")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token id (``doc_id``, ``position`` in the whole corpus), looked up without unpacking."""
    shards = spark.read.parquet(path)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, matrix in _matrices(batches):
            at = np.array(matrix.positions(token), np.int64)
            docs = [block["doc_ids"][i] for i in np.searchsorted(block["doc_ends"], at, "right")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["shard"]] * len(at), pa.int32()), pa.array(docs, pa.int64()), pa.array(at + block["first_token"])],
                names=["shard", "doc_id", "position"])

    return _place(shards.mapInArrow(search, "shard int, doc_id long, position long"), shards, "position")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in ``doc_id`` order and list what the files hold."""
    path = Scratch(spark, "token-shards").path()
    write_shards(load(spark, data_dir, "documents"), path, tokenizer_file())
    return read_documents(spark, path)
