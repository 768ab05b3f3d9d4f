"""Importance resampling: keep the documents that look most like a target.

Two models count hashed words and word pairs, one over all documents and one over good examples. A text's
weight is how much likelier the target model finds it. Gumbel noise on the log weights makes the k highest a
sample drawn without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from loadex.llm import text as T
from loadex.llm.scratch import Scratch
from loadex.sources.datasets import load

FEATURES = 20_000
# Good examples that the target model is fitted on, at most; all documents count for the other model.
TARGET_DOCS = 20_000
_LETTERS = T.byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
_MARKS = ~_LETTERS & ~T.SPACE


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word, run of marks, and pair of neighbours."""
    spans = [T.word_bounds(data, offsets, table)[:2] for table in (_LETTERS, _MARKS)]
    starts = np.sort(np.concatenate([s for s, _ in spans]))
    ends = np.sort(np.concatenate([e for _, e in spans]))
    words = T.span_hashes(data, starts, ends)
    rows = T.row_of(np.searchsorted(starts, offsets))
    pairs = T.window_hashes(words, 2)
    same = rows[1:] == rows[:-1]
    hashes = np.concatenate([words, pairs[same]])
    return (hashes % np.uint64(FEATURES)).astype(np.int64), np.concatenate([rows, rows[1:][same]])


def feature_counts(docs: DataFrame, text: str = "text", target: str = "is_target") -> tuple[np.ndarray, np.ndarray]:
    """How often each feature occurs in all documents and in the target ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            chosen = np.asarray(batch.column(1).to_pylist(), bool)
            for low, high, data, offsets in T.text_slices(batch.column(0)):
                buckets, rows = _features(data, offsets)
                counts[0] += np.bincount(buckets, minlength=FEATURES)
                counts[1] += np.bincount(buckets[chosen[low:high][rows]], minlength=FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), *map(pa.array, counts)], names=["feature", "n_all", "n_target"])

    parts = docs.select(text, target).mapInArrow(run, "feature long, n_all long, n_target long")
    out = np.zeros((2, FEATURES))
    for feature, n_all, n_target in parts.groupBy("feature").agg(F.sum("n_all"), F.sum("n_target")).collect():
        out[:, feature] = n_all, n_target
    return out[0], out[1]


def log_weights(docs: DataFrame, n_all: np.ndarray, n_target: np.ndarray, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``log_weight``, the log-likelihood ratio of the target model and that of all text. An empty text has 0."""
    ratio = np.log((n_target + 1) / (n_target.sum() + FEATURES)) - np.log((n_all + 1) / (n_all.sum() + FEATURES))

    def score(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        buckets, rows = _features(data, offsets)
        return [pa.array(np.bincount(rows, ratio[buckets], minlength=len(offsets) - 1).astype(float))]

    return T.append_measures(docs, score, [StructField("log_weight", DoubleType())], text, keep_text)


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 1000) -> float:
    """The exact k-th largest value of a column, found by counting ever finer bins."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while True:
        width = (high - low) / bins
        inside = df.where(F.col(column).between(low, high))
        if not width or low + width == low:
            return high
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        found = inside.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(column), F.max(column)).collect()
        for _, count, least, most in sorted(found, reverse=True):
            if k <= count:
                low, high = least, most
                break
            k -= count
        if low == high or k == 1:
            return high
        if k == count:
            return low


def resample(docs: DataFrame, good_ids: DataFrame, count: int | None = None, share: float | None = None, text: str = "text",
             doc_id: str = "doc_id", seed: int = 1, target_docs: int = TARGET_DOCS, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``log_weight``, ``draw`` (the weight with its noise) and ``kept``, true for the highest draws.

    ``good_ids`` has the ``doc_id`` of good examples, of which at most ``target_docs`` are used, chosen by a hash.
    ``count`` or ``share`` says how many documents are kept. The noise comes from a hash of id and text, so a repeated run
    draws the same sample, and repeated rows share their fate; rows equal to the last kept one are all kept. A null text is empty.
    """
    docs = T.without(docs, ["log_weight", "draw", "kept", "is_target"])
    name = T.unused_name(docs, "good_id")
    good = (good_ids.select(F.col(doc_id).alias(name)).where(F.col(name).isNotNull()).distinct()
            .orderBy(F.xxhash64(name, F.lit(seed)), name).limit(target_docs))
    # at most target_docs numbers
    marked = docs.join(F.broadcast(good), F.col(f"`{doc_id}`") == F.col(name), "left").withColumn("is_target", F.col(name).isNotNull())
    n_all, n_target = feature_counts(marked, text)
    uniform = (F.pmod(F.xxhash64(doc_id, text, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noise = T.unused_name(docs, "noise")
    noisy = docs.withColumn(noise, -F.log(-F.log(uniform)))
    scored = log_weights(noisy, n_all, n_target, text, keep_text).withColumn("draw", F.col("log_weight") + F.col(noise)).drop(noise)
    scored = Scratch(docs.sparkSession, "resampling").keep(scored)
    total = scored.count()
    count = min(total, round(total * share) if count is None else count)
    if not count:
        return scored.withColumn("kept", F.lit(False))
    return scored.withColumn("kept", F.col("draw") >= kth_largest(scored, "draw", count))


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep as large a share of the documents as the labels call good, chosen by likeness to the good ones."""
    labels = load(spark, data_dir, "labels").where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return resample(docs, labels.where("quality = 1"), share=share, keep_text=False)
