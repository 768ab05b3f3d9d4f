"""Near-duplicate texts by order MinHash.

A text is a sequence of five-word shingles, each labelled with how often it has occurred before. A sketch
takes the shingles with the smallest hashes and keeps them in text order, so two texts share it only if they
share those passages in the same order. Repeats are left out, so a phrase said a thousand times does not make
two texts alike. Texts that share a sketch are aligned, and the different shingles that match in order decide:
near-duplicates have at least 0.8 of them in common.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.llm import text as T
from loadex.llm.components import components
from loadex.llm.scratch import Scratch
from loadex.sources.datasets import load

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Shingles in a sketch and sketches of a text. Two texts with a similarity of 0.8 miss each other in all
# sketches about once in 3,000 pairs (short) and once in 10,000 (long). Long sketches keep texts apart that
# share a passage; short texts need short ones. Texts between the two bounds get both kinds, so any two texts
# of similar length share a kind.
SHORT_SKETCHES, LONG_SKETCHES = (3, 18), (5, 24)
SHORT_UP_TO, LONG_FROM = 50, 40
# Bits of the signature that tells candidates apart before they are aligned. Texts with a similarity of 0.8
# differ in 102 bits on average and in more than 140 about once in 20,000 pairs.
SIGNATURE_BITS, BITS_APART = 1024, 140
_SEEDS = np.random.default_rng(3).integers(1, 1 << 63, (2, SIGNATURE_BITS), dtype=np.uint64) | np.uint64(1)
_REPEAT = np.uint64(1 << 63)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingle hashes of all rows and the index of each row's first. Repeats have the highest bit set.

    A text of fewer than five words is one shingle.
    """
    starts, ends, first = T.word_bounds(data, offsets, ~T.SPACE)
    words = T.span_hashes(_LOWER[data], starts, ends)
    n_words = np.diff(first)
    counts = np.where(n_words > 0, np.maximum(1, n_words - SHINGLE_WORDS + 1), 0)
    bounds = np.append(0, np.cumsum(counts))
    rows = T.row_of(bounds)
    at = first[rows] + np.arange(len(rows)) - bounds[rows]
    hashes = np.zeros(len(rows), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = at + k < first[rows + 1]
        hashes[inside] = hashes[inside] * np.uint64(0x9E3779B97F4A7C15) + words[at[inside] + k]
    earlier = T.earlier_equals(T.in_row(hashes, rows)).astype(np.uint64)
    labelled = T.mix(hashes + earlier * np.uint64(0xD1342543DE82EF95)) >> np.uint64(1)
    return labelled | np.where(earlier > 0, _REPEAT, np.uint64(0)), bounds


def _order(labelled: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of the shingles under some hash functions, one row each, with repeats behind all others."""
    return ((labelled ^ seeds[0]) * seeds[1]) >> np.uint64(1) | labelled & _REPEAT


def sketch(labelled: np.ndarray) -> np.ndarray:
    """The sketches of one text as 64-bit keys, made from its different shingles alone."""
    labelled = labelled[labelled < _REPEAT]
    out = []
    for kind, (size, count) in enumerate((SHORT_SKETCHES, LONG_SKETCHES)):
        if not len(labelled) or (len(labelled) < LONG_FROM if kind else len(labelled) > SHORT_UP_TO):
            continue
        step = max(1, (1 << 22) // len(labelled))
        for low in range(0, count, step):
            seeds = _SEEDS[:, low:min(count, low + step), None]
            order = _order(labelled, seeds)
            if len(labelled) > size:
                places = np.sort(np.argpartition(order, size, axis=1)[:, :size], axis=1)
            else:
                places = np.broadcast_to(np.arange(len(labelled)), order.shape)
            keys = np.full(len(order), kind, np.uint64) + seeds[0, :, 0]
            for column in places.T:
                keys = T.mix(keys * np.uint64(3) + labelled[column])
            out.append(keys)
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Different shingles that match in order, as a share of all in either text.

    Texts at least this similar cannot shift against each other by more than their unmatched shingles, so only
    matches inside that band count. The longest ascending chain of matches is the alignment.
    """
    a, b = a[a < _REPEAT], b[b < _REPEAT]
    needed = least / (1 + least) * (len(a) + len(b))
    band = max(len(a), len(b)) - needed
    if band < 0 or min(len(a), len(b)) < needed:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    if near.sum() < needed:
        return 0.0
    at_b = at_b[near][np.argsort(at_a[near])]
    length = len(at_b)
    if np.any(at_b[1:] < at_b[:-1]):
        tails: list[int] = []
        for place in at_b.tolist():
            k = bisect_left(tails, place)
            tails[k:k + 1] = [place]
        length = len(tails)
    return length / (len(a) + len(b) - length)


def signature(labelled: np.ndarray) -> np.ndarray:
    """One bit of each of many minimum hashes, packed into longs. Two texts differ in a bit with probability (1 - similarity) / 2."""
    bits = np.zeros(SIGNATURE_BITS, bool)
    step = max(1, (1 << 20) // max(1, len(labelled)))
    for low in range(0, SIGNATURE_BITS if len(labelled) else 0, step):
        seeds = _SEEDS[:, low:low + step, None]
        least = _order(labelled, seeds).min(axis=1)
        bits[low:low + step] = T.mix(least) & np.uint64(1) != 0
    return np.packbits(bits).view(np.int64)


def _per_text(texts: DataFrame, name: str, measure: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``text_id``, ``size`` (different shingles) and an array of longs measured from the shingles of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in T.text_slices(batch.column(1)):
                hashes, first = shingles(data, offsets)
                values = [measure(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
                ends = np.cumsum([0] + [len(v) for v in values]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(T.row_sums(hashes < _REPEAT, first)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))], names=["text_id", "size", name])

    return texts.select("text_id", "text").mapInArrow(run, f"text_id long, size long, {name} array<bigint>")


def _aligned(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts align."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in T.text_slices(batch.column(2)):
                part = batch.slice(low, high - low)
                left, left_first = shingles(data, offsets)
                keep = np.zeros(len(part), bool)
                for start, end, data, offsets in T.text_slices(part.column(3)):
                    right, first = shingles(data, offsets)
                    for row in range(start, end):
                        keep[row] = aligned_similarity(left[left_first[row]:left_first[row + 1]],
                                                       right[first[row - start]:first[row - start + 1]], least) >= least
                kept = part.filter(pa.array(keep))
                yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1)], names=["a", "b"])

    with_a = pairs.join(texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def text_classes(texts: DataFrame, scratch: Scratch, least: float = SIMILARITY) -> DataFrame:
    """``text_id`` and ``class_key`` of every text that has a near-duplicate with another ``text_id``.

    ``texts`` has ``text_id`` and ``text``; repeated rows are fine. Texts that share a sketch are candidates. Each is first aligned
    with one text of its bucket, which joins large groups without comparing all their members. What is still apart
    in a bucket is then compared pair by pair: signatures first, inside the join, and then by alignment.
    """
    sketches = _per_text(texts, "keys", sketch)
    buckets = scratch.keep(sketches.select(F.explode("keys").alias("bucket"), "text_id", "size")
                           .groupBy("bucket", "text_id").agg(F.max("size").alias("size")))
    centers = scratch.keep(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n"), F.min("text_id").alias("center"))
                           .where("_n > 1").drop("_n"))
    shared = scratch.keep(buckets.join(centers, "bucket"))
    candidates = shared.select("text_id").distinct()
    texts = scratch.keep(texts.join(candidates, "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text")))

    stars = shared.where("text_id != center").select(F.col("text_id").alias("a"), F.col("center").alias("b")).distinct()
    links = scratch.keep(_aligned(stars, texts, least))
    found = components(links, scratch).select(F.col("node").alias("text_id"), "component")

    labelled = shared.join(found, "text_id", "left").withColumn("component", F.coalesce("component", "text_id"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low != _high")
    apart = scratch.keep(labelled.join(split.select("bucket"), "bucket").select("bucket", "text_id", "size", "component"))
    signed = scratch.keep(_per_text(texts.join(apart.select("text_id").distinct(), "text_id", "left_semi"), "bits", signature).drop("size"))
    keys = apart.groupBy("text_id").agg(F.collect_set("bucket").alias("keys"))
    members = scratch.keep(apart.join(signed, "text_id").join(keys, "text_id"))
    differing = " + ".join(f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(SIGNATURE_BITS // 64))
    rest = members.alias("x").join(members.alias("y"), F.expr(
        f"x.bucket = y.bucket AND x.text_id < y.text_id AND x.component != y.component "
        f"AND least(x.size, y.size) >= {least} * greatest(x.size, y.size) AND {differing} <= {BITS_APART} "
        # a pair comes from the first bucket it shares
        "AND array_min(array_intersect(x.keys, y.keys)) = x.bucket"))
    pairs = rest.select(F.col("x.text_id").alias("a"), F.col("y.text_id").alias("b"))
    links = links.unionByName(scratch.keep(_aligned(pairs, texts, least)))
    return components(links, scratch).select(F.col("node").alias("text_id"), F.col("component").alias("class_key"))


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: float = SIMILARITY) -> DataFrame:
    """``docs`` with ``class_key``, ``class_id`` and ``class_size``: the class of near-duplicates each row belongs to.

    Words are runs of characters other than spaces, without regard to the case of A-Z. Texts are in one class if
    links of at least ``least`` connect them; equal texts always are, also empty ones, and a null text is empty.
    ``class_id`` is the smallest ``doc_id`` of the class, null if it has none. Texts are told apart by a 64-bit hash.
    """
    docs = T.without(docs, ["class_key", "class_id", "class_size"])
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    text_id = F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit("")))
    found = text_classes(docs.select(text_id.alias("text_id"), F.col(f"`{text}`").alias("text")), scratch, least)
    ids = docs.select(F.col(f"`{doc_id}`").alias("_doc_id"), text_id.alias("text_id"))
    sizes = ids.groupBy("text_id").agg(F.min("_doc_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    keyed = scratch.keep(sizes.join(found, "text_id", "left").withColumn("class_key", F.coalesce("class_key", "text_id")))
    classes = keyed.groupBy("class_key").agg(F.min("_first").alias("class_id"), F.sum("_rows").alias("class_size"))
    key = T.unused_name(docs, "text_id")
    labels = scratch.keep(keyed.select("text_id", "class_key").join(classes, "class_key")).withColumnRenamed("text_id", key)
    return (docs.withColumn(key, text_id).join(labels, key)
            .select(*[F.col(f"`{c}`") for c in docs.columns], "class_key", "class_id", "class_size"))


def one_per_class(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each class of near-duplicates: the one with the smallest ``doc_id``."""
    names = docs.columns
    classes = near_duplicate_classes(docs, text, doc_id)
    first = classes.where(F.col(f"`{doc_id}`").eqNullSafe(F.col("class_id")))
    return first.dropDuplicates(["class_key"]).select(*[F.col(f"`{c}`") for c in names])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    classes = near_duplicate_classes(load(spark, data_dir, "documents").select("doc_id", "text"))
    return classes.select("doc_id", "class_id", "class_size")
