"""Inserting JSON records into a typed table: validation, error reports and insert-once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadex.functions.records import check_records
from loadex.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small

# Copies of one request that one task makes.
_COPIES = 10_000
TARGET_COLUMNS = ["row_id", "boolean_field", "bytes_field", "string_field"]


def checked_inserts(requests: DataFrame) -> DataFrame:
    """Insert requests ``(row_id, record, ...)`` with ``reason`` and the typed values."""
    return check_records(requests, "record")


def first_arrivals(valid: DataFrame) -> DataFrame:
    """Valid rows reduced to the first arrival of each non-NULL row id.

    Earlier means smaller ``received_at``, ties to the smaller record text. Rows
    without an id all stay. The reduction is a partial aggregate, so an id sent many
    times costs one row per task before the shuffle.
    """
    with_id = valid.where(F.col("row_id").isNotNull())
    no_id = valid.where(F.col("row_id").isNull())
    first = with_id.groupBy("row_id").agg(
        F.min_by(F.struct(*[c for c in valid.columns if c != "row_id"]),
                 F.struct("received_at", "record")).alias("_first"))
    first = first.select("row_id", "_first.*")
    return first.unionByName(no_id.select(*first.columns))


def new_rows(batch: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Rows of ``batch`` (already reduced to first arrivals) whose id is not stored yet.

    The stored ids are probed with the batch's ids (measured broadcast), so the
    target's id column is scanned but not shuffled when batches are small.
    """
    batch_ids = batch.where(F.col("row_id").isNotNull()).select("row_id").distinct()
    seen = stored_ids.select("row_id").join(broadcast_if_small(batch_ids), "row_id", "left_semi")
    return batch.join(seen, "row_id", "left_anti")


def requests_by_key(valid: DataFrame, buckets: int) -> DataFrame:
    """Valid requests with one row per ``request_key``, its ``key_bucket`` (of ``buckets``) and the number of ``copies`` to be stored.

    A request with an insert id is known by it: its first arrival is stored, once. One without is known by its arrival
    time and record text, and all its copies are stored. An aggregation with partial results counts them, so a flood of
    identical requests is no hot spot.
    """
    anonymous = F.concat_ws("|", F.col("received_at").cast("string"), F.coalesce(F.col("record"), F.lit("")))
    key = F.when(F.col("row_id").isNotNull(), F.concat(F.lit("id:"), F.col("row_id"))).otherwise(
        F.concat(F.lit("anon:"), F.sha2(anonymous, 256)))
    found = valid.groupBy(key.alias("request_key")).agg(
        F.min_by(F.struct(*valid.columns), F.struct("received_at", "record")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    bucket = F.pmod(F.xxhash64("request_key"), F.lit(buckets)).cast("int")
    return found.select("_first.*", "request_key", bucket.alias("key_bucket"),
                        F.when(F.col("_first.row_id").isNull(), F.col("_n")).otherwise(F.lit(1)).alias("copies"))


def missing_copies(requests: DataFrame, stored: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """One row for every copy of ``requests`` (see :func:`requests_by_key`) that ``stored`` doesn't hold yet.

    ``stored`` rows keep ``request_key`` and ``key_bucket``. Only the buckets that the requests touch are read, and of
    them only the keys.
    """
    touched = requests.groupBy("key_bucket").agg(F.sum(F.octet_length("request_key") + 40)).collect()
    keys = requests.select("request_key")
    keys = F.broadcast(keys) if sum(size for _, size in touched) <= max_bytes else keys
    there = (stored.where(F.col("key_bucket").isin([bucket for bucket, _ in touched])).select("request_key")
             .join(keys, "request_key", "left_semi").groupBy("request_key").agg(F.count(F.lit(1)).alias("_stored")))
    missing = F.col("copies") - F.coalesce("_stored", F.lit(0))
    rest = requests.join(there, "request_key", "left").withColumn("_missing", missing).where("_missing > 0")
    # very many copies of one request are made by several tasks
    chunks = rest.withColumn("_from", F.explode(F.sequence(F.lit(1), "_missing", F.lit(_COPIES)))).repartition("key_bucket", "_from")
    last = F.least(F.col("_from") + (_COPIES - 1), "_missing")
    return chunks.withColumn("_copy", F.explode(F.sequence("_from", last))).drop("_copy", "_from", "_missing", "_stored", "copies")
