"""Reports over insert requests: refusals, conflicting retries and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadex.functions.records import content_key
from loadex.operators.inserts import checked_inserts
from loadex.operators.joins import broadcast_if_small
from loadex.sources.datasets import load

# Rows per chunk of the arrival order when computing the running latest stamp.
ARRIVAL_CHUNK = 1 << 16


def insert_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every insert request with its typed values and an error flag (no deduplication)."""
    checked = checked_inserts(load(spark, data_dir, "insert_rows"))
    return checked.select("row_id", "boolean_field", "bytes_field", "string_field", "received_at",
                          F.col("reason").isNotNull().alias("error"))


def insert_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid insert request with the first reason it was refused."""
    checked = checked_inserts(load(spark, data_dir, "insert_rows"))
    return checked.where(F.col("reason").isNotNull()).select("row_id", "received_at", "reason")


def insert_retry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert ids sent more than once with different content (JSON compared as values)."""
    rows = load(spark, data_dir, "insert_rows").where(F.col("row_id").isNotNull())
    versions = rows.groupBy("row_id", content_key(F.col("record")).alias("_content")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    return (versions.groupBy("row_id").agg(
        F.sum("_n").alias("sends"), F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_at"), F.max("_last").alias("last_at"))
        .where(F.col("versions") >= 2))


def insert_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the stamp: requests, late requests and how late they were.

    Requests are stored in arrival order. A request is late when its stamp
    (``received_at``) is earlier than the latest stamp among requests that arrived
    before it; its lag is that difference. The running latest stamp is computed per
    chunk of the arrival order plus a small table of chunk maxima, so no task holds
    the whole stream.
    """
    rows = load(spark, data_dir, "insert_rows").select(
        "received_at", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_idx"))
    rows = rows.withColumn("_chunk", F.floor(F.col("_idx") / F.lit(ARRIVAL_CHUNK)))
    stamp = F.unix_micros("received_at")
    within = Window.partitionBy("_file", "_chunk").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prior_in_chunk", F.max(stamp).over(within))
    chunk_max = rows.groupBy("_file", "_chunk").agg(F.max(stamp).alias("_m"))
    before = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prior = chunk_max.select("_file", "_chunk", F.max("_m").over(before).alias("_prior_chunks"))
    rows = rows.join(broadcast_if_small(chunk_prior), ["_file", "_chunk"])
    latest_before = F.greatest("_prior_in_chunk", "_prior_chunks")
    lag = F.greatest(latest_before - stamp, F.lit(0)) / F.lit(1_000_000)
    rows = rows.withColumn("_lag", F.coalesce(lag, F.lit(0.0)).cast("double"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / F.lit(86400)).cast("int"))
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_lag") > 0, 1)).alias("late"),
        F.max("_lag").alias("max_lag_seconds"),
        F.avg(F.when(F.col("_lag") > 0, F.col("_lag"))).alias("mean_late_lag_seconds"))


def insert_hourly_errors(checked: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: all requests, invalid ones and ones without an id."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / F.lit(3600)) * 3600)
    return checked.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid"),
        F.count(F.when(F.col("row_id").isNull(), 1)).alias("no_id"))




# Insert-record checks in DuckDB: JSON types from json_type, invalid JSON set aside first.
INSERT_CHECKS_SQL = r"""
WITH r AS (
  SELECT row_id, received_at, record,
         CASE WHEN coalesce(json_valid(record), false) AND json_type(record) = 'OBJECT' THEN record END AS j
  FROM insert_rows),
c AS (
  SELECT *,
    CASE
      WHEN j IS NULL THEN 'not_json'
      WHEN json_type(j, '$.booleanField') NOT IN ('BOOLEAN', 'NULL') THEN 'bad_boolean'
      WHEN json_type(j, '$.bytesField') NOT IN ('VARCHAR', 'NULL')
        OR (json_type(j, '$.bytesField') = 'VARCHAR'
            AND NOT regexp_full_match(json_extract_string(j, '$.bytesField'),
                                      '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'))
        THEN 'bad_bytes'
      WHEN json_type(j, '$.recordField') NOT IN ('OBJECT', 'NULL')
        OR (json_type(j, '$.recordField') = 'OBJECT'
            AND (len(list_filter(json_keys(j, '$.recordField'), lambda k: k <> 'stringField')) > 0
                 OR json_type(j, '$.recordField.stringField') NOT IN ('VARCHAR', 'NULL')))
        THEN 'bad_record'
      WHEN len(list_filter(json_keys(j), lambda k: k NOT IN ('booleanField', 'bytesField', 'recordField'))) > 0
        THEN 'unknown_field'
    END AS reason
  FROM r),
v AS (
  SELECT *,
    CASE WHEN reason IS NULL THEN CAST(json_extract(j, '$.booleanField') AS BOOLEAN) END AS boolean_field,
    CASE WHEN reason IS NULL THEN from_base64(json_extract_string(j, '$.bytesField')) END AS bytes_field,
    CASE WHEN reason IS NULL THEN json_extract_string(j, '$.recordField.stringField') END AS string_field
  FROM c)
"""

INSERT_ERROR_REPORT_SQL = INSERT_CHECKS_SQL + """
SELECT row_id, received_at, reason FROM v WHERE reason IS NOT NULL
"""
