"""Reports over the audit run log. A run is one distinct job_id; repeated log rows count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadex.operators import feed as FD
from loadex.schemas import EXTRACTION, INGESTION, LEGACY_EXTRACT_COUNT, LEGACY_INGEST_COUNT
from loadex.sources.datasets import load

# Width of the time buckets in which overlapping runs are looked for.
BUCKET_MICROS = 3600 * 1_000_000


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: log rows with the same job_id are copies of one write."""
    return load(spark, data_dir, "run_log").dropDuplicates(["job_id"])


def _seconds(start, end):
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("double")


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, reported rows, first start and last end per job type and upper-cased table."""
    return runs(spark, data_dir).groupBy("job_type", F.upper("table_name").alias("table_name")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("row_count").alias("rows_reported"),
        F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end"))


def last_successful_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded source file, its latest ingest run and how many runs loaded it."""
    ingests = runs(spark, data_dir).where((F.col("job_type") == INGESTION) & (F.col("source_path") != ""))
    latest = F.max_by(F.struct("job_id", "end_time", "row_count"), F.struct("end_time", "job_id"))
    return ingests.groupBy("source_path").agg(latest.alias("_l"), F.count(F.lit(1)).alias("runs")).select(
        "source_path", "_l.job_id", "_l.end_time", "_l.row_count", "runs")


def run_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of the feed files that were loaded more than once into the same table, in order of their start.

    Both logs count as one. ``rows_added`` is NULL where the log holds the legacy constant and not a count.
    """
    both = load(spark, data_dir, "run_log").unionByName(load(spark, data_dir, "reload_log")).dropDuplicates(["job_id"])
    loads = both.where((F.col("job_type") == INGESTION) & (F.col("source_path") != "")).withColumn("table_name", F.upper("table_name"))
    same = Window.partitionBy("source_path", "dataset", "table_name")
    numbered = loads.withColumn("_runs", F.count(F.lit(1)).over(same)).withColumn(
        "load_no", F.row_number().over(same.orderBy("start_time", "job_id")).cast("bigint"))
    return numbered.where("_runs > 1").select(
        "source_path", "dataset", "table_name", "load_no", "job_id", "start_time",
        F.when(F.col("row_count") != LEGACY_INGEST_COUNT, F.col("row_count")).alias("rows_added"))


RUN_LOG_GAPS_SQL = """
WITH runs AS (SELECT DISTINCT job_id, source_path, dataset, upper(table_name) AS table_name, start_time, row_count
              FROM (SELECT * FROM run_log UNION ALL BY NAME SELECT * FROM reload_log)
              WHERE job_type = 'DATA INGESTION' AND source_path <> '')
SELECT source_path, dataset, table_name,
       row_number() OVER (PARTITION BY source_path, dataset, table_name ORDER BY start_time, job_id) AS load_no,
       job_id, start_time, nullif(row_count, 45356) AS rows_added
FROM runs QUALIFY count(*) OVER (PARTITION BY source_path, dataset, table_name) > 1
"""


def legacy_count_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs logged with the legacy constant row counts instead of real ones."""
    flagged = (((F.col("job_type") == INGESTION) & (F.col("row_count") == LEGACY_INGEST_COUNT))
               | ((F.col("job_type") == EXTRACTION) & (F.col("row_count") == LEGACY_EXTRACT_COUNT)))
    return runs(spark, data_dir).where(flagged).select("job_id", "job_type", "start_time", "table_name")


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job type: runs, runs with impossible times, nearest-rank p50 and p95, longest run."""
    r = runs(spark, data_dir).withColumn("_d", _seconds(F.col("start_time"), F.col("end_time")))
    valid = F.when(F.col("_d") >= 0, F.col("_d"))
    return r.groupBy("job_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("_d") < 0, 1)).alias("bad_times"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN _d >= 0 THEN _d END)").alias("p50"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY CASE WHEN _d >= 0 THEN _d END)").alias("p95"),
        F.max(valid).alias("max_seconds"))


def daily_run_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and reported rows per UTC day of start and job type."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("start_time")) / F.lit(86400)).cast("int"))
    return runs(spark, data_dir).groupBy(day.alias("day"), "job_type").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("row_count").alias("rows_reported"))


def run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of runs on the same table (dataset, name ignoring case) whose intervals overlap.

    Intervals are cut into hour buckets and runs meet only within a shared bucket, so
    the pairing never compares all runs of a table with each other; a pair that shares
    several buckets is kept once.
    """
    day = F.lit(BUCKET_MICROS)
    r = (runs(spark, data_dir).where(F.col("end_time") >= F.col("start_time"))
         .select("job_id", "job_type", "dataset", F.upper("table_name").alias("_table"),
                 F.unix_micros("start_time").alias("_s"), F.unix_micros("end_time").alias("_e")))
    r = r.withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_s") / day), F.floor(F.col("_e") / day))))
    a = r.select(*[F.col(c).alias(f"{c}_a") for c in r.columns])
    b = r.select(*[F.col(c).alias(f"{c}_b") for c in r.columns])
    cond = ((F.col("dataset_a") == F.col("dataset_b")) & (F.col("_table_a") == F.col("_table_b"))
            & (F.col("_bucket_a") == F.col("_bucket_b")) & (F.col("job_id_a") < F.col("job_id_b"))
            & (F.col("_s_a") < F.col("_e_b")) & (F.col("_s_b") < F.col("_e_a")))
    # keep a pair only in the first bucket both runs share
    first_shared = F.greatest(F.floor(F.col("_s_a") / day), F.floor(F.col("_s_b") / day))
    pairs = a.join(b, cond).where(F.col("_bucket_a") == first_shared)
    overlap = (F.least("_e_a", "_e_b") - F.greatest("_s_a", "_s_b")) / F.lit(1_000_000)
    return pairs.select("job_id_a", "job_id_b", "job_type_a", "job_type_b",
                        overlap.cast("double").alias("overlap_seconds"))


def run_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged ingest count against the data lines of the feed file it names."""
    heads = FD.file_heads(load(spark, data_dir, "feed_lines"))
    files = heads.select(F.col("file_path").alias("source_path"),
                         (F.col("lines") - F.when(FD.has_header(F.col("first_line")), 1).otherwise(0))
                         .alias("data_lines"))
    ingests = runs(spark, data_dir).where(F.col("job_type") == INGESTION)
    joined = ingests.join(files, "source_path")
    status = (F.when(F.col("row_count") == F.col("data_lines"), "match")
              .when(F.col("row_count") == LEGACY_INGEST_COUNT, "placeholder").otherwise("mismatch"))
    return joined.select("job_id", "source_path", "row_count", "data_lines", status.alias("status"))


RUN_LOG_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (job_id) * FROM run_log)
SELECT job_type, upper(table_name) AS table_name, count(*) AS runs, sum(row_count)::BIGINT AS rows_reported,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM r GROUP BY job_type, upper(table_name)
"""

LAST_SUCCESSFUL_INGEST_SQL = """
WITH r AS (SELECT DISTINCT ON (job_id) * FROM run_log
           WHERE job_type = 'DATA INGESTION' AND source_path <> '')
SELECT source_path, arg_max(job_id, (end_time, job_id)) AS job_id, max(end_time) AS end_time,
       arg_max(row_count, (end_time, job_id)) AS row_count, count(*) AS runs
FROM r GROUP BY source_path
"""

LEGACY_COUNT_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (job_id) * FROM run_log)
SELECT job_id, job_type, start_time, table_name FROM r
WHERE (job_type = 'DATA INGESTION' AND row_count = 45356) OR (job_type = 'DATA EXTRACTION' AND row_count = 2134)
"""

DAILY_RUN_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT ON (job_id) * FROM run_log)
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, job_type, count(*) AS runs,
       sum(row_count)::BIGINT AS rows_reported
FROM r GROUP BY ALL
"""

RUN_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT ON (job_id) * FROM run_log WHERE end_time >= start_time)
SELECT a.job_id AS job_id_a, b.job_id AS job_id_b, a.job_type AS job_type_a, b.job_type AS job_type_b,
       (epoch_us(least(a.end_time, b.end_time)) - epoch_us(greatest(a.start_time, b.start_time))) / 1e6
         AS overlap_seconds
FROM r a JOIN r b ON a.dataset = b.dataset AND upper(a.table_name) = upper(b.table_name)
 AND a.job_id < b.job_id AND a.start_time < b.end_time AND b.start_time < a.end_time
"""

RUN_DURATION_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (job_id) job_type,
                  (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS d FROM run_log),
v AS (SELECT job_type, d, row_number() OVER (PARTITION BY job_type ORDER BY d) AS k,
             count(*) OVER (PARTITION BY job_type) AS n FROM r WHERE d >= 0)
SELECT t.job_type, t.runs, t.bad_times,
       (SELECT min(d) FROM v WHERE v.job_type = t.job_type AND k >= ceil(0.5 * n)) AS p50,
       (SELECT min(d) FROM v WHERE v.job_type = t.job_type AND k >= ceil(0.95 * n)) AS p95,
       (SELECT max(d) FROM v WHERE v.job_type = t.job_type) AS max_seconds
FROM (SELECT job_type, count(*) AS runs, count(*) FILTER (WHERE d < 0) AS bad_times FROM r GROUP BY job_type) t
"""

RUN_COUNT_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT ON (job_id) * FROM run_log WHERE job_type = 'DATA INGESTION'),
f AS (
  SELECT file_path, count(*) AS lines,
         regexp_replace(regexp_replace(arg_min(line, line_no), '^﻿', ''), '\r$', '') AS first_line
  FROM feed_lines GROUP BY file_path),
d AS (
  SELECT file_path, lines - CASE WHEN list_sort(list_transform(string_split(first_line, ','), lambda x: upper(trim(x))))
                                   = ['EVENT_DESC', 'EVENT_ID', 'EVENT_LOSS_AMT', 'EVENT_TYPE'] THEN 1 ELSE 0 END
           AS data_lines
  FROM f)
SELECT r.job_id, r.source_path, r.row_count, d.data_lines,
       CASE WHEN r.row_count = d.data_lines THEN 'match' WHEN r.row_count = 45356 THEN 'placeholder'
            ELSE 'mismatch' END AS status
FROM r JOIN d ON r.source_path = d.file_path
"""
