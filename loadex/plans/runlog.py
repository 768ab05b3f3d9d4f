"""The audit log: one row per successful ingest or extract run, written after the run commits."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.operators.joins import broadcast_if_small
from loadex.schemas import RUN_LOG, SOURCE_CSV


def new_run_id(now: dt.datetime | None = None) -> str:
    """A unique run id led by its UTC start time, e.g. ``2025-08-06_19_41_02-3f2a...``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y-%m-%d_%H_%M_%S}-{uuid.uuid4().hex[:16]}"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def split_table_name(table: str) -> tuple[str, str]:
    """(dataset, table) of a possibly qualified, possibly back-quoted table name."""
    parts = [p.strip("`") for p in table.split(".")]
    return (parts[-2] if len(parts) > 1 else "default"), parts[-1]


def run_rows(spark: SparkSession, runs: DataFrame, job_type: str, table: str,
             start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Run-log rows for ``runs`` (columns ``job_id, source_path, target_path, row_count``)."""
    dataset, name = split_table_name(table)
    return runs.select(
        F.lit(job_type).alias("job_type"), F.col("job_id"), F.lit(SOURCE_CSV).alias("source_type"),
        F.col("source_path"), F.col("target_path"),
        F.lit(start).cast("timestamp").alias("start_time"), F.lit(end).cast("timestamp").alias("end_time"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(dataset).alias("dataset"), F.lit(name).alias("table_name"))


def log_runs(log_table: str | None, rows: DataFrame) -> int:
    """Append run rows to the log table (no-op without one). Failures propagate, so a job
    whose log write fails fails too. Rows whose job id is already logged are skipped,
    which makes a retried log write harmless."""
    if log_table is None:
        return 0
    spark = rows.sparkSession
    # probe the log with this run's few job ids instead of shuffling the whole log
    ids = broadcast_if_small(rows.select("job_id").distinct())
    logged = spark.table(log_table).select("job_id").join(ids, "job_id", "left_semi")
    fresh = rows.join(logged, "job_id", "left_anti").select(*[f.name for f in RUN_LOG.fields])
    fresh.write.insertInto(log_table)
    return 1


def per_file_job_id(run_id: str, path: Column) -> Column:
    """A job id per file within one run: the run id and a hash of the file path."""
    return F.concat(F.lit(run_id + "-"), F.substring(F.sha2(path, 256), 1, 16))
