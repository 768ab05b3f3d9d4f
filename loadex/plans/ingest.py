"""Ingest: load feed files into an existing loss-event table, one logged run per file.

A feed is given as lines ``(file_path, line_no, line, received_at)``. Each file is a
unit: it loads completely or not at all. All files of a call are checked in one
distributed pass (a per-file aggregate), and the rows of every good file are written
in one commit, which has the same result as loading the files one after another.
Lines are parsed once, into a table in the scratch folder; judging, loading and returning
rows all read that table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadex.functions import csvtext as T
from loadex.operators import feed as FD
from loadex.operators.joins import broadcast_if_small
from loadex.plans import runlog as RL
from loadex.plans.commits import append_all, append_logged, finish_appends
from loadex.schemas import INGESTION
from loadex.session import scratch_root
from loadex.sources import files as FS
from loadex.sources import tables as TB


class IngestError(RuntimeError):
    """Some files did not load: ``files`` is the table of all of them and ``count`` their number. ``result`` is that of
    the whole run, whose good files are loaded."""

    def __init__(self, files: DataFrame, result: IngestResult):
        self.files, self.count, self.result = files, files.count(), result
        first = ", ".join(row[0] for row in files.sort("file_path").take(20))
        super().__init__(f"{self.count} files not loaded: {first}" + " ..." * (self.count > 20))


@dataclass
class IngestResult:
    run_id: str
    outcomes: DataFrame  # file_path, received_at, lines, bad_lines, rows, loadable, job_id (checkpointed)
    parsed: DataFrame  # file_path, line_no and the typed columns of every line, also of files that did not load
    loaded_files: int
    rows_loaded: int


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _positional(lines: DataFrame, schema: StructType, path: str) -> tuple[DataFrame, DataFrame]:
    columns = [f.name for f in schema.fields]
    classified = _stored(FD.classify(lines, schema).select("file_path", "line_no", "received_at", "status", *columns), path)
    outcomes = FD.file_outcomes(classified).withColumn("rows", F.col("lines"))
    return classified.select("file_path", "line_no", *columns), outcomes


def _by_header(lines: DataFrame, schema: StructType, path: str) -> tuple[DataFrame, DataFrame]:
    columns = [f.name for f in schema.fields]
    bound = FD.bind_by_header(lines, columns)
    typed = FD.cast_to_schema(bound, schema, columns)
    line_bad = (F.col("bad") | F.col("cast_error")).alias("_line_bad")
    typed = _stored(typed.select("file_path", "line_no", line_bad, *columns), path)
    heads = FD.file_heads(lines)
    per_file = typed.groupBy("file_path").agg(
        F.count(F.when(F.col("_line_bad"), 1)).alias("bad_lines"),
        F.count(F.lit(1)).alias("rows"))
    # a header naming an unknown or repeated column makes the file bad even without data lines
    names = F.transform(T.split_plain(F.col("first_line")), lambda x: F.lower(x))
    known = F.array(*[F.lit(c.lower()) for c in columns])
    bad_header = (F.size(F.array_except(names, known)) > 0) | (F.size(F.array_distinct(names)) != F.size(names))
    outcomes = heads.join(per_file, "file_path", "left").select(
        "file_path", "received_at", "lines",
        F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        ((F.coalesce("bad_lines", F.lit(0)) == 0) & ~bad_header).alias("loadable"))
    return typed.select("file_path", "line_no", *columns), outcomes


def ingest_feed(spark: SparkSession, lines: DataFrame, table: str, mode: str = "append",
                by_header: bool = False, log_table: str | None = None, on_bad: str = "raise") -> IngestResult:
    """Load every file of ``lines`` into ``table``; log one run per loaded file.

    ``mode`` is 'append' or 'truncate' (each good file replaces the rows, so the last
    good file in (received_at, file_path) order remains). Positional files bind
    field i to column i; ``by_header`` binds by each file's first line. A file with a
    bad line or a failed value loads nothing, and :class:`IngestError` names those files after the
    good ones are loaded and logged; with ``on_bad='report'`` they are only listed in the result.
    An append that an earlier run committed and did not finish is finished first.
    """
    TB.check_mode(mode)
    if on_bad not in ("report", "raise"):
        raise ValueError("on_bad must be 'report' or 'raise'")
    run_id = RL.new_run_id()
    start = RL.utc_now()
    schema = TB._require(spark, table)
    finish_appends(spark, table)
    rows, outcomes = (_by_header if by_header else _positional)(lines, schema, f"{scratch_root(spark)}/parsed-{run_id}")
    outcomes = outcomes.withColumn("job_id", RL.per_file_job_id(run_id, F.col("file_path")))
    outcomes = outcomes.checkpoint()
    good = outcomes.where(F.col("loadable"))
    if mode == "truncate":
        last = good.orderBy(F.col("received_at").desc(), F.col("file_path").desc()).limit(1)
        chosen = last.select("file_path")
    else:
        chosen = good.select("file_path")
    chosen = broadcast_if_small(chosen)
    to_write = rows.join(chosen, "file_path", "left_semi").select(*[f.name for f in schema.fields])
    stats = good.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first()
    runs = good.select("job_id", F.col("file_path").alias("source_path"), F.lit("").alias("target_path"),
                       F.col("rows").alias("row_count"))
    if stats["files"] > 0 and mode == "append":
        append_logged(to_write, table, RL.run_rows(spark, runs, INGESTION, table, start, start), log_table)
    elif stats["files"] > 0:
        # a repeated replace gives the same rows, so a stop before the log write does no harm
        TB.write_table(to_write, table, mode)
        RL.log_runs(log_table, RL.run_rows(spark, runs, INGESTION, table, start, RL.utc_now()))
    result = IngestResult(run_id, outcomes, rows, int(stats["files"]), int(stats["rows"]))
    if on_bad == "raise":
        bad = outcomes.where(~F.col("loadable")).select("file_path")
        if not bad.isEmpty():
            raise IngestError(bad, result)
    return result


def ingest_path(spark: SparkSession, path: str, table: str, mode: str = "append", by_header: bool = False,
                log_table: str | None = None, on_bad: str = "raise") -> IngestResult:
    """Load the CSV files under ``path`` into ``table`` (see :func:`ingest_feed`)."""
    TB.check_mode(mode)
    return ingest_feed(spark, FS.read_feed(spark, path), table, mode, by_header, log_table, on_bad)


def loaded_lines(result: IngestResult) -> DataFrame:
    """The typed rows that a run appended, with their file path."""
    loaded = broadcast_if_small(result.outcomes.where(F.col("loadable")).select("file_path"))
    return result.parsed.join(loaded, "file_path", "left_semi").drop("line_no")


QUARANTINE_COLUMNS = ["file_path", "line_no", "line", "reason"]


def quarantine_feed(spark: SparkSession, lines: DataFrame, table: str, quarantine_table: str,
                    log_table: str | None = None) -> DataFrame:
    """Load every good line by position and set bad lines aside instead of failing files.

    Good lines are appended to ``table``; bad lines go to ``quarantine_table``
    ``(file_path, line_no, line, reason)`` with the raw line as stored. One run is
    logged per file with its good-line count. Both tables and the log change together; a change that an
    earlier run committed and did not finish is finished first. Returns the per-line outcome
    (checkpointed): file path, line number, typed columns, ``quarantined``, raw line.
    """
    schema = TB._require(spark, table)
    columns = [f.name for f in schema.fields]
    TB._require(spark, quarantine_table)
    scratch_root(spark)
    finish_appends(spark, table)
    run_id = RL.new_run_id()
    start = RL.utc_now()
    classified = FD.classify(lines, schema)
    good = F.col("status") == "ok"
    outcome = classified.select(
        "file_path", "line_no",
        *[F.when(good, F.col(c)).alias(c) for c in columns],
        (~good).alias("quarantined"),
        F.when(~good, F.col("line")).alias("line"),
        F.when(~good, F.col("status")).alias("reason")).checkpoint()
    runs = outcome.groupBy("file_path").agg(F.count(F.when(~F.col("quarantined"), 1)).alias("row_count")).select(
        RL.per_file_job_id(run_id, F.col("file_path")).alias("job_id"), F.col("file_path").alias("source_path"),
        F.lit("").alias("target_path"), "row_count")
    append_all([(outcome.where(~F.col("quarantined")).select(*columns), table),
                (outcome.where(F.col("quarantined")).select(*QUARANTINE_COLUMNS), quarantine_table)],
               RL.run_rows(spark, runs, INGESTION, table, start, start), log_table)
    return outcome.drop("reason")


def ingest_unlogged(spark: SparkSession, lines: DataFrame, table: str, log_table: str,
                    on_bad: str = "raise") -> tuple[IngestResult, DataFrame]:
    """Restart loading: append, by position, only files with no ingest run in ``log_table``.

    The list of files still to do is fixed (checkpointed) before loading, because the
    run writes its own log rows. Returns the result and the appended rows with their
    file path. Running it again right after loads nothing. A run stopped at any point
    and started again gives the table and log of one uninterrupted run. Files that cannot be loaded are never
    logged, so each call tries them again; ``on_bad`` is that of :func:`ingest_feed`.
    """
    scratch_root(spark)
    finish_appends(spark, table)
    done = spark.table(log_table).where(F.col("job_type") == INGESTION).select(
        F.col("source_path").alias("file_path")).distinct()
    todo_files = lines.select("file_path").distinct().join(done, "file_path", "left_anti").checkpoint()
    todo = lines.join(broadcast_if_small(todo_files), "file_path", "left_semi")
    result = ingest_feed(spark, todo, table, "append", log_table=log_table, on_bad=on_bad)
    return result, loaded_lines(result)
