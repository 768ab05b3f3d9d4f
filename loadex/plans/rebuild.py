"""The loss-event table from all landed files: rebuilt, merged into the stored rows, compared and reported.

Headed and positional files are read alike, resent copies are skipped, and a line that cannot be loaded is set
aside without holding back the rest of its file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.operators import feed as FD
from loadex.operators.joins import broadcast_if_small
from loadex.plans import runlog as RL
from loadex.plans.commits import append_logged, finish_appends
from loadex.plans.feed_reports import resent_files
from loadex.plans.loss_reports import type_group
from loadex.schemas import INGESTION, LOSS_COLUMNS, LOSS_EVENT
from loadex.session import scratch_root
from loadex.sources import tables as TB
from loadex.sources.datasets import load

_TEXTS = ["f1", "f2", "f3", "f4"]


def landed_files(lines: DataFrame) -> DataFrame:
    """``file_path``, ``landed_at`` and ``headed`` of every distinct file; resent copies are left out."""
    copies = broadcast_if_small(resent_files(lines).select("file_path"))
    heads = FD.file_heads(lines).join(copies, "file_path", "left_anti")
    return heads.select("file_path", F.col("received_at").alias("landed_at"), FD.has_header(F.col("first_line")).alias("headed"))


def landed_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The data lines of ``files`` (see :func:`landed_files`) with the loss-event columns.

    An unquoted empty field is NULL. ``reason`` says why a line cannot be loaded, and is NULL if it can: it is
    bad, a value does not convert, or it holds no value at all.
    """
    files = broadcast_if_small(files)
    named = FD.bind_by_header(lines.join(files.where("headed"), "file_path", "left_semi"))
    named = named.select("file_path", "line_no", "line", *[F.when(F.col(c) != "", F.col(c)).alias(f) for c, f in zip(LOSS_COLUMNS, _TEXTS)],
                         F.when(F.col("bad_file"), "bad_header").when(F.col("bad"), "too_many_fields").alias("reason"))
    placed = FD.bind_by_position(FD.frame(lines.join(files.where("NOT headed"), "file_path", "left_semi")), empty_as_null=True)
    typed = FD.cast_to_schema(named.unionByName(placed.select(*named.columns)), LOSS_EVENT)
    failures = [F.when(F.col(f"_failed_{name}"), reason) for name, reason in FD.failure_reasons(LOSS_EVENT).items()]
    no_value = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in LOSS_COLUMNS])
    reason = F.coalesce("reason", *failures, F.when(no_value, "no_value"))
    return typed.join(files.drop("headed"), "file_path").select(
        "file_path", "line_no", "landed_at", "line", *LOSS_COLUMNS, reason.alias("reason"))


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a new scratch folder and read again."""
    path = f"{scratch_root(rows.sparkSession)}/{label}-{RL.new_run_id()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rebuild_table(spark: SparkSession, lines: DataFrame, table: str, set_aside: str, log_table: str) -> DataFrame:
    """Load every distinct landed file into ``table``, which starts empty, and log one run per file.

    ``set_aside`` receives the lines that cannot be loaded: file path, line number, text and reason. Rows and log
    are one unit, and files logged for this table are not loaded again, so a stopped run can be started again at
    any point. Returns all loaded rows with file path and line number.
    """
    finish_appends(spark, table)
    start, run_id = RL.utc_now(), RL.new_run_id()
    files = landed_files(lines).checkpoint()
    rows = _stored(landed_rows(lines, files), "landed")
    # holds the lines of all files each time, so repeating this step changes nothing
    TB.write_table(rows.where("reason IS NOT NULL").select("file_path", "line_no", "line", "reason"), set_aside, "truncate")
    good = rows.where("reason IS NULL")
    dataset, name = RL.split_table_name(table)
    done = spark.table(log_table).where((F.col("job_type") == INGESTION) & (F.col("dataset") == dataset) & (F.col("table_name") == name))
    todo = broadcast_if_small(files.join(done.select(F.col("source_path").alias("file_path")), "file_path", "left_anti").select("file_path"))
    if not todo.isEmpty():
        counts = good.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
        runs = todo.join(counts, "file_path", "left").select(
            RL.per_file_job_id(run_id, F.col("file_path")).alias("job_id"), F.col("file_path").alias("source_path"),
            F.lit("").alias("target_path"), F.coalesce("rows", F.lit(0)).alias("row_count"))
        append_logged(good.join(todo, "file_path", "left_semi").select(*LOSS_COLUMNS), table,
                      RL.run_rows(spark, runs, INGESTION, table, start, start), log_table)
    return good.select("file_path", "line_no", *LOSS_COLUMNS)


def _deliveries(lines: DataFrame) -> DataFrame:
    """The rows that can be loaded of all landed files, stored without the text of their lines."""
    rows = landed_rows(lines, landed_files(lines).checkpoint()).where("reason IS NULL")
    return _stored(rows.drop("line", "reason"), "landed")


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The last delivered row of every event id: by arrival of its file, then file path, then line number."""
    order = F.struct("landed_at", "file_path", "line_no")
    values = F.struct("file_path", *LOSS_COLUMNS[1:])
    return (rows.where("event_id IS NOT NULL").groupBy("event_id").agg(F.max_by(values, order).alias("_last"))
            .select("_last.file_path", "event_id", *[f"_last.{c}" for c in LOSS_COLUMNS[1:]]))


def merge_feed(spark: SparkSession, lines: DataFrame, table: str, without_id: str) -> int:
    """Bring ``table`` up to date: the latest delivery of an event replaces all its stored rows, new events are added.

    Delivered rows without an event id match nothing; they replace the rows of ``without_id`` (file path, line
    number and the loss-event columns). Merging the same feed again changes nothing, and a failed merge leaves
    the old rows. Returns the number of rows in the table.
    """
    scratch_root(spark)
    rows = _deliveries(lines)
    TB.write_table(rows.where("event_id IS NULL").select("file_path", "line_no", *LOSS_COLUMNS), without_id, "truncate")
    delivered = _stored(latest_deliveries(rows).select(*LOSS_COLUMNS), "delivered")
    kept = spark.table(table).join(delivered.select("event_id"), "event_id", "left_anti")
    return TB.write_table(kept.select(*LOSS_COLUMNS).unionByName(delivered), table, "truncate")


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns ``before`` into ``after``: rows to take out (``change`` 'delete') and to add ('insert').

    Repeated rows count, and NULL equals NULL.
    """
    gone = before.exceptAll(after).select(F.lit("delete").alias("change"), "*")
    return gone.unionByName(after.exceptAll(before).select(F.lit("insert").alias("change"), "*"))


def current_events(lines: DataFrame) -> DataFrame:
    """The current loss events of all landed files with their business ``month``, the loss-event columns first.

    An event delivered several times counts once, as last delivered; rows without an event id count one by one.
    The month is that of the date in the file's path, NULL if there is none.
    """
    scratch_root(lines.sparkSession)
    rows = _deliveries(lines)
    events = latest_deliveries(rows).unionByName(rows.where("event_id IS NULL").select("file_path", *LOSS_COLUMNS))
    return events.select(*LOSS_COLUMNS, F.trunc(FD.path_date(F.col("file_path")), "month").alias("month"))


def publish_months(lines: DataFrame, table: str) -> int:
    """Replace the rows of ``table``, which has the columns of :data:`LOSS_MONTH` and is partitioned by month, with the
    current events. Readers see the old rows or the new ones, and a failed run keeps the old. Returns the rows written."""
    return TB.write_table(current_events(lines), table, "truncate")


def monthly_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, gross loss, recoveries and net loss per business month and event type, from the landed files.

    See :func:`current_events` for what counts as an event and a month.
    """
    amount = F.col("event_loss_amt")

    def total(part):
        return F.coalesce(F.sum(part.cast("decimal(28,2)")), F.lit(0)).cast("decimal(28,2)")

    return current_events(load(spark, data_dir, "feed_lines")).groupBy("month", type_group(F.col("event_type")).alias("event_type")).agg(
        F.count(F.lit(1)).alias("events"), total(F.when(amount > 0, amount)).alias("gross_loss"),
        total(F.when(amount < 0, amount)).alias("recoveries"), total(amount).alias("net_loss"),
        F.count(F.when(amount.isNull(), 1)).alias("missing_amt"))
