"""Streaming file ingest: feed files load as they land, each file once and as a unit."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadex.operators import feed as FD
from loadex.plans import runlog as RL
from loadex.schemas import INGESTION
from loadex.streaming import sinks as S


def landing_lines(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of text files landing in ``folder`` (oldest first): file path, line, arrival.

    The text reader already drops a leading byte-order mark and splits CR LF, and a
    file never straddles two micro-batches. Line numbers are given per micro-batch.
    """
    stream = (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").text(folder))
    return stream.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("received_at"))


def start_file_ingest(lines: DataFrame, table: str, rejects_table: str, checkpoint: str,
                      log_table: str | None = None, path_of=None, available_now: bool = True) -> StreamingQuery:
    """Load each landed file by position: all its lines when every line is good, else none.

    ``table`` has ``file_path``, the columns the files bind to by position, and ``batch_id``;
    ``rejects_table`` has ``file_path, lines, bad_lines`` plus ``batch_id``. One run is
    logged per loaded file under a job id fixed by the stream, batch and path, so a
    replayed batch does not log twice. ``path_of`` maps the reader's file URI to the
    stored path (default: unchanged).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = RL.utc_now()
        batch = batch.withColumn("line_no", F.monotonically_increasing_id())
        if path_of is not None:
            batch = batch.withColumn("file_path", path_of(F.col("file_path")))
        target = spark.table(table).schema
        schema = StructType([f for f in target.fields if f.name not in ("file_path", S.BATCH_COLUMN)])
        # kept without the lines' text, of which the parser makes several copies
        classified = FD.classify(batch, schema).select("file_path", "received_at", "status", *schema.fieldNames()).persist()
        outcomes = FD.file_outcomes(classified).persist()
        # at most files_per_batch rows: the files of one micro-batch
        good = F.broadcast(outcomes.where("loadable").select("file_path"))
        rows = classified.join(good, "file_path", "left_semi").select("file_path", *schema.fieldNames())
        S.overwrite_batch(rows, table, batch_id)
        S.overwrite_batch(outcomes.where(~F.col("loadable")).select("file_path", "lines", "bad_lines"),
                          rejects_table, batch_id)
        job_ids = RL.per_file_job_id(f"stream-{checkpoint_key}-{batch_id}", F.col("file_path"))
        runs = outcomes.where("loadable").select(
            job_ids.alias("job_id"), F.col("file_path").alias("source_path"), F.lit("").alias("target_path"),
            F.col("lines").alias("row_count"))
        RL.log_runs(log_table, RL.run_rows(spark, runs, INGESTION, table, start, RL.utc_now()))
        classified.unpersist()
        outcomes.unpersist()

    checkpoint_key = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]
    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
