"""Streaming inserts: each insert id stored once across restarts, and hourly error counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadex.operators.inserts import TARGET_COLUMNS, checked_inserts, first_arrivals, new_rows
from loadex.plans.insert_reports import insert_hourly_errors
from loadex.sources import tables as TB
from loadex.streaming import sinks as S


def start_insert_once(requests: DataFrame, table: str, errors_table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Stream insert requests into ``table`` storing each non-NULL insert id once.

    ``table`` has the insert target columns plus ``batch_id``; created with the key ``row_id``, it is
    stored in buckets and a batch reads only the ids in those that it touches. ``errors_table`` has
    ``row_id, received_at, reason`` plus ``batch_id``. No watermark: late requests are
    never dropped. A batch skips ids stored by other batches, so a replayed batch
    recomputes exactly what it wrote before.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = checked_inserts(batch).persist()
        valid = checked.where(F.col("reason").isNull())
        candidates = first_arrivals(valid.select("row_id", "record", "received_at", *TARGET_COLUMNS[1:]))
        stored = S.other_batches(spark, table, batch_id, candidates)
        S.overwrite_batch(new_rows(candidates, stored).select(*TARGET_COLUMNS), table, batch_id)
        S.overwrite_batch(checked.where(F.col("reason").isNotNull()).select("row_id", "received_at", "reason"),
                          errors_table, batch_id)
        checked.unpersist()

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_hourly_errors(requests: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream the per-hour counts of all, invalid and id-less requests into ``table``.

    A stateful aggregation without a watermark, so a late request still counts in the
    hour of its ``received_at``; each micro-batch replaces the (small) result table,
    keeping the previous counts if the replace fails.
    """
    counts = insert_hourly_errors(checked_inserts(requests))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # replace through a new folder, so a failed write leaves the previous counts
        TB.write_table(batch, table, "truncate")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def request_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Insert requests landing as Parquet files in ``folder``, oldest file first."""
    schema = "row_id string, record string, received_at timestamp"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
