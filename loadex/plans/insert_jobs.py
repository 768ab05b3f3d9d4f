"""Record inserts: validated inserts with an error report, and insert-once by insert id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.operators.inserts import TARGET_COLUMNS, checked_inserts, missing_copies, requests_by_key
from loadex.schemas import INSERT_ONCE_TARGET
from loadex.session import scratch_root
from loadex.sources import tables as TB


class InvalidRecords(ValueError):
    """Some records are invalid and nothing was written."""


def insert_records(spark: SparkSession, requests: DataFrame, table: str, skip_invalid: bool = False,
                   value_columns: list[str] | None = None) -> DataFrame:
    """Insert JSON records ``(row_id, record, ...)`` by field name into a typed table.

    Returns the per-request report (checkpointed): row id, typed values, arrival time,
    ``error`` and ``reason``. Valid rows are written; with any invalid row and
    ``skip_invalid`` false, nothing is written and :class:`InvalidRecords` is raised.
    ``value_columns`` picks which report columns are written (default: typed values
    without the row id).
    """
    TB._require(spark, table)
    scratch_root(spark)
    report = checked_inserts(requests).select(
        "row_id", "boolean_field", "bytes_field", "string_field", "received_at",
        F.col("reason").isNotNull().alias("error"), "reason").checkpoint()
    if not skip_invalid and report.where("error").limit(1).count():
        raise InvalidRecords("invalid records present; nothing written")
    cols = value_columns or ["boolean_field", "bytes_field", "string_field"]
    TB.write_table(report.where(~F.col("error")).select(*cols), table, "append")
    return report


_BUCKETS = "request_buckets"


def create_once_table(spark: SparkSession, name: str, buckets: int = 16) -> str:
    """Create an empty table for :func:`insert_once`, stored in ``buckets`` by the hash of the request keys.

    A batch reads the keys of the buckets that it touches, so a table that grows large by small batches needs many.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in INSERT_ONCE_TARGET.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (key_bucket) "
              f"TBLPROPERTIES ('{_BUCKETS}' = '{buckets}')")
    return name


def insert_once(spark: SparkSession, requests: DataFrame, table: str) -> int:
    """Insert valid records so that each non-NULL insert id is stored once, ever.

    Within the batch the first arrival of an id wins (smaller ``received_at``, then
    smaller record text); ids already in ``table`` are skipped. Of requests without an id, known by arrival time and
    record text, as many copies are added as the batch holds beyond those already stored, so replaying a batch adds
    nothing. ``table`` comes from :func:`create_once_table`; a batch reads only the buckets that hold its keys.
    Returns the rows written.
    """
    stored = TB._require(spark, table)
    scratch_root(spark)
    valid = checked_inserts(requests).where(F.col("reason").isNull())
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{_BUCKETS}')").first()["value"])
    batch = requests_by_key(valid.select("row_id", "record", "received_at", *TARGET_COLUMNS[1:]), buckets).checkpoint()
    fresh = missing_copies(batch, spark.table(table))
    return TB.write_table(fresh.select(*[f.name for f in stored.fields]), table, "append")
