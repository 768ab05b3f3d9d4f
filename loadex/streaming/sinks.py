"""Idempotent micro-batch writes into tables partitioned by ``batch_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


BATCH_COLUMN = "batch_id"
BUCKET_COLUMN = "key_bucket"
_KEY, _BUCKETS = "batch_key", "batch_key_buckets"


def create_batch_table(spark: SparkSession, name: str, schema: StructType, key: str | None = None, buckets: int = 16) -> str:
    """Create a Parquet table with ``schema`` plus a ``batch_id`` partition column.

    With a ``key`` column, batches are also split into ``buckets`` by its hash (see :func:`other_batches`). A table that
    grows large by small batches needs many.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if key is None:
        spark.sql(f"CREATE TABLE {name} ({cols}, {BATCH_COLUMN} BIGINT) USING parquet PARTITIONED BY ({BATCH_COLUMN})")
    else:
        spark.sql(f"CREATE TABLE {name} ({cols}, {BUCKET_COLUMN} INT, {BATCH_COLUMN} BIGINT) USING parquet "
                  f"PARTITIONED BY ({BUCKET_COLUMN}, {BATCH_COLUMN}) TBLPROPERTIES ('{_KEY}' = '{key}', '{_BUCKETS}' = '{buckets}')")
    return name


def _bucket(spark: SparkSession, table: str) -> Column | None:
    """The bucket of a row, -1 without a key; None for a table that has no buckets."""
    if BUCKET_COLUMN not in spark.table(table).columns:
        return None
    details = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    key = F.col(f"`{details[_KEY]}`")
    return F.when(key.isNull(), -1).otherwise(F.pmod(F.xxhash64(key), F.lit(int(details[_BUCKETS])))).cast("int")


def overwrite_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Replace the rows of partition ``batch_id`` (dynamic partition overwrite).

    An empty batch leaves its partition absent, and a replay of it writes nothing.
    """
    spark = rows.sparkSession
    cols = [c for c in spark.table(table).columns if c not in (BATCH_COLUMN, BUCKET_COLUMN)]
    batch, bucket = F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN), _bucket(spark, table)
    if bucket is None:
        out = rows.select(*cols, batch)
    else:
        # rows of a bucket go to one file, or to several where they are many
        out = rows.select(*cols, bucket.alias(BUCKET_COLUMN), batch).hint("rebalance", BUCKET_COLUMN)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    out.write.insertInto(table, overwrite=True)


def other_batches(spark: SparkSession, table: str, batch_id: int, like: DataFrame) -> DataFrame:
    """Rows of the table, written by batches other than ``batch_id``, among which are all that share a key with ``like``.

    If the table has buckets, only those that hold keys of ``like`` are read, and rows without a key never are.
    """
    others, bucket = spark.table(table).where(F.col(BATCH_COLUMN) != F.lit(batch_id)), _bucket(spark, table)
    if bucket is None:
        return others
    touched = [row[0] for row in like.select(bucket.alias("bucket")).where("bucket >= 0").distinct().collect()]
    return others.where(F.col(BUCKET_COLUMN).isin(touched))


def read_stream_table(spark: SparkSession, table: str, keep_batch: bool = False) -> DataFrame:
    """Current rows of a table a stream writes to.

    A stream writes from its own session, so this session's cached file listing of
    the table is refreshed first; the columns of batches and buckets are dropped unless asked for.
    """
    spark.catalog.refreshTable(table.replace("`", ""))
    rows = spark.table(table)
    return rows if keep_batch else rows.drop(BATCH_COLUMN, BUCKET_COLUMN)
