"""Tables stored for paging: rows in the order of a key, with an index of the rows that each file holds.

A page of an ordinary table is found by reading the whole table. Here a page is read from the file or the few files that
hold it, so that walking through a large table costs as much as reading it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.operators.positions import global_positions
from loadex.sources.tables import read_page

# Number of a row in key order, from 1.
_ROW = "_row_number"


def store_pages(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` to the new folder ``path`` in ascending order of ``key``, which must be unique and non-NULL.

    Rows are numbered and sorted in parallel. The index has one row per file.
    """
    rows = global_positions(df, key, _ROW)
    rows.repartitionByRange(_ROW).sortWithinPartitions(_ROW).write.parquet(f"{path}/rows")
    files = df.sparkSession.read.parquet(f"{path}/rows").groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min(_ROW).alias("first_row"), F.max(_ROW).alias("last_row"), F.max(key).alias("last_key"))
    files.coalesce(1).write.parquet(f"{path}/index")


def _read(spark: SparkSession, path: str, holds: Column | None) -> DataFrame:
    """Rows of the files that meet a condition on their index row; a page lies in one file or a few neighbours."""
    found = [] if holds is None else spark.read.parquet(f"{path}/index").where(holds).select("file").collect()
    if not found:
        return spark.read.parquet(f"{path}/rows").where(F.lit(False))
    return spark.read.parquet(*[f"{path}/rows/{row.file}" for row in found])


def numbered_page(spark: SparkSession, path: str, page: int, size: int = 100) -> DataFrame:
    """Page ``page`` (from 1) of a stored table, ``size`` rows long; empty beyond the end."""
    first, last = (page - 1) * size + 1, page * size
    rows = _read(spark, path, (F.col("last_row") >= first) & (F.col("first_row") <= last))
    return rows.where(F.col(_ROW).between(first, last)).orderBy(_ROW).drop(_ROW)


def page_after(spark: SparkSession, path: str, key: str, after=None, size: int = 100) -> DataFrame:
    """The ``size`` rows of a stored table that follow the key ``after`` (the first ones when None)."""
    beyond = F.lit(True) if after is None else F.col("last_key") > F.lit(after)
    # the page begins in the first file with a greater key, at its last row at the latest
    start = spark.read.parquet(f"{path}/index").where(beyond).agg(F.min("last_row")).first()[0]
    rows = _read(spark, path, None if start is None else beyond & (F.col("first_row") < start + size))
    return read_page(rows, key, after, size).drop(_ROW)


def count_pages(spark: SparkSession, path: str, size: int = 100) -> int:
    """Number of pages of a stored table."""
    last = spark.read.parquet(f"{path}/index").agg(F.max("last_row")).first()[0]
    return -(-(last or 0) // size)
