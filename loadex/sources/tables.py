"""Catalog tables: create, append, replace (keeping old rows on failure) and paged reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadex.operators.positions import global_positions

WRITE_MODES = ("append", "truncate")


class TableNotFound(LookupError):
    """The target table of a write does not exist."""


def check_mode(mode: str) -> str:
    """Validate a write mode before any data is read."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    return mode


_KEEP_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def create_table(spark: SparkSession, name: str, schema: StructType, location: str | None = None, partitions: tuple[str, ...] = ()) -> str:
    """Create an empty Parquet table with a fixed schema, partitioned by its last columns if they are named.

    The partitions are those of the table's folder and not entries of the catalog, so that one change of the folder
    replaces all of them.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitions)})" if partitions else ""
    kept = spark.conf.get(_KEEP_PARTITIONS)
    spark.conf.set(_KEEP_PARTITIONS, not partitions)
    try:
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{parts}{where}")
    finally:
        spark.conf.set(_KEEP_PARTITIONS, kept)
    return name


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a stored table."""
    return spark.table(name)


def describe(spark: SparkSession, name: str, detail: str) -> str:
    """One detail of a table as the catalog describes it, e.g. its ``Provider``."""
    # details follow the columns, which may have the same names
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == detail).collect()
    return rows[-1]["data_type"]


def table_location(spark: SparkSession, name: str) -> str:
    return describe(spark, name, "Location").rstrip("/")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [column.name for column in spark.catalog.listColumns(name.replace("`", "")) if column.isPartition]


def catalog_keeps_partitions(spark: SparkSession, name: str) -> bool:
    """Whether the partitions of a table are entries of the catalog."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    return bool(partition_columns(spark, name)) and not details.where("col_name = 'Partition Provider' AND data_type = 'Catalog'").isEmpty()


# For every table folder that a replace in this process has made, the folder it took the place of.
_replaced: dict[str, str] = {}


def _replace(rows: DataFrame, table: str) -> None:
    """Write ``rows`` to a new folder and point the table at it.

    Of the folders made in this process the last but one stays for those who still read it, and older ones are removed.
    """
    spark = rows.sparkSession
    old, partitions = table_location(spark, table), partition_columns(spark, table)
    if catalog_keeps_partitions(spark, table):
        raise ValueError(f"{table} is partitioned by entries of the catalog; its rows cannot be replaced by moving the table to a new folder")
    fresh = f"{old.rsplit('/', 1)[0]}/{old.rsplit('/', 1)[1].split('__v')[0]}__v{uuid.uuid4().hex[:12]}"
    (rows.write.partitionBy(*partitions) if partitions else rows.write).parquet(fresh)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{fresh}'")
    spark.catalog.refreshTable(table.replace("`", ""))
    _replaced[fresh] = old
    if (unused := _replaced.get(old)) in _replaced:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(unused)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        del _replaced[unused]


def _require(spark: SparkSession, table: str) -> StructType:
    if not spark.catalog.tableExists(table.replace("`", "")):
        raise TableNotFound(f"table {table} does not exist")
    return spark.table(table).schema


def _bind(df: DataFrame, target: StructType) -> DataFrame:
    """Bind columns by position; their types must already match the target."""
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{len(df.columns)} columns given, target has {len(target.fields)}")
    for got, want in zip(df.schema.fields, target.fields):
        if got.dataType != want.dataType:
            raise TypeError(f"column {got.name} is {got.dataType.simpleString()}, "
                            f"target column {want.name} is {want.dataType.simpleString()}")
    return df.toDF(*[f.name for f in target.fields])


def write_table(df: DataFrame, table: str, mode: str = "append") -> int:
    """Append to or replace the rows of an existing table; returns the rows written.

    Columns bind by position. ``truncate`` writes the new rows to a fresh folder and
    then points the table at it, so a failure at any point leaves the old rows.
    """
    check_mode(mode)
    spark = df.sparkSession
    bound = _bind(df, _require(spark, table))
    counter = Observation()
    observed = bound.observe(counter, F.count(F.lit(1)).alias("rows"))
    if mode == "append":
        observed.write.insertInto(table)
    else:
        _replace(observed, table)
    return int(counter.get["rows"])


def read_page(df: DataFrame, key: str, after=None, size: int = 100) -> DataFrame:
    """The ``size`` rows with the smallest ``key`` greater than ``after`` (all when None).

    ``key`` must be unique and non-NULL, so pages are repeatable.
    """
    if after is not None:
        df = df.where(F.col(key) > F.lit(after))
    return df.orderBy(F.col(key)).limit(size)


def walk_pages(df: DataFrame, key: str, size: int = 100) -> DataFrame:
    """Every row with its 1-based page number when read ``size`` rows at a time in key order.

    Equivalent to reading page after page, each starting after the last key of the
    previous one; computed as one distributed ranking instead of a loop of queries.
    """
    ranked = global_positions(df, key, "_pos")
    return ranked.withColumn("page", (F.floor((F.col("_pos") - 1) / F.lit(size)) + 1).cast("int")).drop("_pos")
