"""Reports over whole upload files given as rows (file_path, content, modified_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.operators import bulk as B
from loadex.sources.datasets import load


def _parsed(spark: SparkSession, data_dir: str) -> B.ParsedFiles:
    files = load(spark, data_dir, "bulk_files")
    return B.parse_files(files, B.header_flag_by_folder(F.col("file_path")))


def bulk_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload file: characters, data records, empty content and parse failure."""
    return _parsed(spark, data_dir).per_file.select("file_path", "chars", "records", "empty", "malformed")


def bulk_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of file time: files, well-formed files and the records they load."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / F.lit(86400)).cast("int"))
    files = load(spark, data_dir, "bulk_files").select("file_path", "modified_at")
    per_file = _parsed(spark, data_dir).per_file.join(files, "file_path")
    return per_file.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(~F.col("malformed"), 1)).alias("loaded_files"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("rows"))


def bulk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the well-formed upload files, with their file path."""
    return _parsed(spark, data_dir).loaded_rows()
