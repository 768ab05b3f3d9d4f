"""Table reads and maintenance: scans, pages, page walks and in-place deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.session import Workspace
from loadex.sources import pages as PG
from loadex.sources import tables as TB
from loadex.sources.datasets import load

PAGE_SIZE = 100


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the stored loss-event table."""
    return load(spark, data_dir, "loss_events")


def table_page(spark: SparkSession, data_dir: str, after: str | None = None) -> DataFrame:
    """One page of upload files in file-path order, starting after ``after``.

    Without ``after`` the sample page is the second one: it starts after the 100th
    smallest path, found as the last key of the first page.
    """
    files = load(spark, data_dir, "bulk_files").select("file_path", "modified_at")
    if after is None:
        first = TB.read_page(files, "file_path", None, PAGE_SIZE).agg(F.max("file_path").alias("k")).first()
        after = first["k"]
    return TB.read_page(files, "file_path", after, PAGE_SIZE)


def table_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload file with the page it falls on when read 100 paths at a time."""
    files = load(spark, data_dir, "bulk_files").select("file_path")
    return TB.walk_pages(files, "file_path", PAGE_SIZE).select("page", "file_path")


def last_upload_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last page of upload files in file-path order: the files are stored for paging, then only that page is read."""
    path = Workspace(spark, "uploadpages").path("pages")
    PG.store_pages(load(spark, data_dir, "bulk_files").select("file_path", "modified_at"), path, "file_path")
    return PG.numbered_page(spark, path, PG.count_pages(spark, path, PAGE_SIZE), PAGE_SIZE)


def dedup_table(spark: SparkSession, table: str) -> int:
    """Replace a table's rows by its distinct rows; the old rows survive a failure."""
    rows = spark.table(table)
    return TB.write_table(rows.distinct(), table, "truncate")


TABLE_SCAN_SQL = "SELECT event_id, event_desc, event_type, event_loss_amt FROM loss_events"

TABLE_PAGE_SQL = """
SELECT file_path, modified_at FROM bulk_files
ORDER BY file_path COLLATE "C" LIMIT 100 OFFSET 100
"""

TABLE_PAGE_WALK_SQL = """
SELECT CAST((row_number() OVER (ORDER BY file_path COLLATE "C") - 1) // 100 + 1 AS INTEGER) AS page, file_path
FROM bulk_files
"""

LAST_UPLOAD_PAGE_SQL = """
SELECT file_path, modified_at FROM bulk_files
ORDER BY file_path COLLATE "C" OFFSET (SELECT (count(*) - 1) // 100 * 100 FROM bulk_files)
"""
