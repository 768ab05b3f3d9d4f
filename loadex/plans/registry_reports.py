"""Header registry lookups and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.operators.registry import lookup_header
from loadex.sources.datasets import load

SAMPLE_EXTRACT_NAME = "losses"


def header_lookup(spark: SparkSession, data_dir: str, name: str = SAMPLE_EXTRACT_NAME) -> DataFrame:
    """The export header registered under ``name`` (smallest non-NULL header)."""
    return lookup_header(load(spark, data_dir, "header_registry"), name)


def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names with several distinct headers, and the one an extract would use."""
    reg = load(spark, data_dir, "header_registry")
    return (reg.groupBy("extract_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("header").alias("headers"),
        F.min("header").alias("chosen"))
        .where(F.col("headers") >= 2))


def header_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field count of each registered header against the loss-event table's width."""
    reg = load(spark, data_dir, "header_registry").select("extract_name", "header").distinct()
    width = len(load(spark, data_dir, "loss_events").columns)
    fields = (F.length("header") - F.length(F.replace(F.col("header"), F.lit(","), F.lit(""))) + 1).cast("int")
    return reg.select("extract_name", "header", fields.alias("fields"),
                      (fields == F.lit(width)).alias("fits"))


REGISTRY_DUPLICATES_SQL = """
SELECT extract_name, count(*) AS rows, count(DISTINCT header) AS headers, min(header COLLATE "C") AS chosen
FROM header_registry GROUP BY extract_name HAVING count(DISTINCT header) >= 2
"""

HEADER_WIDTH_CHECK_SQL = """
SELECT extract_name, header,
       CAST(length(header) - length(replace(header, ',', '')) + 1 AS INTEGER) AS fields,
       CAST(length(header) - length(replace(header, ',', '')) + 1 AS INTEGER) = 4 AS fits
FROM (SELECT DISTINCT extract_name, header FROM header_registry)
"""

HEADER_LOOKUP_SQL = """
SELECT min(header COLLATE "C") AS header FROM header_registry
WHERE extract_name = 'losses' AND header IS NOT NULL HAVING min(header) IS NOT NULL
"""
