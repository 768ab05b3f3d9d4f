"""SQL over registered tables, with named parameters bound as values, and column listings."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession


def register(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make each DataFrame visible to SQL under its name, for this session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query(spark: SparkSession, sql: str, params: dict[str, Any] | None = None) -> DataFrame:
    """Run Spark SQL. Parameters are written ``:name`` in the text and bound as typed values,
    never pasted into it; a table name can be bound with ``IDENTIFIER(:name)``."""
    if params:
        return spark.sql(sql, args=params)
    return spark.sql(sql)


def distinct_values(df: DataFrame, column: str, where: Column | str | None = None) -> DataFrame:
    """Distinct values of one column (NULL once if present), optionally under a filter."""
    if where is not None:
        df = df.where(where)
    return df.select(column).distinct()
