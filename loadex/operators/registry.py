"""The header registry: named literal header lines for exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_header(registry: DataFrame, name: str) -> DataFrame:
    """One row ``header``: the smallest non-NULL header registered under exactly ``name``.

    The name is compared as a bound value, never spliced into SQL; no matching row
    with a header gives an empty result. Columns are taken by position: the first is
    the name, the second the header.
    """
    key, header = registry.columns[0], registry.columns[1]
    matches = registry.where((F.col(key) == F.lit(name)) & F.col(header).isNotNull())
    return matches.agg(F.min(header).alias("header")).where(F.col("header").isNotNull())
