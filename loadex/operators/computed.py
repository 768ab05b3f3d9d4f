"""Columns computed once per row, kept out of reach of predicate pushdown.

Catalyst rewrites a filter on a computed column into the column's expression and
moves it below the projection, so an expensive parse (regular expressions, JSON)
would run once in the filter and again in the projection, and once more per
reference to a shared intermediate. Columns produced by a generator are different:
a filter that reads them stays above the generator, which evaluates each expression
exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, each evaluated once per row by a one-row generator."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    kept = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(packed))
