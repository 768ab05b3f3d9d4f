"""Joins against small lookup tables, broadcast only after their size is measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from loadex.session import scratch_root

# Largest measured size (bytes) of a side that is broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_FIXED_WIDTH = 16


def measured_bytes(df: DataFrame) -> int:
    """Run one aggregation over ``df`` and return an upper estimate of its size in bytes."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fixed = 0
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            aggs.append(F.sum(F.coalesce(F.octet_length(c), F.lit(0))))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            # nested values: their JSON text, longer than their binary form
            aggs.append(F.sum(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))))
        else:
            fixed += _FIXED_WIDTH
    row = df.agg(*aggs).first()
    rows = row[0]
    var = sum(v or 0 for v in row[1:])
    return rows * (fixed + 24) + var


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its measured size is within ``max_bytes``.

    The side is checkpointed first: measuring and joining it compute it once, and no cached
    plan is left behind that a later read of the same folder would match.
    Beyond the bound the plain DataFrame is returned and the join shuffles, with
    adaptive execution splitting skewed partitions.
    """
    limit = DEFAULT_BROADCAST_BYTES if max_bytes is None else max_bytes
    scratch_root(df.sparkSession)
    df = df.checkpoint()
    if measured_bytes(df) <= limit:
        return F.broadcast(df)
    return df
