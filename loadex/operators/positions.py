"""Positions of rows within a group, computed without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadex.operators.joins import broadcast_if_small
from loadex.session import scratch_root

# Rows per chunk of the ordering key; a chunk is the unit one task numbers.
DEFAULT_CHUNK = 1 << 16


def positions_within(df: DataFrame, group: str, order: str, out: str = "pos",
                     chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``group`` ordered by ``order``.

    ``order`` is a numeric key unique within a group. Rows are numbered inside
    chunks of the key range (bounded size even when one group holds a large share of
    all rows); a small table of chunk sizes gives each chunk its offset.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    local = Window.partitionBy(group, "_chunk").orderBy(order)
    numbered = keyed.withColumn("_local", F.row_number().over(local))
    sizes = keyed.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(broadcast_if_small(offsets), [group, "_chunk"])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_chunk", "_local", "_offset"))


def global_positions(df: DataFrame, order: str, out: str = "pos") -> DataFrame:
    """Add ``out``, the 1-based position of each row over the whole table ordered by ``order``.

    The table is range-partitioned on the key; each partition numbers its own rows
    and a small table of partition sizes gives the offsets, so no task sees all rows.
    """
    scratch_root(df.sparkSession)
    # offsets and rows must see the same partitions, so they are fixed once
    ranged = df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part").orderBy(order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # one row per range partition
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
