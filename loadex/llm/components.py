"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadex.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``, longs).

    Each round points all neighbours of a node that are larger than it to the smallest one (a large star), then
    the node and its smaller neighbours (a small star). This halves distances until every component is one star. Only
    pairs of numbers are shuffled, and a node with very many neighbours is reduced to its minimum before.
    """
    state = scratch.keep(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    mark = _mark(state)
    while True:
        both = state.unionByName(state.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("_min"))
        least = least.select(F.col("node").alias("_of"), F.least("_min", "node").alias("_least"))
        # a link is stored once, from the larger node: its smaller end tells it the least neighbour it knows
        large = (state.join(least, F.col("low") == F.col("_of")).select("node", F.col("_least").alias("low")).distinct())
        small = large.groupBy("node").agg(F.min("low").alias("_least"))
        state = scratch.keep(
            large.join(small, "node").select(F.when(F.col("low") == F.col("_least"), F.col("node")).otherwise(F.col("low")).alias("node"),
                                             F.col("_least").alias("low")).where("node != low").distinct())
        new = _mark(state)
        if new == mark:
            return state.select("node", F.col("low").alias("component")).unionByName(
                state.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        mark = new


def _mark(state: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(state.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, low))"), F.expr("bit_xor(xxhash64(low, node, 1))")).first())
