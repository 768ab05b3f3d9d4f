"""Interleave sources so that every stretch of the corpus has the target mixture.

Each source is cut into blocks of equal text. A source with the share s of a cycle of D slots gets its
k-th block (from 0) released at slot k*D/s, rounded down, and due by slot (k+1)*D/s, rounded up. Filling each slot with
the released block that is due first meets every due time. So at any slot a source is less than one block
away from its target. The cycle is computed once and repeats; rows only look up their slot.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadex.llm import text as T
from loadex.sources.datasets import load

# Characters of text in a block.
BLOCK_CHARS = 50_000
# Slots in a cycle: weights are rounded to this many parts.
CYCLE_SLOTS = 1000
# Rows numbered together; larger sources are numbered in several chunks.
CHUNK_ROWS = 10_000

Weights = dict[str | None, float]


def shares(weights: Weights, slots: int = CYCLE_SLOTS) -> dict[str | None, int]:
    """Whole slots of a cycle for each source, at least one, by largest remainder. More sources than slots lengthen the cycle."""
    slots = max(slots, 2 * len(weights))
    total = sum(weights.values())
    spare = slots - len(weights)
    exact = {source: max(0.0, weight / total * slots - 1) for source, weight in weights.items()}
    scale = spare / (sum(exact.values()) or 1)
    out = {source: 1 + int(part * scale) for source, part in exact.items()}
    rest = sorted(exact, key=lambda s: (-(exact[s] * scale % 1), str(s)))
    for source in rest[:slots - sum(out.values())]:
        out[source] += 1
    return out


def cycle(parts: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """The schedule of one cycle as (source, number of its block in the cycle, slot)."""
    slots = sum(parts.values())
    names = sorted(parts, key=lambda s: (s is not None, s))
    waiting = [(0, rank, 0) for rank in range(len(names))]
    ready: list[tuple[int, int, int]] = []
    heapq.heapify(waiting)
    out = []
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, rank, nth = heapq.heappop(waiting)
            heapq.heappush(ready, (math.ceil((nth + 1) * slots / parts[names[rank]]), rank, nth))
        _, rank, nth = heapq.heappop(ready)
        out.append((names[rank], nth, slot))
        if nth + 1 < parts[names[rank]]:
            heapq.heappush(waiting, ((nth + 1) * slots // parts[names[rank]], rank, nth + 1))
    return out


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> dict[str | None, tuple[int, int]]:
    """Rows and characters of every source."""
    rows = docs.groupBy(source).agg(F.count(F.lit(1)), F.sum(F.coalesce(F.length(text), F.lit(0)) + 1)).collect()
    return {row[0]: (row[1], row[2]) for row in rows}


def softened(sizes: dict[str | None, tuple[int, int]], power: float = 0.5) -> Weights:
    """Target weights that follow the sources' sizes to a power below one, so small sources gain and large ones lose."""
    return {source: chars ** power for source, (_, chars) in sizes.items()}


def mix(docs: DataFrame, weights: Weights | None = None, source: str = "source", text: str = "text", doc_id: str = "doc_id",
        block_chars: int = BLOCK_CHARS, slots: int = CYCLE_SLOTS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``docs`` with ``block`` (of its source), ``slot`` and ``place`` (characters of its source before it).

    Read in order of ``slot``, then ``place``, the corpus has the target mixture until a source runs out; after
    that the slots of that source stay empty and the others keep their proportions. Inside a source, documents
    stand in the order of a hash of their id. Every row is kept. A null source is a source of its own, a null
    text is empty, and a source without a positive weight gets one slot of a cycle. Default weights: ``softened``.
    """
    docs = T.without(docs, ["block", "slot", "place"])
    sizes = source_sizes(docs, source, text)
    given = softened(sizes) if weights is None else {s: max(0.0, weights.get(s) or 0.0) for s in sizes}
    parts = shares(given if sum(given.values()) else dict.fromkeys(sizes, 1.0), slots) if sizes else {}
    chunks = max(1, *[math.ceil(rows / chunk_rows) for rows, _ in sizes.values()], 1)

    key = F.xxhash64(doc_id, F.lit(7))
    # chunks are ranges of the hash, so their number doesn't change the order
    chunk = F.floor((key.cast("double") / float(1 << 64) + 0.5) * chunks)
    rows = docs.withColumns({"_key": key, "_chunk": chunk, "_source": F.col(f"`{source}`"),
                             "_size": F.coalesce(F.length(text), F.lit(0)).cast("long") + 1})
    ahead = Window.partitionBy("_source", "_chunk").orderBy("_key", F.xxhash64(text)).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_of").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(F.col("_source").alias("_of"), F.col("_chunk").alias("_part")).agg(F.sum("_size").alias("_sum"))
               .select("_of", "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    placed = (rows.withColumn("_ahead", F.coalesce(F.sum("_size").over(ahead), F.lit(0)))
              .join(offsets, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_chunk") == F.col("_part")))
              .withColumn("place", F.col("_offset") + F.col("_ahead"))
              .withColumn("block", F.floor(F.col("place") / block_chars)))

    listed = json.dumps([{"_name": s, "_nth": nth, "_slot": slot, "_share": parts[s]} for s, nth, slot in cycle(parts)])
    kind = docs.schema[source].dataType.simpleString()
    schedule = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(listed), f"array<struct<_name:{kind},_nth:bigint,_slot:bigint,_share:bigint>>")))
    per_source = schedule.where("_nth = 0").select(F.col("_name").alias("_owner"), F.col("_share").alias("_parts"))
    # both lists are bounded by the slots of a cycle
    return (placed.join(F.broadcast(per_source), F.col("_source").eqNullSafe(F.col("_owner")))
            .join(F.broadcast(schedule), F.col("_source").eqNullSafe(F.col("_name")) & (F.col("block") % F.col("_parts") == F.col("_nth")))
            .withColumn("slot", F.floor(F.col("block") / F.col("_parts")) * F.lit(sum(parts.values())) + F.col("_slot"))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "block", "slot", "place"))


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a corpus mixed to softened source weights."""
    return mix(load(spark, data_dir, "documents").select("doc_id", "source", "text")).select("doc_id", "source", "block", "slot", "place")
