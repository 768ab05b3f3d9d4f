"""Merkle manifest of a dataset: a digest per row, a tree of digests per group, one root, and a proof for each row.

The trees are computed by time-forward processing. Every node has a label, its level and its number on it, so that
children come before their parents. Digests are messages to the parent's label. A priority queue hands each node its
children's digests when its label is reached, and a second sweep in falling order hands the siblings on every way to
the root down to the rows. A task sweeps a block of ``FAN_OUT ** LEVELS`` neighbouring nodes; messages that leave the
block go through Spark's shuffle, which sorts and stores them outside memory. So no task holds a whole tree, and the
number of passes grows with the logarithm of the rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadex.llm.scratch import Scratch
from loadex.operators.joins import broadcast_if_small

FAN_OUT = 8
# Levels of a tree that one task climbs at a time.
LEVELS = 4

_SIBLINGS = "array<struct<left: string, right: string>>"


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 over the values as text, each written as ``-`` if null, else as its length in bytes, ``:`` and the value."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda below, level: F.sha2(F.concat(level.left, below, level.right), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof in one text, level by level from the row upwards, and left to right on each."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level.left, level.right)), "")


def manifest(rows: DataFrame, digest: Column, order: str, group: str, keep: Iterable[str] = (),
             levels: int = LEVELS) -> DataFrame:
    """Digests and proofs of all ``rows``: ``order``, ``group``, the columns in ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    In each group the leaves stand in rising ``order``, nulls first; leaves with equal keys stand in the order of their
    digests. Every ``FAN_OUT`` neighbours have a common parent, until one node remains: the subroot. A last single node
    has a parent too, but the leaf of a group of one is its subroot. The subroots, ordered by group with the null group
    first, form the tree of the root in the same way. ``proof`` lists the siblings left and right of the way to the root.
    Equal rows are leaves of their own. ``levels`` sets the size of a block and changes no result. An empty table has an empty manifest.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    kept = [F.col(f"`{name}`").alias(f"keep_{i}") for i, name in enumerate([order, group, *keep])]
    # a null group is the empty name, and any other begins with a sign
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = scratch.keep(rows.select(*kept, tree.alias("tree"), digest.alias("digest"), F.monotonically_increasing_id().alias("row")))
    nodes = _ascend(_numbered(leaves, ["keep_0", "digest", "row"], scratch), levels, scratch)

    subroots = nodes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    above = _ascend(_numbered(subroots, ["name"], scratch), levels, scratch)
    root = above[-1].select("tree", "place", F.array().cast(_SIBLINGS).alias("proof"), F.col("digest").alias("root"))
    proven = scratch.keep(_descend(above, root, levels))
    tops = proven.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "root", F.col("digest").alias("subroot"))
    names = [order, group, *keep]
    return _descend(nodes, tops, levels).select(*[F.col(f"keep_{i}").alias(name) for i, name in enumerate(names)],
                                         F.col("digest").alias("leaf"), "subroot", "root", "proof")


def _numbered(nodes: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """Add ``place``, the number of each node in its ``tree`` from 0 on, and ``size``, the number of nodes there.

    Rows are sorted over the whole table, so a tree may span many tasks; what each task holds of a tree is counted,
    which gives one small row per task and tree.
    """
    order = ["tree", *order]
    ranged = scratch.keep(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    parts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("size"))
    return (ranged.join(broadcast_if_small(parts), ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"place div {FAN_OUT ** levels}").alias("block"))


def _ascend(nodes: DataFrame, levels: int, scratch: Scratch) -> list[DataFrame]:
    """``nodes`` and the roots of their blocks, of those roots' blocks, and so on until each tree has one node."""
    block = FAN_OUT ** levels

    def root(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        size = nodes["size"][0].as_py()
        digest, _ = climb(nodes["digest"].to_pylist(), _height(size, levels))
        return pa.table({"tree": nodes["tree"][:1], "size": pa.array([-(-size // block)]),
                         "place": pa.array([nodes["place"][0].as_py() // block]), "digest": [digest]})

    found = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        lower = found[-1].select("tree", "size", "place", "digest")
        found.append(scratch.keep(_blocks(lower, levels).applyInArrow(root, "tree string, size long, place long, digest string")))
        if largest <= block:
            return found
        largest = -(-largest // block)


def _descend(found: list[DataFrame], proven: DataFrame, levels: int) -> DataFrame:
    """The lowest table of ``found`` with ``proof`` and all other columns that ``proven`` has for the uppermost."""
    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        height = _height(nodes["size"][0].as_py(), levels)
        _, received = climb(nodes["digest"].to_pylist(), height)
        for field in above.schema:
            value = above[field.name][0].as_py()
            if field.name == "proof":
                nodes = nodes.append_column(field, pa.array(hand_down(received, height, value), field.type))
            elif field.name not in ("tree", "place"):
                nodes = nodes.append_column(field, pa.array([value] * len(nodes), field.type))
        return nodes

    for nodes in reversed(found[:-1]):
        given = [field for field in proven.schema.fields if field.name not in ("tree", "place")]
        blocks = _blocks(nodes, levels).cogroup(proven.groupBy("tree", "place"))
        proven = blocks.applyInArrow(prove, StructType(nodes.schema.fields + given))
        if nodes is not found[0]:
            proven = proven.select("tree", "place", *[field.name for field in given])
    return proven


def _height(size: int, levels: int) -> int:
    """Levels to climb in a block of a tree with ``size`` nodes: all, or up to the only node of a smaller tree."""
    height = 0
    while height < levels and FAN_OUT ** height < size:
        height += 1
    return height


def climb(digests: list[str], height: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The root above neighbouring nodes, and the digests that each inner node has received."""
    queue = [(0, i, digest) for i, digest in enumerate(digests)]
    received: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] < height:
        level, number, digest = heapq.heappop(queue)
        parent = (level + 1, number // FAN_OUT)
        children = received.setdefault(parent, [])
        children.append(digest)
        # the last child has come when the next message belongs to another parent
        if not queue or (queue[0][0] + 1, queue[0][1] // FAN_OUT) != parent:
            heapq.heappush(queue, (*parent, sha256("".join(children).encode()).hexdigest()))
    return queue[0][2], received


def hand_down(received: dict[tuple[int, int], list[str]], height: int, proof: list[dict]) -> list[list[dict]]:
    """The proof of each lowest node, from the proof of the root above them."""
    queue = [(-height, 0, proof)]
    while queue[0][0] < 0:
        level, number, above = heapq.heappop(queue)
        children = received[-level, -number]
        for i in range(len(children)):
            beside = {"left": "".join(children[:i]), "right": "".join(children[i + 1:])}
            heapq.heappush(queue, (level + 1, number * FAN_OUT - i, [beside, *above]))
    return [proof for _, _, proof in sorted(queue, key=lambda message: -message[1])]
