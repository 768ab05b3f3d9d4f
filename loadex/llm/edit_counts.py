"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves of about ``LEAF_PIECES`` words at places where the tokenizer always starts a new
word: a space with something other than white space behind it. A segment tree over the leaves holds the
token counts; its root is the count of the text. An edit changes the leaves it touches. It can also undo
the cut in front of a leaf whose first two characters it changes, so the leaf before then counts as touched.
Only touched leaves are encoded again, and the sums above them are corrected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from loadex.llm import text as T
from loadex.llm.pieces import PieceEncoder, encoder

LEAF_PIECES = 64
_BATCH_BYTES = 1 << 20

TREE_FIELDS = [StructField("leaf_starts", ArrayType(LongType())), StructField("token_tree", ArrayType(LongType()))]
EDIT_FIELDS = [*TREE_FIELDS, StructField("n_tokens", LongType()), StructField("n_encoded_chars", LongType())]


def _leaves(text: str, pieces: PieceEncoder) -> tuple[list[int], list[int]]:
    """Start and token count of every leaf of a text."""
    parts = pieces.cut(text)
    ids = pieces.learn([parts])
    counts = np.array([len(ids[part]) // 4 for part in parts])
    lengths = np.array([len(part[0]) if isinstance(part, tuple) else len(part) + 1 for part in parts])
    firsts = np.arange(0, len(parts), LEAF_PIECES)
    starts = np.append(0, np.cumsum(lengths))[firsts]
    return starts.tolist(), np.add.reduceat(counts, firsts).tolist()


def _tree(counts: list[int]) -> list[int]:
    """The tree as an array: node i sums nodes 2i and 2i+1, the leaves fill the second half."""
    tree = [0] * len(counts) + counts
    for node in range(len(counts) - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _set_leaf(tree: list[int], leaf: int, count: int) -> None:
    node = len(tree) // 2 + leaf
    change = count - tree[node]
    while node and change:
        tree[node] += change
        node //= 2


def total(tree: list[int]) -> int:
    """The token count of a text, from its tree."""
    return tree[1]


def apply_edits(text: str, starts: list[int], tree: list[int], edits: list[tuple[int, int, str]],
                pieces: PieceEncoder) -> tuple[str, list[int], list[int], int]:
    """The text after the edits with its corrected leaves and tree, and how many characters were encoded.

    An edit replaces characters ``start`` to before ``end`` of the original text. Edits apply in order of
    their start; one that begins inside an earlier one begins where that ends, and positions beyond the
    text mean its end. Touched leaves become one leaf, the others in their run become empty.
    """
    bounds = [*starts, len(text)]
    parts, new_lengths = [], np.diff(bounds).tolist()
    runs: list[list] = []  # first leaf, last leaf, edits
    place = 0
    for start, end, replacement in sorted(edits, key=lambda edit: edit[:2]):
        start = min(max(start, place), len(text))
        end = place = min(max(end, start), len(text))
        first = max(0, int(np.searchsorted(starts, start, "right")) - 1)
        while first and start < bounds[first] + 2:
            first -= 1
        last = max(first, int(np.searchsorted(starts, end, "right")) - 1)
        # a leaf that loses or changes one of its first two characters belongs to the run as well
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(last, runs[-1][1])
            runs[-1][2].append((start, end, replacement))
        else:
            runs.append([first, last, [(start, end, replacement)]])
    tree, encoded, copied = list(tree), 0, 0
    for first, last, changes in runs:
        region, at = [], bounds[first]
        for start, end, replacement in changes:
            region += [text[at:start], replacement]
            at = end
        region = "".join([*region, text[at:bounds[last + 1]]])
        cut = pieces.cut(region)
        ids = pieces.learn([cut])
        encoded += len(region)
        _set_leaf(tree, first, sum(len(ids[part]) for part in cut) // 4)
        for leaf in range(first + 1, last + 1):
            _set_leaf(tree, leaf, 0)
        new_lengths[first:last + 1] = [len(region)] + [0] * (last - first)
        parts += [text[copied:bounds[first]], region]
        copied = bounds[last + 1]
    return "".join([*parts, text[copied:]]), np.cumsum([0, *new_lengths[:-1]]).tolist(), tree, encoded


def _rows(df: DataFrame, fields: list[StructField], text: str, used: list[str], work) -> DataFrame:
    """``df`` with the columns that ``work`` returns for each row's text and used columns."""
    names = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, _BATCH_BYTES * len(batch) // max(1, batch.nbytes))
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                inputs = [part.column(part.schema.get_field_index(n)).to_pylist() for n in [text, *used]]
                results = list(zip(*[work(*row) for row in zip(*inputs)]))
                kinds = [pa.list_(pa.int64()) if isinstance(f.dataType, ArrayType)
                         else pa.string() if isinstance(f.dataType, StringType) else pa.int64() for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index(f.name)) for f in kept]
                    + [pa.array(column, kind) for column, kind in zip(results, kinds)], names=[f.name for f in kept + fields])

    return df.mapInArrow(run, StructType(kept + fields))


def build_trees(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``leaf_starts`` and ``token_tree``, the state to keep for later edits. A null text is empty."""
    def build(value: str | None) -> tuple[list[int], list[int]]:
        starts, counts = _leaves(value or "", encoder(tokenizer))
        return starts, _tree(counts)

    return _rows(T.without(docs, [f.name for f in TREE_FIELDS]), TREE_FIELDS, text, [], build)


def recount(trees: DataFrame, tokenizer: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """Apply each row's ``edits`` (an array of ``start``, ``end``, ``replacement``) to its text and tree.

    Returns the rows with the new text, ``leaf_starts`` and ``token_tree``, and with ``n_tokens`` and
    ``n_encoded_chars``, the characters that had to be encoded again. Null edits are none; a null text is empty.
    """
    def edit(value: str | None, starts: list[int], tree: list[int], changes: list[dict] | None) -> tuple:
        listed = [(c["start"] or 0, c["end"] or 0, c["replacement"] or "") for c in changes or [] if c]
        value, starts, tree, encoded = apply_edits(value or "", starts, tree, listed, encoder(tokenizer))
        return value, starts, tree, total(tree), encoded

    trees = T.without(trees, ["n_tokens", "n_encoded_chars"])
    return _rows(trees, [StructField(text, StringType()), *EDIT_FIELDS], text, ["leaf_starts", "token_tree", edits], edit)
