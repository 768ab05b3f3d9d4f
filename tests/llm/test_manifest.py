"""The manifest against trees built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loadex.llm import manifest


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def written(values):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_tree(leaves):
    """The root, and for each leaf the siblings left and right of its way up."""
    nodes, proofs, below = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(nodes[i] for i in run) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_plain_trees(spark, levels):
    sizes = {None: 9, "": 1, "a": 65, "b": 513, "é": 8}
    rows = [(i * 7 % 1000 if i % 50 else None, lang, f"text {i % 90}") for lang, size in sizes.items() for i in range(size)]
    rows += [(3, "a", None), (5, "b", "twice"), (5, "b", "twice")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit("?"))
    leaf = manifest.row_digest([F.col("doc_id"), F.col("lang"), F.col("text")])
    got = manifest.manifest(table.repartition(5), leaf, "doc_id", "lang", keep=["text"], levels=levels)

    trees = {lang: sorted((doc_id if doc_id is not None else -1, written(row), row) for row in rows for doc_id in row[:1] if row[1] == lang)
             for lang in sizes}
    built = {lang: plain_tree([leaf for _, leaf, _ in tree]) for lang, tree in trees.items()}
    root, tops = plain_tree([built[lang][0] for lang in sizes])
    want = [(doc_id, lang, text, leaf, built[lang][0], root, proof + top) for lang, top in zip(sizes, tops)
            for (_, leaf, (doc_id, _, text)), proof in zip(trees[lang], built[lang][1])]
    rows = got.withColumn("same", manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert all(r.same for r in rows)
    have = [(r.doc_id, r.lang, r.text, r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in rows]
    assert sorted(have, key=repr) == sorted(want, key=repr)


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(None, None)], "doc_id long, lang string")
    row = manifest.manifest(table, manifest.row_digest([F.col("doc_id")]), "doc_id", "lang").first()
    assert row.leaf == row.subroot == row.root == digest("-") and row.proof == []
    assert manifest.manifest(table.limit(0), F.lit("x"), "doc_id", "lang").count() == 0
