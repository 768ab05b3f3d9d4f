"""Periodic runs against a search of every period at every place."""

import random

import pytest
from pyspark.sql import functions as F

from loadex.llm import word_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words, so that runs touch, overlap and nest, and some with one long loop."""
    rng = random.Random(5)
    few = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    looped = []
    for _ in range(40):
        loop = [f"w{rng.randrange(1000)}" for _ in range(rng.randrange(1, 90))]
        before = [f"v{i}" for i in range(rng.randrange(200))]
        looped.append(" \t".join(before + (loop * 9)[:len(loop) * 4 + rng.randrange(len(loop))] + before[:30]))
    return few + looped + ["", " \n ", "a", "é é é é é é", " ".join(["la"] * 5000), looped[0], looped[0], None]


def test_runs_equal_those_of_a_full_search(spark, texts):
    rows = [(i if i % 7 else None, text, "?", "?") for i, text in enumerate(texts)]
    got = word_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, text_key string"))
    assert sorted(got.columns) == ["collapsed", "doc_id", "runs", "text", "text_key"]
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        want.append((doc_id, text, [(s, n, p) for s, p, n in runs], collapsed(words, runs)))
    have = [(r.doc_id, r.text, [tuple(run) for run in r.runs], r.collapsed) for r in got.collect()]
    assert sorted(have, key=repr) == sorted(want, key=repr)
    assert sum(len(runs) > 0 for *_, runs, _ in want) > 90


def test_strongest_run_is_the_first_of_equals(spark):
    runs = [[(9, 8, 2), (20, 12, 3), (40, 15, 4)], [(0, 9, 2), (5, 100_000_001, 25_000_000)], []]
    table = spark.createDataFrame([(r,) for r in runs], f"runs {word_runs.RUNS}")
    assert [tuple(r[0]) if r[0] else None for r in table.select(word_runs.strongest(F.col("runs"))).collect()] == [(9, 8, 2), (0, 9, 2), None]


def test_no_texts(spark):
    assert word_runs.periodic_runs(spark.createDataFrame([], "text string")).count() == 0
