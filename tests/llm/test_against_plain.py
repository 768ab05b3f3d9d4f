"""Corpus queries over a small copy of the tables against plain-Python versions, and operators on awkward tables."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadex.llm import chat_views, contamination, edit_counts, near_duplicates, page_text, quality_rules
from loadex.llm import resampling, secret_scan, source_mixing, token_shards
from loadex.llm.pieces import tokenizer_file
from loadex.sources.datasets import load

WORD = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [(r.doc_id, r.text or "") for r in load(spark, odd, "documents").select("doc_id", "text").collect()]


def same(got, want):
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_token_shards_hold_every_id(spark, odd, texts):
    tokenizer, start, want = Tokenizer.from_file(tokenizer_file()), 0, []
    for doc_id, text in sorted(texts, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    same(token_shards.corpus_tokens(spark, odd), want)


def test_quality_measurements(spark, odd, texts):
    want = []
    for doc_id, text in texts:
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines),
                     len(repeated), failed))
    found = quality_rules.document_quality(spark, odd)
    same(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), want)
    assert found.where("base_failed AND kept").isEmpty()


def test_known_forms_of_secrets(spark, odd, texts):
    forms = [("assign", re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"), 8, 2),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), 16, 0), ("hex", re.compile(r"[0-9a-f]+"), 32, 0)]
    want = []
    for doc_id, text in texts:
        spans = sorted((m.start(), rank, kind, m.end()) for rank, (kind, form, least, group) in enumerate(forms)
                       for m in form.finditer(text) if len(m[group]) >= least)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        want.append((doc_id, *[sum(kind == k for _, _, k, _ in spans) for kind, *_ in forms], hashlib.sha256(listed.encode()).hexdigest()))
    same(secret_scan.document_secrets(spark, odd).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"), want)


def test_benchmark_passages(spark, odd, texts):
    def words(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-/:-`{-\x7f]+", lower)

    windows = {}
    for row in load(spark, odd, "benchmark").collect():
        item = words(row.text)
        for i in range(max(1, len(item) - 12) if item else 0):
            windows.setdefault(tuple(item[i:i + 13]), set()).add(str(row.item_id))
    lengths, want = {len(window) for window in windows}, []
    for doc_id, text in texts:
        said, hit, items = words(text), set(), set()
        for size in lengths:
            for i in range(len(said) - size + 1):
                if found := windows.get(tuple(said[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want.append((doc_id, len(said), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                     len(hit) > 0 and 20 * len(hit) >= len(said)))
    same(contamination.benchmark_contamination(spark, odd).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"), want)


def test_similar_texts_share_a_class(spark):
    rng = random.Random(8)
    texts = []
    for group in range(60):
        base = [f"g{group}w{rng.randrange(400)}" for _ in range(rng.choice([30, 45, 80, 300]))]
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10 ** 6)}"
            texts.append(copy)
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    of = {r.doc_id: r.class_id for r in classes.collect()}
    shingles = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    alike = {}
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shared := len(shingles[a] & shingles[b]):
            alike[a, b] = shared / (len(shingles[a]) + len(shingles[b]) - shared)
    near = [pair for pair, similarity in alike.items() if similarity >= 0.8]
    assert len(near) > 100 and all(of[a] == of[b] for a, b in near)
    # links of similar texts connect every class
    for class_id in set(of.values()):
        members = {doc for doc, found in of.items() if found == class_id}
        reached, waiting = {class_id}, [class_id]
        while waiting:
            at = waiting.pop()
            new = {b if a == at else a for a, b in near if at in (a, b)} - reached
            reached |= new
            waiting += new
        assert reached == members


def test_mixed_order_is_the_same_for_any_chunk_size(spark, odd):
    docs = load(spark, odd, "documents")
    orders = [source_mixing.mix(docs, chunk_rows=rows).select("doc_id", "slot", "place") for rows in (7, 50_000)]
    assert orders[0].exceptAll(orders[1]).isEmpty() and orders[1].exceptAll(orders[0]).isEmpty()


def test_headings_beside_varying_text_stay_in_articles(spark):
    page = ("<article><h1>Title {0}</h1><p>By our staff</p><p>A story about {0}</p><div><h2>Background</h2><p>More on {0}</p></div>"
            "<div class=more><p>Read on</p><ul><li>our site</li></ul></div></article>")
    rows = [(i, "http://a.example/1", page.format(i)) for i in range(4)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    same(got.select("page_id", "text"), [(i, f"Title {i}\nBy our staff\nA story about {i}\nBackground\nMore on {i}") for i in range(4)])


def test_long_strings_are_scanned_in_one_pass(spark):
    # made-up keys and a made-up encoded image
    rng = random.Random(2)
    image = "".join(rng.choices("ABCDEFGHIJabcdefghij0123456789+/", k=100_000))
    rows = [(1, f"data {image} end"), (2, "token=abcdefgh12 " * 5000)]
    got = {r.doc_id: r.secrets for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in got[1]] == [("entropy", 5, 100_005)]
    assert [(s.start, s.end) for s in got[2]] == [(17 * i, 17 * i + 16) for i in range(5000)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.find_secrets(docs).count() == 0
    trees = edit_counts.build_trees(docs, tokenizer_file())
    edits = F.array().cast("array<struct<start:int,end:int,replacement:string>>")
    assert edit_counts.recount(trees.withColumn("edits", edits), tokenizer_file()).count() == 0
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert chat_views.speaker_views(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_columns_with_names_used_inside(spark):
    docs = spark.createDataFrame([(1, "some words", 7, 8, 9), (2, None, 7, 8, 9)], "doc_id long, text string, text_id int, good_id int, noise int")
    classes = near_duplicates.near_duplicate_classes(docs)
    assert classes.select(docs.columns).exceptAll(docs).isEmpty() and classes.count() == 2
    sample = resampling.resample(docs, docs.where("doc_id = 1").select("doc_id"), count=2)
    assert sample.select(docs.columns).exceptAll(docs).isEmpty() and sample.count() == 2
