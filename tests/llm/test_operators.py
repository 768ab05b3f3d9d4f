"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadex.llm import (chat_views, contamination, edit_counts, near_duplicates, page_text, quality_rules, resampling,
                        secret_scan, source_mixing, token_shards)
from loadex.llm.pieces import PieceEncoder, tokenizer_file
from loadex.llm.scratch import Scratch
from loadex.llm.wavelet import WaveletMatrix

DOCS = "doc_id long, text string, source string, n_words string"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null id, null and empty text, a long text, repeated rows, and a column named like a result."""
    long_text = " ".join(WORDS * 40)
    rows = [(1, "a b c d e f g h i j k", "x", "?"), (1, "a b c d e f g h i j k", "x", "?"), (2, None, "x", None), (3, "", None, "?"),
            (None, "one two\none two\none two", "y", "?"), (4, long_text, "x", "?"), (5, "  \n\t ", "y", "?"), (6, long_text + " end", "x", "?")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_rule_ledger(docs, empty):
    got = quality_rules.rule_ledger(docs).orderBy("doc_id", "text").collect()
    assert len(got) == 8 and [r.n_words for r in got] == [6, 11, 11, 0, 0, 16000, 0, 16001]
    assert got[0].n_dup_lines == 2 and got[0].n_repeat_words == 0
    assert got[5].n_repeat_words == 16000 and got[5].failures == 2
    assert quality_rules.rule_ledger(empty).count() == 0
    policy = quality_rules.BASIC
    table = {r.rule: (r.failed, r.only_this) for r in quality_rules.ablations(quality_rules.rule_ledger(docs), policy).collect()}
    assert table == {"few_words": (4, 4), "repeated_passages": (2, 2)}


def test_passages_are_found_in_one_or_many_passes(spark, docs, empty):
    items = spark.createDataFrame([(7, " ".join(WORDS[5:25])), (8, "C, D"), (None, "h i"), (9, None), (10, "..."), (7, "c d")], "item_id long, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in contamination.mark_passages(docs, items).collect()}
    assert got == {(1, 11, 4, ("7", "8")), (2, 0, 0, ()), (3, 0, 0, ()), (None, 6, 0, ()), (4, 16000, 800, ("7",)), (5, 0, 0, ()), (6, 16001, 800, ("7",))}
    many = contamination.mark_passages(docs, items, pass_bytes=1)
    assert many.exceptAll(contamination.mark_passages(docs, items)).isEmpty()
    assert contamination.mark_passages(empty, items).count() == 0
    assert contamination.mark_passages(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_wavelet_matrix_answers_like_the_sequence():
    tokens = np.random.default_rng(1).zipf(1.3, 20_000) % 5000
    built = WaveletMatrix.build(tokens, 13)
    matrix = WaveletMatrix.load(len(tokens), 13, built.planes.tobytes(), built.ranks.tobytes())
    assert (matrix.tokens() == tokens).all()
    for value in (1, 2, 77, 4999, 1 << 14):
        assert matrix.positions(value) == np.flatnonzero(tokens == value).tolist()
        assert matrix.count(value, 123, 15_000) == (tokens[123:15_000] == value).sum()
    assert [matrix.token_at(i) for i in range(4090, 4100)] == tokens[4090:4100].tolist()


def test_pieces_encode_like_the_tokenizer():
    pieces, rng = PieceEncoder(tokenizer_file()), np.random.default_rng(2)
    parts = ["a", "word", " ", "  ", "\n", "'s", "é", "12", "!", "$$", "中", "　", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 15))) for _ in range(5000)]
    want = [e.ids for e in pieces.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in pieces.encode(texts)] == want


def test_token_shards_round_trip(spark, docs, empty):
    path = Scratch(spark, "test").path()
    token_shards.write_shards(docs, path, tokenizer_file(), block_tokens=50)
    rows = token_shards.read_documents(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5, 6]
    sizes = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert all(r.n_tokens == sizes[r.doc_id] for r in rows)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    ends = token_shards.find_token(spark, path, 2).where("doc_id = 6").agg(F.max("position")).first()[0]
    assert ends == rows[-1].start + rows[-1].n_tokens - 1
    token_shards.write_shards(empty, path + "-empty", tokenizer_file())
    assert token_shards.read_documents(spark, path + "-empty").count() == 0


def test_edited_counts_equal_a_fresh_count(spark, docs):
    edits = F.expr("array(named_struct('start', 3, 'end', 9, 'replacement', ' new words'), named_struct('start', 500, 'end', 501, 'replacement', ''), null)")
    trees = edit_counts.build_trees(docs, tokenizer_file()).withColumn("edits", edits)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for row in edit_counts.recount(trees, tokenizer_file()).collect():
        assert row.n_tokens == row.token_tree[1] == len(tokenizer.encode(row.text, add_special_tokens=False).ids)
        assert row.n_encoded_chars < 2000


def test_near_duplicates(spark, empty):
    base = WORDS[:200]
    texts = {1: base, 2: base, 3: [*base[:100], "new", *base[101:]], 4: base[100:] + base[:40], 5: WORDS[200:], 6: ["A", "b"], 7: ["a", "B"]}
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(8, None), (9, ""), (None, "Some other text"), (1, " ".join(base))]
    # different texts that end in one phrase said very often
    rows += [(20 + k, " ".join(WORDS[60 * k:60 * k + 60]) + " so it is" * 500) for k in range(5)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    ids = {r.doc_id: (r.class_id, r.class_size) for r in got.collect()}
    assert ids == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2), 8: (8, 2), 9: (8, 2), None: (None, 1),
                   **{k: (k, 1) for k in range(20, 25)}}
    kept = near_duplicates.one_per_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 8, None, *range(20, 25)])
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_a_short_text_pasted_twice_is_a_near_duplicate(spark):
    text = " ".join(WORDS[:34])
    rows = [(1, text), (2, f"{text} {text}"), (3, " ".join(WORDS[100:134]))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == {1: 1, 2: 1, 3: 3}


def test_secrets(spark):
    # made-up credentials
    key = "q7Zp2LmX9vRt4KsW8yBn3CdF"
    rows = [(1, f"é password = 'hunter2hunter2' AKIA{'A1' * 8}"), (2, f"id {key} end"), (3, "see 123e4567-e89b-12d3-a456-426614174000"),
            (4, None), (5, "0123456789abcdef" * 3), (6, "token: short secret=longenough1")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("assign", 2, 28), ("access", 30, 50)], 2: [("entropy", 3, 27)], 3: [], 4: [], 5: [("hex", 0, 48)], 6: [("assign", 13, 31)]}


def test_random_keys_of_every_class_are_found(spark):
    # made-up keys
    rng, lower, digits = np.random.default_rng(6), "abcdefghijklmnopqrstuvwxyz", "0123456789"
    classes = {"hex": digits + "abcdef", "base32": lower.upper() + "234567", "lower": lower + digits, "upper": lower.upper() + digits,
               "mixed": lower + lower.upper() + digits, "base64": lower + lower.upper() + digits + "+/"}
    rows = [(f"{name} {size}", "key " + "".join(rng.choice(list(letters), size))) for name, letters in classes.items() for size in (24, 32, 40) for _ in range(300)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "kind string, text string"))
    shares = {r.kind: r.share for r in found.groupBy("kind").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()}
    assert len(shares) == 18 and min(shares.values()) > 0.94, shares
    names = spark.createDataFrame([("maximum_length_before_md5_sum",), ("covid19-report-of-2021-for-all",)], "text string")
    assert secret_scan.find_secrets(names).where("size(secrets) > 0").isEmpty()


def test_schedule_stays_within_a_block(spark, docs, empty):
    parts = source_mixing.shares({"a": 0.5, None: 0.3, **{f"s{i}": 0.02 for i in range(10)}})
    seen = Counter()
    for source, nth, slot in source_mixing.cycle(parts):
        assert nth == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - parts[s] * (slot + 1) / 1000) < 1 for s in parts)
    mixed = source_mixing.mix(docs, {"x": 3, "y": 1}, block_chars=10, slots=8, chunk_rows=2)
    assert mixed.select(docs.columns).exceptAll(docs).isEmpty() and mixed.count() == 8
    assert source_mixing.mix(empty).count() == 0


def test_speaker_views(spark):
    # made-up conversation
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo <|im_end|>"), (1, 2, "bob", "Yo <|im_end|>"), (1, 3, "ann", None),
            (None, None, None, "lost"), (None, 1, "eve", "?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    views = {(r.conv_id, r.speaker): r for r in chat_views.speaker_views(turns).collect()}
    assert set(views) == {(1, "ann"), (1, "bob"), (None, "eve")}
    bob = views[1, "bob"]
    assert bob.text.startswith("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n<|im_start|>assistant\n")
    assert [bob.text[s.start:s.end] for s in bob.learn] == ["Yo <im_end><|im_end|>"] and bob.n_turns == 4
    split = chat_views.speaker_views(turns, segment_turns=2).where("speaker = 'bob'").orderBy("segment").collect()
    assert "".join(r.text for r in split) == bob.text


def test_page_text(spark):
    article = "<article><h1>Title {0}</h1><p>First&nbsp;&amp; {0}<br>line<p>Shared end</p><div class='comments'><p>Nice!</p></div></article>"
    plain = "<div id=menu><a href=x>Home {0}</a></div><div class=top>Our site</div><div class=text><p>Story {0}</p><p>Shared end</p></div><script>'</p>'</script>"
    page = "<html><head><title>T</title></head><body><nav>Menu {0}</nav>{1}<footer>Bye {0}</footer>"
    rows = [(i, "http://a.example/1", page.replace("{1}", article).replace("{0}", str(i))) for i in range(4)]
    rows += [(10 + i, "http://b.example/1", page.replace("{1}", plain).replace("{0}", str(i))) for i in range(4)]
    rows += [(20, None, None), (21, "x", "<p>Only text"), (22, "http://c.example", "")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Title {i}\nFirst & {i} line\nShared end" for i in range(4)},
                   **{10 + i: f"Story {i}\nShared end" for i in range(4)}, 20: "", 21: "Only text", 22: ""}


def test_text_on_every_page_of_a_host_is_template_in_articles_too(spark):
    page = "<article><h1>Title {0}</h1><p>A story about {0} and more</p><div class=x><p>Read on</p><p>our site</p></div></article>"
    rows = [(i, "http://a.example/1", page.format(i)) for i in range(4)]
    # copies of one article under different titles, and too few pages to tell
    rows += [(10 + i, "http://b.example/1", f"<article><h1>{i}</h1><p>The same long story</p></article>") for i in range(4)]
    rows += [(20 + i, "http://c.example/1", page.format(i)) for i in range(2)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "Title {0}\nA story about {0} and more"
    assert got == {**{i: story.format(i) for i in range(4)}, **{10 + i: f"{i}\nThe same long story" for i in range(4)},
                   **{20 + i: story.format(i) + "\nRead on\nour site" for i in range(2)}}


def test_equal_turns_without_a_number_all_stay(spark):
    # made-up conversation
    turns = spark.createDataFrame([(1, None, "ann", "ok"), (1, None, "ann", "ok"), (1, 1, "ann", "Bye")], "conv_id long, turn long, role string, text string")
    view = chat_views.speaker_views(turns).first()
    assert view.n_turns == 3 and view.text.count("ok<|im_end|>") == 2 and len(view.learn) == 3


def _article(page):
    tree, blocks = page_text.read_page(page)
    parts = page_text.node_parts(tree)
    return [text for node, text, _ in blocks if node >= 0 and parts[node] == "article"]


def test_only_whole_element_names_are_skipped():
    for tag in ("<button-group><i>x</i></button-group>", "<title-bar></title-bar>", "<svg class='a>b' />", "<svg/>", "<svg><title>t</title></svg>"):
        text = " ".join(_article(f"<body>{tag}<article><p>One</p>{tag}<p>Two</p></article>"))
        assert text.replace("x ", "") == "One Two", tag


def test_articles_are_found_inside_parts_with_telling_names():
    article = "<article class='post tag-social'><header class='entry-header'><h1>Title</h1></header><p>Text</p><div class=share>Share</div></article>"
    comments = "<div class='comments-area'><article class=comment><p>Nice!</p></article></div>"
    for page in ("<body class='has-sidebar'>{}</body>", "<body class=menu-open><nav>Menu</nav>{}</body>", "<div class='menu-open'>{}</div>",
                 "<body><form id=page><div>Top</div>{}</form>", "<main class='sidebar-left'>{}</main>", "<main><div class='menu-open'>{}</div></main>",
                 "<div class='sidebar-left'><div class=search>Find</div>{}</div>", "<body>{}<aside><article>Teaser</article></aside>"):
        assert _article(page.format(article + comments)) == ["Title", "Text"], page
    assert _article(f"<main><p>Text</p>{comments}</main>") == ["Text"]
    tree, _ = page_text.read_page("<body class=menu-open><p>Text</p><nav>Menu</nav>")
    assert page_text.node_parts(tree) == ["open", "open", "other"]


def test_resampling_prefers_the_target(spark, empty):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(WORDS[:200] if i % 2 else WORDS[200:], 60))) for i in range(400)] + [(None, None), (400, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = docs.where("doc_id % 2 = 1 AND doc_id < 200").select("doc_id")
    got = resampling.resample(docs, good, count=200).where("kept").collect()
    assert len(got) == 200 and sum(r.doc_id is not None and r.doc_id % 2 for r in got) > 190
    assert resampling.resample(empty, good, share=0.5).count() == 0
    values = spark.createDataFrame([(float(v),) for v in [5, 1, 1, 3, 9, -2] * 7], "v double")
    assert [resampling.kth_largest(values, "v", k, bins=3) for k in (1, 7, 8, 21, 22, 42)] == [9, 9, 5, 3, 1, -2]
