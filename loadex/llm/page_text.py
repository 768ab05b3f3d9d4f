"""Main text of web pages by wrapper induction.

The pages of a host come from few templates. Every page is read as a tree of labelled elements, in which
siblings with the same label count as one. The trees of a host are aligned with its most common one by simple
tree matching, and the texts at aligned nodes are compared: what is the same on all pages is template, what
varies is content. Element names and classes tell where a varying text is no article, such as a menu.
"""

from __future__ import annotations

import functools
import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadex.llm.scratch import Scratch
from loadex.sources.datasets import load

# Pages that must agree before a text that never varies counts as template.
TEMPLATE_PAGES = 3
# Deeper elements count as part of the one at this depth.
MAX_DEPTH = 60

# An svg closed in its own tag is empty; the others are skipped up to their end tag.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|button)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z!?][^>]*(?:>|\Z)""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())
# An opening tag of the first kind ends an open element of the second.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_HOLDERS = frozenset("article aside body div footer form header main nav ol section table td th ul dl".split())

# Elements that are a part of an article. Text that never varies is template there if the whole part is the same on all pages.
_SECTIONS = frozenset("div aside section form header footer nav".split())

_PAGE = ("html", "body")
# A name such as has-sidebar or tag-social tells about the page or the topic, not about the part.
_NAME = r"[.](?!(?:has|no|with|without|is|tag|category)-)(?:[^.]*-)?"
_OTHER_PARTS = re.compile(
    rf"^(?:head|nav|header|footer|aside|form|menu|dialog)\b|{_NAME}(?:nav|navigation|navbar|menu|header|masthead|footer|sidebar|notice|"
    r"cookies?|consent|banner|ads?|advert\w*|sponsor\w*|promo\w*|comments?|commentlist|repl(?:y|ies)|respond|disqus|share|sharing|social|"
    r"related|breadcrumbs?|pagination|pager|newsletter|subscribe|signup|login|popup|modal|search|contentinfo|complementary)(?:-[^.]*)?(?=[.]|$)")
# Parts that have articles of their own beside the main one, such as comments and teasers.
_BESIDE = re.compile(
    rf"^(?:nav|header|footer|aside|dialog)\b|{_NAME}(?:nav|header|footer|sidebar|ads?|advert\w*|sponsor\w*|promo\w*|comments?|commentlist|"
    r"repl(?:y|ies)|respond|disqus|related)(?:-[^.]*)?(?=[.]|$)")
_ARTICLE_PARTS = re.compile(r"^(?:article|main)\b|[.](?:main|articlebody|article-body|article-content|post-content|post-body|entry-content)(?=[.]|$)")
_HEADING = re.compile(r"^header\b|[.](?:[^.]*-)?header(?:-[^.]*)?(?=[.]|$)")


def _label(tag: str, attributes: str) -> str:
    """Tag and names of an element; numbers in names are left out, as they often count pages."""
    names = [re.sub(r"\d+", "", name.lower().replace("_", "-")) for m in _ATTRIBUTE.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").split()]
    return ".".join([tag, *sorted({re.sub(r"[.|:]", "", name) for name in names} - {""})])


def read_page(page: str) -> tuple[str, list[tuple[int, str, int]]]:
    """The tree of a page and its blocks of text as (node, text, characters inside links).

    The tree lists every node as the number of its parent and its label, in order of first appearance.
    """
    nodes: dict[tuple[int, str], int] = {}
    stack: list[tuple[str, int]] = []
    blocks: list[tuple[int, str, int]] = []
    held: list[str] = []
    linked, in_link, place = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        if held and (value := " ".join(html.unescape("".join(held)).split())):
            blocks.append((stack[-1][1] if stack else -1, value, linked))
        held.clear()
        linked = 0

    def pop_to(names: tuple[str, ...]) -> None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in names:
                close_block()
                del stack[depth:]
                return
            if stack[depth][0] in _HOLDERS and not set(names) & _HOLDERS:
                return

    for token in _TOKEN.finditer(page):
        if token.start() > place:
            held.append(page[place:token.start()])
            linked += in_link and token.start() - place
        place = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            in_link = int(not token[2]) if tag == "a" else in_link
            if tag == "br":
                held.append(" ")
        elif token[2]:
            pop_to((tag,))
        else:
            close_block()
            pop_to(_ENDS.get(tag, ("p", "h1", "h2", "h3", "h4", "h5", "h6")))
            if tag not in _VOID:
                parent = stack[-1][1] if stack else -1
                node = parent if len(stack) >= MAX_DEPTH else nodes.setdefault((parent, _label(tag, token[4])), len(nodes))
                stack.append((tag, node))
    held.append(page[place:])
    close_block()
    return "|".join(f"{parent}:{label}" for parent, label in nodes), blocks


def _children(tree: str) -> tuple[list[str], list[list[int]]]:
    labels, children = [], [[]]
    for node, entry in enumerate(tree.split("|") if tree else []):
        parent, _, label = entry.partition(":")
        labels.append(label)
        children.append([])
        children[int(parent) + 1].append(node)
    return labels, children


@functools.lru_cache(maxsize=10_000)
def align(tree: str, reference: str) -> dict[int, int]:
    """Simple tree matching: the largest order-preserving match of two trees that keeps parents together, node by node."""
    (labels, children), (ref_labels, ref_children) = _children(tree), _children(reference)

    @functools.cache
    def match(node: int, other: int) -> tuple[int, tuple]:
        mine, theirs = children[node + 1], ref_children[other + 1]
        best = [[0] * (len(theirs) + 1) for _ in range(len(mine) + 1)]
        for i, a in enumerate(mine):
            for j, b in enumerate(theirs):
                pair = match(a, b)[0] if labels[a] == ref_labels[b] else 0
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + pair)
        pairs, i, j = [], len(mine), len(theirs)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((mine[i], theirs[j]))
        return best[-1][-1] + 1, tuple(pairs)

    out, waiting = {}, list(match(-1, -1)[1])
    while waiting:
        node, other = waiting.pop()
        out[node] = other
        waiting += match(node, other)[1]
    return out


def _telling(parents: list[int], labels: list[str]) -> list[bool]:
    """Which nodes are other parts by tag or name. The page itself and what holds its article are not.

    The article is what lies inside the fewest such nodes. Article and main elements further inside count too,
    unless they are in a part that has articles of its own.
    """
    tags = [label.partition(".")[0] for label in labels]
    telling = [tag not in _PAGE and bool(_OTHER_PARTS.search(label)) for tag, label in zip(tags, labels)]
    above: list[list[int]] = []
    for node, parent in enumerate(parents):
        above.append((above[parent] if parent >= 0 else []) + [node] * telling[node])
    groups: dict[str, list[int]] = {}
    for node, label in enumerate(labels):
        if tags[node] not in _PAGE and _ARTICLE_PARTS.search(label):
            groups.setdefault(tags[node] if tags[node] in ("article", "main") else "", []).append(node)
    fewest = min((len(above[n]) for group in groups.values() for n in group), default=0)
    for kind, group in groups.items():
        least = min(len(above[n]) for n in group)
        for node in group:
            if len(above[node]) == least and (least == fewest or kind and not any(_BESIDE.search(labels[n]) for n in above[node])):
                for holder in above[node]:
                    telling[holder] = False
    return telling


def node_parts(tree: str) -> list[str]:
    """For every node whether it is in an ``article``, in some ``other`` part such as a menu, or in neither (``open``)."""
    entries = [entry.partition(":") for entry in tree.split("|")] if tree else []
    parents, labels = [int(entry[0]) for entry in entries], [entry[2] for entry in entries]
    parts: list[str] = []
    for parent, label, telling in zip(parents, labels, _telling(parents, labels)):
        above = parts[parent] if parent >= 0 else "open"
        if above == "article" and telling:
            # a heading block of an article belongs to it
            telling = bool(_OTHER_PARTS.search(_HEADING.sub("", label)))
        is_article = label.partition(".")[0] not in _PAGE and _ARTICLE_PARTS.search(label)
        parts.append(above if above == "other" else "other" if telling else "article" if is_article else above)
    return parts


def _node_texts(blocks: list[tuple[int, str, int]]) -> list[dict[str, int]]:
    """For every node with text, a digest of all of it, its characters and those inside links."""
    found: dict[int, list[tuple[str, int]]] = {}
    for node, value, linked in blocks:
        found.setdefault(node, []).append((value, linked))
    return [{"node": node, "digest": int.from_bytes(hashlib.blake2b("\n".join(v for v, _ in texts).encode(), digest_size=8).digest(), "big", signed=True),
             "chars": sum(len(v) for v, _ in texts), "linked": sum(k for _, k in texts)} for node, texts in found.items()]


def _read(pages: DataFrame, content: str) -> DataFrame:
    blocks = pa.list_(pa.struct([("node", pa.int32()), ("value", pa.string())]))
    texts = pa.list_(pa.struct([("node", pa.int32()), ("digest", pa.int64()), ("chars", pa.int64()), ("linked", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                read = [read_page(page or "") for page in part.column(part.schema.get_field_index(content)).to_pylist()]
                rest = [part.column(i) for i, name in enumerate(part.schema.names) if name != content]
                found = [[{"node": n, "value": v} for n, v, _ in r[1]] for r in read]
                yield pa.RecordBatch.from_arrays([*rest, pa.array([r[0] for r in read], pa.string()), pa.array(found, blocks),
                                                  pa.array([_node_texts(r[1]) for r in read], texts)],
                                                 names=[n for n in part.schema.names if n != content] + ["_tree", "_blocks", "_texts"])

    added = StructType.fromDDL("_tree string, _blocks array<struct<node:int,value:string>>, "
                               "_texts array<struct<node:int,digest:bigint,chars:bigint,linked:bigint>>")
    return pages.mapInArrow(run, StructType(pages.drop(content).schema.fields + added.fields))


def _sections(parents: list[int], labels: list[str], parts: list[str], slots: list[str]) -> list[list[str]]:
    """For every node the slots of the parts of an article that it stands in, innermost first. The article itself is none."""
    out: list[list[str]] = []
    for node, parent in enumerate(parents):
        inside = parent >= 0 and parts[parent] == parts[node] == "article"
        own = [slots[node]] if inside and labels[node].partition(".")[0] in _SECTIONS else []
        out.append(own + (out[parent] if inside else []))
    return out


def _slots(trees: DataFrame) -> DataFrame:
    """Per host and tree, the slot, part and sections of each node. Nodes without a partner are slots of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = row["_tree"]
                labels = tree.split("|") if tree else []
                partner, parts = align(tree, row["_reference"]), node_parts(tree)
                entries = [label.partition(":") for label in labels]
                size = len(labels) + 1
                slots = [str(partner[n]) if n in partner else f"+{labels[n]}" for n in range(len(labels))]
                sections = _sections([int(entry[0]) for entry in entries], [entry[2] for entry in entries], parts, slots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["_host"]] * size, pa.string()), pa.array([tree] * size, pa.string()), pa.array(range(-1, size - 1), pa.int32()),
                     pa.array(["-1", *slots], pa.string()), pa.array(["open", *parts], pa.string()), pa.array(["article" in parts] * size),
                     pa.array([[], *sections], pa.list_(pa.string()))],
                    names=["_host", "_tree", "_node", "_slot", "_part", "_has_article", "_sections"])

    return trees.mapInArrow(run, "_host string, _tree string, _node int, _slot string, _part string, _has_article boolean, "
                            "_sections array<string>")


def main_text(pages: DataFrame, url: str = "url", content: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of each page, in place of the html.

    Blocks of text stand in page order, one per line, with character references decoded and white space
    reduced to single spaces. The slots that vary between pages of the host are content. On pages with an article element
    these are the ones inside it, except menus, adverts, forms, comments and the like; headings and lines that are the same on
    all pages stay there too, unless they fill a whole part of the article, such as a ``div``. On other pages they are those of
    which most text is not links. Slots seen on fewer than three pages, and hosts on which nothing varies, count as varying. So do the articles
    of a host if most of their text is the same on all pages: they are copies, not template. A null html is empty and gives
    an empty text; pages without a url form one host.
    """
    names = [c for c in pages.columns if c.lower() not in ("text", content.lower())]
    scratch = Scratch(pages.sparkSession, "page-text")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z]+:)?//([^/:?#]+)", 1))
    read = scratch.keep(_read(pages.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{content}`"), host.alias("_host")), content))

    trees = read.groupBy("_host", "_tree").agg(F.count(F.lit(1)).alias("_pages"))
    trees = scratch.keep(trees)
    common = trees.groupBy("_host").agg(F.max_by("_tree", F.struct("_pages", "_tree")).alias("_reference"))
    slots = scratch.keep(_slots(trees.join(common, "_host").select("_host", "_tree", "_reference")))

    seen = (read.select("_host", "_tree", F.explode("_texts").alias("_t"))
            .groupBy("_host", "_tree", F.col("_t.node").alias("_node"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_t.digest").alias("_low"), F.max("_t.digest").alias("_high"),
                 F.sum("_t.chars").alias("_chars"), F.sum("_t.linked").alias("_linked")))
    in_article = F.sum(F.when(F.col("_part") == "article", F.col("_chars")).otherwise(0))
    facts = (seen.join(slots, ["_host", "_tree", "_node"]).groupBy("_host", "_slot")
             .agg(((F.min("_low") != F.max("_high")) | (F.sum("_n") < TEMPLATE_PAGES)).alias("_varies"),
                  (2 * F.sum("_linked") > F.sum("_chars")).alias("_links"), in_article.alias("_article_chars")))
    judged = slots.join(facts, ["_host", "_slot"])
    alive_sections = judged.where("_varies").select("_host", F.explode("_sections").alias("_section")).distinct()
    varying = F.sum(F.when(F.col("_varies"), F.col("_article_chars")).otherwise(0))
    alive = facts.groupBy("_host").agg(F.max("_varies").alias("_any_varies"), (2 * varying >= F.sum("_article_chars")).alias("_articles_vary"))
    wanted = F.when(F.col("_has_article"), (F.col("_part") == "article") & (F.col("_beside_varying") | F.col("_varies") | ~F.col("_articles_vary"))).otherwise(
        (F.col("_part") == "open") & (F.col("_varies") | ~F.col("_any_varies")) & ~F.col("_links"))
    judged = (judged.withColumn("_section", F.try_element_at("_sections", F.lit(1)))
              .join(alive_sections.withColumn("_lives", F.lit(True)), ["_host", "_section"], "left")
              .withColumn("_beside_varying", F.col("_section").isNull() | F.col("_lives").isNotNull()))
    wrappers = scratch.keep(judged.join(alive, "_host").where(wanted)
                            .groupBy("_host", "_tree").agg(F.collect_set("_node").alias("_content")))
    text = F.array_join(F.transform(F.filter("_blocks", lambda b: F.array_contains("_content", b["node"])), lambda b: b["value"]), "\n")
    return (read.join(wrappers, ["_host", "_tree"], "left")
            .select(*[F.col(f"`{c}`") for c in names], F.coalesce(text, F.lit("")).alias("text")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(load(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
