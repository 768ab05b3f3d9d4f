"""Find credentials in texts: known forms, and strings that look random.

A string of key characters is a candidate. A window slides over it; counts of its characters change by one
leaving and one entering, and with them the Shannon entropy. Each class of characters has its own limit, as
random strings over few characters have less entropy. Strings that match the allow-list are left out. Everything is built from SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.llm import text as T
from loadex.sources.datasets import load

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}"

WINDOW = 24
# Classes of strings, the first that matches counts, and the bits per character from which a window counts as random.
# About 99 % of random windows reach the limit of their class. The last class has names of words joined by signs.
CLASSES = (
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])([A-Z2-7]{24,}|[a-z2-7]{24,})(?![A-Za-z0-9])", 3.53),
    (r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])([A-Z0-9]{24,}|[a-z0-9]{24,})(?![A-Za-z0-9])", 3.6),
    (r"^(?=.*[a-z])(?=.*[A-Z])", 3.88),
    (r"", 4.0),
)
# Strings that look random and are no secrets: UUIDs, placeholders, alphabets, and paths or phrases of plain words.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|placeholder|dummy|0123456789|abcdefghij|"
           r"^[/_=-]*([a-z]+[/_=-]+)*[a-z]+[0-9]{0,4}$")
# Matches gathered before they join the others.
_LIST = 64
_FIRST_CODE, _CODES = ord("+"), ord("z") - ord("+") + 1


def _spans(text: Column, pattern: str, measure: Column | None = None) -> Column:
    """Start, end and string of every match, leftmost first. The texts between matches give the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + F.length(pair["gap"])
        last = first + F.length(pair["match"])
        return F.struct(last.alias("at"), F.array_append(state["out"], F.struct(
            first.alias("start"), last.alias("end"), pair["match"].alias("match"))).alias("out"))

    def walk(pairs: Column) -> Column:
        # appending copies a list, so matches are gathered in short lists first
        def add_some(state: Column, at: Column) -> Column:
            some = F.aggregate(F.slice(pairs, at, _LIST), F.struct(state["at"].alias("at"), none.alias("out")), add)
            return F.struct(some["at"].alias("at"), F.array_append(state["out"], some["out"]).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,match:string>>>").alias("out"))
        return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(pairs), F.lit(_LIST)), start, add_some)["out"])

    return F.when(text.rlike(pattern), _once(pairs, walk)).otherwise(none)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once although functions of array elements refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _highest_entropy(value: Column) -> Column:
    """The highest entropy of any window of a string, in bits per character."""
    def event(code: Column, step: int, full: Column) -> Column:
        return F.struct(code.alias("code"), F.lit(step).alias("step"), full.alias("full"))

    def events(codes: Column) -> Column:
        return F.flatten(F.transform(codes, lambda code, i: F.when(
            i >= WINDOW, F.array(event(F.get(codes, i - WINDOW), -1, F.lit(False)), event(code, 1, F.lit(True))))
            .otherwise(F.array(event(code, 1, i == WINDOW - 1)))))

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    codes = F.transform(F.split(value, ""), lambda sign: F.ascii(sign) - _FIRST_CODE + 1)
    start = F.struct(F.array_repeat(F.lit(0), _CODES).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def slide(state: Column, e: Column) -> Column:
        count = F.element_at(state["counts"], e["code"])
        total = state["sum"] - weight(count) + weight(count + e["step"])
        return F.struct(
            F.transform(state["counts"], lambda n, i: n + F.when(i + 1 == e["code"], e["step"]).otherwise(0)).alias("counts"),
            total.alias("sum"),
            F.when(e["full"], F.greatest(state["best"], math.log2(WINDOW) - total / WINDOW)).otherwise(state["best"]).alias("best"))

    return F.aggregate(_once(codes, events), start, slide, lambda state: state["best"])


def _looks_random(match: Column, allowed: str) -> Column:
    mixed = match.rlike("[0-9]") & match.rlike("[A-Za-z]") & ~match.rlike(allowed)
    limit = F.coalesce(*[F.when(match.rlike(pattern), bits) for pattern, bits in CLASSES])
    return F.when(mixed, _highest_entropy(match) >= limit).otherwise(False)


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                 F.lit(kind).alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, text: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start``, ``rank``, ``kind`` and ``end``, by start and kind.

    Positions count characters, ends are exclusive. Kinds: ``assign``, a name such as password with a value of
    eight characters or more; ``access``, access key ids; ``hex``, 32 or more hexadecimal digits; ``entropy``,
    other strings with a random-looking window, unless they match ``allowed`` or overlap a span of another kind.
    A null text is empty.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    assigned = F.filter(_spans(value, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= 8)
    known = F.concat(_named(assigned, "assign"), _named(_spans(value, ACCESS_KEY), "access"), _named(_spans(value, HEX_KEY), "hex"))
    docs = T.without(docs, ["secrets"]).withColumn("_known", known)
    random = F.filter(_spans(value, CANDIDATE), lambda s: ~F.exists(
        "_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & _looks_random(s["match"], allowed))
    return docs.withColumn("secrets", F.array_sort(F.concat("_known", _named(random, "entropy")))).drop("_known")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their spans, and all spans."""
    found = find_secrets(load(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(_joined(known).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"), counts[3])
