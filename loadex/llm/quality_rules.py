"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one integer with a bit
for each failed rule, so a policy is a bit mask, a new policy version needs no second look at the text,
and the effect of leaving a rule out is a count over bit patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from loadex.llm import text as T
from loadex.sources.datasets import load

WINDOW_WORDS = 5
_SYMBOLS = T.byte_class((ord(c), ord(c)) for c in "#*$%&|<>")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower")

# Rule name and the condition that fails a document, in bit order. New rules go to the end: stored
# ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 AND 100 * n_dup_lines > 30 * n_lines",
    "long_words": "word_chars > 25 * n_words",
    "mostly_capitals": "n_upper > n_lower",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document is kept if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASIC = Policy("basic", 1, ("few_words", "repeated_passages"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    starts, ends, first = T.word_bounds(data, offsets, ~T.SPACE)
    n_words = np.diff(first)
    chars = T.row_sums((data & 0xC0 != 0x80) & ~T.SPACE[data], offsets)

    rows = T.row_of(first)
    words = T.span_hashes(data, starts, ends)
    windows = T.window_hashes(words, WINDOW_WORDS)
    at = np.flatnonzero(rows[:len(windows)] == rows[WINDOW_WORDS - 1:][:len(windows)])
    again = at[T.found_twice(T.in_row(windows[at], rows[at]))]
    repeated = np.zeros(len(words), bool)
    for k in range(WINDOW_WORDS):
        repeated[again + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]))
    full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    earlier = T.earlier_equals(T.in_row(T.span_hashes(data, line_starts, line_ends), line_rows)) > 0

    # capitals of ASCII and of the Latin-1 letters, which UTF-8 writes as C3 80 to C3 9E
    latin = np.zeros(len(data), bool)
    latin[1:] = data[:-1] == 0xC3
    upper = (data >= 0x41) & (data <= 0x5A) | latin & (data <= 0x9E)
    lower = (data >= 0x61) & (data <= 0x7A) | latin & (data > 0x9E)
    size = len(n_words)
    return [pa.array(x.astype(np.int64)) for x in (
        n_words, chars, T.row_sums(_SYMBOLS[data], offsets), np.bincount(line_rows[earlier], minlength=size),
        T.row_sums(repeated, first), np.bincount(line_rows, minlength=size),
        T.row_sums(upper, offsets), T.row_sums(lower, offsets))]


def rule_ledger(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with the measurements of every text and ``failures``, an integer with bit k set if rule k fails.

    Words are runs of characters other than space, tab and line breaks. A null text has no words and so
    fails ``few_words``. Repeated rows each get their own ledger row. Columns of ``docs`` that are called
    like a measurement are replaced.
    """
    fields = [StructField(name, LongType()) for name in MEASURES]
    measured = T.append_measures(T.without(docs, ["failures"]), _measure, fields, text, keep_text)
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy) -> Column:
    """True for ledger rows that the policy keeps."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only this rule rejects.

    The ledger is first counted by bit pattern, of which there are at most two to the number of rules.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failures")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                      for rule in policy.rules])
    failing = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return (patterns.select("failures", "count", F.inline(rules)).groupBy("rule")
            .agg(F.coalesce(F.sum(F.when(failing, F.col("count"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("failures") == F.col("bit"), F.col("count"))), F.lit(0)).alias("only_this")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger and verdict of every document: which ones the basic rules reject, and which the standard policy keeps."""
    ledger = rule_ledger(load(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    return ledger.select("doc_id", *MEASURES[:5], (~passes(BASIC)).alias("base_failed"), passes(STANDARD).alias("kept"), "failures")
