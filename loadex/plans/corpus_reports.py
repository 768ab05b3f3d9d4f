"""Reports over the word-count sample used by the SQL helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadex.sources.datasets import load

TOP_WORDS = 10
# Sketch size of distinct counts: 2^16 buckets, a relative standard error near 0.4%.
HLL_LG_K = 16
# Slices a corpus is split into before its final ranking.
SALT_SLICES = 64


def corpus_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus: word rows, total occurrences and the corpus year."""
    return load(spark, data_dir, "corpus_words").groupBy("corpus").agg(
        F.count(F.lit(1)).alias("words"), F.sum("word_count").alias("total"),
        F.max("corpus_date").alias("corpus_date"))


def corpus_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of each corpus, ties broken by the word in binary order.

    A corpus is split into salted slices ranked separately, so a corpus with a large
    share of the rows is spread over many tasks; only ten rows per slice reach the
    final per-corpus ranking.
    """
    words = load(spark, data_dir, "corpus_words").select("corpus", "word", "word_count")
    order = [F.col("word_count").desc(), F.col("word").asc()]
    # rank within salted slices of each corpus first, then rank the survivors per corpus
    salted = words.withColumn("_salt", F.pmod(F.xxhash64("word"), F.lit(SALT_SLICES)))
    salted = salted.withColumn("_r", F.row_number().over(Window.partitionBy("corpus", "_salt").orderBy(*order)))
    survivors = salted.where(F.col("_r") <= TOP_WORDS).drop("_salt", "_r")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("corpus").orderBy(*order)))
    return ranked.where(F.col("rank") <= TOP_WORDS).select(
        "corpus", F.col("rank").cast("int").alias("rank"), "word", "word_count")


def corpus_word_case_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of a corpus that differ only in letter case, merged with their summed counts."""
    words = load(spark, data_dir, "corpus_words")
    return (words.groupBy("corpus", F.lower("word").alias("word"))
            .agg(F.count_distinct("word").alias("spellings"), F.sum("word_count").alias("total"))
            .where(F.col("spellings") >= 2))


def corpus_distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct words over all corpora, and the exact corpus count."""
    words = load(spark, data_dir, "corpus_words")
    # the exact corpus count is a small grouped distinct; the word count is a sketch
    per_corpus = words.groupBy("corpus").agg(F.hll_sketch_agg("word", HLL_LG_K).alias("_sketch"))
    return per_corpus.agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("distinct_words"),
        F.count(F.lit(1)).alias("corpora"))


CORPUS_WORD_TOTALS_SQL = """
SELECT corpus, count(*) AS words, sum(word_count)::BIGINT AS total, max(corpus_date) AS corpus_date
FROM corpus_words GROUP BY corpus
"""

CORPUS_TOP_WORDS_SQL = """
SELECT corpus, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT corpus, word, word_count,
         row_number() OVER (PARTITION BY corpus ORDER BY word_count DESC, word COLLATE "C" ASC) AS rank
  FROM corpus_words) WHERE rank <= 10
"""

CORPUS_WORD_CASE_MERGE_SQL = """
SELECT corpus, lower(word) AS word, count(DISTINCT word) AS spellings, sum(word_count)::BIGINT AS total
FROM corpus_words GROUP BY corpus, lower(word) HAVING count(DISTINCT word) >= 2
"""
