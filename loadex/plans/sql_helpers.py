"""The SQL helpers: free SQL over stored tables, bound parameters and distinct listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadex.operators.query import distinct_values as _distinct_values
from loadex.operators.query import query, register
from loadex.sources.datasets import load

# Sample statement: the distinct corpora of the word-count table.
DISTINCT_CORPORA_SQL = "SELECT DISTINCT corpus FROM corpus_words"

# Corpora having a word counted more than a bound threshold; :wordCount is bound, not pasted.
CORPORA_ABOVE_COUNT_SQL = "SELECT DISTINCT corpus FROM corpus_words WHERE word_count > CAST(:wordCount AS BIGINT)"

DEFAULT_WORD_COUNT = 5


def sql_query(spark: SparkSession, data_dir: str, sql: str = DISTINCT_CORPORA_SQL) -> DataFrame:
    """Run caller SQL over the stored tables; by default the distinct corpora."""
    register(spark, {"corpus_words": load(spark, data_dir, "corpus_words")})
    return query(spark, sql)


def sql_query_params(spark: SparkSession, data_dir: str, word_count: int = DEFAULT_WORD_COUNT) -> DataFrame:
    """Corpora with any word counted more than ``word_count``, bound as a BIGINT parameter."""
    register(spark, {"corpus_words": load(spark, data_dir, "corpus_words")})
    return query(spark, CORPORA_ABOVE_COUNT_SQL, {"wordCount": int(word_count)})


def distinct_values(spark: SparkSession, data_dir: str, table: str = "loss_events",
                    column: str = "event_type") -> DataFrame:
    """Distinct values of one column of a stored table; by default the stored event types."""
    return _distinct_values(load(spark, data_dir, table), column)


CORPORA_ABOVE_COUNT_DUCKDB_SQL = "SELECT DISTINCT corpus FROM corpus_words WHERE word_count > 5"

DISTINCT_EVENT_TYPES_SQL = "SELECT DISTINCT event_type FROM loss_events"
