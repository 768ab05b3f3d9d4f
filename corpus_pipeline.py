"""The corpus pipeline: from raw documents to token shards.

Each stage takes the documents that the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.llm import contamination, near_duplicates, quality_rules, source_mixing, token_shards
from loadex.llm.pieces import tokenizer_file
from loadex.llm.scratch import Scratch
from loadex.sources.datasets import load


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    ledger = quality_rules.rule_ledger(docs)
    return ledger.where(quality_rules.passes(quality_rules.STANDARD)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    marked = contamination.mark_passages(docs, load(spark, data_dir, "benchmark"))
    return marked.where(~contamination.is_contaminated()).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, stored in the order that gives every stretch the target mixture."""
    mixed = source_mixing.mix(docs)
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token shards in the stored order of the documents, and one row per document read back from them."""
    path = Scratch(spark, "corpus-tokens").path()
    stored = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    token_shards.write_shards(stored, path, tokenizer_file(), order=[F.col("_file"), F.col("_row")])
    return token_shards.read_documents(spark, path)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
