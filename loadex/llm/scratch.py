"""Written intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loadex.session import scratch_root


class Scratch:
    """A private folder for one run. Writing a table and reading it back cuts its lineage, so a lost
    executor costs a re-read and not a recomputation."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read again."""
        path = self.path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def path(self) -> str:
        """A folder name not used before."""
        self.count += 1
        return f"{self.root}/{self.count}"
