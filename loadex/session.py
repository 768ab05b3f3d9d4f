"""Session helpers: a configured SparkSession and a shared scratch area for job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for day and hour buckets, adaptive
# execution for skewed joins and shuffle coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "loadex",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings above plus any given overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for staging, checkpoints and job tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh temporary folder, which is then registered as the
    checkpoint directory; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
        if root:
            # getCheckpointDir adds a per-application folder; keep its parent
            root = root.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="loadex-")
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root.rstrip("/")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a new scratch folder and read again, so that later steps don't compute them anew."""
    path = f"{scratch_root(rows.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """A private database and folder under the scratch root, for one job or query.

    Nothing is deleted when it goes out of use: results returned as lazy DataFrames
    still read from it.
    """

    def __init__(self, spark: SparkSession, label: str = "work"):
        self.spark = spark
        token = uuid.uuid4().hex[:12]
        self.root = f"{scratch_root(spark)}/{label}_{token}"
        self.db = f"{label}_{token}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db}` LOCATION '{self.root}/db'")

    def table(self, name: str) -> str:
        return f"`{self.db}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"
