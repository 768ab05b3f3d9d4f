"""Changes to several tables and files that take effect together, also when a job is stopped at any point.

Rows and files are first written to a folder of their own, the run-log rows among them. A plan file moved into the
folder ``ready`` then commits the change: from here on everything is moved to its place, by this job or, after a stop,
by the next one. Moving is safe to repeat, and safe when two jobs do it at once, because every staged file has a name
that no other change uses. So any number of jobs may append to one table at the same time. A replace must run alone.
Readers of a table or an export folder skip these folders, because their names start with an underscore.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.plans import runlog as RL
from loadex.sources import files as FS
from loadex.sources import tables as TB

FOLDER = "_appends"


class Change:
    """One change under preparation in the folder ``home``. Its plan may hold notes for whoever completes it."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home, self.name = spark, home, uuid.uuid4().hex
        self.folder = f"{home}/{self.name}"
        self.plan = {"notes": {}, "tables": [], "files": []}
        # folders that this change is the first to use
        fs, _, jvm = FS._fs(spark, home)
        self.made = [path for path in (home, f"{home}/ready", f"{home}/done") if not fs.exists(jvm.org.apache.hadoop.fs.Path(path))]

    def add_rows(self, rows: DataFrame, table: str) -> None:
        """Append ``rows`` to ``table`` (columns bind by position)."""
        bound = TB._bind(rows, TB._require(self.spark, table))
        writer = bound.write.format(TB.describe(self.spark, table, "Provider"))
        partitions = TB.partition_columns(self.spark, table)
        source = f"{self.folder}/table-{len(self.plan['tables'])}"
        (writer.partitionBy(*partitions) if partitions else writer).save(source)
        self.plan["tables"].append([source, table, _data_files(self.spark, source)])

    def add_file(self, staged: str, target: str) -> None:
        """Move a finished file to ``target``."""
        self.plan["files"].append([staged, target])

    def commit(self) -> None:
        fs, draft, jvm = FS._fs(self.spark, f"{self.folder}/plan")
        out = fs.create(draft)
        out.write(json.dumps(self.plan).encode())
        out.close()
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{self.home}/ready"))
        _rename(fs, jvm, f"{self.folder}/plan", f"{self.home}/ready/{self.name}")


    def clean_up(self) -> None:
        """Remove what this change has left in ``home`` after it took effect, and ``home`` itself if nothing else is there."""
        fs, folder, jvm = FS._fs(self.spark, self.folder)
        fs.delete(folder, True)
        fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.home}/done/{self.name}"), False)
        for path in (f"{self.home}/ready", f"{self.home}/done", self.home):
            empty = jvm.org.apache.hadoop.fs.Path(path)
            if path in self.made and fs.exists(empty) and not fs.listStatus(empty):
                fs.delete(empty, False)


def append_logged(rows: DataFrame, table: str, runs: DataFrame, log_table: str | None) -> None:
    """Append ``rows`` to ``table`` and ``runs`` (run-log rows) to ``log_table``, as one unit."""
    append_all([(rows, table)], runs, log_table)


def append_all(parts: list[tuple[DataFrame, str]], runs: DataFrame, log_table: str | None) -> None:
    """Append rows to several tables and to the run log, as one unit. The unit is kept with the first table."""
    spark, first = runs.sparkSession, parts[0][1]
    change = Change(spark, _home(spark, first))
    for rows, table in parts:
        change.add_rows(rows, table)
    if log_table:
        change.add_rows(runs.withColumn("end_time", F.lit(RL.utc_now()).cast("timestamp")), log_table)
    change.commit()
    finish_appends(spark, first)


def finish_appends(spark: SparkSession, table: str) -> int:
    """Complete the committed appends that an earlier job left unfinished; returns their number."""
    return len(finish(spark, _home(spark, table)))


def _home(spark: SparkSession, table: str) -> str:
    return f"{TB.table_location(spark, table)}/{FOLDER}"


def finish(spark: SparkSession, home: str) -> list[dict]:
    """Put all committed changes of the folder ``home`` into effect; returns their plans."""
    fs, ready, jvm = FS._fs(spark, f"{home}/ready")
    names = sorted(s.getPath().getName() for s in fs.listStatus(ready)) if fs.exists(ready) else []
    plans = []
    for name in names:
        plan = json.loads(_read(spark, [f"{home}/ready/{name}", f"{home}/done/{name}"]))
        for staged, target in plan["files"]:
            _rename(fs, jvm, staged, target)
        for source, table, names in plan["tables"]:
            _deliver(spark, source, table, names)
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{home}/done"))
        _rename(fs, jvm, f"{home}/ready/{name}", f"{home}/done/{name}")
        plans.append(plan)
    return plans


def _read(spark: SparkSession, places: list[str]) -> str:
    """The text of a small file, which another job may move from the first of some places to the next."""
    fs, path, jvm = FS._fs(spark, places[0])
    try:
        stream = fs.open(path)
    except Py4JJavaError:
        if len(places) == 1:
            raise
        return _read(spark, places[1:])
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _deliver(spark: SparkSession, source: str, table: str, names: list[str]) -> None:
    """Move staged rows into their table."""
    _move_files(spark, source, TB.table_location(spark, table), names)
    if TB.catalog_keeps_partitions(spark, table):
        spark.sql(f"MSCK REPAIR TABLE {table}")
    spark.catalog.refreshTable(table.replace("`", ""))


def _data_files(spark: SparkSession, folder: str) -> list[str]:
    """The data files under ``folder``, named from there."""
    fs, root, _ = FS._fs(spark, folder)
    base, found, names = fs.makeQualified(root).toString(), fs.listFiles(root, True), []
    while found.hasNext():
        path = found.next().getPath()
        if not path.getName().startswith(("_", ".")):
            names.append(path.toString()[len(base) + 1:])
    return names


def _move_files(spark: SparkSession, source: str, target: str, names: list[str]) -> None:
    """Move files from ``source`` to the same places under ``target``."""
    fs, _, jvm = FS._fs(spark, source)
    for name in names:
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{target}/{name}").getParent())
        _rename(fs, jvm, f"{source}/{name}", f"{target}/{name}")


def _rename(fs, jvm, source: str, target: str) -> None:
    """Move a file, unless an earlier or another job has moved it already."""
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    try:
        moved = fs.rename(old, new)
    except Py4JJavaError:
        moved = False
    if not moved and (fs.exists(old) or not fs.exists(new)):
        raise RuntimeError(f"could not move {source} to {target}")
