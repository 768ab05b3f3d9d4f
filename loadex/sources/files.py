"""Files: text lines, whole files, and CSV exports written as exactly one file or as shards."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadex.operators.joins import broadcast_if_small
from loadex.operators.records import ROW_BITS, assemble_records

EXPORT_SUFFIX = ".CSV"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``file_path``, ``value``.

    Lines end at LF, CR LF or CR; a leading byte-order mark is dropped and empty lines
    are kept. Large files are split across tasks.
    """
    return (spark.read.option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), "value"))


def read_feed(spark: SparkSession, path: str | list[str], sizes: bool = False) -> DataFrame:
    """Text files under ``path`` as feed lines: ``file_path, line_no, line, received_at``.

    Lines end at LF only, so a carriage return stays at the end of its line (framing
    removes it later). ``line_no`` increases in file order even when a file is read
    as several splits: the split's rank within its file is placed above the row's number within its task.
    ``received_at`` is the file's modification time. ``sizes`` adds ``file_size`` in bytes.
    """
    # splits of a file begin at least this many bytes apart
    conf = spark._jsparkSession.sessionState().conf()
    least = max(1, min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes()))
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"),
                     F.col("_metadata.file_modification_time").alias("received_at"), F.col("_metadata.file_size").alias("file_size")))
    line_no = F.shiftleft(F.expr(f"_start div {least}"), ROW_BITS) + F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return lines.select("file_path", line_no.alias("line_no"), "line", "received_at", *["file_size"] * sizes)


def path_key(path: Column) -> Column:
    """A file URI in one spelling: ``file:/x``, ``file:///x`` and ``/x`` compare equal."""
    return F.regexp_replace(path, "^file:/+", "/")


def list_files(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Paths of all files under ``path`` (recursively), as the file index lists them."""
    return spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()


def read_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per file under ``path``: ``file_path`` and its whole ``content`` as text.

    Empty files are kept with content '' (the whole-text reader skips them, so the
    listed files are joined back). Each file is read by one task.
    """
    texts = (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content")))
    listed = spark.createDataFrame([(p,) for p in list_files(spark, path)], "listed string")
    joined = listed.join(texts, path_key(F.col("listed")) == path_key(F.col("file_path")), "left")
    return joined.select(F.col("listed").alias("file_path"), F.coalesce("content", F.lit("")).alias("content"))


def refuse_existing(spark: SparkSession, path: str) -> None:
    fs, target, _ = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)


def _parts(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Paths and sizes of the part files that a write left in ``folder``; there is one or a few per task."""
    fs, path, _ = _fs(spark, folder)
    return sorted((s.getPath().toString(), s.getLen()) for s in fs.listStatus(path) if s.getPath().getName().startswith("part-"))


# Rows per part of a single-file export; where a single task joins the parts, it holds one at a time in memory.
_PART_ROWS = 100_000
# Bytes of an export file that a task copies, where many tasks write it at once.
_COPY_BYTES = 64 * 1024 * 1024


def _join_side_by_side(spark: SparkSession, parts: list[tuple[str, int]], target: str) -> None:
    """Copy the files ``parts``, given with their sizes, one after another into the new file ``target``, all in a mounted folder.

    Every byte has its place in the file, so many tasks write at once, and a repeated task writes the same bytes again.
    """
    pieces, end = [], 0
    for path, size in parts:
        pieces += [(path, at, min(_COPY_BYTES, size - at), end + at, (end + at) // _COPY_BYTES) for at in range(0, size, _COPY_BYTES)]
        end += size

    def copy(rows):
        for row in rows:
            # opened without cutting off what other tasks have written
            with open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as whole, open(row["path"], "rb") as part:
                whole.seek(row["start"])
                part.seek(row["at"])
                for done in range(0, row["length"], 1 << 20):
                    whole.write(part.read(min(1 << 20, row["length"] - done)))

    dealt = spark.createDataFrame(pieces, "path string, at long, length long, start long, task int")
    dealt.repartitionById(pieces[-1][-1] + 1, "task").foreachPartition(copy)


def stage_file(lines: DataFrame, folder: str, header: str) -> str:
    """Write ``header`` and then every row of the one-column ``lines`` to one file in the new folder ``folder``.

    The rows are formatted and written in parallel, without a shuffle. A file system that can concatenate files, such
    as HDFS, then joins the parts without reading them. In a mounted folder many tasks copy the parts to their places in
    the file. For others, such as object stores, a single task copies the finished parts as bytes, since a file has one
    writer there.
    """
    spark = lines.sparkSession
    lines.select(F.col(f"`{lines.columns[0]}`").alias("value")).write.option("maxRecordsPerFile", _PART_ROWS).text(f"{folder}/parts")
    parts = [(path, size) for path, size in _parts(spark, f"{folder}/parts") if size]
    fs, whole, jvm = _fs(spark, f"{folder}/whole{EXPORT_SUFFIX}")
    mounted = fs.getUri().getScheme() == "file"
    if not parts or mounted or fs.hasPathCapability(whole, "fs.capability.paths.concat"):
        out = fs.create(whole)
        out.write(f"{header}\n".encode())
        out.close()
        if parts and mounted:
            local = [(jvm.org.apache.hadoop.fs.Path(path).toUri().getPath(), size) for path, size in
                     [(whole.toString(), fs.getFileStatus(whole).getLen()), *parts]]
            joined = jvm.org.apache.hadoop.fs.Path(f"{folder}/joined{EXPORT_SUFFIX}")
            _join_side_by_side(spark, local, joined.toUri().getPath())
            return joined.toString()
        if parts:
            sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
            for i, (part, _) in enumerate(parts):
                sources[i] = jvm.org.apache.hadoop.fs.Path(part)
            fs.concat(whole, sources)
        return whole.toString()
    text = F.expr("CAST(substring(content, 1, CAST(length AS INT) - 1) AS STRING)")
    # ids are taken after the parts are in one task, so the first one has id 0
    joined = spark.read.format("binaryFile").load(f"{folder}/parts").where("length > 0").coalesce(1)
    first = F.monotonically_increasing_id() == 0
    joined.select(F.when(first, F.concat(F.lit(f"{header}\n"), text)).otherwise(text).alias("value")).write.text(f"{folder}/joined")
    (path, _), = _parts(spark, f"{folder}/joined")
    return path


def shard_path(target: str, shard: int, shards: int) -> str:
    return f"{target}-{shard:05d}-of-{shards:05d}{EXPORT_SUFFIX}"


def stage_shards(lines: DataFrame, folder: str, header: str, shards: int) -> list[str]:
    """Write the rows of ``lines`` as ``shards`` files in the new folder ``folder``, each beginning with ``header``.

    Rows are dealt to shards by a hash of their content and input position, so even
    many equal rows spread evenly; each shard is written by its own task.
    """
    spark = lines.sparkSession
    value = lines.columns[0]
    deal = F.pmod(F.xxhash64(F.col(value), F.monotonically_increasing_id()), F.lit(shards)).cast("int")
    body = lines.select(F.col(value).alias("value"), deal.alias("shard"), F.lit(1).alias("_rank"))
    heads = spark.range(shards).select(F.lit(header).alias("value"), F.col("id").cast("int").alias("shard"),
                                       F.lit(0).alias("_rank"))
    (heads.unionByName(body).repartitionById(shards, "shard").sortWithinPartitions("shard", "_rank")
     .select("value", "shard").write.partitionBy("shard").text(folder))
    return [path for shard in range(shards) for path, _ in _parts(spark, f"{folder}/shard={shard}")]


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Records of exported CSV files: ``file_path``, ``record``, ``is_header``.

    The first line of each file is its header, taken literally; the rest are RFC 4180
    records, so a quoted line break stays inside its record. A file is read by as many tasks as it has
    splits, and only multi-line records are regrouped. Meant for files this library wrote, whose quoting is well formed.
    """
    return assemble_records(read_feed(spark, path), header_line=True).select("file_path", "record", "is_header")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of written text files with ``is_header`` true for each file's first line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"), "value")
    firsts = (lines.where(F.col("_block") == 0).groupBy("file_path")
              .agg(F.min("_order").alias("_first")))
    # one row per file read
    joined = lines.join(F.broadcast(firsts), "file_path", "left")
    return joined.select("file_path", F.col("value").alias("line"),
                         F.coalesce(F.col("_order") == F.col("_first"), F.lit(False)).alias("is_header"))
