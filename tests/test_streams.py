"""Stream sinks replay a batch after a crash without losing or repeating rows."""

import datetime as dt
import glob
import os

import pytest

from loadex.operators.inserts import TARGET_COLUMNS
from loadex.schemas import INSERT_TARGET
from loadex.session import Workspace
from loadex.streaming import inserts as SI
from loadex.streaming import sinks as SK
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

ERRORS = StructType([StructField("row_id", StringType()), StructField("received_at", TimestampType()),
                     StructField("reason", StringType())])
T0 = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("key", [None, "row_id"])
def test_insert_stream_replays_last_batch_exactly_once(spark, tmp_path, key):
    ws = Workspace(spark, "streamtest")
    table = SK.create_batch_table(spark, ws.table("records"), INSERT_TARGET, key)
    errors = SK.create_batch_table(spark, ws.table("errors"), ERRORS)
    landing = tmp_path / "landing"
    # made-up insert requests for the test, in two files landing one after the other
    batches = [[("a", '{"booleanField": true}', T0), (None, "{}", T0), ("b", "oops", T0)],
               [("a", '{"booleanField": false}', T0 + dt.timedelta(1)), (None, "{}", T0 + dt.timedelta(1)),
                ("c", '{"recordField": {"stringField": "x"}}', T0 + dt.timedelta(1))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "row_id string, record string, received_at timestamp") \
            .coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        os.makedirs(landing, exist_ok=True)
        for f in glob.glob(str(tmp_path / f"part{i}" / "*.parquet")):
            target = landing / f"{i:02d}.parquet"
            os.rename(f, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    checkpoint = str(tmp_path / "checkpoint")
    SI.start_insert_once(SI.request_stream(spark, str(landing)), table, errors, checkpoint).awaitTermination()

    def stored():
        rows = SK.read_stream_table(spark, table).select(*TARGET_COLUMNS).collect()
        return sorted((tuple(r) for r in rows), key=repr)
    before = stored()
    assert len(before) == 4  # a (first), two anonymous, c
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    # the sink wrote the last batch but its commit was never recorded (the local file system
    # keeps a checksum file beside it)
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    SI.start_insert_once(SI.request_stream(spark, str(landing)), table, errors, checkpoint).awaitTermination()
    assert stored() == before
    assert SK.read_stream_table(spark, errors).count() == 1


def test_file_stream_replays_last_batch_exactly_once(spark, tmp_path):
    from loadex.schemas import LOSS_EVENT, RUN_LOG
    from loadex.sources import tables as TB
    from loadex.streaming import files as SF
    ws = Workspace(spark, "filestreamtest")
    loaded = SK.create_batch_table(spark, ws.table("loaded"),
                                   StructType([StructField("file_path", StringType())] + LOSS_EVENT.fields))
    rejects = SK.create_batch_table(spark, ws.table("rejects"), StructType(
        [StructField("file_path", StringType()), StructField("lines", LongType()),
         StructField("bad_lines", LongType())]))
    log = TB.create_table(spark, ws.table("log"), RUN_LOG)
    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up feed files for the test
    files = {"a.csv": "1,x,T,1.5\n2,\"y,z\",T,2\n", "b.csv": "3,x\n", "c.csv": "4,w,T,\n"}
    for i, (name, text) in enumerate(files.items()):
        (landing / name).write_text(text, encoding="utf-8")
        os.utime(landing / name, (1_700_000_000 + i, 1_700_000_000 + i))
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        SF.start_file_ingest(SF.landing_lines(spark, str(landing)), loaded, rejects, checkpoint, log).awaitTermination()

    def state():
        rows = sorted((r.file_path.rsplit("/", 1)[1], r.event_id) for r in SK.read_stream_table(spark, loaded).collect())
        spark.catalog.refreshTable(log.replace("`", ""))
        return rows, spark.table(log).count(), SK.read_stream_table(spark, rejects).count()
    run()
    before = state()
    assert before == ([("a.csv", 1), ("a.csv", 2), ("c.csv", 4)], 2, 1)
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    assert state() == before


def test_file_stream_keeps_no_text_of_its_lines_between_steps(spark, tmp_path, monkeypatch):
    from loadex.schemas import LOSS_EVENT
    from loadex.streaming import files as SF
    ws = Workspace(spark, "keptlines")
    path = StructField("file_path", StringType())
    loaded = SK.create_batch_table(spark, ws.table("loaded"), StructType([path] + LOSS_EVENT.fields))
    rejects = SK.create_batch_table(spark, ws.table("rejects"), StructType(
        [path, StructField("lines", LongType()), StructField("bad_lines", LongType())]))
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_text("1,x,T,1.5\n", encoding="utf-8")
    kept, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda rows, *level: kept.append(rows.columns) or persist(rows, *level))
    SF.start_file_ingest(SF.landing_lines(spark, str(tmp_path / "landing")), loaded, rejects, str(tmp_path / "checkpoint")).awaitTermination()
    assert SK.read_stream_table(spark, loaded).count() == 1
    assert kept and not {"line", "framed", "f1"} & {column for columns in kept for column in columns}


def test_batch_reads_only_buckets_with_its_keys(spark):
    table = SK.create_batch_table(spark, Workspace(spark, "buckets").table("records"), INSERT_TARGET, "row_id", 64)
    ids = [f"id{i}" for i in range(300)] + [None] * 5
    SK.overwrite_batch(spark.createDataFrame([(i, None, None, None) for i in ids], INSERT_TARGET), table, 0)
    batch = spark.createDataFrame([("id7",), ("new",), (None,)], "row_id string")
    found = SK.other_batches(spark, table, 1, batch)
    near = [row.row_id for row in found.collect()]
    assert "id7" in near and None not in near and len(near) < 60
    assert 0 < len(found.inputFiles()) <= 2 < len(spark.table(table).inputFiles())
    assert SK.other_batches(spark, table, 0, batch).count() == 0
    assert SK.other_batches(spark, table, 1, batch.where("row_id IS NULL")).count() == 0
