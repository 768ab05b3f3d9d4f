"""Writing jobs on small tables built by the tests: appends, replaces, exports, ingest, inserts."""

import datetime as dt
from collections import Counter
import glob
import os
import re
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadex.operators import inserts
from loadex.operators.positions import global_positions, positions_within
from loadex.plans import commits
from loadex.plans import ingest as IN
from loadex.plans import insert_jobs as IJ
from loadex.schemas import INSERT_TARGET, LOSS_EVENT, LOSS_MONTH, RUN_LOG
from loadex.session import Workspace
from loadex.sources import files as FS
from loadex.sources import pages as PG
from loadex.sources import tables as TB

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def losses(spark, rows):
    return spark.createDataFrame(rows, LOSS_EVENT)


@pytest.fixture()
def ws(spark):
    return Workspace(spark, "test")


def new_loss_table(spark, ws, name, rows=()):
    table = TB.create_table(spark, ws.table(name), LOSS_EVENT)
    if rows:
        losses(spark, list(rows)).write.insertInto(table)
    return table


SAMPLE = [(1, "a", "T", Decimal("1.00")), (2, None, "T", None), (3, "", "U", Decimal("-2.50")),
          (3, 'x,"y"\nz', " T ", Decimal("7.25"))]


def test_append_and_missing_target(spark, ws):
    table = new_loss_table(spark, ws, "t", SAMPLE)
    assert TB.write_table(losses(spark, SAMPLE[:2]), table, "append") == 2
    assert spark.table(table).count() == 6
    with pytest.raises(TB.TableNotFound):
        TB.write_table(losses(spark, SAMPLE), ws.table("absent"), "append")
    with pytest.raises(ValueError):
        TB.write_table(losses(spark, SAMPLE), table, "replace")


def test_failed_append_changes_nothing(spark, ws):
    table = new_loss_table(spark, ws, "t", SAMPLE)
    boom = losses(spark, SAMPLE).withColumn("event_id", F.when(F.col("event_id") == 3, F.raise_error("boom"))
                                            .otherwise(F.col("event_id")).cast("bigint"))
    with pytest.raises(Exception):
        TB.write_table(boom, table, "append")
    assert spark.table(table).count() == len(SAMPLE)


def test_replace_keeps_old_rows_on_failure(spark, ws):
    table = new_loss_table(spark, ws, "t", SAMPLE)
    boom = losses(spark, SAMPLE).withColumn("event_id", F.when(F.col("event_id") == 3, F.raise_error("boom"))
                                            .otherwise(F.col("event_id")).cast("bigint"))
    with pytest.raises(Exception):
        TB.write_table(boom, table, "truncate")
    assert sorted(map(tuple, spark.table(table).collect()), key=repr) == sorted(SAMPLE, key=repr)
    assert TB.write_table(spark.table(table).where("event_type = 'T'"), table, "truncate") == 2
    assert spark.table(table).count() == 2
    assert spark.table(table).schema == LOSS_EVENT


def test_stopped_quarantine_gives_the_result_of_one_run(spark, ws, monkeypatch):
    table, log = new_loss_table(spark, ws, "t"), TB.create_table(spark, ws.table("log"), RUN_LOG)
    aside = ws.table("aside")
    spark.sql(f"CREATE TABLE {aside} (file_path STRING, line_no BIGINT, line STRING, reason STRING) USING parquet")
    calls, deliver = [], commits._deliver

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        deliver(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(commits, "_deliver", stop)
        IN.quarantine_feed(spark, feed(spark, FEED), table, aside, log)
    assert commits.finish_appends(spark, table) == 1 and commits.finish_appends(spark, table) == 0
    good, bad, files = (spark.table(name).count() for name in (table, aside, log))
    assert good + bad == len(FEED) and bad and files == len({path for path, *_ in FEED})


def feed(spark, rows):
    return spark.createDataFrame([(p, n, line, T0 + dt.timedelta(minutes=m)) for p, n, line, m in rows],
                                 "file_path string, line_no bigint, line string, received_at timestamp")


FEED = [("good1.csv", 1, "﻿10,a,T,1.5\r", 1), ("good1.csv", 2, "11,\"b,c\",T,2\r", 1),
        ("bad.csv", 1, "12,a,T,1", 2), ("bad.csv", 2, "13,a", 2),
        ("good2.csv", 1, "14,x,T,", 3), ("good2.csv", 2, "14,x,T,", 3),
        ("head.csv", 1, "EVENT_TYPE,event_id", 4), ("head.csv", 2, "Z,15", 4)]


def test_ingest_append_truncate_and_log(spark, ws):
    table = new_loss_table(spark, ws, "t", SAMPLE[:1])
    log = TB.create_table(spark, ws.table("log"), RUN_LOG)
    res = IN.ingest_feed(spark, feed(spark, FEED), table, "append", log_table=log, on_bad="report")
    assert res.loaded_files == 2 and res.rows_loaded == 4
    assert sorted(r.event_id for r in spark.table(table).collect()) == [1, 10, 11, 14, 14]
    logged = {r.source_path: r.row_count for r in spark.table(log).collect()}
    assert logged == {"good1.csv": 2, "good2.csv": 2}
    with pytest.raises(IN.IngestError) as err:
        IN.ingest_feed(spark, feed(spark, FEED), table, "truncate", log_table=log)
    assert ("bad.csv",) in err.value.files.collect()
    assert err.value.result.loaded_files == 2
    assert sorted(r.event_id for r in spark.table(table).collect()) == [14, 14]
    with pytest.raises(ValueError):
        IN.ingest_feed(spark, feed(spark, FEED), table, "TRUNCATE ")


def test_ingest_by_header(spark, ws):
    table = new_loss_table(spark, ws, "t")
    IN.ingest_feed(spark, feed(spark, FEED), table, "append", by_header=True, on_bad="report")
    rows = spark.table(table).collect()
    assert [(r.event_id, r.event_type, r.event_desc) for r in rows] == [(15, "Z", None)]


def test_new_files_skips_logged(spark, ws):
    table = new_loss_table(spark, ws, "t")
    log = TB.create_table(spark, ws.table("log"), RUN_LOG)
    lines = feed(spark, FEED)
    IN.ingest_feed(spark, lines.where("file_path = 'good1.csv'"), table, log_table=log)
    res, appended = IN.ingest_unlogged(spark, lines, table, log, on_bad="report")
    assert res.loaded_files == 1
    assert sorted(r.file_path for r in appended.collect()) == ["good2.csv", "good2.csv"]
    again, _ = IN.ingest_unlogged(spark, lines, table, log, on_bad="report")
    assert again.loaded_files == 0 and spark.table(table).count() == 4


@pytest.mark.parametrize("step", ["finish_appends", "_move_files", "_rename", "_deliver"])
def test_stopped_ingest_finishes_on_restart(spark, ws, monkeypatch, step):
    table = new_loss_table(spark, ws, "t")
    log = TB.create_table(spark, ws.table("log"), RUN_LOG)
    lines = feed(spark, FEED).repartition(4, "file_path")
    calls = []

    def stop(*args):
        # the first file is moved, the second is not; the rows are in the table, the log rows are not; other steps stop at once
        calls.append(args)
        if len(calls) <= {"_rename": 2, "_deliver": 1}.get(step, 0):
            return done(*args)
        raise KeyboardInterrupt

    done = getattr(commits, step)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(f"loadex.plans.commits.{step}", stop)
        IN.ingest_unlogged(spark, lines, table, log, on_bad="report")
    IN.ingest_unlogged(spark, lines, table, log, on_bad="report")
    assert sorted(r.event_id for r in spark.table(table).collect()) == [10, 11, 14, 14]
    assert sorted(r.source_path for r in spark.table(log).collect()) == ["good1.csv", "good2.csv"]


def test_ingest_appends_to_partitioned_table(spark, ws):
    table = ws.table("parts")
    spark.sql(f"CREATE TABLE {table} (event_id bigint, event_desc string, event_loss_amt decimal(18,2), event_type string) "
              "USING parquet PARTITIONED BY (event_type)")
    IN.ingest_feed(spark, feed(spark, [("a.csv", 1, "1,x,2.5,T", 0), ("a.csv", 2, "2,y,3,U", 0)]), table)
    IN.ingest_feed(spark, feed(spark, [("b.csv", 1, "3,z,1,T", 0)]), table)
    assert sorted((r.event_id, r.event_type) for r in spark.table(table).collect()) == [(1, "T"), (2, "U"), (3, "T")]


def test_loads_at_the_same_time_lose_and_repeat_nothing(spark, ws):
    table, log = new_loss_table(spark, ws, "t", SAMPLE), TB.create_table(spark, ws.table("log"), RUN_LOG)
    files = [[(f"{job}-{k}.csv", n, f"{job}{k}{n},x,T,1", 0) for k in range(3) for n in range(5)] for job in range(1, 7)]
    with ThreadPoolExecutor(3) as jobs:
        list(jobs.map(lambda rows: IN.ingest_feed(spark, feed(spark, rows), table, log_table=log), files))
    want = Counter(int(line.split(",")[0]) for rows in files for _, _, line, _ in rows) + Counter(row[0] for row in SAMPLE)
    assert Counter(r.event_id for r in spark.table(table).collect()) == want
    assert Counter(r.source_path for r in spark.table(log).collect()) == Counter(path for rows in files for path in {r[0] for r in rows})


def test_partitioned_table_is_replaced_whole(spark, ws):
    table = TB.create_table(spark, ws.table("parts"), LOSS_MONTH, partitions=("month",))
    first, second = dt.date(2025, 1, 1), dt.date(2025, 2, 1)

    def rows(*months):
        return spark.createDataFrame([(i, "x", "T", None, month) for i, month in enumerate(months)], LOSS_MONTH)

    TB.write_table(rows(first, None), table, "truncate")
    before = spark.table(table)
    for _ in range(4):
        TB.write_table(rows(second, second, None), table, "truncate")
    assert sorted((r.event_id, r.month) for r in spark.table(table).where("month IS NOT NULL").collect()) == [(0, second), (1, second)]
    assert spark.table(table).where("month IS NULL").count() == 1
    with pytest.raises(Exception):
        TB.write_table(rows(first).select("event_id", "event_desc", "event_type", "event_loss_amt",
                                          F.expr("CAST(raise_error('stop') AS DATE)").alias("month")), table, "truncate")
    assert spark.table(table).count() == 3
    location = TB.table_location(spark, table).replace("file:", "")
    full = [path for path in glob.glob(f"{location.split('__v')[0]}*") if glob.glob(f"{path}/month=*")]
    assert len(full) == 2 and location in full
    TB.write_table(rows(first), table, "append")
    assert spark.table(table).where(F.col("month") == first).count() == 1 and before.schema == spark.table(table).schema


def test_insert_once_replay_and_split(spark, ws):
    # made-up insert requests for the test
    reqs = [("a", '{"booleanField": true}', T0), ("a", '{"booleanField": false}', T0 + dt.timedelta(1)),
            ("b", '{"booleanField": 1}', T0), ("b", '{"booleanField": false}', T0 + dt.timedelta(2)),
            (None, "{}", T0), (None, "{}", T0), ("c", '{"bytesField": "QQ=="}', T0 + dt.timedelta(3))]
    df = spark.createDataFrame(reqs, "row_id string, record string, received_at timestamp")
    one = IJ.create_once_table(spark, ws.table("one"))
    IJ.insert_once(spark, df, one)
    IJ.insert_once(spark, df, one)
    two = IJ.create_once_table(spark, ws.table("two"))
    for day in range(4):
        batch = df.where(F.col("received_at") < F.lit(T0 + dt.timedelta(day + 1)))
        IJ.insert_once(spark, batch.where(F.col("received_at") >= F.lit(T0 + dt.timedelta(day))), two)
    def key(r):
        return repr(tuple(r))

    a = sorted(spark.table(one).drop("request_key").collect(), key=key)
    b = sorted(spark.table(two).drop("request_key").collect(), key=key)
    assert len(a) == 5 and a == b
    assert {r.row_id: r.boolean_field for r in a if r.row_id} == {"a": True, "b": False, "c": None}


def test_insert_once_adds_only_missing_copies(spark, ws, monkeypatch):
    monkeypatch.setattr("loadex.operators.inserts._COPIES", 3)
    # made-up insert requests for the test
    schema = "row_id string, record string, received_at timestamp"
    same = (None, '{"booleanField": true}', T0)
    table = IJ.create_once_table(spark, ws.table("copies"))
    for size, added in [(1, 1), (3, 2), (3, 0), (11, 8), (2, 0)]:
        batch = spark.createDataFrame([same] * size + [("a", "{}", T0), ("a", "{}", T0)], schema)
        assert IJ.insert_once(spark, batch, table) == added + (size == 1)
    assert spark.table(table).where("row_id IS NULL AND boolean_field").count() == 11
    assert IJ.insert_once(spark, spark.createDataFrame([], schema), table) == 0


def test_insert_once_reads_only_touched_buckets(spark, ws):
    table = IJ.create_once_table(spark, ws.table("buckets"), buckets=50)
    schema = "row_id string, record string, received_at timestamp"
    IJ.insert_once(spark, spark.createDataFrame([(f"id{i}", "{}", T0) for i in range(300)], schema), table)
    batch = inserts.requests_by_key(inserts.checked_inserts(spark.createDataFrame([("id7", "{}", T0), ("new", "{}", T0)], schema))
                                    .select("row_id", "record", "received_at"), 50)
    fresh = inserts.missing_copies(batch, spark.table(table))
    assert [r.row_id for r in fresh.collect()] == ["new"]
    touched = {r.key_bucket for r in batch.collect()}
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)[1]
    assert {int(n) for n in re.findall(r"\b\d+\b", re.sub(r"#\d+", "", filters))} == touched


def test_insert_records_all_or_nothing(spark, ws):
    df = spark.createDataFrame([("x", '{"booleanField": true}', T0), ("y", "oops", T0)],
                               "row_id string, record string, received_at timestamp")
    target = TB.create_table(spark, ws.table("r"), INSERT_TARGET)
    with pytest.raises(IJ.InvalidRecords):
        IJ.insert_records(spark, df, target, value_columns=["row_id", "boolean_field", "bytes_field",
                                                            "string_field"])
    assert spark.table(target).count() == 0
    report = IJ.insert_records(spark, df, target, skip_invalid=True,
                               value_columns=["row_id", "boolean_field", "bytes_field", "string_field"])
    assert spark.table(target).count() == 1
    assert {r.row_id: r.reason for r in report.collect()} == {"x": None, "y": "not_json"}


def test_positions_match_sorting(spark):
    rows = [("big", n * 3) for n in range(5000)] + [("small", n) for n in (7, 2, 9)]
    df = spark.createDataFrame(rows, "g string, k bigint")
    got = {(r.g, r.k): r.pos for r in positions_within(df, "g", "k", chunk=256).collect()}
    assert all(got[("big", n * 3)] == n + 1 for n in range(5000))
    assert [got[("small", k)] for k in (2, 7, 9)] == [1, 2, 3]
    glob_pos = {r.k: r.pos for r in global_positions(df.where("g = 'big'"), "k").collect()}
    assert all(glob_pos[n * 3] == n + 1 for n in range(5000))


def test_ingest_into_any_table(spark, ws):
    from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType
    schema = StructType([StructField("code", StringType()), StructField("qty", IntegerType()),
                         StructField("day", DateType())])
    table = TB.create_table(spark, ws.table("other"), schema)
    rows = [("a.csv", 1, "X,5,2025-01-02", 0), ("a.csv", 2, '"Y, z", -3 ,', 0),
            ("b.csv", 1, "Q,five,2025-01-02", 1), ("c.csv", 1, "day,code", 2), ("c.csv", 2, "2025-03-04,W", 2)]
    res = IN.ingest_feed(spark, feed(spark, rows), table, on_bad="report")
    got = sorted(spark.table(table).collect(), key=lambda r: r.code)
    assert [(r.code, r.qty, r.day) for r in got] == [("X", 5, dt.date(2025, 1, 2)), ("Y, z", -3, None)]
    status = {r.file_path: r.loadable for r in res.outcomes.collect()}
    assert status == {"a.csv": True, "b.csv": False, "c.csv": False}
    IN.ingest_feed(spark, feed(spark, rows), table, "truncate", by_header=True, on_bad="report")
    assert [(r.code, r.qty, r.day) for r in spark.table(table).collect()] == [("W", None, dt.date(2025, 3, 4))]


def test_ingest_from_files(spark, ws, tmp_path):
    # made-up feed files for the test
    (tmp_path / "pos.csv").write_bytes("﻿1,a,T,1.5\r\n2,\"b,c\",T,2\r\n".encode("utf-8"))
    (tmp_path / "bad.csv").write_bytes(b"3,a\n")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "head.csv").write_bytes(b"event_type,event_id\nZ,9\n")
    lines = FS.read_feed(spark, str(tmp_path))
    got = sorted((r.file_path.rsplit("/", 1)[1], r.line) for r in lines.collect())
    assert ("pos.csv", "2,\"b,c\",T,2\r") in got and len(got) == 5
    table = new_loss_table(spark, ws, "t")
    res = IN.ingest_path(spark, str(tmp_path), table, on_bad="report")
    assert res.loaded_files == 1
    assert sorted(r.event_id for r in spark.table(table).collect()) == [1, 2]
    IN.ingest_path(spark, str(tmp_path), table, by_header=True, on_bad="report")
    assert sorted(r.event_id for r in spark.table(table).collect()) == [1, 2, 9]


def test_read_feed_orders_lines_across_splits(spark, tmp_path):
    big = tmp_path / "big.csv"
    big.write_text("".join(f"{i},line {i},T,1\n" for i in range(40000)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = FS.read_feed(spark, str(big)).orderBy("line_no").select("line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in rows] == [f"{i},line {i},T,1" for i in range(40000)]


def test_page_walk_laws(spark):
    keys = [f"k{i:05d}" if i % 3 else f"K{i}" for i in range(1234)]  # mixed case: binary order
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, n int")
    walked = {r.key: r.page for r in TB.walk_pages(df, "key", 100).collect()}
    assert sorted(walked) == sorted(keys)
    sizes = Counter(walked.values())
    assert sorted(sizes) == list(range(1, 14)) and all(sizes[p] == 100 for p in range(1, 13)) and sizes[13] == 34
    ordered = sorted(keys)
    after = None
    for page in range(1, 14):
        rows = [r.key for r in TB.read_page(df, "key", after, 100).collect()]
        assert rows == ordered[(page - 1) * 100: page * 100]
        assert all(walked[k] == page for k in rows)
        after = rows[-1]
    assert TB.read_page(df, "key", after, 100).count() == 0


def test_stored_pages_read_only_their_files(spark, tmp_path):
    keys = [f"k{i:05d}" if i % 3 else f"K{i}" for i in range(1234)]  # mixed case: binary order
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, page int")
    path = str(tmp_path / "pages")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        PG.store_pages(df, path, "key")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spark.read.parquet(f"{path}/index").count() == 8
    assert PG.count_pages(spark, path) == 13
    ordered, number = sorted(keys), dict(zip(keys, range(len(keys))))
    after = None
    for page in range(1, 14):
        want = [(key, number[key]) for key in ordered[(page - 1) * 100: page * 100]]
        for rows in (PG.numbered_page(spark, path, page), PG.page_after(spark, path, "key", after)):
            assert [tuple(r) for r in rows.collect()] == want
            assert len(rows.inputFiles()) <= 3
        after = want[-1][0]
    assert PG.numbered_page(spark, path, 14).count() == PG.page_after(spark, path, "key", after).count() == 0
    assert PG.page_after(spark, path, "key", None, 5000).count() == 1234


def test_stored_pages_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    PG.store_pages(spark.createDataFrame([], "key string"), path, "key")
    assert PG.count_pages(spark, path) == 0
    assert PG.numbered_page(spark, path, 1).collect() == PG.page_after(spark, path, "key").collect() == []
