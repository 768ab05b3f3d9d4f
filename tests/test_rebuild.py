"""Rebuilding, merging and comparing the loss-event table on small built feeds."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from loadex.plans import commits, rebuild
from loadex.schemas import LOSS_EVENT, RUN_LOG
from loadex.session import Workspace
from loadex.sources import tables as TB

HEADED, PLACED, COPY, BACKFILL = ("landing/loss_feed/2025/06/01/a.csv", "landing/loss_feed/2025/07/03/b.csv",
                                  "landing/loss_feed/2025/07/04/b.csv", "landing/backfill.csv")
PLACED_LINES = ['1,"",T,7', "2,,t ,-3", "x,a,T,1", ",,,", ",d,T,9", "3,c,T"]
FEED = [
    (HEADED, 1, ["EVENT_LOSS_AMT,event_id,EVENT_TYPE,EVENT_DESC", "5.00,1,,first", ",,,", "1,2,3,4,5"]),
    (PLACED, 2, PLACED_LINES),
    (COPY, 3, PLACED_LINES),
    (BACKFILL, 1, ["2,older,T,8", "4,only,T,"]),
]
LOADED = {
    (PLACED, 1): (1, "", "T", D("7.00")), (PLACED, 2): (2, None, "t ", D("-3.00")), (PLACED, 5): (None, "d", "T", D("9.00")),
    (BACKFILL, 1): (2, "older", "T", D("8.00")), (BACKFILL, 2): (4, "only", "T", None),
}
STORED = [(1, "old", "T", D("1.00")), (1, "old", "T", D("1.00")), (9, "kept", None, None), (None, "kept", "T", None), (None, "kept", "T", None)]
MERGED = STORED[2:] + [LOADED[PLACED, 1], LOADED[PLACED, 2], LOADED[BACKFILL, 2]]


@pytest.fixture
def feed(spark):
    rows = [(path, n, line, dt.datetime(2025, 8, day)) for path, day, lines in FEED for n, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string, received_at timestamp")


def contents(spark, table):
    return Counter(tuple(r) for r in spark.table(table).collect())


def test_rebuild_loads_each_distinct_file_once_also_after_a_stop(spark, feed, monkeypatch):
    ws = Workspace(spark, "rebuild_test")
    table = TB.create_table(spark, ws.table("losses"), LOSS_EVENT)
    log = TB.create_table(spark, ws.table("log"), RUN_LOG)
    aside = ws.table("aside")
    spark.sql(f"CREATE TABLE {aside} (file_path STRING, line_no BIGINT, line STRING, reason STRING) USING parquet")

    def stop(spark, source, target, names):
        if target == log:
            raise InterruptedError
        deliver(spark, source, target, names)

    deliver = commits._deliver
    with monkeypatch.context() as patch:
        patch.setattr(commits, "_deliver", stop)
        with pytest.raises(InterruptedError):
            rebuild.rebuild_table(spark, feed, table, aside, log)
    first = LOADED | {(HEADED, 2): (1, "first", None, D("5.00"))}
    for _ in range(2):
        rows = rebuild.rebuild_table(spark, feed, table, aside, log).collect()
        assert {(r.file_path, r.line_no): tuple(r)[2:] for r in rows} == first and len(rows) == len(first)
        assert contents(spark, table) == Counter(first.values())
        logged = sorted((r.source_path, r.row_count) for r in spark.table(log).collect())
        assert logged == [(BACKFILL, 2), (HEADED, 1), (PLACED, 3)]
        assert sorted(tuple(r) for r in spark.table(aside).collect()) == [
            (HEADED, 3, ",,,", "no_value"), (HEADED, 4, "1,2,3,4,5", "too_many_fields"), (PLACED, 3, "x,a,T,1", "bad_id"),
            (PLACED, 4, ",,,", "no_value"), (PLACED, 6, "3,c,T", "too_few_fields")]


def test_merge_takes_the_latest_delivery_and_its_changes_rebuild_the_table(spark, feed):
    ws = Workspace(spark, "merge_test")
    table = TB.create_table(spark, ws.table("losses"), LOSS_EVENT)
    without_id = ws.table("without_id")
    spark.sql(f"CREATE TABLE {without_id} (file_path STRING, line_no BIGINT, event_id BIGINT, event_desc STRING, "
              "event_type STRING, event_loss_amt DECIMAL(18,2)) USING parquet")
    before = spark.createDataFrame(STORED, LOSS_EVENT)
    TB.write_table(before, table)
    for _ in range(2):
        assert rebuild.merge_feed(spark, feed, table, without_id) == len(MERGED)
        assert contents(spark, table) == Counter(MERGED)
        assert [tuple(r) for r in spark.table(without_id).collect()] == [(PLACED, 5, *LOADED[PLACED, 5])]
    changes = Counter(tuple(r) for r in rebuild.table_changes(before, spark.table(table)).collect())
    assert changes == Counter([("delete", *STORED[0])] * 2 + [("insert", *row) for row in MERGED[3:]])


def test_monthly_report(spark, feed, tmp_path):
    feed.write.parquet(str(tmp_path / "feed_lines.parquet"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rebuild.monthly_loss_report(spark, str(tmp_path)).collect()}
    assert got == {(dt.date(2025, 7, 1), "T"): (3, D("16.00"), D("-3.00"), D("13.00"), 0), (None, "T"): (1, D(0), D(0), D(0), 1)}
