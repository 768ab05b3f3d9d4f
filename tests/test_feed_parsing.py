from decimal import Decimal

import pytest

from loadex.operators import feed as FD
from loadex.sources.datasets import load
from tests import plain_rules as R

COLS = "file_path string, line_no bigint, line string, received_at timestamp"


def feed(spark, rows):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(p, n, line, t) for p, n, line in rows], COLS)


# Positional lines and the fields they bind to (None: the line is bad).
POSITIONAL_CASES = [
    ("1,x,y,4", ["1", "x", "y", "4"]),
    ('2,"x,y",z,4', ["2", "x,y", "z", "4"]),
    ('3,"a ""q"" b",z,4', ["3", 'a "q" b', "z", "4"]),
    ('4,"a \\"q\\" b",z,4', ["4", 'a "q" b', "z", "4"]),
    ("5,x", None),
    ("6,x,y,4,extra", ["6", "x", "y", "4"]),
    ("7,,,", ["7", "", "", ""]),
    ('8,"",z,4', ["8", "", "z", "4"]),
    ('9,x,"open,4', None),
    ("10, x ,z,4", ["10", " x ", "z", "4"]),
    (",x,y,4", ["", "x", "y", "4"]),
    (",,,", ["", "", "", ""]),
    ('11,"x\\y",z,4', ["11", "x\\y", "z", "4"]),
    ("a,b,c,d", ["a", "b", "c", "d"]),
    ("", None),
]


def test_bind_by_position_cases(spark):
    rows = [("f.csv", i, line) for i, (line, _) in enumerate(POSITIONAL_CASES)]
    got = {r.line_no: r for r in FD.bind_by_position(FD.frame(feed(spark, rows))).collect()}
    for i, (line, want) in enumerate(POSITIONAL_CASES):
        r = got[i]
        if want is None:
            assert r.reason is not None, line
        else:
            assert r.reason is None, line
            assert [r.f1, r.f2, r.f3, r.f4] == want, line


def test_framing_bom_only_on_first_line_and_final_cr(spark):
    rows = [("a.csv", 5, "﻿1,x,y,2\r"), ("a.csv", 9, "﻿3,x,y,2\r"), ("b.csv", 1, "4,x,y\r,2")]
    got = {(r.file_path, r.line_no): r for r in FD.classify(feed(spark, rows)).collect()}
    assert got[("a.csv", 5)].framed == "1,x,y,2"
    assert got[("a.csv", 9)].framed == "﻿3,x,y,2"
    assert got[("a.csv", 9)].status == "bad_id"
    assert got[("b.csv", 1)].f3 == "y\r"


@pytest.mark.parametrize("text,value,failed", [
    ("", None, False), (" 42 ", 42, False), ("+7", 7, False), ("-7", -7, False), ("EV-1", None, True),
    ("1.0", None, True), ("99999999999999999999", None, True), ("  ", None, True),
])
def test_event_id_rules(spark, text, value, failed):
    rows = [("f", 1, f"{text},d,t,1")] if "," not in text else []
    out = FD.classify(feed(spark, rows)).first()
    assert out.event_id == value
    assert (out.status == "bad_id") == failed


@pytest.mark.parametrize("text,value,failed", [
    ("", None, False), ("12.345", Decimal("12.35"), False), ("-12.345", Decimal("-12.35"), False),
    ("1e3", Decimal("1000.00"), False), (" 5 ", Decimal("5.00"), False), (".5", Decimal("0.50"), False),
    ("n/a", None, True), ("1 000", None, True), ("12345678901234567", None, True),
    ("9999999999999999.99", Decimal("9999999999999999.99"), False),
])
def test_amount_rules(spark, text, value, failed):
    out = FD.classify(feed(spark, [("f", 1, f'1,d,t,"{text}"')])).first()
    assert out.event_loss_amt == value
    assert (out.status == "bad_amount") == failed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_brute_force(spark, data_root, folder):
    lines = load(spark, f"{data_root}/{folder}", "feed_lines")
    got = {(r.file_path, r.line_no): (r.status, r.f1, r.f2, r.f3, r.f4)
           for r in FD.classify(lines).select("file_path", "line_no", "status", "f1", "f2", "f3", "f4").collect()}
    rows = lines.select("file_path", "line_no", "line").collect()
    first = {}
    for r in rows:
        first[r.file_path] = min(first.get(r.file_path, r.line_no), r.line_no)
    for r in rows:
        is_first = r.line_no == first[r.file_path]
        status = R.line_status(r.line, is_first)
        fields, _ = R.split_positional(R.frame(r.line, is_first))
        g = got[(r.file_path, r.line_no)]
        assert g[0] == status, (r.line, g)
        if fields is not None:
            assert list(g[1:]) == fields, r.line


def test_bind_by_header_cases(spark):
    rows = [("h.csv", 1, "event_id,event_desc,event_type"), ("h.csv", 2, "1,x,y"), ("h.csv", 3, "2,,y"),
            ("h.csv", 4, "3,x"), ("h.csv", 5, "4,,"), ("h.csv", 6, '5,"x,y"'), ("h.csv", 7, "6,x,y,extra"),
            ("h.csv", 8, ""),
            ("r.csv", 1, "EVENT_TYPE,Event_Id"), ("r.csv", 2, "t,9"),
            ("bad.csv", 1, "event_id,other"), ("bad.csv", 2, "1,2"),
            ("dup.csv", 1, "event_id,event_id"), ("dup.csv", 2, "1,2")]
    got = {(r.file_path, r.line_no): r for r in FD.bind_by_header(feed(spark, rows)).collect()}
    assert ("h.csv", 1) not in got
    assert [got[("h.csv", 2)][c] for c in ("event_id", "event_desc", "event_type")] == ["1", "x", "y"]
    assert [got[("h.csv", 3)][c] for c in ("event_id", "event_desc", "event_type")] == ["2", "", "y"]
    assert [got[("h.csv", 4)][c] for c in ("event_id", "event_desc", "event_type")] == ["3", "x", None]
    assert [got[("h.csv", 5)][c] for c in ("event_id", "event_desc", "event_type")] == ["4", None, None]
    assert [got[("h.csv", 6)][c] for c in ("event_id", "event_desc", "event_type")] == ["5", '"x', 'y"']
    assert got[("h.csv", 7)].bad and got[("h.csv", 7)].event_id is None
    assert not got[("h.csv", 8)].bad and got[("h.csv", 8)].event_id is None
    assert got[("h.csv", 2)].event_loss_amt is None
    assert (got[("r.csv", 2)].event_id, got[("r.csv", 2)].event_type) == ("9", "t")
    assert got[("bad.csv", 2)].bad and got[("dup.csv", 2)].bad


def test_positional_plan_has_no_python(spark, sf001):
    plan = FD.classify(load(spark, sf001, "feed_lines"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_each_value_is_converted_once(spark):
    bound = spark.createDataFrame([("1", "a", "b", "2.5"), ("x", "a", "b", "1.2.3")], "f1 string, f2 string, f3 string, f4 string")
    typed = FD.cast_fields(bound)
    assert [tuple(r) for r in typed.select("event_id", "event_loss_amt", "cast_error").collect()] == [
        (1, Decimal("2.50"), False), (None, None, True)]
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as decimal(18,2)") == 1
