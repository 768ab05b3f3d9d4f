"""Reports without SQL, compared with plain-Python computations over the tables."""

import json
from collections import Counter, defaultdict

import pytest

from loadex.plans import corpus_reports, feed_reports, insert_reports
from loadex.sources.datasets import load
from tests import plain_rules as R

FOLDERS = ["sf0.01", "odd"]
NAMES = ["EVENT_DESC", "EVENT_ID", "EVENT_LOSS_AMT", "EVENT_TYPE"]


def files_of(spark, path):
    files = defaultdict(list)
    arrival = {}
    for r in load(spark, path, "feed_lines").collect():
        files[r.file_path].append((r.line_no, r.line))
        arrival[r.file_path] = r.received_at
    return {p: [line for _, line in sorted(v)] for p, v in files.items()}, arrival


def header_of(lines):
    names = [x.strip().upper() for x in R.frame(lines[0], True).split(",")]
    return names


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_profile(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    files, arrival = files_of(spark, path)
    got = {r.file_path: r for r in feed_reports.feed_file_profile(spark, path).collect()}
    assert set(got) == set(files)
    for p, lines in files.items():
        statuses = [R.line_status(line, i == 0) for i, line in enumerate(lines)]
        r = got[p]
        assert r.lines == len(lines)
        assert r.blank_lines == statuses.count("blank")
        assert r.bad_lines == sum(s != "ok" for s in statuses)
        assert r.has_header == (sorted(header_of(lines)) == NAMES)
        assert r.crlf == all(line.endswith("\r") for line in lines)
        assert r.loadable == (r.bad_lines == 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_resent_files(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    files, arrival = files_of(spark, path)
    groups = defaultdict(list)
    for p, lines in files.items():
        groups["\n".join(lines) + f"#{len(lines)}"].append(p)
    want = set()
    for members in groups.values():
        original = min(members, key=lambda p: (arrival[p], p))
        want |= {(p, original, len(files[p])) for p in members if p != original}
    got = {(r.file_path, r.original_path, r.lines) for r in feed_reports.resent_file_detection(spark, path).collect()}
    assert got == want


def good_fields(files):
    for p, lines in files.items():
        for i, line in enumerate(lines):
            fields, reason = R.split_positional(R.frame(line, i == 0))
            if reason is None:
                yield p, fields


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_census_and_id_diff(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    files, _ = files_of(spark, path)
    table = load(spark, path, "loss_events").collect()
    feed_labels = Counter(f[2] for _, f in good_fields(files))
    table_labels = Counter(r.event_type for r in table)
    want = {k: (feed_labels.get(k, 0), table_labels.get(k, 0)) for k in set(feed_labels) | set(table_labels)}
    got = {r.label: (r.feed_rows, r.table_rows) for r in feed_reports.type_label_census(spark, path).collect()}
    assert got == want
    feed_ids = {R.parse_id(f[0])[0] for _, f in good_fields(files)} - {None}
    stored = {r.event_id for r in table} - {None}
    want = {i: ("both" if i in feed_ids and i in stored else "feed_only" if i in feed_ids else "table_only")
            for i in feed_ids | stored}
    got = {r.event_id: r.side for r in feed_reports.feed_vs_table_diff(spark, path).collect()}
    assert got == want
    approx = feed_reports.distinct_event_ids_approx(spark, path).first()
    assert abs(approx.distinct_ids - len(feed_ids | stored)) <= 0.02 * len(feed_ids | stored)
    assert abs(approx.stored_ids - len(stored)) <= 0.02 * len(stored)


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_layouts_and_binding(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    files, _ = files_of(spark, path)
    want = Counter()
    lines_by_layout = Counter()
    for p, lines in files.items():
        names = header_of(lines)
        if sorted(names) == NAMES:
            want[",".join(names)] += 1
            lines_by_layout[",".join(names)] += len(lines)
    got = {r.layout: (r.files, r.lines) for r in feed_reports.header_layout_census(spark, path).collect()}
    assert got == {k: (want[k], lines_by_layout[k]) for k in want}
    bound = {(r.file_path, r.line_no): r for r in feed_reports.csv_bind_by_header(spark, path).collect()}
    raw = defaultdict(list)
    for r in load(spark, path, "feed_lines").collect():
        raw[r.file_path].append((r.line_no, r.line))
    for p, rows in raw.items():
        rows.sort()
        header = R.frame(rows[0][1], True).rstrip(",")
        names = [n.lower() for n in header.split(",")] if header else []
        bad_file = (set(names) - {"event_id", "event_desc", "event_type", "event_loss_amt"}
                    or len(set(names)) != len(names))
        for n, line in rows[1:]:
            text = R.frame(line, False).rstrip(",")
            fields = text.split(",") if text else []
            r = bound[(p, n)]
            bad = bool(bad_file) or len(fields) > len(names)
            assert r.bad == bad, (p, line)
            if not bad:
                for col in ("event_id", "event_desc", "event_type", "event_loss_amt"):
                    k = names.index(col) if col in names else None
                    assert r[col] == (fields[k] if k is not None and k < len(fields) else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_retry_conflicts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    by_id = defaultdict(list)
    for r in load(spark, path, "insert_rows").collect():
        if r.row_id is not None:
            by_id[r.row_id].append(r)

    def content(rec):
        if rec is None:
            return ("N",)
        try:
            return ("J", json.dumps(json.loads(rec), sort_keys=True))
        except ValueError:
            return ("T", rec)
    want = {}
    for rid, rows in by_id.items():
        versions = {content(r.record) for r in rows}
        if len(versions) >= 2:
            want[rid] = (len(rows), len(versions), min(r.received_at for r in rows), max(r.received_at for r in rows))
    got = {r.row_id: (r.sends, r.versions, r.first_at, r.last_at)
           for r in insert_reports.insert_retry_conflicts(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_error_report(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = Counter((r.row_id, r.received_at, R.record_reason(r.record))
                   for r in load(spark, path, "insert_rows").collect() if R.record_reason(r.record))
    got = Counter((r.row_id, r.received_at, r.reason)
                  for r in insert_reports.insert_error_report(spark, path).collect())
    assert got == want


def test_distinct_words_approx(spark, sf001):
    rows = load(spark, sf001, "corpus_words").collect()
    exact = len({r.word for r in rows})
    got = corpus_reports.corpus_distinct_words_approx(spark, sf001).first()
    assert abs(got.distinct_words - exact) <= 0.02 * exact
    assert got.corpora == len({r.corpus for r in rows})


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_intake(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    files, arrival = files_of(spark, path)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for p, lines in files.items():
        bad = sum(R.line_status(line, i == 0) != "ok" for i, line in enumerate(lines))
        w = want[arrival[p].date()]
        w[0] += 1
        w[1] += len(lines)
        w[2] += bad == 0
        w[3] += bad
    got = {r.day: [r.files, r.lines, r.loadable_files, r.bad_lines]
           for r in feed_reports.feed_daily_intake(spark, path).collect()}
    assert got == dict(want)


def test_resent_files_small_cases(spark, tmp_path):
    import datetime as dt
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = ([("a.csv", n, x, t1) for n, x in [(1, "p"), (2, "q"), (3, "r")]]
            + [("b.csv", n, x, t0) for n, x in [(10, "p"), (20, "q"), (30, "r")]]   # same text, earlier
            + [("c.csv", n, x, t1) for n, x in [(1, "q"), (2, "p"), (3, "r")]]      # other order
            + [("d.csv", n, x, t0) for n, x in [(5, "p"), (6, "q"), (7, "r")]]      # tie on time: path decides
            + [("e.csv", n, x, t1) for n, x in [(1, "p\r"), (2, "q"), (3, "r")]])   # carriage return differs
    spark.createDataFrame(rows, "file_path string, line_no bigint, line string, received_at timestamp") \
        .write.parquet(str(tmp_path / "feed_lines.parquet"))
    got = {(r.file_path, r.original_path, r.lines)
           for r in feed_reports.resent_file_detection(spark, str(tmp_path)).collect()}
    assert got == {("a.csv", "b.csv", 3), ("d.csv", "b.csv", 3)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_repairs(spark, data_root, folder):
    import re
    path = f"{data_root}/{folder}"
    raw = defaultdict(list)
    for r in load(spark, path, "feed_lines").collect():
        raw[r.file_path].append((r.line_no, r.line))
    want = set()
    for p, rows in raw.items():
        rows.sort()
        framed = [(n, R.frame(line, i == 0)) for i, (n, line) in enumerate(rows)]

        def odd(t):
            return len(re.sub(r'\\"|[^"]', "", t)) % 2 == 1
        for (n1, a), (n2, b) in zip(framed, framed[1:]):
            if odd(a) and odd(b):
                joined = a + "\n" + b
                want.add((p, n1, n2, joined, R.line_status(joined, False)))
    got = {tuple(r) for r in feed_reports.feed_line_repairs(spark, path).collect()}
    assert got == want
    assert any(s == "ok" for *_, s in want) or not want


def test_line_repairs_small_cases(spark, tmp_path):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    # made-up feed lines for the test: a quoted description broken by a line break
    rows = [("a.csv", 1, '1,"first part'), ("a.csv", 5, 'second part",T,2.5'), ("a.csv", 9, "3,x,T,1"),
            ("b.csv", 1, '4,"a \\"q\\" b",T,1'), ("b.csv", 2, '5,"open,T,1'), ("b.csv", 3, "6,x,T,1")]
    spark.createDataFrame([(p, n, line, t0) for p, n, line in rows],
                          "file_path string, line_no bigint, line string, received_at timestamp") \
        .write.parquet(str(tmp_path / "feed_lines.parquet"))
    got = {tuple(r) for r in feed_reports.feed_line_repairs(spark, str(tmp_path)).collect()}
    assert got == {("a.csv", 1, 5, '1,"first part\nsecond part",T,2.5', "ok")}


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag(spark, data_root, folder):
    import datetime as dt
    import glob as g

    import pyarrow.parquet as pq
    path = f"{data_root}/{folder}"
    want = {}
    latest = None  # the running latest stamp, over the stored files in name order
    for part in sorted(g.glob(f"{path}/insert_rows.parquet/*.parquet")) or [f"{path}/insert_rows.parquet"]:
        for ts in pq.read_table(part, columns=["received_at"]).column(0).to_pylist():
            us = int(ts.timestamp() * 1_000_000) if ts.tzinfo else int(ts.replace(tzinfo=dt.timezone.utc)
                                                                       .timestamp() * 1_000_000)
            lag = max(0, latest - us) / 1e6 if latest is not None else 0.0
            latest = us if latest is None else max(latest, us)
            day = dt.datetime.fromtimestamp(us / 1e6, dt.timezone.utc).date()
            w = want.setdefault(day, [0, 0, 0.0])
            w[0] += 1
            w[1] += lag > 0
            w[2] = max(w[2], lag)
    got = {r.day: [r.requests, r.late, r.max_lag_seconds]
           for r in insert_reports.insert_arrival_lag(spark, path).collect()}
    assert set(got) == set(want)
    for day, (n, late, mx) in want.items():
        assert got[day][:2] == [n, late]
        assert got[day][2] == pytest.approx(mx, abs=1e-6)
