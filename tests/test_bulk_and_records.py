import csv
from collections import Counter
import io

import pytest
from loadex.operators.inserts import checked_inserts
from loadex.sources import files as FS
from loadex.sources.datasets import load
from tests import plain_rules as R


def python_bulk(content: str, header: bool):
    """(malformed, rows) with the csv module: RFC 4180, one load per file."""
    text = content[1:] if content.startswith(R.BOM) else content
    if text == "":
        return False, []
    try:
        records = list(csv.reader(io.StringIO(text, newline=""), strict=True))
    except csv.Error:
        return True, None
    # csv accepts an unclosed quote at end of text; RFC does not
    if text.count('"') % 2:
        return True, None
    if header:
        records = records[1:]
    rows = []
    for rec in records:
        if len(rec) != 4:
            return True, None
        ev, bad_id = R.parse_id(rec[0])
        amt, bad_amt = R.parse_amount(rec[3])
        if bad_id or bad_amt:
            return True, None
        rows.append((ev, rec[1], rec[2], amt))
    return False, rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_checks_match_json_module(spark, data_root, folder):
    rows = load(spark, f"{data_root}/{folder}", "insert_rows")
    got = checked_inserts(rows).select("record", "reason", "string_field").collect()
    for r in got:
        assert r.reason == R.record_reason(r.record), r.record


def test_record_edge_cases(spark):
    # made-up insert records for the test
    cases = [
        ('{"booleanField": true, "bytesField": "Cg0NDg0=", "recordField": {"stringField": "Hello, World!"}}', None),
        ('{"booleanField": "true"}', "bad_boolean"),
        ('{"bytesField": "Cg0NDg0"}', "bad_bytes"),
        ('{"bytesField": "Cg-NDg0="}', "bad_bytes"),
        ('{"recordField": {"stringField": 5}}', "bad_record"),
        ('{"recordField": {"other": "x"}}', "bad_record"),
        ('{"recordField": null, "booleanField": null}', None),
        ('{"Extra": 1}', "unknown_field"),
        ('{"booleanField": 1, "Extra": 1}', "bad_boolean"),
        ('[1, 2]', "not_json"),
        ('{"booleanField": true', "not_json"),
        (None, "not_json"),
        ('{"recordField": {"stringField": "caf\\u00e9"}}', None),
        ('{}', None),
    ]
    df = spark.createDataFrame([(str(i), rec) for i, (rec, _) in enumerate(cases)], "row_id string, record string")
    got = {r.row_id: r for r in checked_inserts(df).collect()}
    for i, (rec, want) in enumerate(cases):
        assert got[str(i)].reason == want, rec
    assert got["0"].bytes_field == bytes.fromhex("0A0D0D0E0D") and got["0"].string_field == "Hello, World!"
    assert got["12"].string_field == "café"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_load_counts_match_csv_module(spark, data_root, folder):
    import datetime as dt

    from loadex.plans import bulk_reports
    path = f"{data_root}/{folder}"
    want = {}
    for f in load(spark, path, "bulk_files").collect():
        malformed, rows = python_bulk(f.content, "with_header/" in f.file_path)
        stamp = f.modified_at if f.modified_at.tzinfo else f.modified_at.replace(tzinfo=dt.timezone.utc)
        w = want.setdefault(stamp.astimezone(dt.timezone.utc).date(), [0, 0, 0])
        w[0] += 1
        w[1] += not malformed
        w[2] += len(rows) if not malformed else 0
    got = {r.day: [r.files, r.loaded_files, r.rows] for r in bulk_reports.bulk_load_counts(spark, path).collect()}
    assert got == want


def test_record_lines_are_read_and_sorted_once(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text('id,"text\n1,"one\n\ntwo"\n2,"x ""y"""\n3,z\n')
    records = FS.read_records(spark, str(path))
    assert Counter((r["record"], r["is_header"]) for r in records.collect()) == Counter(
        [('id,"text', True), ('1,"one\n\ntwo"', False), ('2,"x ""y"""', False), ("3,z", False)])
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and " text" not in plan
