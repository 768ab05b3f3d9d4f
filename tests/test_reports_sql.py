"""Each report that has SQL is compared with DuckDB running it over the same Parquet tables."""

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest

from loadex.plans import corpus_reports, feed_reports, insert_reports, loss_reports, registry_reports, runlog_reports
from loadex.plans import sql_helpers, table_jobs

CASES = [
    (corpus_reports.corpus_word_totals, corpus_reports.CORPUS_WORD_TOTALS_SQL),
    (corpus_reports.corpus_top_words, corpus_reports.CORPUS_TOP_WORDS_SQL),
    (corpus_reports.corpus_word_case_merge, corpus_reports.CORPUS_WORD_CASE_MERGE_SQL),
    (feed_reports.repeated_feed_lines, feed_reports.REPEATED_FEED_LINES_SQL),
    (feed_reports.unlogged_files, feed_reports.UNLOGGED_FILES_SQL),
    (feed_reports.late_feed_files, feed_reports.LATE_FEED_FILES_SQL),
    (feed_reports.header_layout_census, feed_reports.HEADER_LAYOUT_CENSUS_SQL),
    (feed_reports.feed_line_validation, feed_reports.FEED_LINE_VALIDATION_SQL),
    (feed_reports.csv_bind_by_position, feed_reports.CSV_BIND_BY_POSITION_SQL),
    (feed_reports.cast_to_schema, feed_reports.CAST_TO_SCHEMA_SQL),
    (feed_reports.feed_vs_table_diff, feed_reports.FEED_VS_TABLE_DIFF_SQL),
    (feed_reports.type_label_census, feed_reports.TYPE_LABEL_CENSUS_SQL),
    (feed_reports.feed_file_profile, feed_reports.FEED_FILE_PROFILE_SQL),
    (feed_reports.feed_daily_intake, feed_reports.FEED_DAILY_INTAKE_SQL),
    (feed_reports.resent_file_detection, feed_reports.RESENT_FILE_DETECTION_SQL),
    (insert_reports.insert_error_report, insert_reports.INSERT_ERROR_REPORT_SQL),
    (feed_reports.csv_bind_by_header, feed_reports.CSV_BIND_BY_HEADER_SQL),
    (runlog_reports.run_count_reconciliation, runlog_reports.RUN_COUNT_RECONCILIATION_SQL),
    (loss_reports.rows_to_lines_quoted, loss_reports.ROWS_TO_LINES_QUOTED_SQL),
    (loss_reports.event_id_conflicts, loss_reports.EVENT_ID_CONFLICTS_SQL),
    (loss_reports.loss_event_dedup, loss_reports.LOSS_EVENT_DEDUP_SQL),
    (loss_reports.loss_totals_by_type, loss_reports.LOSS_TOTALS_BY_TYPE_SQL),
    (loss_reports.top_losses, loss_reports.TOP_LOSSES_SQL),
    (loss_reports.loss_amount_bands, loss_reports.LOSS_AMOUNT_BANDS_SQL),
    (loss_reports.rows_to_lines_plain, loss_reports.ROWS_TO_LINES_PLAIN_SQL),
    (registry_reports.registry_duplicates, registry_reports.REGISTRY_DUPLICATES_SQL),
    (registry_reports.header_width_check, registry_reports.HEADER_WIDTH_CHECK_SQL),
    (registry_reports.header_lookup, registry_reports.HEADER_LOOKUP_SQL),
    (sql_helpers.sql_query, sql_helpers.DISTINCT_CORPORA_SQL),
    (sql_helpers.sql_query_params, sql_helpers.CORPORA_ABOVE_COUNT_DUCKDB_SQL),
    (sql_helpers.distinct_values, sql_helpers.DISTINCT_EVENT_TYPES_SQL),
    (runlog_reports.run_log_summary, runlog_reports.RUN_LOG_SUMMARY_SQL),
    (runlog_reports.last_successful_ingest, runlog_reports.LAST_SUCCESSFUL_INGEST_SQL),
    (runlog_reports.run_log_gaps, runlog_reports.RUN_LOG_GAPS_SQL),
    (runlog_reports.legacy_count_runs, runlog_reports.LEGACY_COUNT_RUNS_SQL),
    (runlog_reports.daily_run_volume, runlog_reports.DAILY_RUN_VOLUME_SQL),
    (runlog_reports.run_overlaps, runlog_reports.RUN_OVERLAPS_SQL),
    (runlog_reports.run_duration_stats, runlog_reports.RUN_DURATION_STATS_SQL),
    (table_jobs.table_scan, table_jobs.TABLE_SCAN_SQL),
    (table_jobs.table_page, table_jobs.TABLE_PAGE_SQL),
    (table_jobs.table_page_walk, table_jobs.TABLE_PAGE_WALK_SQL),
    (table_jobs.last_upload_page, table_jobs.LAST_UPLOAD_PAGE_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, fn, sql):
    path = os.path.join(data_root, folder)
    got = sorted((tuple(norm(x) for x in r) for r in fn(spark, path).collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in duck(path).sql(sql).fetchall()), key=repr)
    assert got == want


def test_params_are_bound_not_pasted(spark, sf001):
    high = sql_helpers.sql_query_params(spark, sf001, 20000).collect()
    con = duck(sf001)
    want = con.sql("SELECT DISTINCT corpus FROM corpus_words WHERE word_count > 20000").fetchall()
    assert sorted(r[0] for r in high) == sorted(r[0] for r in want)
    from loadex.operators.query import query
    sneaky = query(spark, "SELECT :v AS v", {"v": "1; DROP TABLE x"}).first()
    assert sneaky.v == "1; DROP TABLE x"


def test_header_lookup_samples(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    assert [r.header for r in registry_reports.header_lookup(spark, path, "dup").collect()] == ["A1,A2,A3,A4"]
    assert registry_reports.header_lookup(spark, path, "missing").count() == 0
    assert registry_reports.header_lookup(spark, path, "year's end").first().header == "W,X,Y,Z"


def test_quantiles_within_rank_error(spark, sf001):
    rows = loss_reports.loss_amount_quantiles(spark, sf001).collect()
    values = sorted(v[0] for v in duck(sf001).sql(
        "SELECT event_loss_amt FROM loss_events WHERE event_loss_amt > 0").fetchall())
    n = len(values)
    for r in rows:
        lo = max(1, int(r.q * n - 0.001 * n) - 1)
        hi = int(r.q * n + 0.001 * n) + 1
        assert r.value in values[lo - 1:hi], (r.q, r.value)
    assert all(isinstance(r.value, Decimal) for r in rows)
