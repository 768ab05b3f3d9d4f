"""Every report runs JVM-side: no Python evaluation in any executed plan."""

import os

import pytest

from loadex.plans import bulk_reports, corpus_reports, feed_reports, insert_reports, loss_reports
from loadex.plans import registry_reports, runlog_reports, sql_helpers, table_jobs

MODULES = [bulk_reports, corpus_reports, feed_reports, insert_reports, loss_reports, registry_reports,
           runlog_reports, sql_helpers, table_jobs]
REPORTS = [getattr(m, n) for m in MODULES for n in dir(m)
           if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
           and getattr(m, n).__code__.co_varnames[:2] == ("spark", "data_dir")]


def test_reports_found():
    assert len(REPORTS) >= 45


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_in_plan(spark, data_root, report):
    df = report(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
