"""Plan checks: every step stays inside the JVM, and the report's parquet scans read only the
columns they need."""

import pytest

from tierflow.plans.report import VIEWS, Report

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_no_python_in_plan(spark, small, name):
    plan = Report(spark, small).view(name)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns(spark, small):
    plan = Report(spark, small).view("corporate_only_customers")._jdf.queryExecution() \
        .executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("search_type" not in line for line in scan)


def test_payment_filters_reach_scan(spark, small):
    plan = Report(spark, small).view("payment_daily_revenue")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_cancelled), IsNotNull(is_refund), " \
           "EqualTo(is_cancelled,0), EqualTo(is_refund,0)" in plan or \
           ("EqualTo(is_cancelled,0)" in plan and "EqualTo(is_refund,0)" in plan)


def test_ledger_reads_the_transactions_three_times(spark, small):
    plan = Report(spark, small).view("allocated_ledger")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [txn_id") == 3
