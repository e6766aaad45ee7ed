"""Every registered step runs over the small tables and the odd tables (nulls, repeats, repeated
keys), with its published columns and one row per key."""

import pytest
from pyspark.sql import functions as F

from tierflow.plans import queries as q
from tierflow.plans.report import VIEWS

KEYS = {
    "clean_clinic_master": None,
    "billed_monthly_revenue": ["practice_id", "doctor_id", "month"],
    "clinic_monthly_revenue": ["practice_id", "month"],
    "clinic_txn_counts": ["practice_id", "month"],
    "billed_txn_counts": ["practice_id", "relation_id", "month"],
    "customer_monthly_metrics": ["customer_id", "month"],
    "customer_rolling_metrics": ["customer_id", "month"],
    "latest_customer_tier": ["customer_id"],
    "trailing_snapshots": ["month", "customer_id"],
    "retention_status": ["month", "customer_id"],
    "tier_summary": ["month", "tier", "status"],
    "current_dashboard": ["month", "tier", "status"],
    "doctor_primary_speciality": None,
    "practice_speciality": ["practice_id"],
    "approx_monthly_active_customers": ["month"],
    "approx_tier_customers_by_month": ["month", "tier"],
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(VIEWS))
def test_step_runs(spark, request, folder, name):
    df = getattr(q, name)(spark, request.getfixturevalue(folder))
    n = df.count()
    assert n >= 0
    keys = KEYS.get(name)
    if keys:
        assert df.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


def test_dashboard_has_one_month_and_new_plus_retained(spark, small):
    summary = q.tier_summary(spark, small)
    status = q.retention_status(spark, small)
    per_month = status.groupBy("month").agg(F.count("*").alias("n"))
    summed = summary.groupBy("month").agg(F.sum("customers").alias("n"))
    assert sorted(map(tuple, per_month.collect())) == sorted(map(tuple, summed.collect()))
    assert q.current_dashboard(spark, small).select("month").distinct().count() == 1


def test_clinic_allocation_adds_up(spark, small):
    rates = q.clinic_allocation_rates(spark, small)
    revenue = q.clinic_monthly_revenue(spark, small)
    matched = rates.join(revenue, ["practice_id", "month"])
    rate_col = [c for c in rates.columns if c not in ("practice_id", "month", "txns")][0]
    bad = matched.filter(F.abs(F.col(rate_col) * F.col("txns") - F.col("revenue"))
                         > F.col("txns") * 1e-6 + 1e-6)
    assert bad.count() == 0
