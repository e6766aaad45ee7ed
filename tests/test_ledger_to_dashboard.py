"""Six hand-worked transactions from the contribution ledger to the dashboard, and the allocation rates."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tierflow.config import ReportParams
from tierflow.operators import ledger, tiers
from tierflow.plans.report import Report

JUL, AUG, SEP = (dt.date(2025, m, 1) for m in (7, 8, 9))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def months(spark, given, key):
    return spark.createDataFrame(given, f"{key}, month date, txns long")


def test_six_transactions_give_the_dashboard(spark, small):
    given = [(1, 1, dt.datetime(2025, 7, 10), 1, "150.5", "120"), (2, 1, dt.datetime(2025, 9, 15), 1, "150.25", "100"),
             (3, 2, dt.datetime(2025, 3, 1), 1, "40", "-10"), (4, 3, dt.datetime(2025, 9, 2), 0, "25", "5"),
             (5, 4, dt.datetime(2024, 9, 15), 1, "70", None), (6, 5, dt.datetime(2024, 9, 16), 1, "80", "0")]
    contribution = spark.createDataFrame(
        [(*r[:4], Decimal(r[4]), r[5] and Decimal(r[5])) for r in given],
        "txn_id long, customer_id long, event_ts timestamp_ntz, is_monetised int, share decimal(30,12), contribution decimal(30,12)")
    report = Report(spark, small, ReportParams(start=JUL, as_of=dt.date(2025, 9, 30)))
    report.contribution = contribution.withColumn("month", F.trunc("event_ts", "month").cast("date"))
    september = [(SEP, "BASE LIGHT", "New", 1, 1, 0, 25), (SEP, "COPPER", "New", 1, 1, 1, 40),
                 (SEP, "GOLD", "Retained", 1, 2, 2, 300), (SEP, "SILVER", "New", 1, 1, 1, 80)]
    assert rows(report.view("tier_summary")) == [
        (JUL, "COPPER", "New", 1, 1, 1, 40), (JUL, "GOLD", "New", 1, 1, 1, 150), (JUL, "SILVER", "New", 2, 2, 2, 150), *september]
    assert rows(report.view("current_dashboard")) == [(SEP, "BASE LIGHT", "New", 1, 1, 0, 0), *september[1:]]


def test_clinic_months_without_revenue_take_the_plain_mean_rate(spark):
    counts = months(spark, [(1, JUL, 3), (2, JUL, 1), (3, JUL, 2)], "practice_id long")
    revenue = spark.createDataFrame([(1, JUL, Decimal(300)), (2, JUL, Decimal(50))], "practice_id long, month date, revenue decimal(30,12)")
    assert [(r[0], r[3]) for r in rows(ledger.clinic_allocation_rates(counts, revenue))] == [(1, 100), (2, 50), (3, 75)]


def test_billed_months_without_revenue_take_their_relations_rate_first(spark):
    counts = months(spark, [(9, 1, JUL, 2), (9, 1, AUG, 1), (9, 1, SEP, 1), (9, 2, JUL, 1), (9, 3, JUL, 1)], "practice_id long, relation_id long")
    revenue = spark.createDataFrame([(9, 1, JUL, Decimal(200)), (9, 1, AUG, Decimal(300)), (9, 2, JUL, Decimal(600))],
                                    "practice_id long, doctor_id long, month date, revenue decimal(30,12)")
    relations = spark.createDataFrame([(r, 9, r, "LIVE") for r in (1, 2, 3)], "relation_id long, practice_id long, doctor_id long, status string")
    found = {(r[1], r[2]): r[4] for r in rows(ledger.billed_allocation_rates(counts, revenue, relations))}
    assert found == {(1, JUL): 100, (1, AUG): 300, (1, SEP): 200, (2, JUL): 600, (3, JUL): 300}
    assert {r[4] for r in rows(ledger.billed_allocation_rates(counts, revenue, relations, ReportParams(unmended_billed_rates=True)))} == {None}


def test_contribution_is_share_less_unit_cost(spark):
    given = [(1, "retail", "app", 999), (2, "booking", None, 50), (3, "booking", "app", 50)]
    allocated = spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in given], "txn_id long, txn_type string, channel string, share decimal(30,12)")
    missing = [c for c in ledger.TRANSACTION_COLUMNS if c not in allocated.columns]
    costs = spark.createDataFrame([("retail", "app", "37"), ("booking", "app", " 20 "), ("booking", "app", "n/a")], "txn_type string, channel string, unit_cost string")
    found = ledger.contribution_ledger(allocated.select("*", *[F.lit(None).cast("string").alias(c) for c in missing]), costs)
    assert rows(found.select("txn_id", "share", "contribution", "channel", "speciality")) == [
        (1, 137, 100, "app", "Others"), (2, 50, None, "NULL", "Others"), (3, 50, 30, "app", "Others"), (3, 50, None, "app", "Others")]


def test_rolling_totals_span_twelve_active_or_calendar_months(spark):
    days = [(1, dt.date(2020, 1, 1)), (1, dt.date(2025, 1, 1))] + [(2, dt.date(2024 + m // 12, m % 12 + 1, 1)) for m in range(13)]
    monthly = spark.createDataFrame([(c, d, Decimal(1), 1, 1) for c, d in days],
                                    "customer_id long, month date, contribution decimal(30,12), txns long, monetised_txns long")
    last = lambda frame: dict(rows(tiers.customer_rolling_metrics(monthly, frame=frame).groupBy("customer_id").agg(F.max_by("txns_12m", "month"))))
    assert last("rows") == {1: 2, 2: 12} and last("calendar") == {1: 1, 2: 12}
