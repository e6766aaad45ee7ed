"""A few hand-worked rows of each export, up to the share of every transaction, and steps over small ledgers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tierflow.config import TEST_PROSPECTS, ReportParams
from tierflow.operators import generic, insights, quality, revenue, speciality, tiers
from tierflow.plans.report import Report
from tierflow.sources.schemas import SCHEMAS
from tierflow.sources.tables import Tables

JUL, AUG, SEP = (dt.date(2025, m, 1) for m in (7, 8, 9))


def at(month, day=5):
    return dt.datetime(2025, month, day)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def table(spark, name, *given):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in given], schema)


def txn(txn_id, program, practice, relation, when, customer, monetised=1, share=None):
    return {"txn_id": txn_id, "program": program, "practice_id": practice, "relation_id": relation, "event_ts": when, "txn_type": "booking",
            "customer_id": customer, "is_monetisable": 1, "is_monetised": monetised, "share": share, "month": when.date().replace(day=1)}


@pytest.fixture(scope="module")
def report(spark, small):
    bill = {"practice_id": 1, "doctor_id": 5, "opd_date": "2025-07-03"}
    given = {
        "relations": [{"relation_id": r, "practice_id": 1, "doctor_id": 5, "status": "LIVE"} for r in (11, 12)],
        "bills": [{**bill, "prospect_id": "a", "activity_id": 1, "opd_share": Decimal(300), "opd_refund": Decimal(60), "refund_date": "2025-07-20"},
                  {**bill, "prospect_id": TEST_PROSPECTS[3], "activity_id": 2, "opd_share": Decimal(999)},
                  {**bill, "prospect_id": "b", "activity_id": 3, "opd_share": Decimal(100), "practice_id": 9},
                  {**bill, "prospect_id": "c", "activity_id": 4, "opd_share": Decimal(5), "opd_date": "2025-02-30"}],
        "clinic_master": [{"clinic_id": " 70.0 ", "practice_id": "3", "speciality": "General Dentistry"}],
        "appointments": [{"appointment_id": 1, "source": "marketplace"}, {"appointment_id": 2, "source": "phone"}],
        "payments": [{"payment_id": n, "clinic_id": 70, "appointment_id": a, "bill_date": dt.date(2025, 8, 2), "amount": Decimal(100),
                      "is_cancelled": c, "is_refund": 0} for n, (a, c) in enumerate([(1, 0), (1, 1), (2, 0)])],
        "invoices": [],
        "transactions": [txn(1, "Billed", 1, 11, at(7), 1), txn(2, "billed", 1, 11, at(7, 9), 1), txn(3, "billed", 1, 12, at(7), 2),
                         txn(4, "clinic", 3, 0, at(8), 2), txn(5, "clinic", 4, 0, at(8), 3), txn(6, "direct", 4, 0, at(9), 3, 0, Decimal(7)),
                         txn(7, "billed", 1, 11, at(7), 3, 0)],
    }
    tables = Tables(spark, small)
    for name, own in given.items():
        tables = tables.with_table(name, table(spark, name, *own))
    return Report(spark, small, tables=tables)


def test_exports_give_each_transaction_its_share(report):
    assert rows(report.view("billed_monthly_revenue")) == [(1, 5, JUL, 240), (9, 5, JUL, 100)]
    assert rows(report.view("clinic_monthly_revenue")) == [(3, AUG, 38)]
    assert rows(report.view("allocated_ledger").select("txn_id", "share")) == [(1, 120), (2, 120), (3, 240), (4, 38), (5, 38), (6, 7)]
    assert rows(report.view("mean_share_by_program")) == [("billed", 3, 160), ("clinic", 2, 38), ("direct", 1, 7)]
    assert rows(report.view("monthly_revenue_reconciliation")) == [(JUL, 340, 0, 480, 0), (AUG, 0, 38, 0, 76)]
    assert rows(report.view("acquisition_tags").select("txn_id", "tag")) == [
        (1, "acquisition"), (2, "repeat"), (3, "acquisition"), (4, "repeat"), (5, "acquisition"), (6, "repeat")]


def test_bridge_explains_lost_repeated_and_made_up_revenue(report):
    assert rows(report.view("revenue_allocation_bridge")) == [(JUL, "billed", 340, 100, 240, 0, 480), (AUG, "clinic", 38, 0, 0, 38, 76)]


def test_bills_are_numbered_without_gaps_and_blocked_ones_held_back(report):
    clean = report.view("clean_bills")
    assert {r.bill_id for r in clean.collect()} == {"bill1", "bill2", "bill3"} and 2 not in {r.activity_id for r in clean.collect()}
    assert rows(report.view("bills_quarantine")) == [(2, TEST_PROSPECTS[3], "blocked"), (4, "c", "bad_date")]


def test_ids_run_from_one_to_the_number_of_rows(spark):
    df = spark.range(500).selectExpr("id % 7 AS a", "if(id % 3 = 0, null, id) AS b").repartition(6)
    assert {r.n for r in generic.surrogate_id(df, "n", "x", buckets=9).collect()} == {f"x{k}" for k in range(1, 501)}


def test_bridge_equals_the_reconciliation(spark, small):
    report = Report(spark, small)
    found = {(r.month, r.program): r for r in report.view("revenue_allocation_bridge").collect()}
    for r in found.values():
        assert abs(r.revenue - r.lost + r.repeated + r.made_up - r.allocated) < 1e-6
    for r in report.view("monthly_revenue_reconciliation").collect():
        for program in ("billed", "clinic"):
            allocated = found[r.month, program].allocated if (r.month, program) in found else 0
            assert abs(allocated - r[f"{program}_allocated"]) < 1e-6


def small_ledger(spark, *given):
    """txn_id, customer, time, contribution and speciality or city, all monetised."""
    return spark.createDataFrame(
        [(n, c, when, when.date().replace(day=1), Decimal(v), Decimal(v), 1, text) for n, (c, when, v, text) in enumerate(given)],
        "txn_id long, customer_id long, event_ts timestamp_ntz, month date, share decimal(30,12), contribution decimal(30,12), is_monetised int, city string")


def test_past_months_keep_the_tiers_of_their_time(spark, small):
    report = Report(spark, small, ReportParams(start=JUL, as_of=dt.date(2025, 9, 30)))
    report.contribution = small_ledger(spark, (1, at(7), 50, "x"), (1, at(9), 200, "x"), (2, at(7, 9), 10, "x"), (2, at(9, 9), -300, "x"))
    assert rows(report.view("dashboard_restatement")) == [
        (JUL, "COPPER", "New", 0, 0, 1, 10), (JUL, "GOLD", "New", 0, 0, 1, 50), (JUL, "SILVER", "New", 2, 60, 0, 0),
        (SEP, "COPPER", "Retained", 1, -290, 1, -290), (SEP, "GOLD", "Retained", 1, 250, 1, 250)]


def test_empty_billed_rates_move_share_not_customers(spark, small):
    found = Report(spark, small, cut=True).view("billed_allocation_impact").collect()
    for status in ("New", "Retained"):
        for value in ("customers", "txns"):
            assert sum(r[value] - r[f"original_{value}"] for r in found if r.status == status) == 0
    assert sum(r.gm for r in found) > sum(r.original_gm for r in found) > 0


def test_customer_views_over_a_small_ledger(spark):
    ledger = small_ledger(spark, (1, dt.datetime(2024, 5, 2), 10, "A"), (1, at(7), 20, "B"), (1, at(8), 5, "B"), (2, at(7), 1, None))
    old = dt.date(2024, 5, 1)
    assert rows(insights.reactivated_customers(ledger)) == [(JUL, 1, 1)]
    assert rows(insights.acquisition_cohort_retention(ledger)) == [(old, old, 0, 1), (old, JUL, 14, 1), (old, AUG, 15, 1), (JUL, JUL, 0, 1)]
    assert rows(insights.customer_lifetime_summary(ledger)) == [
        (1, dt.datetime(2024, 5, 2), at(8), 3, 3, 35, 35, 3), (2, at(7), at(7), 1, 1, 1, 1, 1)]
    held = spark.createDataFrame([(1, "GOLD"), (2, "SILVER")], "customer_id long, tier string")
    assert rows(insights.city_tier_distribution(ledger, held)) == [("A", "GOLD", 1), ("B", "GOLD", 1), (None, "SILVER", 1)]
    monthly = spark.createDataFrame([(1, JUL, "SILVER"), (1, SEP, "GOLD"), (2, SEP, "GOLD")], "customer_id long, month date, tier string")
    assert rows(tiers.tier_migration_matrix(monthly)) == [(JUL, "NEW", "SILVER", 1), (SEP, "NEW", "GOLD", 1), (SEP, "SILVER", "GOLD", 1)]


def test_quarantine_names_every_failed_check(spark):
    good = txn(1, "direct", 1, 0, at(7), 1)
    given = table(spark, "transactions", good, good, good, {**good, "txn_id": 2, "practice_id": None, "month": AUG}, {**good, "txn_id": 3, "is_monetised": 2})
    assert rows(quality.transactions_quarantine(given)) == [(1, "repeat"), (1, "repeat"), (2, "bad_month"), (2, "no_practice"), (3, "bad_flag")]


def test_rows_without_a_relation_take_their_practices_speciality(spark):
    given = table(spark, "transactions", *[{**txn(n, "direct", p, r, at(7), 1), "speciality": "Own"} for n, (p, r) in enumerate([(1, 0), (1, 8), (2, 0), (None, 0)])])
    known = spark.createDataFrame([(1, "Dental")], "practice_id long, speciality string")
    assert rows(speciality.speciality_backfill(given, known)) == [(0, 1, 0, "Dental"), (1, 1, 8, "Own"), (2, 2, 0, None), (3, None, 0, None)]
