"""Column functions and generic operators on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tierflow.functions import columns as fx
from tierflow.operators import generic, ledger, revenue
from tierflow.sources.schemas import SCHEMAS


def test_repair_header():
    assert generic.repair_header(["a", "a", "a_2", " ", "", "A", " b "]) == \
        ["a", "a_2", "a_2_2", "column", "column_2", "A_3", "b"]


def test_normalize_key(spark):
    df = spark.createDataFrame([(v,) for v in ["123", " 123.0 ", "TBD", "", "NA", "12.5", None]],
                               "v string")
    got = [r[0] for r in df.select(fx.normalize_key("v")).collect()]
    assert got == [123, 123, None, None, None, None, None]


def test_try_parse_number(spark):
    texts = ["40", "90.5", " 120 ", "1,130", "n/a", "", "TBD", "-3", ".5", "7."]
    df = spark.createDataFrame([(v,) for v in texts], "v string")
    got = [r[0] for r in df.select(fx.try_parse_number("v")).collect()]
    assert got == [Decimal("40"), Decimal("90.5"), Decimal("120"), None, None, None, None,
                   Decimal("-3"), Decimal("0.5"), Decimal("7")]


def test_tier_rules_first_match_wins(spark):
    cases = [(1000, 4, 1, "PLATINUM"), (999.99, 4, 1, "GOLD"), (1000, 3, 1, "GOLD"),
             (200, 2, 1, "GOLD"), (199.99, 5, 1, "SILVER"), (0, 1, 1, "SILVER"),
             (-0.01, 9, 2, "COPPER"), (5000, 3, 0, "BASE HEAVY"), (0, 2, 0, "BASE MEDIUM"),
             (-50, 1, 0, "BASE LIGHT"), (0, 0, 0, "UNTAGGED")]
    df = spark.createDataFrame([(float(c), t, m, w) for c, t, m, w in cases],
                               "c double, t long, m long, want string")
    got = df.select(fx.tier_expr(F.col("c").cast("decimal(18,6)"), "t", "m").alias("tier"),
                    "want").collect()
    assert [r.tier for r in got] == [r.want for r in got]


def test_shift_months_keeps_time_and_clamps(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 31, 22, 15),)], "ts timestamp_ntz")
    got = df.select(fx.shift_months("ts", -1).alias("s")).first().s
    assert got == dt.datetime(2025, 2, 28, 22, 15)


def _txns(spark, rows):
    cols = SCHEMAS["transactions"].fieldNames()
    base = dict.fromkeys(cols)
    return spark.createDataFrame([{**base, **r} for r in rows], SCHEMAS["transactions"])


def test_corporate_only_counts_every_row(spark):
    ts = dt.datetime(2024, 1, 5)
    txns = _txns(spark, [
        {"txn_id": 1, "event_ts": ts, "relation_id": 0, "customer_id": 10, "txn_type": "corporate"},
        {"txn_id": 2, "event_ts": ts, "relation_id": 0, "customer_id": 10, "txn_type": "corporate"},
        {"txn_id": 3, "event_ts": ts, "relation_id": 0, "customer_id": 11, "txn_type": "corporate"},
        {"txn_id": 4, "event_ts": ts, "relation_id": 0, "customer_id": 11, "txn_type": None},
        {"txn_id": 5, "event_ts": ts, "relation_id": 0, "customer_id": 12, "txn_type": "Corporate"},
        {"txn_id": 6, "event_ts": ts, "relation_id": 0, "customer_id": None, "txn_type": "corporate"},
    ])
    got = {tuple(r) for r in ledger.corporate_only_customers(txns).collect()}
    assert got == {(10, 2)}


def test_eligible_rows(spark):
    ts = dt.datetime(2024, 1, 5)
    txns = _txns(spark, [
        {"txn_id": 1, "event_ts": ts, "relation_id": 0, "customer_id": 10, "txn_type": "retail",
         "is_monetisable": 1, "program": " Billed", "share": Decimal("5")},
        {"txn_id": 2, "event_ts": ts, "relation_id": 0, "customer_id": 10, "txn_type": "consult",
         "is_monetisable": None, "program": "clinic"},
        {"txn_id": 3, "event_ts": ts, "relation_id": 0, "customer_id": None, "txn_type": "consult",
         "is_monetisable": 1, "program": None, "share": Decimal("7")},
        {"txn_id": 4, "event_ts": ts, "relation_id": 0, "customer_id": 20, "txn_type": "corporate",
         "is_monetisable": 1, "program": "corporate_plan"},
    ])
    got = {(r.txn_id, r.program, r.share) for r in ledger.eligible_transactions(txns).collect()}
    assert got == {(1, " billed", Decimal("137")), (3, None, Decimal("7"))}


def test_bill_lines_unpivot(spark):
    schema = SCHEMAS["bills"]
    row = dict.fromkeys(schema.fieldNames())
    row.update(prospect_id="p1", activity_id=1, patient_id=2, practice_id=3, doctor_id=4,
               opd_date="2024-03-05", opd_share=Decimal("100"),
               ipd_date="unknown", original_ipd_date="2024-02-01 10:00:00",
               ipd_share=Decimal("50"),
               pharma_date=None, pharma_share=Decimal("20"),
               diag_date="2024-03-09", diag_share=Decimal("-5"),
               refund_date="2024-04-01", opd_refund=Decimal("10"), diag_refund=Decimal("2.5"))
    bills = spark.createDataFrame([row, row], schema)  # a repeated row gives no extra line
    lines = revenue.bill_lines(revenue.clean_bills(bills))
    got = sorted((r.line_type, str(r.bill_date), float(r.amount)) for r in lines.collect())
    assert got == [("ipd", "2024-02-01 10:00:00", 50.0), ("opd", "2024-03-05 00:00:00", 100.0),
                   ("refund", "2024-04-01 00:00:00", -12.5)]
