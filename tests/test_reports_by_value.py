"""Hand-worked cases for single steps of the report."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tierflow.operators import insights, retention, revenue, tiers
from tierflow.functions import normalize_key, try_parse_number
from tierflow.sources import store

JUL, AUG, SEP = (dt.date(2025, m, 1) for m in (7, 8, 9))


def test_refunds_count_in_their_own_month(spark):
    lines = spark.createDataFrame(
        [(1, JUL, "opd", Decimal(300)), (1, JUL, "diag", Decimal(100)), (1, dt.date(2025, 7, 9), "refund", Decimal(-50)),
         (1, AUG, "refund", Decimal(-50))], "practice_id long, bill_date date, line_type string, amount decimal(30,12)")
    rows = sorted(tuple(r) for r in revenue.refund_rate_by_practice(lines).collect())
    assert rows == [(1, JUL, 400, 50, 0.125), (1, AUG, 0, 50, None)]


def test_history_shows_what_left_and_what_came(spark):
    summary = spark.createDataFrame(
        [(JUL, "GOLD", "New", 5, 9, 8, 70), (SEP, "GOLD", "Retained", 2, 3, 3, 40), (AUG, "GOLD", "Retained", 1, 1, 0, 10)],
        "month date, tier string, status string, customers long, txns long, monetised_txns long, gm long")
    assert sorted(tuple(r) for r in retention.dashboard_history(summary).collect()) == [
        (JUL, "GOLD", "New", 5, 9, 8, 70, None, None), (AUG, "GOLD", "New", 0, 0, 0, 0, -5, -70),
        (AUG, "GOLD", "Retained", 1, 1, 0, 10, 1, 10), (SEP, "GOLD", "Retained", 2, 3, 3, 40, 1, 30)]


def test_customers_are_retained_only_after_an_earlier_target_month(spark):
    at = lambda *d: dt.datetime(*d)
    ledger = spark.createDataFrame([(1, JUL, at(2025, 7, 5)), (2, AUG, at(2025, 8, 3)), (1, AUG, at(2025, 8, 4)), (3, dt.date(2025, 6, 1), at(2025, 6, 2))],
                                   "customer_id long, month date, event_ts timestamp_ntz")
    snapshots = spark.createDataFrame([(m, c, "GOLD", 1, 1, Decimal(1)) for m, c in ((JUL, 1), (AUG, 1), (AUG, 2), (AUG, 3))],
                                      "month date, customer_id long, tier string, txns long, monetised_txns long, gm decimal(30,12)")
    found = retention.retention_status(snapshots, ledger, spark.createDataFrame([(JUL,), (AUG,)], "month date"))
    assert sorted((r.month, r.customer_id, r.status) for r in found.collect()) == [
        (JUL, 1, "New"), (AUG, 1, "Retained"), (AUG, 2, "New"), (AUG, 3, "New")]


def test_sketches_count_small_groups_exactly_and_large_ones_closely(spark):
    rows = spark.range(60_000).selectExpr("id % 2 as g", "if(id % 2 = 0, id % 90, id) as v").union(spark.sql("SELECT 2L, CAST(NULL AS BIGINT)"))
    found = {r.g: r.estimate for r in insights.approx_distinct(rows, ["g"], "v").collect()}
    assert found[0] == 45 and found[2] == 0 and abs(found[1] - 30_000) < 0.04 * 30_000


def test_numbers_and_ids_with_odd_text(spark):
    texts = ["\t40\n", " 12.000 ", "12.00000000001", "12.5", "NA", "1.5E3", "7"]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    rows = df.select("n", normalize_key("t"), try_parse_number("t")).sort("n").collect()
    assert [r[1] for r in rows] == [40, 12, None, None, None, 1500, 7]
    assert rows[0][2] == 40


def test_merges_bear_an_empty_start_and_a_stop_before_the_switch(spark, tmp_path, monkeypatch):
    path, kind = str(tmp_path / "t"), "k bigint, v string"
    store.merge_into(spark.createDataFrame([], kind), path, ["k"], buckets=4)
    assert store.read_merged(spark, path).count() == 0
    store.merge_into(spark.createDataFrame([(1, "a"), (2, "b")], kind), path, ["k"], buckets=4)
    with monkeypatch.context() as m:
        def stopped(*_):
            raise KeyboardInterrupt
        m.setattr(store, "_switch", stopped)
        try:
            store.merge_into(spark.createDataFrame([(1, "A"), (3, "c")], kind), path, ["k"], buckets=4)
        except KeyboardInterrupt:
            pass
    assert sorted(map(tuple, store.read_merged(spark, path).collect())) == [(1, "a"), (2, "b")]
    store.merge_into(spark.createDataFrame([(1, "A"), (3, "c")], kind), path, ["k"], buckets=4)
    assert sorted(map(tuple, store.read_merged(spark, path).collect())) == [(1, "A"), (2, "b"), (3, "c")]


def test_latest_transaction_decides_the_current_tier(spark):
    at = lambda day: dt.datetime(2025, 8, day)
    ledger = spark.createDataFrame(
        [(1, JUL, 5, at(2), Decimal(1), 1), (1, AUG, 9, at(1), Decimal(1), 1), (2, JUL, 10**12, at(3), Decimal(1), 1), (2, AUG, 10**12 + 1, at(3), Decimal(1), 0)],
        "customer_id long, month date, txn_id long, event_ts timestamp_ntz, contribution decimal(30,12), is_monetised int")
    monthly = tiers.customer_monthly_metrics(ledger).withColumn("tier", F.concat_ws("-", "customer_id", F.month("month")))
    assert sorted(tuple(r) for r in tiers.latest_customer_tier(monthly).collect()) == [(1, "1-7"), (2, "2-8")]
