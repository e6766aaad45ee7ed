"""Tier periods kept current batch by batch."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tierflow.operators import tiers
from tierflow.streaming import jobs

JAN, MAR, JUN = (dt.date(2025, m, 1) for m in (1, 3, 6))
KIND = "txn_id long, customer_id long, month date, event_ts timestamp_ntz, contribution decimal(30,12), is_monetised int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_periods_span_months_without_activity(spark):
    held = spark.createDataFrame([(1, JUN, "SILVER"), (1, JAN, "GOLD"), (1, MAR, "GOLD"), (2, JAN, "GOLD")], "customer_id long, month date, tier string")
    assert rows(tiers.tier_periods(held)) == [(1, "GOLD", JAN, JUN), (1, "SILVER", JUN, None), (2, "GOLD", JAN, None)]


def test_late_rows_correct_stored_periods(spark, tmp_path):
    path = str(tmp_path / "h")

    def add(batch_id, *given):
        batch = [(n, c, m, dt.datetime.combine(m or JAN, dt.time()), Decimal(x), 1) for n, (c, m, x) in enumerate(given)]
        jobs.update_tier_history(spark.createDataFrame(batch, KIND), batch_id, path)
        return rows(jobs.read_tier_history(spark, path))

    assert add(0) == []
    assert add(1, (1, MAR, 150), (2, JAN, 1), (None, JAN, 1), (3, None, 1)) == [(1, "SILVER", MAR, None), (2, "SILVER", JAN, None)]
    assert add(2, (1, JUN, 150)) == [(1, "GOLD", JUN, None), (1, "SILVER", MAR, JUN), (2, "SILVER", JAN, None)]
    late = [(1, "GOLD", MAR, None), (1, "SILVER", JAN, MAR), (2, "SILVER", JAN, None)]
    assert add(3, (1, JAN, 100)) == late == add(3, (1, JAN, 100))


def test_many_batches_are_compacted(spark, tmp_path):
    path, ledger = str(tmp_path / "h"), []
    for n in range(35):
        ledger.append((n, 1, dt.date(2024, n % 12 + 1, 1), dt.datetime(2024, 1, 1), Decimal(40), n % 2))
        jobs.update_tier_history(spark.createDataFrame(ledger[-1:], KIND), n, path, buckets=1)
    monthly = tiers.customer_monthly_metrics(spark.createDataFrame(ledger, KIND))
    want = tiers.tier_periods(tiers.customer_monthly_tiers(tiers.customer_rolling_metrics(monthly)))
    assert rows(jobs.read_tier_history(spark, path)) == rows(want)
    assert jobs.store.StoredTables(spark, path).read("periods").filter(F.col("version") < 31).count() == 0
