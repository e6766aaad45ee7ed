"""The summary kept current batch by batch against the one computed from all transactions."""

import datetime as dt

from pyspark.sql import functions as F

from tierflow.plans import queries as q
from tierflow.plans.refresh import refresh_tier_summary
from tierflow.plans.report import Report
from tierflow.sources import store
from tierflow.sources.tables import Tables, read_table


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_batches_give_the_full_summary_and_touch_only_what_depends_on_them(spark, small, tmp_path):
    path, txns = str(tmp_path / "t"), read_table(spark, small, "transactions")
    last = txns.filter((F.col("program") == "direct") & (F.col("txn_type") == "booking") & (F.col("is_monetisable") == 1)
                       & (F.col("month") == dt.date(2025, 11, 1)) & (F.col("customer_id") != 9999999999)).orderBy("event_ts").limit(1)
    last = spark.createDataFrame(last.collect(), txns.schema)
    late = F.pmod(F.xxhash64("txn_id", "event_ts"), F.lit(3)) == 0
    rest = txns.exceptAll(last)
    status = {}
    for n, batch in enumerate([txns.limit(0), rest.filter(~late), rest.filter(late), last, last]):
        batch_id = min(n, 3)  # the last batch comes twice
        summary = refresh_tier_summary(spark, batch, batch_id, small, path)
        status[n] = {part: f[0].split("/")[0] for part, f in store.StoredTables(spark, path)._parts("status").items()}
        if n == 1:
            assert rows(summary) == rows(summary_of(spark, small, rest.filter(~late)))
    assert rows(summary) == rows(q.tier_summary(spark, small))
    changed = [part for part in status[3] if status[3][part] != status[2][part]]
    assert len(status[2]) > 30 and len(changed) == 1 and status[4] == status[3]


def test_corporate_rows_enter_once_their_customer_has_others(spark, small, tmp_path):
    path, txns = str(tmp_path / "t"), read_table(spark, small, "transactions")
    corporate = F.col("txn_type").eqNullSafe("corporate")
    for batch_id, batch in enumerate([txns.filter(corporate), txns.filter(~corporate)]):
        summary = refresh_tier_summary(spark, batch, batch_id, small, path, buckets=4)
        assert rows(summary) == rows(summary_of(spark, small, txns if batch_id else batch))
    ledger = store.StoredTables(spark, path)._parts("ledger")
    assert sum(map(len, ledger.values())) == 2  # a batch is stored as it arrived, in one folder
    stored = store.StoredTables(spark, path).read("status")  # a few totals a bucket, however many customers it has
    assert stored.count() == stored.select("month", "tier", "status", "customer_bucket").distinct().count()


def summary_of(spark, small, txns):
    return Report(spark, small, tables=Tables(spark, small).with_table("transactions", txns)).view("tier_summary")
