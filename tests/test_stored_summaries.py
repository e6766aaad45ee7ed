"""Monthly activity sketches, the bill register and specialities as of a date, against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tierflow.operators import revenue, speciality
from tierflow.plans import activity
from tierflow.plans.register import read_register, register_bills
from tierflow.sources import store
from tierflow.sources.tables import read_table


def back(month, n):
    at = month.year * 12 + month.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


def test_small_months_are_counted_exactly_whatever_the_batches(spark, small, tmp_path):
    path, txns = str(tmp_path / "a"), read_table(spark, small, "transactions")
    half = F.pmod(F.xxhash64("txn_id"), F.lit(2)) == 0
    for batch_id, batch in enumerate([txns.limit(0), txns.filter(half), txns.filter(~half)]):
        activity.add_activity(batch, path, batch_id)
    activity.add_activity(txns, path, 3)  # every row again
    by_month = defaultdict(set)
    for r in txns.select("event_ts", "customer_id").collect():
        by_month[r.event_ts.date().replace(day=1)].add(r.customer_id)
    want = []
    for month, now in by_month.items():
        earlier = set().union(*[by_month.get(back(month, n), set()) for n in range(1, 12)])
        want.append((month, len((now | earlier) - {None}), len((now & earlier) - {None})))
    assert sorted(map(tuple, activity.returning_customers(spark, path).collect())) == sorted(want)
    first, last = dt.date(2024, 2, 1), dt.date(2024, 6, 1)
    assert activity.active_customers(spark, path, first, last) == len(
        set().union(*[c for m, c in by_month.items() if first <= m <= last]) - {None})


def test_large_months_are_counted_closely(spark, tmp_path):
    at = F.make_date(F.lit(2024), F.lit(1) + F.col("id") % 2, F.lit(5)).cast("timestamp_ntz")
    txns = spark.range(600_000).select(at.alias("event_ts"), (F.col("id") % 450_001).alias("customer_id"))
    activity.add_activity(txns, str(tmp_path / "a"), 0)
    exact = txns.groupBy("customer_id").agg(F.count_distinct("event_ts").alias("n")).agg(F.count("*"), F.count_if(F.col("n") == 2)).first()
    last = activity.returning_customers(spark, str(tmp_path / "a")).sort("month").collect()[-1]
    assert abs(last.active_12m - exact[0]) < 0.03 * exact[0] and abs(last.returning_customers - exact[1]) < 0.02 * exact[0]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_bills_keep_their_numbers(spark, request, folder, tmp_path, monkeypatch):
    bills, path = read_table(spark, request.getfixturevalue(folder), "bills"), str(tmp_path / "r")

    def numbers():
        return {r.bill_id: tuple(r) for r in read_register(spark, path).collect()}

    register_bills(bills.filter("activity_id % 2 = 1"), 1, path)
    first = numbers()
    with monkeypatch.context() as m:  # stopped before the register is switched
        m.setattr(store, "_switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            register_bills(bills, 2, path)
    assert numbers() == first
    register_bills(bills, 2, path)
    both = numbers()
    register_bills(bills, 2, path)
    register_bills(bills, 3, path)
    assert numbers() == both
    assert set(both) == {f"bill{n}" for n in range(1, len(both) + 1)} and first.items() <= both.items()
    assert {r[1] for r in first.values()} == {1} and all(r[1] == 2 for i, r in both.items() if i not in first)
    clean = [tuple(r)[1:] for r in revenue.clean_bills(bills).collect()]
    assert sorted((r[2:] for r in both.values()), key=repr) == sorted(clean, key=repr)


def test_practices_had_other_specialities_in_the_past(spark):
    at = lambda *d: dt.datetime(2025, *d)
    txns = [(1, at(1, 10), 7, 1, "x"), (2, at(3, 5), 7, 1, "x"), (3, at(3, 5), 7, 2, "y"), (4, at(5, 1), 99, 2, None), (5, at(6, 1), 7, 3, "z")]
    asked = {at(1, 9): None, at(1, 10): "Dental", at(2, 28): "Dental", at(3, 5): "Others", at(3, 5, 0, 0, 1): "Skin", at(5, 1): "Skin",
             at(5, 2): None, at(6, 1): None}
    txns += [(10 + n, t, 7, 0, "old") for n, t in enumerate(asked)] + [(30, at(2, 1), None, 0, "old"), (31, at(2, 1), 8, 0, "old")]
    rows = spark.createDataFrame(txns, "txn_id long, event_ts timestamp_ntz, practice_id long, relation_id long, speciality string")
    relations = spark.createDataFrame([(1, 7, 100), (2, 7, 200), (3, 7, 300), (4, 7, 100)], "relation_id long, practice_id long, doctor_id long")
    directory = spark.createDataFrame([(100, "Dental"), (100, "Dental"), (200, "Skin"), (300, None)], "doctor_id long, speciality string")
    by_month = speciality.practice_speciality_by_month(rows, relations, directory)
    found = {r.txn_id: r.speciality for r in speciality.speciality_backfill_as_of(rows, by_month).collect()}
    assert found == {**{t[0]: t[4] for t in txns[:5]}, **{10 + n: s for n, s in enumerate(asked.values())}, 30: None, 31: None}
