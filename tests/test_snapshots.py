"""Trailing windows as differences of running totals, against every row met with every window."""

import datetime as dt
import random
from decimal import Decimal

from tierflow.operators import retention


def test_snapshots_equal_sums_over_each_window(spark):
    rng, start = random.Random(4), dt.datetime(2024, 1, 1)
    windows = [(dt.date(2025, m, 1), dt.datetime(2024, m, 3, 5), dt.datetime(2025, m, 20, 7, 30)) for m in (1, 2, 4)]
    windows.append((dt.date(2025, 5, 1), windows[-1][1], windows[-1][2]))  # two months with the same window
    ends = [t + dt.timedelta(microseconds=us) for _, *w in windows for t in w for us in (-1, 0, 1)]
    rows = [(c, rng.choice(ends) if rng.random() < 0.4 else start + dt.timedelta(minutes=rng.randrange(750_000)),
             rng.choice([0, 1, None]), rng.choice([None, Decimal(rng.randrange(-10**15, 10**15)) / 10**12]))
            for c in [1] * 300 + [2, 3, 3, 4, 5, 6, None] * 6]
    ledger = spark.createDataFrame(rows, "customer_id long, event_ts timestamp_ntz, is_monetised int, share decimal(30,12)")
    tiers = spark.createDataFrame([(c, "GOLD") for c in range(1, 6)], "customer_id long, tier string")  # 6 has none
    found = retention.trailing_snapshots(ledger, spark.createDataFrame(windows, "month date, window_start timestamp_ntz, window_end timestamp_ntz"), tiers)
    want = []
    for month, first, last in windows:
        for c in range(1, 6):
            own = [r for r in rows if r[0] == c and first <= r[1] <= last]
            if own:
                want.append((month, c, "GOLD", len(own), sum(r[2] or 0 for r in own), sum((r[3] or 0 for r in own), Decimal(0))))
    assert sorted(map(tuple, found.collect())) == sorted(want)
