"""Hand-worked cases for cohort value, churn, tier gaps, lapsed customers, rankings and cost conflicts."""

import datetime as dt
from decimal import Decimal

import pytest

from tierflow.operators import insights, ledger, retention, tiers

JAN, FEB, MAR, APR = (dt.date(2025, m, 1) for m in (1, 2, 3, 4))


def at(month, day=1, year=2025):
    return dt.datetime(year, month, day)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cohorts_sum_up_to_the_last_month(spark):
    contribution = spark.createDataFrame(
        [(1, at(1, 5), 10, "app", Decimal(4), Decimal(10)), (1, at(3, 2), 11, "web", Decimal(1), Decimal(-3)),
         (2, at(1, 9), 12, "app", None, None), (3, at(4, 1), 13, None, Decimal(2), Decimal(7)), (None, at(6), 14, "app", Decimal(1), Decimal(99))],
        "customer_id long, event_ts timestamp_ntz, txn_id long, channel string, unit_cost decimal(30,12), contribution decimal(30,12)")
    assert rows(insights.channel_lifetime_value(contribution)) == [
        (JAN, "app", 0, 2, 4, 10), (JAN, "app", 1, 2, 4, 10), (JAN, "app", 2, 2, 4, 7), (JAN, "app", 3, 2, 4, 7), (APR, "NULL", 0, 1, 2, 7)]


def test_churn_follows_earlier_behaviour_and_nothing_later(spark):
    # Customers below 100 come every month; the others came once, in the month before each half-year.
    regular = [(c, at(m, 3, y)) for c in range(100) for y in (2023, 2024, 2025) for m in range(1, 13) if (y, m) < (2025, 7)]
    once = [(100 + c, at(m, 3, y)) for c in range(300) for y, m in [((2023, 12), (2024, 6), (2024, 12), (2025, 6))[c % 4]]]
    schema = "customer_id long, event_ts timestamp_ntz"
    txns = spark.createDataFrame([*regular, *once, (None, at(5))], schema)
    found = dict(rows(insights.churn_risk_scores(txns)))
    assert len(found) == 100 + 150
    assert max(found[c] for c in range(100)) < 0.2 and min(r for c, r in found.items() if c >= 100) > 0.8
    later = txns.union(spark.createDataFrame([(c, at(8)) for c in range(100, 500)], schema))
    assert dict(rows(insights.churn_risk_scores(later))) == pytest.approx(found)
    assert rows(insights.churn_risk_scores(spark.createDataFrame([], schema))) == []


def test_forecasts_follow_recent_activity_and_nothing_later(spark):
    # Customers below 50 bring 10 every month; the others brought 60 once, in the first month of a half-year.
    regular = [(c, at(m, 3, y), 10) for c in range(50) for y in (2023, 2024, 2025) for m in range(1, 13) if (y, m) < (2025, 7)]
    once = [(50 + c, at(m, 3, y), 60) for c in range(200) for y, m in [((2023, 7), (2024, 1), (2024, 7), (2025, 1))[c % 4]]]
    schema = "txn_id long, customer_id long, event_ts timestamp_ntz, share decimal(18,6)"
    given = [(n, c, t, Decimal(s)) for n, (c, t, s) in enumerate([*regular, *once, (None, at(5), 10), (999, at(5), 10)])]
    given += given[:400] + [(-1, 50 + 3, at(1, 4), None)]
    txns, placeholder = spark.createDataFrame(given, schema), spark.createDataFrame([(999,)], "customer_id long")
    found = dict(rows(insights.customer_value_forecast(txns, placeholder)))
    assert len(found) == 50 + 100 and 999 not in found
    assert min(found[c] for c in range(50)) > 50 and max(s for c, s in found.items() if c >= 50) < 15
    later = txns.union(spark.createDataFrame([(10**6 + c, c, at(8), Decimal(500)) for c in range(50, 400)], schema))
    assert dict(rows(insights.customer_value_forecast(later, placeholder))) == pytest.approx(found)
    one = spark.createDataFrame([(1, 1, at(6), Decimal(5))], schema)
    assert rows(insights.customer_value_forecast(one, placeholder)) == [(1, 0.0)]
    assert rows(insights.customer_value_forecast(one.limit(0), placeholder)) == []


def test_practices_rank_within_their_speciality(spark):
    day = at(6, 15)
    contribution = spark.createDataFrame(
        [(p, t, Decimal(c)) for p, t, c in ((1, day, 90), (2, day, 20), (2, day, 30), (3, day, 50), (4, day, -3), (5, day, 1), (1, at(1), 500))]
        + [(None, day, Decimal(9))], "practice_id long, event_ts timestamp_ntz, contribution decimal(30,12)")
    windows = spark.createDataFrame([(MAR, at(1), at(3)), (APR, at(2), at(6, 15))], "month date, window_start timestamp_ntz, window_end timestamp_ntz")
    known = spark.createDataFrame([(p, "Dental") for p in range(1, 5)], "practice_id long, speciality string")
    assert rows(insights.practice_margin_ranking(contribution, windows, known)) == [
        ("Dental", 1, 90, 1), ("Dental", 2, 50, 2), ("Dental", 3, 50, 2), ("Dental", 4, -3, 4), ("Others", 5, 1, 1)]
    assert rows(insights.practice_margin_ranking(contribution, windows.limit(0), known)) == []


def test_gaps_to_the_next_tier(spark):
    held = spark.createDataFrame(
        [(1, Decimal(1), "SILVER", Decimal(50), 9, 9), (1, Decimal(2), "GOLD", Decimal(1200), 3, 2), (2, Decimal(1), "PLATINUM", Decimal(9999), 9, 9),
         (3, Decimal(1), "SILVER", Decimal("150.5"), 1, 1), (4, Decimal(1), "COPPER", Decimal(-20), 5, 1), (5, Decimal(1), "BASE LIGHT", Decimal(3), 1, 0)],
        "customer_id long, last_txn decimal(38,0), tier string, contribution_12m decimal(30,12), txns_12m long, monetised_txns_12m long")
    assert rows(tiers.next_tier_gap(held)) == [
        (1, "GOLD", "PLATINUM", 0, 1, 0), (3, "SILVER", "GOLD", Decimal("49.5"), 1, 0), (4, "COPPER", "SILVER", 20, 0, 0), (5, "BASE LIGHT", "SILVER", 0, 0, 1)]


def test_lapsed_customers_are_those_missing_since_the_month_before(spark):
    snapshots = spark.createDataFrame(
        [(m, c, t, Decimal(g)) for m, c, t, g in ((JAN, 1, "GOLD", 5), (JAN, 2, "GOLD", 7), (JAN, 3, "SILVER", 1), (MAR, 1, "GOLD", 6), (MAR, 4, "GOLD", 2),
                                                  (APR, 1, "GOLD", 6), (APR, 2, "GOLD", 8), (APR, 4, "GOLD", 2))],
        "month date, customer_id long, tier string, gm decimal(30,12)")
    assert rows(retention.lapsed_customers_by_tier(snapshots)) == [
        (MAR, "GOLD", 1, 1, 1, 7), (MAR, "SILVER", 0, 0, 1, 1), (APR, "GOLD", 2, 1, 0, 0)]


def test_costs_conflict_when_their_numbers_differ(spark):
    costs = spark.createDataFrame(
        [("booking", "app", "40"), ("booking", "app", " 40.0 "), ("booking", "web", "40"), ("booking", "web", "41"), ("booking", "web", "41"),
         ("call", "NULL", "n/a"), ("call", "NULL", "7"), ("call", "app", "?"), ("call", "app", "n/a")], "txn_type string, channel string, unit_cost string")
    eligible = spark.createDataFrame(
        [("call", None, "clinic", 1), ("call", None, "clinic", 0), ("call", None, "billed", None), ("call", "NULL", None, 0), ("booking", "app", "x", 1)],
        "txn_type string, channel string, program string, is_monetised int")
    assert rows(ledger.unit_cost_conflicts(costs, eligible)) == [("booking", "web", 3, 0, 40, 41, 0), ("call", "NULL", 2, 1, 7, 7, 2)]


def test_only_corporate_rows_look_up_their_customer(spark):
    columns = ledger.TRANSACTION_COLUMNS
    given = [(1, "corporate", 7), (2, "corporate", 8), (3, "booking", 8), (4, None, 9), (5, "corporate", None), (6, "corporate", 9)]
    txns = spark.createDataFrame(given, "txn_id long, txn_type string, customer_id long").selectExpr(
        *[c if c in ("txn_id", "txn_type", "customer_id") else f"{1 if c == 'is_monetisable' else 'NULL'} AS {c}" for c in columns])
    assert [r[0] for r in rows(ledger.eligible_transactions(txns).select("txn_id"))] == [2, 3, 4, 5, 6]
