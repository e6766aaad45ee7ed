"""Customer and practice views built on the contribution ledger.

None of these operators runs a window over raw transactions partitioned by customer alone: one
placeholder customer can hold a large share of all rows, so per-customer work is first reduced
by partial aggregation (to one row per customer, month or day) or keyed by the transaction id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import as_money, month_start, shift_months
from ..session import materialize
from .generic import month_index
from .ledger import ELIGIBLE_TRANSACTIONS_SQL


def _first_txn(rows: DataFrame) -> DataFrame:
    """Each non-null customer's earliest (event_ts, txn_id)."""
    return (rows.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min(F.struct("event_ts", "txn_id")).alias("_first"))
            .select("customer_id", F.col("_first.event_ts").alias("event_ts"),
                    F.col("_first.txn_id").alias("txn_id")))


def acquisition_tags(ledger: DataFrame) -> DataFrame:
    """'acquisition' for each customer's first row by (event_ts, txn_id), else 'repeat'.

    The first (customer, event_ts, txn_id) is found by aggregation and joined back on all three
    columns, so the join is keyed by transaction and no customer lands in one task.  Among
    copies of the first transaction exactly one is tagged; the numbering window is partitioned
    by the same three columns, so it reuses the join's partitioning.
    """
    first = _first_txn(ledger).withColumn("_is_first", F.lit(True))
    keys = ["customer_id", "event_ts", "txn_id"]
    joined = ledger.select("txn_id", "customer_id", "event_ts").join(first, keys, "left")
    copy_no = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    tag = F.when(F.col("_is_first") & (copy_no == 1), F.lit("acquisition")).otherwise(
        F.lit("repeat"))
    return joined.select("txn_id", "customer_id", "event_ts", tag.alias("tag"))


def customer_txn_sequence(eligible: DataFrame) -> DataFrame:
    """seq = 1, 2, ... over each customer's rows by (event_ts, txn_id); null customers left out.

    Numbering runs per (customer, day) and is offset by the customer's earlier days, so a
    placeholder customer is spread over as many tasks as it has active days.
    """
    from .generic import sequence_within

    rows = eligible.filter(F.col("customer_id").isNotNull()).select("txn_id", "customer_id",
                                                                    "event_ts")
    return sequence_within(rows, ["customer_id"], [F.col("event_ts"), F.col("txn_id")],
                           F.to_date("event_ts"), "seq").select("txn_id", "customer_id",
                                                                "event_ts", "seq")


def acquired_customers(contribution: DataFrame) -> DataFrame:
    """Each customer with the month, channel and greatest unit cost of their first transaction."""
    first = _first_txn(contribution)
    keys = ["customer_id", "event_ts", "txn_id"]
    return (contribution.select(*keys, "channel", "unit_cost").join(first, keys, "left_semi")
            .groupBy(*keys)
            .agg(F.max("channel").alias("channel"), F.max("unit_cost").alias("cost"))
            .select("customer_id", month_start("event_ts").alias("month"),
                    F.coalesce(F.col("channel"), F.lit("NULL")).alias("channel"), "cost"))


def channel_acquisition_cost(contribution: DataFrame) -> DataFrame:
    """New customers per (month, channel) of their first transaction and the sum of the greatest
    unit cost of that transaction (0 if none)."""
    return (acquired_customers(contribution).groupBy("month", "channel")
            .agg(F.count(F.lit(1)).alias("acquisitions"),
                 as_money(F.coalesce(F.sum("cost"), F.lit(0))).alias("acquisition_cost")))


def channel_lifetime_value(contribution: DataFrame) -> DataFrame:
    """Contribution of the customers acquired per month and channel, summed up from month to month
    until the ledger's last one, beside what acquiring them cost.

    The ledger shrinks to one row per customer and month before it meets the cohorts.  The steps
    after that work on cohorts alone.
    """
    zero = F.lit(0).cast("decimal(18,6)")
    monthly = (contribution.filter(F.col("customer_id").isNotNull())
               .groupBy("customer_id", month_start("event_ts").alias("_active"))
               .agg(F.sum("contribution").alias("_sum")))
    cohort = ["cohort_month", "channel"]
    acquired = acquired_customers(contribution).withColumnRenamed("month", "cohort_month")
    since = month_index(F.col("_active")) - month_index(F.col("cohort_month"))
    earned = (monthly.join(acquired, "customer_id")
              .groupBy(*cohort, since.cast("int").alias("months_since")).agg(F.sum("_sum").alias("_sum")))
    last = monthly.agg(F.max(month_index(F.col("_active"))).alias("_last"))
    months = F.sequence(F.lit(0), (F.col("_last") - month_index(F.col("cohort_month"))).cast("int"))
    cohorts = (acquired.groupBy(*cohort)
               .agg(F.count(F.lit(1)).alias("customers"),
                    as_money(F.coalesce(F.sum("cost"), zero)).alias("acquisition_cost"))
               .crossJoin(F.broadcast(last)).withColumn("months_since", F.explode(months)))
    so_far = Window.partitionBy(*cohort).orderBy("months_since")
    return (cohorts.join(earned, [*cohort, "months_since"], "left")
            .select(*cohort, "months_since", "customers", "acquisition_cost",
                    as_money(F.coalesce(F.sum("_sum").over(so_far), zero)).alias("contribution")))


def churn_risk_scores(txns: DataFrame, cutoff: dt.date = dt.date(2025, 7, 1), horizon: int = 6,
                      learn_from: tuple[int, ...] = (6, 9, 12), weight: int = 20) -> DataFrame:
    """The chance that a customer active in the year before ``cutoff`` (the first of a month) makes
    no transaction in the ``horizon`` months from it.

    It is the share of customers that stayed away from earlier cutoffs, ``learn_from`` months before
    this one, among those with as many months since their last transaction and as many active months
    in the year.  Shares of few customers lean towards that of all with the same last month, and
    these towards the share of all, as if each had ``weight`` more customers of that kind.  Nothing
    from the cutoff on is read.  Without any earlier customers everyone gets 0.5.
    """
    active = (txns.filter(F.col("customer_id").isNotNull()
                          & (F.col("event_ts") < F.lit(cutoff).cast("timestamp_ntz")))
              .select("customer_id", month_index(F.col("event_ts")).alias("_month")).distinct())
    backs = F.explode(F.array(*[F.lit(b) for b in (0, *learn_from)]))
    ago = F.lit(cutoff.year * 12 + cutoff.month) - F.col("_back") - F.col("_month")
    states = (active.withColumn("_back", backs).withColumn("_ago", ago)
              .filter(F.col("_ago").between(1 - horizon, 12)).groupBy("customer_id", "_back")
              .agg(F.min(F.when(F.col("_ago") > 0, F.col("_ago"))).alias("_recent"),
                   F.count_if(F.col("_ago") > 0).alias("_active"),
                   F.when(F.col("_back") > 0, F.min("_ago") > 0).cast("int").alias("_away"))
              .filter("_active > 0"))

    def leaning(part: Window, towards: Column) -> Column:
        return (F.sum("_gone").over(part) + weight * towards) / (F.sum("_known").over(part) + weight)

    # At most 12 x 12 kinds of customers, whatever the input's size.
    kinds = states.groupBy("_recent", "_active").agg(
        F.coalesce(F.sum("_away"), F.lit(0)).alias("_gone"), F.count("_away").alias("_known"))
    overall = leaning(Window.partitionBy(), F.lit(0.5))
    risks = (kinds.withColumn("_all", overall)
             .withColumn("_same", leaning(Window.partitionBy("_recent"), F.col("_all")))
             .select("_recent", "_active",
                     ((F.col("_gone") + weight * F.col("_same")) / (F.col("_known") + weight)).alias("churn_risk")))
    return (states.filter("_back = 0").join(F.broadcast(risks), ["_recent", "_active"])
            .select("customer_id", "churn_risk"))


def customer_value_forecast(txns: DataFrame, placeholders: DataFrame, cutoff: dt.date = dt.date(2025, 7, 1), horizon: int = 6,
                            learn_from: tuple[int, ...] = (6, 9, 12), half_life: int = 40) -> DataFrame:
    """The share that each customer active in the year before ``cutoff`` will bring in the ``horizon``
    months from it.

    A customer's activity is the number of their transactions in that year, each worth half as much for
    every ``half_life`` days since.  A straight line from activity to later share is fitted to earlier
    cutoffs, ``learn_from`` months before this one (at least ``horizon``), so that nothing from the cutoff
    on is read.  Past share itself is left out: few large amounts govern it, and these do not recur.
    Forecasts are never negative; without any earlier customers they are 0.

    Copies of a txn_id count once.  ``placeholders`` lists customer_ids to leave out, each with at least a
    hundredth of all rows, so at most a hundred.
    """
    day = F.lit(cutoff)
    rows = (txns.select("txn_id", "customer_id", "event_ts", "share")
            .filter(F.col("customer_id").isNotNull() & (F.col("event_ts") < day.cast("timestamp_ntz")))
            .join(F.broadcast(placeholders.select("customer_id")), "customer_id", "left_anti")
            .dropDuplicates(["txn_id"]))

    def state(back: int) -> tuple[Column, Column]:
        """Activity before the cutoff ``back`` months ago, and the share after it."""
        then = F.add_months(day, -back)
        start, middle, end = (F.add_months(then, m).cast("timestamp_ntz") for m in (-12, 0, horizon))
        worth = F.pow(F.lit(0.5), F.date_diff(then, "event_ts") / half_life)
        before = (F.col("event_ts") >= start) & (F.col("event_ts") < middle)
        after = (F.col("event_ts") >= middle) & (F.col("event_ts") < end)
        return F.sum(F.when(before, worth)), F.coalesce(F.sum(F.when(after, F.col("share"))), F.lit(0)).cast("double")

    backs = (0, *learn_from)
    states = F.array(*(F.struct(F.lit(b).alias("back"), F.col(f"_activity{b}").alias("activity"),
                                F.col(f"_later{b}").alias("later")) for b in backs))
    sums = [c.alias(f"{name}{b}") for b in backs for name, c in zip(("_activity", "_later"), state(b))]
    known = materialize(rows.groupBy("customer_id").agg(*sums).select("customer_id", F.inline(states))
                        .filter(F.col("activity").isNotNull()))
    line = known.filter("back > 0").agg(F.regr_slope("later", "activity").alias("_slope"),
                                        F.avg("activity").alias("_activity"), F.avg("later").alias("_later"))
    expected = F.col("_later") + F.coalesce("_slope", F.lit(0.0)) * (F.col("activity") - F.col("_activity"))
    return (known.filter("back = 0").crossJoin(F.broadcast(line))
            .select("customer_id", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("expected_share")))


def practice_margin_ranking(contribution: DataFrame, windows: DataFrame,
                            practice_speciality: DataFrame) -> DataFrame:
    """Practices by their contribution in the latest trailing window, ranked within their speciality
    ('Others' if unknown).  Equal sums, to four decimals, share a rank.  The ranking sorts one row
    per practice."""
    window = F.max_by(F.struct("window_start", "window_end"), "month")
    latest = windows.agg(window.alias("_window"))
    inside = F.col("event_ts").between(F.col("_window.window_start"), F.col("_window.window_end"))
    sums = (contribution.filter(F.col("practice_id").isNotNull()).crossJoin(F.broadcast(latest))
            .filter(inside).groupBy("practice_id")
            .agg(as_money(F.coalesce(F.sum("contribution"), F.lit(0))).alias("contribution")))
    best_first = Window.partitionBy("speciality").orderBy(F.round("contribution", 4).desc())
    return (sums.join(practice_speciality.select("practice_id", "speciality"), "practice_id", "left")
            .withColumn("speciality", F.coalesce("speciality", F.lit("Others")))
            .select("speciality", "practice_id", "contribution",
                    F.rank().over(best_first).cast("bigint").alias("margin_rank")))


def acquisition_cohort_retention(contribution: DataFrame) -> DataFrame:
    """Distinct customers of each first-transaction month active in each later month."""
    rows = contribution.filter(F.col("customer_id").isNotNull())
    active = rows.select("customer_id", month_start("event_ts").alias("activity_month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    since = (month_index(F.col("activity_month")) - month_index(F.col("cohort_month")))
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month", "activity_month")
            .agg(F.count(F.lit(1)).alias("customers"))
            .select("cohort_month", "activity_month", since.cast("int").alias("months_since"),
                    "customers"))


def customer_lifetime_summary(contribution: DataFrame) -> DataFrame:
    """Per customer: first and last event, rows, monetised rows, share, contribution and the
    number of distinct month values."""
    return (contribution.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event"),
                 F.count(F.lit(1)).alias("txns"),
                 F.coalesce(F.sum("is_monetised"), F.lit(0)).cast("bigint")
                 .alias("monetised_txns"),
                 as_money(F.coalesce(F.sum("share"), F.lit(0))).alias("gm"),
                 as_money(F.coalesce(F.sum("contribution"), F.lit(0))).alias("contribution"),
                 F.count_distinct("month").alias("active_months")))


def city_tier_distribution(contribution: DataFrame, latest_tier: DataFrame) -> DataFrame:
    """Distinct customers per (exact city text, current tier); null city is a group."""
    seen = (contribution.filter(F.col("customer_id").isNotNull())
            .select("city", "customer_id").distinct())
    return (seen.join(latest_tier, "customer_id").groupBy("city", "tier")
            .agg(F.count(F.lit(1)).alias("customers")))


def _monthly_money(df: DataFrame, key: str) -> DataFrame:
    return (df.filter(F.col(key).isNotNull() & F.col("month").isNotNull())
            .groupBy(key, "month")
            .agg(F.count(F.lit(1)).alias("txns"),
                 as_money(F.coalesce(F.sum("share"), F.lit(0))).alias("gm"),
                 as_money(F.coalesce(F.sum("contribution"), F.lit(0))).alias("contribution")))


def practice_monthly_contribution(contribution: DataFrame) -> DataFrame:
    """Rows, share and contribution per (practice_id, month column)."""
    return _monthly_money(contribution, "practice_id")


def speciality_monthly_gm(contribution: DataFrame) -> DataFrame:
    """Rows, share and contribution per (speciality, month column)."""
    return _monthly_money(contribution, "speciality").select(
        "speciality", "month", "txns", "gm", "contribution")


def reactivated_customers(contribution: DataFrame, months: int = 12) -> DataFrame:
    """Returns after more than ``months`` calendar months without a transaction, per month.

    Two rows of one day are never that far apart, so only a customer's first row of a day can
    be a return, and its predecessor is the last row of the customer's previous active day.
    The ordering window therefore runs over one row per (customer, day), and repeated rows
    need no removal: they change neither a day's first nor its last time.
    """
    days = (contribution.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", F.to_date("event_ts").alias("_day"))
            .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last")))
    previous = F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_day"))
    returns = (days.withColumn("_previous", previous)
               .filter(shift_months("_previous", months) < F.col("_first")))
    return (returns.groupBy(month_start("_first").alias("month"))
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.count_distinct("customer_id").alias("customers")))


def monthly_revenue_reconciliation(billed_revenue: DataFrame, clinic_revenue: DataFrame,
                                   allocated: DataFrame) -> DataFrame:
    """Per month: billed and clinic revenue against the share allocated to the programmes'
    transactions (event month); each sum is 0 when the month has no such rows."""
    zero = F.lit(0).cast("decimal(18,6)")
    program = F.col("program")
    parts = [
        billed_revenue.select("month", as_money("revenue").alias("billed_revenue")),
        clinic_revenue.select("month", as_money("revenue").alias("clinic_revenue")),
        allocated.filter(program.isin("billed", "clinic")).select(
            month_start("event_ts").alias("month"),
            as_money(F.when(program == "billed", F.col("share"))).alias("billed_allocated"),
            as_money(F.when(program == "clinic", F.col("share"))).alias("clinic_allocated")),
    ]
    names = ["billed_revenue", "clinic_revenue", "billed_allocated", "clinic_allocated"]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    return union.groupBy("month").agg(
        *[as_money(F.coalesce(F.sum(n), zero)).alias(n) for n in names])


def approx_distinct(df: DataFrame, keys: list[str], col: str, log_entries: int = 14) -> DataFrame:
    """Estimated distinct non-null ``col`` per ``keys`` group, in one pass with a theta sketch.

    A sketch counts exactly up to 2 ** ``log_entries`` values (16,384); beyond that its expected
    error is about 0.8 %.
    """
    sketch = F.theta_sketch_agg(col, log_entries)
    return df.groupBy(*keys).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("estimate"))


def approx_share_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of share per transaction type (rank error at most
    1/``accuracy``), with the exact count of values."""
    rows = txns.filter(F.col("txn_type").isNotNull() & F.col("share").isNotNull())
    q = F.percentile_approx("share", [0.5, 0.9], accuracy)
    return (rows.groupBy("txn_type").agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
            .select("txn_type", "values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# SQL statement of the customer sequence, for checking the operator on another engine; the
# transaction table is visible under its name.
CUSTOMER_TXN_SEQUENCE_SQL = """
SELECT txn_id, customer_id, event_ts,
       ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY event_ts, txn_id) AS seq
FROM (""" + ELIGIBLE_TRANSACTIONS_SQL + """)
WHERE customer_id IS NOT NULL
"""
