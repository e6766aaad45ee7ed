"""Trailing twelve-month snapshots, New or Retained status, and the published dashboard.

A target month's window may start mid-month, so monthly totals cannot stand in for rows.  Each
ledger row is placed between two ends of windows through a broadcast equi-join on its event month,
and is aggregated straight after; there is no loop over target months and no nested-loop range join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..functions import as_money, month_start, shift_months
from ..functions.columns import truncate_money

DASHBOARD_COLUMNS = ("month", "tier", "status", "customers", "txns", "monetised_txns", "gm")


def _date(value) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def snapshot_windows(ledger: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """One trailing window per target month from ``start`` to ``as_of``'s month that has rows:
    it ends at the latest event_ts of any row whose month column is the target, and starts
    12 calendar months (day clamped, time kept) plus one day earlier."""
    last_target = month_start(_date(params.as_of))
    targets = ledger.filter((F.col("month") >= _date(params.start))
                            & (F.col("month") <= last_target)
                            & (F.dayofmonth("month") == 1))
    ends = targets.groupBy("month").agg(F.max("event_ts").alias("window_end"))
    start = shift_months("window_end", -params.window_months) + F.expr("INTERVAL 1 DAY")
    return ends.select("month", start.alias("window_start"), "window_end")


def _window_edges(windows: DataFrame) -> DataFrame:
    """The two ends of each window: month, sign (-1 for the start, 1 for the end), the moment ``at`` up to
    which rows lie before the end, and ``cut``, the number of that moment among all of them."""
    before = F.col("window_start") - F.expr("INTERVAL '0.000001' SECOND")
    ends = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), before.alias("at")),
                             F.struct(F.lit(1).alias("sign"), F.col("window_end").alias("at"))))
    return (windows.select("month", ends.alias("_end")).select("month", "_end.*")
            .withColumn("cut", F.dense_rank().over(Window.orderBy("at"))))  # two rows per target month


def trailing_snapshots(ledger: DataFrame, windows: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per target month and customer: rows, monetised rows and share (not contribution) of the
    ledger rows inside the month's window, with the customer's tier.  ``tiers`` has one per customer, or
    one per customer and month.  Customers without a tier are left out.

    The ends of all windows cut time into stretches.  Each row falls into one stretch and is summed up
    there per customer; a window's total is the difference between the running totals at its two ends.
    So no row is repeated for the months that count it, however many these are.  The frames that are
    broadcast have a few rows per target month.
    """
    edges = _window_edges(windows)
    stretches = (edges.select("cut", "at").distinct()
                 .withColumns({"until": F.lead("at").over(Window.orderBy("cut")), "last": F.max("cut").over(Window.partitionBy())})
                 .filter(F.col("until").isNotNull())
                 .select("cut", "at", "until", "last", F.explode(F.sequence(
                     month_start("at"), month_start("until"), F.expr("INTERVAL 1 MONTH"))).alias("_bucket")))
    rows = (ledger.filter(F.col("customer_id").isNotNull())
            .select("customer_id", "event_ts", "is_monetised", "share", month_start("event_ts").alias("_bucket")))
    placed = (rows.join(F.broadcast(stretches), "_bucket")
              .filter((F.col("event_ts") > F.col("at")) & (F.col("event_ts") <= F.col("until"))))
    sums = placed.groupBy("customer_id", "cut").agg(
        F.count(F.lit(1)).alias("txns"), F.coalesce(F.sum("is_monetised"), F.lit(0)).alias("monetised_txns"),
        F.coalesce(F.sum("share"), F.lit(0)).alias("gm"), F.max("last").alias("last"))
    own = Window.partitionBy("customer_id").orderBy("cut")
    values = ("txns", "monetised_txns", "gm")
    # A running total holds at every cut after its stretch, until that of the customer's next stretch.
    running = (sums.withColumns({c: F.sum(c).over(own) for c in values})
               .withColumn("last", F.coalesce(F.lead("cut").over(own), "last"))
               .select("customer_id", *values, F.explode(F.sequence(F.col("cut") + 1, "last")).alias("cut")))
    per_customer = (running.join(F.broadcast(edges.select("cut", "month", "sign")), "cut").groupBy("month", "customer_id")
                    .agg(*[F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in values]).filter("txns > 0"))
    return (per_customer.join(tiers, [c for c in ("month", "customer_id") if c in tiers.columns])
            .select("month", "customer_id", "tier", F.col("txns").cast("bigint").alias("txns"),
                    F.col("monetised_txns").cast("bigint").alias("monetised_txns"), as_money("gm").alias("gm")))


def retained_customers(ledger: DataFrame, targets: DataFrame,
                       params: ReportParams = DEFAULT) -> DataFrame:
    """(month, customer_id) pairs where the customer has a ledger row with start <= month column
    < T and T - 12 months < event_ts <= T, T being the target month's first midnight."""
    t = F.col("month").cast("timestamp_ntz")
    pairs = targets.select(
        "month", F.explode(F.sequence(F.lit(0), F.lit(params.window_months))).alias("_back"))
    pairs = pairs.select("month", F.add_months("month", -F.col("_back")).alias("_bucket"))
    rows = (ledger.filter(F.col("customer_id").isNotNull()
                          & (F.col("month") >= _date(params.start)))
            .select("customer_id", F.col("month").alias("_row_month"), "event_ts",
                    month_start("event_ts").alias("_bucket")))
    hits = (rows.join(F.broadcast(pairs), "_bucket")
            .filter((F.col("_row_month") < F.col("month"))
                    & (F.col("event_ts") > shift_months(t, -params.window_months))
                    & (F.col("event_ts") <= t)))
    return hits.select("month", "customer_id").distinct()


def retention_status(snapshots: DataFrame, ledger: DataFrame, windows: DataFrame,
                     params: ReportParams = DEFAULT) -> DataFrame:
    """Each snapshot row marked 'Retained' when the customer was active in an earlier target
    month since ``start`` within the twelve months before T, else 'New'.  Activity before
    ``start`` never counts, so every row of the first target month is 'New'."""
    retained = retained_customers(ledger, windows.select("month"), params) \
        .withColumn("_retained", F.lit(True))
    status = F.when(F.col("_retained"), F.lit("Retained")).otherwise(F.lit("New"))
    return (snapshots.join(retained, ["month", "customer_id"], "left")
            .select("month", "customer_id", "tier", status.alias("status"), "txns",
                    "monetised_txns", "gm"))


def tier_totals(status: DataFrame, *also: str) -> DataFrame:
    """Per (month, tier, status), and the columns ``also``: customers, transactions, monetised transactions
    and the exact share sum.  Status rows are one per (month, customer), so counting rows counts distinct
    customers."""
    return (status.groupBy("month", "tier", "status", *also)
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("txns").cast("bigint").alias("txns"),
                 F.sum("monetised_txns").cast("bigint").alias("monetised_txns"), F.sum("gm").alias("gm")))


def tier_summary(status: DataFrame) -> DataFrame:
    """``tier_totals`` with the share sum truncated toward zero."""
    return tier_totals(status).withColumn("gm", truncate_money("gm"))


def current_dashboard(summary: DataFrame) -> DataFrame:
    """The latest target month of the summary, with gm zeroed where nothing was monetised.

    The summary holds at most 16 rows per target month, so the whole-frame maximum is a
    window over a small frame rather than a second pass over the pipeline.
    """
    latest = F.max("month").over(Window.partitionBy())
    gm = F.when(F.col("monetised_txns") == 0, F.lit(0).cast("bigint")).otherwise(F.col("gm"))
    return (summary.withColumn("_latest", latest).filter(F.col("month") == F.col("_latest"))
            .withColumn("gm", gm).select(*DASHBOARD_COLUMNS))


def dashboard_restatement(then: DataFrame, now: DataFrame) -> DataFrame:
    """Customers and share of each month, tier and status in two summaries, 0 where one has no such row:
    ``then`` with the tiers that customers held at the time, ``now`` with those they hold today."""
    rows = None
    for summary, side in ((then, "then"), (now, "now")):
        part = summary.select("month", "tier", "status", *[F.col(c).alias(f"{c}_{side}") for c in ("customers", "gm")])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("month", "tier", "status").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("customers_then", "gm_then", "customers_now", "gm_now")])


def dashboard_impact(dashboard: DataFrame, original: DataFrame) -> DataFrame:
    """Two dashboards side by side: customers, txns and gm of the first, then those of the second as
    original_*, 0 where one has no such row.  Both hold a few rows."""
    values = ("customers", "txns", "gm")
    rows = dashboard.select("month", "tier", "status", *values).unionByName(
        original.select("month", "tier", "status", *[F.col(c).alias(f"original_{c}") for c in values]), allowMissingColumns=True)
    return rows.groupBy("month", "tier", "status").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*values, *[f"original_{c}" for c in values])])


def dashboard_history(summary: DataFrame) -> DataFrame:
    """The summary of every target month beside the change from the month before it.

    A month has a row for each tier and status that it or the month before has; what is missing
    counts as zero.  Changes are null in the first month.  The summary holds at most 16 rows per
    target month, so the list of months fits a window over a small frame.
    """
    months = summary.select("month").distinct().withColumn("_next", F.lead("month").over(Window.orderBy("month")))
    values = ["customers", "txns", "monetised_txns", "gm"]
    now = summary.select("month", "tier", "status", *values,
                         *[F.lit(0).cast("bigint").alias(f"_{c}") for c in ("customers", "gm")])
    earlier = summary.join(months, "month").where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("month"), "tier", "status", *[F.lit(0).cast("bigint").alias(c) for c in values],
        F.col("customers").alias("_customers"), F.col("gm").alias("_gm"))
    sums = now.unionByName(earlier).groupBy("month", "tier", "status").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in (*values, "_customers", "_gm")])
    first = F.col("month") == F.min("month").over(Window.partitionBy())
    return sums.select("month", "tier", "status", *values,
                       *[F.when(~first, F.col(c) - F.col(f"_{c}")).alias(f"{c}_change") for c in ("customers", "gm")])


def lapsed_customers_by_tier(snapshots: DataFrame) -> DataFrame:
    """Per target month but the first, and tier: customers that stayed from the month before, joined
    or lapsed, and the share of the lapsed in the month before.

    Each snapshot row also counts as the earlier row of the next target month, so one aggregation per
    customer and month tells who was there before and after.
    """
    order = Window.orderBy("month")  # one row per target month
    months = snapshots.select("month").distinct().select(
        "month", F.lead("month").over(order).alias("_next"), (F.row_number().over(order) == 1).alias("_first"))
    rows = snapshots.select("month", "customer_id", "tier", "gm").join(F.broadcast(months), "month")
    now = rows.filter(~F.col("_first")).select("month", "customer_id", "tier", F.lit(True).alias("_now"),
                                               F.lit(None).cast("decimal(38,6)").alias("_gm"))
    before = rows.filter(F.col("_next").isNotNull()).select(
        F.col("_next").alias("month"), "customer_id", "tier", F.lit(False).alias("_now"),
        F.col("gm").cast("decimal(38,6)").alias("_gm"))
    seen = now.unionByName(before).groupBy("month", "customer_id", "tier").agg(
        F.bool_or("_now").alias("_now"), F.bool_or(~F.col("_now")).alias("_before"), F.sum("_gm").alias("_gm"))
    lapsed = ~F.col("_now")
    return seen.groupBy("month", "tier").agg(
        F.count_if(F.col("_now") & F.col("_before")).alias("stayed"),
        F.count_if(~F.col("_before")).alias("joined"), F.count_if(lapsed).alias("lapsed"),
        as_money(F.coalesce(F.sum(F.when(lapsed, F.col("_gm"))), F.lit(0))).alias("lapsed_gm"))
