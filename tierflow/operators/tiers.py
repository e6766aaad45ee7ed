"""Customer value tiers from rolling twelve-period totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..functions import as_money, tier_expr
from ..functions.columns import COMPARE_SCALE
from .generic import rolling_sums

ROLLING = {"contribution": "contribution_12m", "txns": "txns_12m",
           "monetised_txns": "monetised_txns_12m"}


def customer_monthly_metrics(contribution: DataFrame, *also: str) -> DataFrame:
    """Per (customer_id, month column), and the columns ``also``: contribution (null-free sum, 0 if none),
    rows and monetised rows.  ``last_txn`` is the month's latest (event_ts, txn_id), which decides the
    customer's current tier without joining the tiers back onto the ledger."""
    return (contribution.filter(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
            .groupBy("customer_id", "month", *also)
            .agg(as_money(F.coalesce(F.sum("contribution"), F.lit(0))).alias("contribution"),
                 F.count(F.lit(1)).alias("txns"),
                 F.coalesce(F.sum("is_monetised"), F.lit(0)).cast("bigint").alias("monetised_txns"),
                 F.max(_moment()).alias("last_txn")))


def _moment():
    """Event time and txn_id as one number that orders like the pair.  A maximum of numbers is kept
    in a hash table, one of structs needs the whole ledger sorted."""
    micros = F.unix_micros(F.col("event_ts").cast("timestamp")).cast("decimal(18,0)")
    return (micros * F.lit(Decimal(10**19)) + F.col("txn_id")).cast("decimal(38,0)")


def customer_rolling_metrics(monthly: DataFrame, params: ReportParams = DEFAULT,
                             frame: str = "rows") -> DataFrame:
    """Rolling totals per customer: ``frame='rows'`` over the row and up to 11 earlier active
    months however far apart; ``frame='calendar'`` over the 12 calendar months ending with it.
    The window runs on the monthly aggregate, so even a customer holding a large share of all
    transactions contributes only one row per month to it."""
    return rolling_sums(monthly, ["customer_id"], "month", ROLLING, params.window_months, frame)


def customer_monthly_tiers(rolling: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Tier of each customer-month: the first rule its rolling totals meet."""
    return rolling.withColumn("tier", tier_expr("contribution_12m", "txns_12m",
                                                "monetised_txns_12m", params.tier_rules))


def latest_customer_tier(tiers: DataFrame) -> DataFrame:
    """Each customer's current tier: the tier of the month holding their latest transaction."""
    return tiers.groupBy("customer_id").agg(F.max_by("tier", "last_txn").alias("tier"))


def tiers_held(contribution: DataFrame, windows: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The tier that each customer held at the end of each window, from the rows up to then: month (of the
    window), customer_id and tier.

    Rows are summed up once, per customer, month and the first window that they lie before the end of.
    Only these sums are repeated for later windows.  The list of windows has one entry a target month.
    """
    ends = windows.agg(F.array_sort(F.collect_list(F.struct("window_end", F.col("month").alias("target")))).alias("_ends"))
    first = F.size(F.filter("_ends", lambda e: e["window_end"] < F.col("event_ts")))
    placed = (contribution.select("customer_id", "month", "event_ts", "txn_id", "contribution", "is_monetised")
              .crossJoin(F.broadcast(ends)).withColumn("_first", first).filter(F.col("_first") < F.size("_ends")).drop("_ends"))
    sums = customer_monthly_metrics(placed, "_first").crossJoin(F.broadcast(ends))
    later = F.explode(F.slice("_ends", F.col("_first") + 1, F.size("_ends"))).alias("_end")
    monthly = (sums.select("customer_id", "month", *ROLLING, "last_txn", later)
               .groupBy("_end.target", "customer_id", "month")
               .agg(*[F.sum(c).alias(c) for c in ROLLING], F.max("last_txn").alias("last_txn")))
    held = customer_monthly_tiers(rolling_sums(monthly, ["target", "customer_id"], "month", ROLLING, params.window_months), params)
    return (held.groupBy(F.col("target"), "customer_id").agg(F.max_by("tier", "last_txn").alias("tier"))
            .withColumnRenamed("target", "month"))


def tier_periods(tiers: DataFrame) -> DataFrame:
    """How long each customer held a tier: valid_from is the first month of a run of months with the same
    tier, however far apart they lie, and valid_to that of the next run (null for the latest)."""
    own = Window.partitionBy("customer_id").orderBy("month")
    starts = tiers.withColumn("_before", F.lag("tier").over(own)).filter(~F.col("tier").eqNullSafe(F.col("_before")))
    return starts.select("customer_id", "tier", F.col("month").alias("valid_from"), F.lead("month").over(own).alias("valid_to"))


def next_tier_gap(tiers: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """What each customer's totals lack for the tier above their current one.

    The tiers to climb are those with a least contribution, best first; customers below all of them
    aim for the lowest.  Customers of the best tier are left out.
    """
    ladder = [rule for rule in params.tier_rules if rule[1] is not None and rule[1][0] == ">="]
    totals = list(ROLLING.values())
    now = (tiers.groupBy("customer_id").agg(F.max_by(F.struct("tier", *totals), "last_txn").alias("_now"))
           .select("customer_id", "_now.*").filter(F.col("tier") != ladder[0][0]))

    def aim(values: list) -> F.Column:
        """The value of the tier to aim for, from one value per tier of the ladder."""
        found = F.lit(values[-1])
        for (tier, *_), above in zip(ladder[1:], values):
            found = F.when(F.col("tier") == tier, F.lit(above)).otherwise(found)
        return found

    needs = [[rule[1][1] for rule in ladder], [rule[2] or 0 for rule in ladder], [rule[3] or 0 for rule in ladder]]
    have = [F.round(totals[0], COMPARE_SCALE), *map(F.col, totals[1:])]
    gaps = [F.greatest(aim(need) - total, F.lit(0)) for need, total in zip(needs, have)]
    return now.select("customer_id", "tier", aim([rule[0] for rule in ladder]).alias("next_tier"),
                      as_money(gaps[0]).alias("contribution_gap"), gaps[1].cast("bigint").alias("txns_gap"),
                      gaps[2].cast("bigint").alias("monetised_gap"))


def customer_tiers(contribution: DataFrame, params: ReportParams = DEFAULT,
                   frame: str = "rows") -> tuple[DataFrame, DataFrame]:
    """Monthly tiers and current tiers of every customer of a contribution ledger."""
    monthly = customer_monthly_metrics(contribution)
    tiers = customer_monthly_tiers(customer_rolling_metrics(monthly, params, frame), params)
    return tiers, latest_customer_tier(tiers)


def tier_migration_matrix(tiers: DataFrame) -> DataFrame:
    """Customers moving from the tier of their previous active month to this month's tier."""
    previous = F.lag("tier").over(Window.partitionBy("customer_id").orderBy("month"))
    return (tiers.withColumn("from_tier", F.coalesce(previous, F.lit("NEW")))
            .groupBy("month", "from_tier", F.col("tier").alias("to_tier"))
            .agg(F.count(F.lit(1)).alias("customers")))
