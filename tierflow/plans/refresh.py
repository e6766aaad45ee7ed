"""The tier summary kept current while transactions arrive in batches.

A batch changes the summary in four ways: through the rows of its customers, through the rates at which
revenue is spread (a rate depends on the number of transactions in its group), through the ends of the
trailing windows, and by opening a new target month.  Customers are divided into buckets, and the summary
is stored for each.  ``refresh_tier_summary`` finds the buckets that any of these touches, computes their
part of the summary anew from all their transactions, and moves the stored totals by the difference.

The ledger keeps every batch whole, as it arrived.  It is read again only for corporate rows, so it is not
divided into buckets, which would shuffle each batch once more.

A transaction that has entered the report never leaves it.  So the rows that have entered are stored apart,
and the counts behind the rates and the ends of windows follow from those that a batch lets in: its own, and
earlier corporate rows of customers that had no others until now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..functions import month_start
from ..functions.columns import truncate_money
from ..operators import ledger, retention
from ..sources import store
from ..sources.schemas import parse_columns
from .report import Report

BUCKET = "customer_bucket"
RATE_KEYS = ("route", "practice_id", "relation_id", "month")
RATES = parse_columns("route string, practice_id bigint, relation_id bigint, month date, rate decimal(30,12)")
PLANS = parse_columns(f"customer_id bigint, corporate_only boolean, {BUCKET} int")
COUNT_KEYS = {"clinic": ("practice_id", "month"), "billed": ("practice_id", "relation_id", "month")}
TOTALS = {"customers": "bigint", "txns": "bigint", "monetised_txns": "bigint", "gm": "decimal(38,12)"}


def refresh_tier_summary(spark: SparkSession, batch: DataFrame, batch_id: int, inputs: str, path: str,
                         params: ReportParams = DEFAULT, buckets: int = 64) -> DataFrame:
    """Add one batch of transactions to the tables at ``path`` and return the summary over all batches.

    The other tables under ``inputs`` are fixed; their revenue is computed with the first batch.  All
    stored tables change together at the end, under the batch's id: a stopped run changes nothing, and
    a batch given again is skipped.  A batch may be empty.

    Customers are divided into ``buckets``, and only touched buckets are read and computed anew, in one
    pass, apart from a look at few columns of the others when rates or windows moved.
    """
    tables = store.StoredTables(spark, path)
    if batch_id in tables.batches:
        return read_tier_summary(spark, path)
    if tables.batches and not tables.has("plans"):
        raise ValueError(f"{path} was stored without the customers' plans; add its batches to a new folder")

    bucket = store.key_bucket(["customer_id"], buckets)
    before = tables.read("ledger", batch.withColumn(BUCKET, F.lit(0)).schema)
    arrived = tables.append("ledger", batch.withColumn(BUCKET, bucket))
    somebody = F.col("customer_id").isNotNull()
    touched = _buckets(arrived.filter(somebody))
    entered = _entered(tables, before, arrived, touched, bucket, params)
    entered = tables.append("entered", entered.select(*ENTERED, bucket.alias(BUCKET)).hint("rebalance", BUCKET), BUCKET)

    report = Report(spark, inputs, params)
    old_rates = tables.read("rates", RATES)
    rates = _refresh_rates(tables, report, entered, first=not tables.batches)
    windows, edges = _refresh_windows(tables, entered, params)
    if others := sorted(set(range(buckets)) - set(touched)):
        moved = old_rates.exceptAll(rates).union(rates.exceptAll(old_rates)).select(*RATE_KEYS).distinct()
        rows = tables.read("entered", parts=others).filter(somebody)
        found = _paid_by(rows, moved, params).select(BUCKET)
        touched += _buckets(found if edges is None else found.union(rows.filter(edges).select(BUCKET)))

    rows = tables.read("entered", parts=touched).filter(somebody)
    rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in batch.schema if f.name not in ENTERED})
    report.allocated = ledger.allocate_stored_ledger(rows, rates.filter("route = 'clinic'"), rates.filter("route = 'billed'"), params)
    report.windows = windows
    report.contribution, staged = store.stage(report.contribution.select(*SUMMED), "contribution")
    totals = retention.tier_totals(report.status().withColumn(BUCKET, bucket), BUCKET)
    totals = totals.withColumns({c: F.col(c).cast(kind) for c, kind in TOTALS.items()})
    old = tables.read("status", totals.schema, touched)
    _move_totals(tables, tables.replace("status", totals.coalesce(1), BUCKET, touched), old)
    tables.commit(batch_id)
    store.unstage(spark, staged)
    return read_tier_summary(spark, path)


#: The columns of transactions that the summary depends on once they have entered the report.
ENTERED = ("txn_id", "event_ts", "txn_type", "practice_id", "relation_id", "customer_id", "program", "is_monetised",
           "channel", "month", "share")
#: The columns of the contribution ledger that tiers, snapshots and retention are computed from.
SUMMED = ("txn_id", "customer_id", "event_ts", "month", "is_monetised", "share", "contribution")


def read_tier_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary stored by ``refresh_tier_summary``."""
    totals = store.StoredTables(spark, path).read("totals")
    return totals.select("month", "tier", "status", "customers", "txns", "monetised_txns", truncate_money("gm").alias("gm"))


def _buckets(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(BUCKET).distinct().collect()]  # one number a bucket


def _plans(tables: store.StoredTables, parts: list[int]) -> DataFrame:
    """Whether the customers of some buckets have corporate rows alone, over all batches."""
    return _merged_plans(tables.read("plans", PLANS, parts))


def _merged_plans(plans: DataFrame) -> DataFrame:
    return plans.groupBy("customer_id", BUCKET).agg(F.bool_and("corporate_only").alias("corporate_only")).select(*PLANS.names)


def _entered(tables: store.StoredTables, before: DataFrame, arrived: DataFrame, touched: list[int], bucket: Column,
             params: ReportParams) -> DataFrame:
    """The rows that enter the report's ledger with a batch."""
    earlier = _plans(tables, touched).filter("corporate_only")
    own = ledger.customer_plans(arrived, params).withColumn(BUCKET, bucket).select(*PLANS.names)
    own = tables.append("plans", own.hint("rebalance", BUCKET), BUCKET, compact=_merged_plans)
    freed = earlier.join(own.filter("NOT corporate_only"), "customer_id", "left_semi")
    rows = before.filter(F.col(BUCKET).isin(touched) & (F.col("txn_type") == params.corporate_type)).join(freed, "customer_id", "left_semi")
    eligible = ledger.eligible_transactions(arrived.unionByName(rows.select(arrived.columns)), params,
                                            _plans(tables, touched).filter("corporate_only"))
    return ledger.ledger_rows(eligible, params)


def _refresh_rates(tables: store.StoredTables, report: Report, entered: DataFrame, first: bool) -> DataFrame:
    """All allocation rates, from the transaction counts with the rows that entered.

    Counts and rates have one row per practice, relation and month, not per transaction."""
    if first:
        tables.replace("clinic_revenue", report.clinic_revenue)
        tables.replace("billed_revenue", report.billed_revenue)
    counts = {}
    for route, count in (("clinic", ledger.clinic_txn_counts), ("billed", ledger.billed_txn_counts)):
        new = count(entered, report.params)
        counts[route] = tables.replace(f"{route}_counts", tables.read(f"{route}_counts", new.schema).unionByName(new)
                                       .groupBy(*COUNT_KEYS[route]).agg(F.sum("txns").alias("txns")))
    clinic = ledger.clinic_allocation_rates(counts["clinic"], tables.read("clinic_revenue"))
    billed = ledger.billed_allocation_rates(counts["billed"], tables.read("billed_revenue"), report.tables.relations, report.params)
    clinic = clinic.withColumns({"relation_id": F.lit(0).cast("bigint"), "route": F.lit("clinic")})
    return tables.replace("rates", clinic.unionByName(billed.withColumn("route", F.lit("billed"))).select(*RATES.names))


def _paid_by(rows: DataFrame, rates: DataFrame, params: ReportParams) -> DataFrame:
    """The rows whose share follows from one of ``rates``."""
    program = F.col("program")
    route = F.when(program == params.clinic_program, F.lit("clinic")).when(program == params.billed_program, F.lit("billed"))
    keyed = rows.filter(route.isNotNull() & (F.col("is_monetised") == 1)).select(
        BUCKET, route.alias("route"), "practice_id", month_start("event_ts").alias("month"),
        F.when(route == "billed", F.col("relation_id")).otherwise(F.lit(0)).alias("relation_id"))
    return keyed.join(rates, list(RATE_KEYS), "left_semi")


def _refresh_windows(tables: store.StoredTables, rows: DataFrame, params: ReportParams) -> tuple[DataFrame, Column | None]:
    """The trailing windows, and a condition for the rows that entered or left one."""
    new = retention.snapshot_windows(rows.select("month", "event_ts"), params)
    old = tables.read("windows", new.schema)
    before = {r.month: r for r in old.collect()}  # one row per target month
    ends = rows.select("month", "event_ts").union(old.select("month", "window_end"))
    windows = tables.replace("windows", retention.snapshot_windows(ends, params))
    at, edges = F.col("event_ts"), []
    for w in windows.collect():
        if w.month not in before:
            edges.append(at.between(F.lit(w.window_start), F.lit(w.window_end)))
        elif (was := before[w.month]).window_end != w.window_end:
            edges.append((at >= F.lit(was.window_start)) & (at < F.lit(w.window_start))
                         | (at > F.lit(was.window_end)) & (at <= F.lit(w.window_end)))
    return windows, reduce(Column.__or__, edges) if edges else None


def _move_totals(tables: store.StoredTables, new: DataFrame, old: DataFrame) -> None:
    """Add the new totals of the touched buckets and take their old ones away; only months that this
    changes are rewritten."""
    key = ["month", "tier", "status"]

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in TOTALS.items()])

    gone = old.withColumns({c: (-F.col(c)).cast(kind) for c, kind in TOTALS.items()})
    change = sums(new.unionByName(gone)).filter(reduce(Column.__or__, [F.col(c) != 0 for c in TOTALS]))
    change, staged = store.stage(change, "change")
    months = [r[0] for r in change.select("month").distinct().collect()]  # one row per target month
    tables.replace("totals", sums(tables.read("totals", change.schema, months).unionByName(change)).filter("customers > 0"), "month", months)
    store.unstage(tables.spark, staged)
