"""Checks on the transaction export: validation, repeats, placeholders, months and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import month_start
from ..sources.schemas import TRANSACTION_COLUMNS

# Checks of the transaction export, in report order: name and the failing condition.
ROW_CHECKS = (
    ("no_customer", "customer_id IS NULL"),
    ("no_practice", "practice_id IS NULL"),
    ("bad_month", "month IS NULL OR month <> trunc(CAST(event_ts AS DATE), 'month')"),
    ("bad_flag", "is_monetisable IS NULL OR is_monetisable NOT IN (0, 1) "
                 "OR is_monetised IS NULL OR is_monetised NOT IN (0, 1)"),
)
REPEAT_CHECK = "repeat"


def row_failures(txns: DataFrame) -> DataFrame:
    """The row checks each row fails, as an array column ``_failures`` (empty when none)."""
    failures = F.array(*[F.when(F.expr(cond), F.lit(name)) for name, cond in ROW_CHECKS])
    return txns.withColumn("_failures", F.array_compact(failures))


def transactions_quarantine(txns: DataFrame) -> DataFrame:
    """One row per (transaction row, failed check).  Besides the row checks, every copy of a
    txn_id beyond the first fails 'repeat'; copies are identical, so which one is first does
    not matter and the repeats are generated from the per-id count."""
    per_row = (row_failures(txns).select("txn_id", F.explode("_failures").alias("reason")))
    repeats = (txns.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1)
               .select("txn_id", F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"))
               .select("txn_id", F.lit(REPEAT_CHECK).alias("reason")))
    return per_row.unionByName(repeats)


def split_transactions(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, rejected): the rows failing no check, one per txn_id, and the quarantine rows.

    ``passed`` keeps the export's columns unchanged.
    """
    checked = row_failures(txns)
    passed = (checked.filter(F.size("_failures") == 0).drop("_failures")
              .dropDuplicates(["txn_id"]).select(*TRANSACTION_COLUMNS))
    return passed, transactions_quarantine(txns)


def duplicate_transaction_report(txns: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, with their copies and whether all copies are
    equal in every column (nulls equal)."""
    row = F.struct(*[F.col(c) for c in txns.columns])
    return (txns.groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("_variants"))
            .filter(F.col("copies") > 1)
            .select("txn_id", "copies", (F.col("_variants") == 1).alias("identical")))


def placeholder_customer_detection(txns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``min_share`` of all rows, too frequent to be real."""
    counts = (txns.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("txns")))
    total = txns.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .filter(F.col("txns") >= F.lit(min_share) * F.col("_total"))
            .select("customer_id", "txns",
                    (F.col("txns") / F.col("_total")).alias("row_share")))


def month_mismatch_report(txns: DataFrame) -> DataFrame:
    """Rows whose month column is null or not the first day of their event's month."""
    expected = month_start("event_ts")
    return (txns.withColumn("expected_month", expected)
            .filter(F.col("month").isNull() | (F.col("month") != F.col("expected_month")))
            .select("txn_id", "event_ts", "month", "expected_month"))


def distinct_transactions(txns: DataFrame) -> DataFrame:
    """The export without repeated rows (all columns compared, nulls equal)."""
    return txns.distinct()


def ledger_stats(txns: DataFrame) -> DataFrame:
    """One-row profile: rows, distinct customers, mean and greatest share, time range, last month."""
    return txns.agg(F.count(F.lit(1)).alias("txns"),
                    F.count_distinct("customer_id").alias("customers"),
                    F.avg("share").alias("mean_share"), F.max("share").alias("max_share"),
                    F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event"),
                    F.max("month").alias("last_month"))


def latest_month_rows(txns: DataFrame) -> DataFrame:
    """Every row of the greatest non-null month; the one-row maximum is broadcast."""
    latest = txns.agg(F.max("month").alias("_latest"))
    return (txns.join(F.broadcast(latest), F.col("month") == F.col("_latest"))
            .select("txn_id", "event_ts", "customer_id", "month"))


__all__ = ["transactions_quarantine", "split_transactions", "duplicate_transaction_report",
           "placeholder_customer_detection", "month_mismatch_report", "distinct_transactions",
           "ledger_stats", "latest_month_rows"]


# SQL statements of the export checks, for checking the operators on another engine; the tables
# are visible under their names.
DUPLICATE_TRANSACTION_REPORT_SQL = """
WITH copies AS (
  SELECT txn_id, COUNT(*) AS copies FROM transactions GROUP BY txn_id HAVING COUNT(*) > 1
), variants AS (
  SELECT txn_id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM transactions) GROUP BY txn_id
)
SELECT c.txn_id, c.copies, v.variants = 1 AS identical
FROM copies c JOIN variants v ON v.txn_id = c.txn_id
"""

PLACEHOLDER_CUSTOMER_DETECTION_SQL = """
WITH total AS (SELECT COUNT(*) AS n FROM transactions)
SELECT customer_id, COUNT(*) AS txns, CAST(COUNT(*) AS DOUBLE) / MAX(total.n) AS row_share
FROM transactions, total
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING COUNT(*) >= 0.01 * MAX(total.n)
"""

MONTH_MISMATCH_REPORT_SQL = """
SELECT txn_id, event_ts, month, CAST(date_trunc('month', event_ts) AS DATE) AS expected_month
FROM transactions
WHERE month IS NULL OR month <> CAST(date_trunc('month', event_ts) AS DATE)
"""

LATEST_MONTH_ROWS_SQL = """
SELECT txn_id, event_ts, customer_id, month
FROM transactions
WHERE month = (SELECT MAX(month) FROM transactions)
"""

DISTINCT_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM transactions"

LEDGER_STATS_SQL = """
SELECT COUNT(*) AS txns, COUNT(DISTINCT customer_id) AS customers,
       CAST(AVG(share) AS DOUBLE) AS mean_share, CAST(MAX(share) AS DOUBLE) AS max_share,
       MIN(event_ts) AS first_event, MAX(event_ts) AS last_event, MAX(month) AS last_month
FROM transactions
"""
