"""Revenue: the billing export, clinic payments and invoices, summed per practice and month."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BILL_COMPONENTS, DEFAULT, ReportParams
from ..functions import as_money, month_start, normalize_key, parse_bill_date, trim_space
from .generic import drop_listed, keyed_lookup, repair_header, surrogate_id

BILL_DATE_TEXTS = ("ipd_date", "opd_date", "diag_date", "pharma_date", "original_opd_date",
                   "original_ipd_date", "original_diag_date", "refund_date")
REFUNDS = ("ipd_refund", "opd_refund", "diag_refund")
CLEAN_BILL_COLUMNS = ("bill_id", "prospect_id", "activity_id", "patient_id", "practice_id",
                      "doctor_id", "opd_date", "ipd_date", "diag_date", "pharma_date",
                      "refund_date", "opd_share", "ipd_share", "diag_share", "pharma_share",
                      "refund_total")


def clean_clinic_master(master: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Distinct (clinic_id, practice_id, speciality) rows with numeric ids, less one speciality.

    The sheet arrives as text; its header is repaired first, ids such as ' 123.0 ' become 123
    and unusable ids ('', 'NA', 'TBD', '12.5') become null.  The excluded speciality is matched
    exactly, so case variants stay.
    """
    sheet = master.toDF(*repair_header(master.columns))
    return (sheet.filter(~F.col("speciality").eqNullSafe(params.excluded_speciality))
            .select(normalize_key("clinic_id").alias("clinic_id"),
                    normalize_key("practice_id").alias("practice_id"),
                    F.col("speciality"))
            .distinct())


def _with_refund_total(bills: DataFrame) -> DataFrame:
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in REFUNDS), F.lit(0))
    return bills.withColumn("refund_total", as_money(total)).drop(*REFUNDS)


def bill_rows(bills: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Billing rows that survive the blocklist, with their refunds totalled, one per distinct row."""
    return _with_refund_total(drop_listed(bills, "prospect_id", params.blocklist)).dropDuplicates()


def parse_bills(rows: DataFrame) -> DataFrame:
    """Parse the date texts of bill rows and fall back to the original date of undated components."""
    parsed = rows.withColumns({c: parse_bill_date(c) for c in BILL_DATE_TEXTS})
    fills = {}
    for name, date_col, fallback in BILL_COMPONENTS:
        if fallback is not None:
            fills[date_col] = F.when((F.col(f"{name}_share") > 0) & F.col(date_col).isNull(),
                                     F.col(fallback)).otherwise(F.col(date_col))
    return parsed.withColumns(fills)


def clean_bills(bills: DataFrame, params: ReportParams = DEFAULT, id_buckets: int = 4096) -> DataFrame:
    """Cleaned bills: blocked test prospects dropped, refunds totalled (null as 0), repeated rows
    removed (raw text compared), dates parsed leniently, undated opd/ipd/diag components dated by
    their original date, and every bill numbered 'bill1' .. 'billN'."""
    rows = surrogate_id(bill_rows(bills, params), "bill_id", "bill", id_buckets)
    return parse_bills(rows).select(*CLEAN_BILL_COLUMNS)


def bills_quarantine(bills: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Billing rows held back with a reason: 'blocked' prospects, else 'bad_date' when a date text
    is present and not blank but does not parse.  Repeated rows are reported repeatedly."""
    blocked = F.coalesce(F.col("prospect_id").isin(list(params.blocklist)), F.lit(False))
    bad = [F.col(c).isNotNull() & (trim_space(c) != "") & parse_bill_date(c).isNull()
           for c in BILL_DATE_TEXTS]
    any_bad = reduce(lambda a, b: a | b, bad)
    reason = F.when(blocked, F.lit("blocked")).when(any_bad, F.lit("bad_date"))
    return (bills.select("activity_id", "prospect_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def bill_lines(clean: DataFrame) -> DataFrame:
    """One dated line per positive bill component, plus a negative 'refund' line for a positive
    refund total; undated lines are dropped.  One pass over the bills (no union of scans).
    Bills without a ``bill_id`` column (as on a stream, where no global numbering exists) give
    lines without it."""
    parts = [F.struct(F.lit(name).alias("line_type"), as_money(f"{name}_share").alias("amount"),
                      F.col(date_col).alias("bill_date"),
                      (F.col(f"{name}_share") > 0).alias("keep"))
             for name, date_col, _ in BILL_COMPONENTS]
    parts.append(F.struct(F.lit("refund").alias("line_type"),
                          as_money(-F.col("refund_total")).alias("amount"),
                          F.col("refund_date").alias("bill_date"),
                          (F.col("refund_total") > 0).alias("keep")))
    ids = [c for c in ("bill_id", "prospect_id", "patient_id", "practice_id", "doctor_id")
           if c in clean.columns]
    return (clean.select(*ids, F.inline(F.array(*parts)))
            .filter(F.col("keep") & F.col("bill_date").isNotNull())
            .select(*ids, "bill_date", "line_type", "amount"))


def billed_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Net billed revenue per (practice_id, doctor_id, month); refunds can make it negative."""
    return (lines.filter(F.col("practice_id").isNotNull() & F.col("doctor_id").isNotNull())
            .groupBy("practice_id", "doctor_id", month_start("bill_date").alias("month"))
            .agg(as_money(F.sum("amount")).alias("revenue")))


def refund_rate_by_practice(lines: DataFrame) -> DataFrame:
    """Billed and refunded amounts per practice and month, and refunded / billed (null where nothing
    was billed).  Refunds count in the month of the refund, so a rate can exceed 1."""
    refund = F.col("line_type") == "refund"
    zero = F.lit(0)
    sums = lines.groupBy("practice_id", month_start("bill_date").alias("month")).agg(
        as_money(F.coalesce(F.sum(F.when(~refund, F.col("amount"))), zero)).alias("billed"),
        as_money(F.coalesce(-F.sum(F.when(refund, F.col("amount"))), zero)).alias("refunded"))
    rate = F.when(F.col("billed") != 0, F.col("refunded").cast("double") / F.col("billed").cast("double"))
    return sums.withColumn("refund_rate", rate)


def _marketplace(appointments: DataFrame, params: ReportParams) -> DataFrame:
    return appointments.filter(F.col("source") == params.marketplace_source).select("appointment_id")


def payment_daily_revenue(payments: DataFrame, appointments: DataFrame,
                          params: ReportParams = DEFAULT) -> DataFrame:
    """Amount paid per (clinic_id, bill_date) for payments neither cancelled nor refunded whose
    appointment was booked through the marketplace.  A null bill_date is a group of its own."""
    valid = payments.filter((F.col("is_cancelled") == 0) & (F.col("is_refund") == 0))
    return (valid.join(_marketplace(appointments, params), "appointment_id", "left_semi")
            .groupBy("clinic_id", "bill_date").agg(as_money(F.sum("amount")).alias("amount")))


def invoice_daily_revenue(invoices: DataFrame, appointments: DataFrame,
                          params: ReportParams = DEFAULT) -> DataFrame:
    """Treatment amount per (clinic_id, bill_date) for uncancelled 'treatment' invoice lines of
    marketplace appointments.  There is no refund test on invoices."""
    valid = invoices.filter((F.col("is_cancelled") == 0) & (F.col("line_type") == "treatment"))
    return (valid.join(_marketplace(appointments, params), "appointment_id", "left_semi")
            .groupBy("clinic_id", "bill_date").agg(as_money(F.sum("amount")).alias("amount")))


def clinic_monthly_revenue(payment_daily: DataFrame, invoice_daily: DataFrame, master: DataFrame,
                           params: ReportParams = DEFAULT) -> DataFrame:
    """Marketplace revenue per (practice_id, month): dental clinics' payments and dermatology
    clinics' invoices, placed on every practice the cleaned master lists for the clinic (a clinic
    listed k times counts k times), at the marketplace's rate."""
    def clinics(speciality):
        return master.filter(F.col("speciality") == speciality).select("clinic_id").distinct()

    kept = (payment_daily.join(clinics(params.dental_speciality), "clinic_id", "left_semi")
            .unionByName(invoice_daily.join(clinics(params.dermatology_speciality), "clinic_id",
                                            "left_semi")))
    placements = master.filter(F.col("practice_id").isNotNull()).select("clinic_id", "practice_id")
    rate = F.lit(Decimal(params.clinic_rate))
    return (kept.join(placements, "clinic_id")
            .withColumn("month", month_start("bill_date"))
            .filter(F.col("month").isNotNull())
            .groupBy("practice_id", "month")
            .agg(as_money(rate * F.coalesce(F.sum("amount"), F.lit(0))).alias("revenue")))


def unmatched_clinic_payments(payment_daily: DataFrame, master: DataFrame) -> DataFrame:
    """Marketplace payment revenue of clinics absent from the cleaned master, per clinic."""
    return (payment_daily.join(master.select("clinic_id").distinct(), "clinic_id", "left_anti")
            .groupBy("clinic_id")
            .agg(F.count(F.lit(1)).alias("days"), as_money(F.sum("amount")).alias("amount")))


def clinic_master_conflicts(master: DataFrame) -> DataFrame:
    """Clinics the cleaned master lists more than once, which multiplies their revenue."""
    return (master.filter(F.col("clinic_id").isNotNull()).groupBy("clinic_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("practice_id").alias("practices"),
                 F.count_distinct("speciality").alias("specialities"))
            .filter(F.col("entries") > 1))


def appointment_source_mix(payments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Payments by the booking source of their appointment (null when unknown)."""
    sources = appointments.select("appointment_id", "source")
    return (keyed_lookup(payments, sources, F.lit(True), ["appointment_id"], "payment_id")
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("payments"), as_money(F.sum("amount")).alias("amount"),
                 F.count(F.when(F.col("is_cancelled") == 1, 1)).alias("cancelled")))



# SQL statements of the daily totals, for checking the operators on another engine; the tables
# are visible under their names.
PAYMENT_DAILY_REVENUE_SQL = """
SELECT p.clinic_id, p.bill_date, CAST(SUM(p.amount) AS DOUBLE) AS amount
FROM payments p
WHERE p.is_cancelled = 0 AND p.is_refund = 0
  AND p.appointment_id IN (SELECT appointment_id FROM appointments WHERE source = 'marketplace')
GROUP BY p.clinic_id, p.bill_date
"""

INVOICE_DAILY_REVENUE_SQL = """
SELECT i.clinic_id, i.bill_date, CAST(SUM(i.amount) AS DOUBLE) AS amount
FROM invoices i
WHERE i.is_cancelled = 0 AND i.line_type = 'treatment'
  AND i.appointment_id IN (SELECT appointment_id FROM appointments WHERE source = 'marketplace')
GROUP BY i.clinic_id, i.bill_date
"""

APPOINTMENT_SOURCE_MIX_SQL = """
SELECT a.source, COUNT(*) AS payments, CAST(SUM(p.amount) AS DOUBLE) AS amount,
       COUNT(*) FILTER (WHERE p.is_cancelled = 1) AS cancelled
FROM payments p LEFT JOIN appointments a ON a.appointment_id = p.appointment_id
GROUP BY a.source
"""

# An id as a whole number: trimmed text read as a decimal with a zero fraction, else null.
_WHOLE_ID_SQL = ("CASE WHEN TRY_CAST(trim({c}) AS DECIMAL(38,10)) = "
                 "floor(TRY_CAST(trim({c}) AS DECIMAL(38,10))) "
                 "THEN CAST(TRY_CAST(trim({c}) AS DECIMAL(38,10)) AS BIGINT) END")

CLEAN_CLINIC_MASTER_SQL = f"""
SELECT DISTINCT {_WHOLE_ID_SQL.format(c="clinic_id")} AS clinic_id,
       {_WHOLE_ID_SQL.format(c="practice_id")} AS practice_id, speciality
FROM clinic_master
WHERE speciality IS DISTINCT FROM 'Diabetes'
"""

CLINIC_MASTER_CONFLICTS_SQL = """
SELECT clinic_id, COUNT(*) AS entries, COUNT(DISTINCT practice_id) AS practices,
       COUNT(DISTINCT speciality) AS specialities
FROM (""" + CLEAN_CLINIC_MASTER_SQL + """)
WHERE clinic_id IS NOT NULL
GROUP BY clinic_id
HAVING COUNT(*) > 1
"""

UNMATCHED_CLINIC_PAYMENTS_SQL = """
WITH daily AS (""" + PAYMENT_DAILY_REVENUE_SQL + """),
master AS (""" + CLEAN_CLINIC_MASTER_SQL + """)
SELECT clinic_id, COUNT(*) AS days, CAST(SUM(amount) AS DOUBLE) AS amount
FROM daily
WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.clinic_id = daily.clinic_id)
GROUP BY clinic_id
"""
