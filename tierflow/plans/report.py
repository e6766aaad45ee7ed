"""The tier and retention report as one lazily built plan.

``Report`` holds the input tables and the report parameters and builds every intermediate
frame once, on first use, from the operators.  Each public method returns a DataFrame in its
published shape (money as double), so the same object serves the whole batch job, a single
step of it, or one of the checks built beside it.

Little is computed until an action runs: only the small tables behind the allocation rates are stored
when they are first needed.  The contribution ledger, which several later steps read, is stored too
with ``cut``.  All go to the cluster's shared folder.
"""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, ReportParams
from ..operators import insights, ledger, quality, retention, revenue, speciality, tiers
from ..session import materialize
from ..sources.tables import Tables


def published(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Money columns (exact decimals inside the report) as doubles, the published type.

    Columns named in ``keep`` pass unchanged, as do all columns when ``keep`` is ``ALL``.
    """
    if keep == ALL:
        return df
    out = {f.name: F.col(f.name).cast("double") for f in df.schema.fields
           if isinstance(f.dataType, T.DecimalType) and f.name not in keep}
    return df.withColumns(out) if out else df


ALL = ("*",)


class Report:
    """All steps of the report over the tables under one folder (or given frames)."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 params: ReportParams = DEFAULT, tables: Tables | None = None,
                 cut: bool = False):
        self.spark = spark
        self.params = params
        self.tables = tables if tables is not None else Tables(spark, root)
        self._cut = cut

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._cut else df

    # ---- revenue -------------------------------------------------------------------------
    @cached_property
    def master(self) -> DataFrame:
        return revenue.clean_clinic_master(self.tables.clinic_master, self.params)

    @cached_property
    def bills(self) -> DataFrame:
        return revenue.clean_bills(self.tables.bills, self.params)

    @cached_property
    def lines(self) -> DataFrame:
        return revenue.bill_lines(self.bills)

    @cached_property
    def amounts(self) -> DataFrame:
        """The bill lines without bill numbers, which no sum needs and which cost a pass."""
        return revenue.bill_lines(revenue.parse_bills(revenue.bill_rows(self.tables.bills, self.params)))

    @cached_property
    def billed_revenue(self) -> DataFrame:
        return revenue.billed_monthly_revenue(self.amounts)

    @cached_property
    def payment_daily(self) -> DataFrame:
        return revenue.payment_daily_revenue(self.tables.payments, self.tables.appointments,
                                             self.params)

    @cached_property
    def invoice_daily(self) -> DataFrame:
        return revenue.invoice_daily_revenue(self.tables.invoices, self.tables.appointments,
                                             self.params)

    @cached_property
    def clinic_revenue(self) -> DataFrame:
        return revenue.clinic_monthly_revenue(self.payment_daily, self.invoice_daily,
                                              self.master, self.params)

    # ---- ledger --------------------------------------------------------------------------
    @cached_property
    def eligible(self) -> DataFrame:
        return ledger.eligible_transactions(self.tables.transactions, self.params)

    @cached_property
    def clinic_counts(self) -> DataFrame:
        return ledger.clinic_txn_counts(self.eligible, self.params)

    @cached_property
    def billed_counts(self) -> DataFrame:
        return ledger.billed_txn_counts(self.eligible, self.params)

    @cached_property
    def allocation_counts(self) -> DataFrame:
        """One row per group that shares revenue, stored: both programmes' rates read it."""
        return materialize(ledger.allocation_counts(self.eligible, self.params))

    @cached_property
    def clinic_rates(self) -> DataFrame:
        counts = self.allocation_counts.filter(F.col("program") == self.params.clinic_program)
        return ledger.clinic_allocation_rates(counts.drop("program", "relation_id"), self.clinic_revenue)

    @cached_property
    def billed_rates(self) -> DataFrame:
        counts = self.allocation_counts.filter(F.col("program") == self.params.billed_program)
        return ledger.billed_allocation_rates(counts.drop("program"), self.billed_revenue,
                                              self.tables.relations, self.params)

    @cached_property
    def allocated(self) -> DataFrame:
        return ledger.allocate_ledger(self.eligible, self.clinic_rates, self.billed_rates,
                                      self.params)

    @cached_property
    def moments(self) -> DataFrame:
        """The ledger's rows by customer and time alone, for steps that read them twice."""
        return self._keep(self.allocated.select("txn_id", "customer_id", "event_ts"))

    @cached_property
    def contribution(self) -> DataFrame:
        return self._keep(ledger.contribution_ledger(self.allocated, self.tables.unit_costs,
                                                     self.params))

    # ---- tiers and retention -------------------------------------------------------------
    @cached_property
    def monthly(self) -> DataFrame:
        return tiers.customer_monthly_metrics(self.contribution)

    def rolling(self, frame: str = "rows") -> DataFrame:
        return tiers.customer_rolling_metrics(self.monthly, self.params, frame)

    def monthly_tiers(self, frame: str = "rows") -> DataFrame:
        return tiers.customer_monthly_tiers(self.rolling(frame), self.params)

    def latest_tier(self, frame: str = "rows") -> DataFrame:
        return tiers.latest_customer_tier(self.monthly_tiers(frame))

    @cached_property
    def windows(self) -> DataFrame:
        return self._keep(retention.snapshot_windows(self.contribution, self.params))

    def snapshots(self, frame: str = "rows") -> DataFrame:
        return retention.trailing_snapshots(self.contribution, self.windows,
                                            self.latest_tier(frame))

    def status(self, frame: str = "rows") -> DataFrame:
        return retention.retention_status(self.snapshots(frame), self.contribution,
                                          self.windows, self.params)

    def summary(self, frame: str = "rows") -> DataFrame:
        return retention.tier_summary(self.status(frame))

    def summary_then(self) -> DataFrame:
        """The summary with the tier that customers held at the end of each target month."""
        held = tiers.tiers_held(self.contribution, self.windows, self.params)
        snapshots = retention.trailing_snapshots(self.contribution, self.windows, held)
        return retention.tier_summary(retention.retention_status(snapshots, self.contribution, self.windows, self.params))

    def dashboard(self, frame: str = "rows") -> DataFrame:
        return retention.current_dashboard(self.summary(frame))

    def before_mending(self) -> Report:
        """The same report with empty billed rates, sharing what these don't change."""
        other = Report(self.spark, params=dataclasses.replace(self.params, unmended_billed_rates=True),
                       tables=self.tables, cut=self._cut)
        other.eligible, other.allocation_counts, other.clinic_rates = self.eligible, self.allocation_counts, self.clinic_rates
        return other

    # ---- specialities --------------------------------------------------------------------
    @cached_property
    def held(self) -> DataFrame:
        return speciality.held_specialities(self.tables.doctors,
                                            self.tables.doctor_subspecialities,
                                            self.tables.subspecialities, self.params)

    @cached_property
    def popularity(self) -> DataFrame:
        return speciality.speciality_popularity(self.held)

    @cached_property
    def primary(self) -> DataFrame:
        return speciality.doctor_primary_speciality(self.held, self.popularity,
                                                    self.tables.subspecialities)

    @cached_property
    def directory(self) -> DataFrame:
        return speciality.doctor_directory(self.tables.doctors, self.tables.cities,
                                           self.primary, self.params)

    @cached_property
    def practice_spec(self) -> DataFrame:
        return speciality.practice_speciality(self.tables.relations, self.directory,
                                              self.params)

    @cached_property
    def backfilled(self) -> DataFrame:
        return speciality.speciality_backfill(self.eligible, self.practice_spec)

    # ---- published views -----------------------------------------------------------------
    def view(self, name: str) -> DataFrame:
        """The published frame of one step, by its name."""
        return published(VIEWS[name](self), KEEP_TYPES.get(name, ()))


VIEWS = {
    # cleaning and revenue
    "clean_clinic_master": lambda r: r.master,
    "clinic_master_conflicts": lambda r: revenue.clinic_master_conflicts(r.master),
    "clean_bills": lambda r: r.bills,
    "bills_quarantine": lambda r: revenue.bills_quarantine(r.tables.bills, r.params),
    "bill_lines": lambda r: r.lines,
    "billed_monthly_revenue": lambda r: r.billed_revenue,
    "refund_rate_by_practice": lambda r: revenue.refund_rate_by_practice(r.amounts),
    "payment_daily_revenue": lambda r: r.payment_daily,
    "invoice_daily_revenue": lambda r: r.invoice_daily,
    "clinic_monthly_revenue": lambda r: r.clinic_revenue,
    "unmatched_clinic_payments": lambda r: revenue.unmatched_clinic_payments(r.payment_daily,
                                                                             r.master),
    "appointment_source_mix": lambda r: revenue.appointment_source_mix(r.tables.payments,
                                                                       r.tables.appointments),
    # ledger
    "corporate_only_customers": lambda r: ledger.corporate_only_customers(r.tables.transactions,
                                                                          r.params),
    "eligible_transactions": lambda r: r.eligible,
    "program_routes": lambda r: ledger.program_routes(r.eligible, r.params),
    "clinic_txn_counts": lambda r: r.clinic_counts,
    "billed_txn_counts": lambda r: r.billed_counts,
    "clinic_allocation_rates": lambda r: r.clinic_rates,
    "billed_allocation_rates": lambda r: r.billed_rates,
    "allocated_ledger": lambda r: r.allocated,
    "unallocated_clinic_revenue": lambda r: ledger.unallocated_clinic_revenue(r.clinic_revenue,
                                                                              r.clinic_counts),
    "revenue_allocation_bridge": lambda r: ledger.revenue_allocation_bridge(
        r.billed_revenue, r.billed_rates, r.clinic_revenue, r.clinic_rates, r.tables.relations, r.params),
    "practice_relation_coverage": lambda r: ledger.practice_relation_coverage(
        r.billed_revenue, r.tables.relations, r.params),
    "relation_live_duplicates": lambda r: ledger.relation_live_duplicates(r.tables.relations,
                                                                          r.params),
    "unit_cost_parse": lambda r: ledger.parse_unit_costs(r.tables.unit_costs),
    "contribution_ledger": lambda r: r.contribution,
    "unit_cost_conflicts": lambda r: ledger.unit_cost_conflicts(r.tables.unit_costs, r.eligible, r.params),
    "unit_cost_coverage": lambda r: ledger.unit_cost_coverage(r.contribution),
    "mean_share_by_type": lambda r: ledger.mean_share_by(r.allocated, "txn_type"),
    "mean_share_by_program": lambda r: ledger.mean_share_by(r.allocated, "program"),
    "monthly_revenue_reconciliation": lambda r: insights.monthly_revenue_reconciliation(
        r.billed_revenue, r.clinic_revenue, r.allocated),
    # checks on the export
    "transactions_quarantine": lambda r: quality.transactions_quarantine(r.tables.transactions),
    "duplicate_transaction_report": lambda r: quality.duplicate_transaction_report(
        r.tables.transactions),
    "placeholder_customer_detection": lambda r: quality.placeholder_customer_detection(
        r.tables.transactions),
    "month_mismatch_report": lambda r: quality.month_mismatch_report(r.tables.transactions),
    "distinct_transactions": lambda r: quality.distinct_transactions(r.tables.transactions),
    "ledger_stats": lambda r: quality.ledger_stats(r.tables.transactions),
    "latest_month_rows": lambda r: quality.latest_month_rows(r.tables.transactions),
    # customers
    "acquisition_tags": lambda r: insights.acquisition_tags(r.moments),
    "customer_txn_sequence": lambda r: insights.customer_txn_sequence(r.eligible),
    "channel_acquisition_cost": lambda r: insights.channel_acquisition_cost(r.contribution),
    "channel_lifetime_value": lambda r: insights.channel_lifetime_value(r.contribution),
    "churn_risk_scores": lambda r: insights.churn_risk_scores(r.tables.transactions),
    "customer_value_forecast": lambda r: insights.customer_value_forecast(
        r.tables.transactions, quality.placeholder_customer_detection(r.tables.transactions)),
    "practice_margin_ranking": lambda r: insights.practice_margin_ranking(
        r.contribution, r.windows, r.practice_spec),
    "acquisition_cohort_retention": lambda r: insights.acquisition_cohort_retention(
        r.contribution),
    "customer_lifetime_summary": lambda r: insights.customer_lifetime_summary(r.contribution),
    "practice_monthly_contribution": lambda r: insights.practice_monthly_contribution(
        r.contribution),
    "speciality_monthly_gm": lambda r: insights.speciality_monthly_gm(r.contribution),
    "reactivated_customers": lambda r: insights.reactivated_customers(r.contribution),
    # tiers and retention
    "customer_monthly_metrics": lambda r: r.monthly.drop("last_txn"),
    "customer_rolling_metrics": lambda r: r.rolling().select(*ROLLING_COLUMNS),
    "customer_calendar_rolling_metrics": lambda r: r.rolling("calendar").select(
        *ROLLING_COLUMNS),
    "customer_monthly_tiers": lambda r: r.monthly_tiers().select("customer_id", "month", "tier"),
    "latest_customer_tier": lambda r: r.latest_tier(),
    "next_tier_gap": lambda r: tiers.next_tier_gap(r.monthly_tiers(), r.params),
    "tier_migration_matrix": lambda r: tiers.tier_migration_matrix(r.monthly_tiers()),
    "city_tier_distribution": lambda r: insights.city_tier_distribution(r.contribution,
                                                                        r.latest_tier()),
    "snapshot_windows": lambda r: r.windows,
    "trailing_snapshots": lambda r: r.snapshots(),
    "retention_status": lambda r: r.status(),
    "tier_summary": lambda r: r.summary(),
    "lapsed_customers_by_tier": lambda r: retention.lapsed_customers_by_tier(r._keep(r.snapshots())),
    "dashboard_history": lambda r: retention.dashboard_history(r.summary()),
    "current_dashboard": lambda r: r.dashboard(),
    "dashboard_restatement": lambda r: retention.dashboard_restatement(r.summary_then(), r.summary()),
    "billed_allocation_impact": lambda r: retention.dashboard_impact(r.dashboard(), r.before_mending().dashboard()),
    "calendar_tier_dashboard": lambda r: r.dashboard("calendar"),
    # specialities
    "speciality_popularity": lambda r: r.popularity,
    "doctor_primary_speciality": lambda r: r.primary,
    "doctor_directory": lambda r: r.directory,
    "practice_speciality": lambda r: r.practice_spec,
    "speciality_backfill": lambda r: r.backfilled,
    "speciality_backfill_as_of": lambda r: speciality.speciality_backfill_as_of(
        r.eligible, speciality.practice_speciality_by_month(r.tables.transactions, r.tables.relations, r.directory)),
    # approximate views for frequent trend checks
    "approx_monthly_active_customers": lambda r: insights.approx_distinct(
        r.tables.transactions.select(F.trunc("event_ts", "month").cast("date").alias("month"),
                                     "customer_id"),
        ["month"], "customer_id").withColumnRenamed("estimate", "customers"),
    "approx_share_quantiles_by_type": lambda r: insights.approx_share_quantiles(
        r.tables.transactions),
    "approx_distinct_patients_by_practice": lambda r: insights.approx_distinct(
        r.tables.bills, ["practice_id"], "patient_id").withColumnRenamed("estimate", "patients"),
    "approx_tier_customers_by_month": lambda r: insights.approx_distinct(
        r.snapshots(), ["month", "tier"], "customer_id").withColumnRenamed("estimate",
                                                                           "customers"),
}

# Steps that publish rows of the transaction export keep its money type (decimal(18,6)).
KEEP_TYPES = {"eligible_transactions": ALL, "distinct_transactions": ALL,
              "allocated_ledger": ("revenue",)}

ROLLING_COLUMNS = ("customer_id", "month", "contribution_12m", "txns_12m", "monetised_txns_12m")
