"""One function per step of the report, each taking a session and the folder of the tables.

These are the entry points a scheduler or notebook calls: ``allocated_ledger(spark, root)``
returns the published allocated ledger of the tables under ``root``.  Each builds its own
``Report``; to compute several steps over one set of inputs, use ``Report`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .report import VIEWS, Report

# Steps that read the contribution ledger in several branches (windows, snapshots, earlier
# activity, latest tiers).  Their plans store the contribution ledger once
# instead of recomputing bill cleaning and allocation in every branch.
REUSING_LEDGER = frozenset({
    "trailing_snapshots", "retention_status", "tier_summary", "dashboard_history", "current_dashboard",
    "calendar_tier_dashboard", "approx_tier_customers_by_month", "city_tier_distribution",
    "lapsed_customers_by_tier", "channel_lifetime_value", "practice_margin_ranking",
    "billed_allocation_impact", "dashboard_restatement", "acquisition_tags", "channel_acquisition_cost",
})


def _step(name: str):
    def step(spark: SparkSession, root: str) -> DataFrame:
        return Report(spark, root, cut=name in REUSING_LEDGER).view(name)

    step.__name__ = step.__qualname__ = name
    step.__doc__ = f"The published frame of the step {name} over the tables under ``root``."
    return step


globals().update({name: _step(name) for name in VIEWS})
