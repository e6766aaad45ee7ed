"""Report parameters.

Every constant of the report is a field here, so a caller can run it for another period,
rate or blocklist without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Prospect ids of the billing system's internal test prospects, which the report leaves out:
# '00000000-0000-4000-8000-0000000000NN' for NN = 01 .. 0e (hexadecimal).
TEST_PROSPECTS = (
    "00000000-0000-4000-8000-000000000001", "00000000-0000-4000-8000-000000000002",
    "00000000-0000-4000-8000-000000000003", "00000000-0000-4000-8000-000000000004",
    "00000000-0000-4000-8000-000000000005", "00000000-0000-4000-8000-000000000006",
    "00000000-0000-4000-8000-000000000007", "00000000-0000-4000-8000-000000000008",
    "00000000-0000-4000-8000-000000000009", "00000000-0000-4000-8000-00000000000a",
    "00000000-0000-4000-8000-00000000000b", "00000000-0000-4000-8000-00000000000c",
    "00000000-0000-4000-8000-00000000000d", "00000000-0000-4000-8000-00000000000e",
)

# Value tiers, best first; the first matching rule wins.  Each rule is (tier, contribution test,
# least transactions, least monetised transactions) on the rolling totals; a contribution test is
# (">=", bound) or ("<", bound), and None means no condition on that total.
TIER_RULES = (
    ("PLATINUM", (">=", 1000), 4, 1),
    ("GOLD", (">=", 200), 2, 1),
    ("SILVER", (">=", 0), None, 1),
    ("COPPER", ("<", 0), None, 1),
    ("BASE HEAVY", None, 3, None),
    ("BASE MEDIUM", None, 2, None),
    ("BASE LIGHT", None, 1, None),
)
FALLBACK_TIER = "UNTAGGED"

# Bill components, each with its date column and the column its undated lines fall back to.
BILL_COMPONENTS = (
    ("opd", "opd_date", "original_opd_date"),
    ("ipd", "ipd_date", "original_ipd_date"),
    ("diag", "diag_date", "original_diag_date"),
    ("pharma", "pharma_date", None),
)


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the tier and retention report."""

    start: dt.date = dt.date(2025, 7, 1)
    as_of: dt.date = dt.date(2025, 12, 31)
    clinic_rate: str = "0.38"
    retail_share: int = 137
    retail_type: str = "retail"
    corporate_type: str = "corporate"
    billed_program: str = "billed"
    clinic_program: str = "clinic"
    marketplace_source: str = "marketplace"
    dental_speciality: str = "General Dentistry"
    dermatology_speciality: str = "General Dermatology"
    excluded_speciality: str = "Diabetes"
    blocklist: tuple = TEST_PROSPECTS
    countries: tuple = (1, 8, 15)
    window_months: int = 12
    live_status: str = "LIVE"
    #: Leave billed rates empty, as the report did when it still divided the month, not the amount.
    unmended_billed_rates: bool = False
    tier_rules: tuple = field(default=TIER_RULES)


DEFAULT = ReportParams()
