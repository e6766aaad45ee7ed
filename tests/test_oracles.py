"""Each query with a SQL statement of its result gives the same rows as DuckDB running it."""

import pytest

from tierflow.operators import insights, ledger, quality, revenue, speciality
from tierflow.plans import queries as q

from .helpers import as_multiset, duckdb_rows, spark_rows

CASES = {
    "payment_daily_revenue": revenue.PAYMENT_DAILY_REVENUE_SQL,
    "invoice_daily_revenue": revenue.INVOICE_DAILY_REVENUE_SQL,
    "corporate_only_customers": ledger.CORPORATE_ONLY_CUSTOMERS_SQL,
    "clinic_txn_counts": ledger.CLINIC_TXN_COUNTS_SQL,
    "relation_live_duplicates": ledger.RELATION_LIVE_DUPLICATES_SQL,
    "unit_cost_parse": ledger.UNIT_COST_PARSE_SQL,
    "duplicate_transaction_report": quality.DUPLICATE_TRANSACTION_REPORT_SQL,
    "placeholder_customer_detection": quality.PLACEHOLDER_CUSTOMER_DETECTION_SQL,
    "month_mismatch_report": quality.MONTH_MISMATCH_REPORT_SQL,
    "eligible_transactions": ledger.ELIGIBLE_TRANSACTIONS_SQL,
    "billed_txn_counts": ledger.BILLED_TXN_COUNTS_SQL,
    "program_routes": ledger.PROGRAM_ROUTES_SQL,
    "latest_month_rows": quality.LATEST_MONTH_ROWS_SQL,
    "distinct_transactions": quality.DISTINCT_TRANSACTIONS_SQL,
    "appointment_source_mix": revenue.APPOINTMENT_SOURCE_MIX_SQL,
    "clean_clinic_master": revenue.CLEAN_CLINIC_MASTER_SQL,
    "clinic_master_conflicts": revenue.CLINIC_MASTER_CONFLICTS_SQL,
    "ledger_stats": quality.LEDGER_STATS_SQL,
    "customer_txn_sequence": insights.CUSTOMER_TXN_SEQUENCE_SQL,
    "speciality_popularity": speciality.SPECIALITY_POPULARITY_SQL,
    "doctor_primary_speciality": speciality.DOCTOR_PRIMARY_SPECIALITY_SQL,
    "doctor_directory": speciality.DOCTOR_DIRECTORY_SQL,
    "practice_speciality": speciality.PRACTICE_SPECIALITY_SQL,
    "unmatched_clinic_payments": revenue.UNMATCHED_CLINIC_PAYMENTS_SQL,
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    got = as_multiset(spark_rows(getattr(q, name)(spark, root)))
    want = as_multiset(duckdb_rows(root, CASES[name]))
    assert got == want
