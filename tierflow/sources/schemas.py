"""Declared schemas of the report's inputs.

Each raw table is read with its schema instead of inferred types, so a type change in an export
fails at the read rather than deep inside the report.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY_IN = T.DecimalType(18, 6)


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
          "double": T.DoubleType(), "boolean": T.BooleanType()}


def parse_columns(spec: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' text; types are those of ``_TYPES`` and
    ``decimal(p,s)``.  Works without a running session, so schemas can be module constants."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, kind = part.split(None, 1)
        kind = kind.strip().lower()
        decimal = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind)
        dtype = T.DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _TYPES[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


_schema = parse_columns


SCHEMAS: dict[str, T.StructType] = {
    "transactions": _schema(
        "txn_id bigint, event_ts timestamp_ntz, txn_type string, practice_id bigint, "
        "relation_id bigint, is_monetisable int, city string, customer_id bigint, program string, "
        "is_monetised int, speciality string, channel string, platform string, search_type string, "
        "revenue decimal(18,6), month date, share decimal(18,6)"),
    "bills": _schema(
        "prospect_id string, activity_id bigint, patient_id bigint, practice_id bigint, "
        "doctor_id bigint, ipd_date string, opd_date string, diag_date string, pharma_date string, "
        "original_opd_date string, original_ipd_date string, original_diag_date string, "
        "refund_date string, opd_share decimal(18,6), ipd_share decimal(18,6), "
        "diag_share decimal(18,6), pharma_share decimal(18,6), ipd_refund decimal(18,6), "
        "opd_refund decimal(18,6), diag_refund decimal(18,6)"),
    "appointments": _schema("appointment_id bigint, source string, booked_at timestamp_ntz"),
    "payments": _schema(
        "payment_id bigint, clinic_id bigint, appointment_id bigint, bill_date date, "
        "amount decimal(18,6), is_cancelled int, is_refund int"),
    "invoices": _schema(
        "invoice_line_id bigint, clinic_id bigint, appointment_id bigint, bill_date date, "
        "amount decimal(18,6), is_cancelled int, line_type string"),
    "clinic_master": _schema(
        "clinic_id string, practice_id string, speciality string, clinic_name string, "
        "city string, onboarded_on string"),
    "relations": _schema("relation_id bigint, practice_id bigint, doctor_id bigint, status string"),
    "doctors": _schema("doctor_id bigint, city_id bigint, slug string"),
    "cities": _schema("city_id bigint, city string, country_id bigint"),
    "doctor_subspecialities": _schema("doctor_id bigint, subspeciality_id bigint, status string"),
    "subspecialities": _schema(
        "subspeciality_id bigint, subspeciality string, status string, speciality_id bigint, "
        "speciality string, speciality_status string, keyword string"),
    "unit_costs": _schema("txn_type string, channel string, unit_cost string"),
}

TRANSACTION_COLUMNS = tuple(SCHEMAS["transactions"].fieldNames())
