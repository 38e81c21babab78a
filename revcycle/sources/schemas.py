"""Declared schemas of the raw feeds and the bronze tables.

Raw dates stay strings in bronze; only silver converts them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, B, TS, DT = StringType(), DoubleType(), LongType(), BooleanType(), TimestampType(), DateType()

CLAIMS = _schema(
    ("claim_id", S), ("member_id", S), ("provider_id", S), ("claim_type", S),
    ("service_date", S), ("submit_date", S), ("billed_amount", D), ("allowed_amount", D),
    ("paid_amount", D), ("member_liability", D), ("claim_status", S), ("denial_category", S),
    ("lob", S), ("state", S), ("load_timestamp", TS),
)

CLAIM_ARRIVALS = StructType(CLAIMS.fields + [StructField("file_name", S, True),
                                             StructField("arrived_at", TS, True)])

MEMBERS = _schema(
    ("member_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", S), ("gender", S),
    ("state", S), ("lob", S), ("plan_type", S), ("enrollment_date", S), ("is_active", B),
    ("created_at", TS),
)

PROVIDERS = _schema(
    ("provider_id", S), ("npi", S), ("provider_name", S), ("group_name", S), ("specialty", S),
    ("provider_tier", S), ("state", S), ("is_network", B), ("contract_rate_pct", D),
)

APPEALS = _schema(
    ("appeal_id", L), ("claim_id", S), ("appeal_level", L), ("appeal_date", S),
    ("appeal_outcome", S), ("reviewer_note", S),
)

DENIAL_CODES = _schema(
    ("denial_category", S), ("carc_code", S), ("denial_description", S), ("recommended_action", S),
)

BUDGET_LINES = _schema(
    ("line_id", L), ("period", S), ("department", S), ("cost_center_id", L), ("line_type", S),
    ("budget_amount", D),
)

ACTUAL_LINES = _schema(
    ("entry_id", L), ("cost_center_id", L), ("department", S), ("period", S), ("posting_date", DT),
    ("amount", D), ("memo", S),
)

REMITTANCES = _schema(("remit_id", L), ("claim_id", S), ("payer_id", L), ("paid_at", TS), ("paid_amount", D))

BUDGET_SPLITS = _schema(("split_id", L), ("line_id", L), ("expense_type", S), ("split_amount", D))

ENTRY_TYPES = _schema(("entry_id", L), ("expense_type", S))

RAW = {
    "claims": CLAIMS,
    "claim_arrivals": CLAIM_ARRIVALS,
    "members": MEMBERS,
    "providers": PROVIDERS,
    "appeals": APPEALS,
    "denial_codes": DENIAL_CODES,
    "budget_lines": BUDGET_LINES,
    "actual_lines": ACTUAL_LINES,
    "remittances": REMITTANCES,
    "budget_splits": BUDGET_SPLITS,
    "entry_types": ENTRY_TYPES,
}

# The cleaned silver claims table: bronze columns, provider attributes, typed dates.
SILVER_CLAIMS = StructType(CLAIMS.fields + _schema(
    ("provider_tier", S), ("specialty", S), ("is_network", B), ("service_date_dt", DT),
    ("submit_date_dt", DT), ("service_month", DT), ("days_to_submit", L),
    ("silver_load_ts", TS)).fields)

SILVER_COLUMNS = [f.name for f in SILVER_CLAIMS.fields]
