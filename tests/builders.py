"""Small hand-built inputs for edge-case tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revcycle.sources import schemas

CLAIM_DEFAULTS = dict(
    claim_id=None, member_id="MBR-1", provider_id="PRV-1", claim_type="Professional",
    service_date="2024-01-10", submit_date="2024-01-20", billed_amount=100.0,
    allowed_amount=80.0, paid_amount=0.0, member_liability=0.0, claim_status="PAID",
    denial_category=None, lob="MA", state="FL", load_timestamp=None,
)


def claims(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schemas.CLAIMS.fields]
    data = [tuple({**CLAIM_DEFAULTS, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.CLAIMS)


def providers(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = dict(provider_id=None, npi="1000000001", provider_name="Clinic", group_name="Group",
                specialty="PCP", provider_tier="tier_1", state="FL", is_network=True,
                contract_rate_pct=0.9)
    names = [f.name for f in schemas.PROVIDERS.fields]
    return spark.createDataFrame([tuple({**base, **r}[n] for n in names) for r in rows],
                                 schemas.PROVIDERS)


def appeals(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = dict(appeal_id=None, claim_id=None, appeal_level=1, appeal_date="2024-02-01",
                appeal_outcome="pending", reviewer_note=None)
    names = [f.name for f in schemas.APPEALS.fields]
    return spark.createDataFrame([tuple({**base, **r}[n] for n in names) for r in rows],
                                 schemas.APPEALS)


def denial_codes(spark: SparkSession) -> DataFrame:
    # Made-up codes for the tests.
    rows = [("prior_auth", "PA-1", "No approval on file", "correct_and_resubmit"),
            ("coding_error", "CE-1", "Codes in conflict", "correct_and_resubmit")]
    return spark.createDataFrame(rows, schemas.DENIAL_CODES)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
