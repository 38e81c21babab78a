"""Data-quality checks guarding the month-end refresh.

Each check returns one row ``(check, observed, status)`` with status PASS,
WARN or FAIL.  The claim checks fold into one aggregation pass where they
share an input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.dates import month_start
from revcycle.functions.measures import DENIED, PAID, count_status, sum_cents
from revcycle.functions.rounding import CENTS, cents, pct, round_exact

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
CHECK_SCHEMA = "check string, observed double, status string"


class QualityCheckFailed(RuntimeError):
    """A quality check failed; the refresh publishes nothing."""


class MissingTableError(RuntimeError):
    """A required source table does not exist."""


def dq_required_tables(spark: SparkSession, tables: dict[str, Callable[[], DataFrame] | None]
                       ) -> DataFrame:
    """Count each required table; a missing one stops the run with an error.

    `tables` maps a name to a loader, or to None when the table is absent;
    a loader that raises because its source is missing counts as absent.
    An empty table passes.
    """
    found: dict[str, DataFrame] = {}
    missing = []
    for name, load in tables.items():
        df = None
        if load is not None:
            try:
                df = load()
                df.schema  # resolves the source now, so a missing path fails here
            except Exception:  # a missing folder surfaces as an analysis error
                df = None
        if df is None:
            missing.append(name)
        else:
            found[name] = df
    if missing:
        raise MissingTableError(f"required table(s) missing: {', '.join(missing)}")
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(PASS).alias("status"))
        for name, df in found.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_duplicate_keys(claims: DataFrame, key: str = "claim_id") -> DataFrame:
    """Number of distinct non-NULL keys occurring in more than one row; any is a FAIL."""
    dup = (claims.filter(F.col(key).isNotNull()).groupBy(key).count()
           .filter(F.col("count") > 1))
    n = dup.agg(F.count(F.lit(1)).cast("double").alias("observed"))
    return n.select(F.lit("duplicate_claim_ids").alias("check"), "observed",
                    F.when(F.col("observed") > 0, FAIL).otherwise(PASS).alias("status"))


def _denial_rate_row(rate, lo: float, hi: float) -> list:
    return [F.lit("denial_rate_range").alias("check"), rate.alias("observed"),
            F.when(rate.isNotNull() & ((rate < lo) | (rate > hi)), WARN).otherwise(PASS)
            .alias("status")]


def dq_denial_rate_range(silver: DataFrame, month: str | dt.date = "2025-06", lo: float = 2,
                         hi: float = 20) -> DataFrame:
    """The month's denial rate (r2) outside [lo, hi] is a WARN; NULL and the bounds pass."""
    rows = silver.filter(F.col("service_month") == F.lit(month_start(month)))
    g = rows.agg(F.count(F.lit(1)).alias("_n"), count_status(DENIED).alias("_d"))
    rate = pct(F.col("_d"), F.col("_n"))
    return g.select(*_denial_rate_row(rate, lo, hi))


def dq_invalid_amounts(df: DataFrame) -> DataFrame:
    """Rows with NULL, zero or negative billed amount (copies counted); any is a FAIL."""
    bad = F.col("billed_amount").isNull() | (F.col("billed_amount") <= 0)
    g = df.agg(F.count(F.when(bad, True)).cast("double").alias("observed"))
    return g.select(F.lit("invalid_billed_amounts").alias("check"), "observed",
                    F.when(F.col("observed") > 0, FAIL).otherwise(PASS).alias("status"))


def dq_report(silver: DataFrame, month: str | dt.date = "2025-06", lo: float = 2,
              hi: float = 20) -> DataFrame:
    """The three claim checks in one result (duplicate keys, denial-rate range,
    invalid amounts).  The range and amount checks share one scan."""
    first = month_start(month)
    in_month = F.col("service_month") == F.lit(first)
    bad = F.col("billed_amount").isNull() | (F.col("billed_amount") <= 0)
    g = silver.agg(
        F.count(F.when(in_month, True)).alias("_n"),
        F.count(F.when(in_month & (F.col("claim_status") == DENIED), True)).alias("_d"),
        F.count(F.when(bad, True)).cast("double").alias("_bad"))
    rate = pct(F.col("_d"), F.col("_n"))
    range_row = g.select(*_denial_rate_row(rate, lo, hi))
    amounts = g.select(F.lit("invalid_billed_amounts").alias("check"),
                       F.col("_bad").alias("observed"),
                       F.when(F.col("_bad") > 0, FAIL).otherwise(PASS).alias("status"))
    return dq_duplicate_keys(silver).unionByName(range_row).unionByName(amounts)


def raise_on_failure(report: DataFrame) -> list:
    """Collect a check report (a few rows) and raise if any row is a FAIL."""
    rows = report.collect()
    failed = [r["check"] for r in rows if r["status"] == FAIL]
    if failed:
        raise QualityCheckFailed(f"quality checks failed: {', '.join(failed)}")
    return rows


def run_summary(silver: DataFrame, month: str | dt.date = "2025-06") -> DataFrame:
    """Per lob for one month: counts, billed and collected (r0) and denial rate."""
    rows = silver.filter(F.col("service_month") == F.lit(month_start(month)))
    g = rows.groupBy("lob").agg(
        F.count(F.lit(1)).alias("total_claims"), count_status(PAID).alias("paid_claims"),
        count_status(DENIED).alias("denied_claims"), sum_cents("billed_amount").alias("_b"),
        sum_cents("paid_amount").alias("_p"))
    return g.select(
        "lob", "total_claims", "paid_claims", "denied_claims",
        round_exact(F.col("_b"), 0).alias("total_billed"),
        round_exact(F.col("_p"), 0).alias("total_collected"),
        pct(F.col("denied_claims"), F.col("total_claims")).alias("denial_rate_pct"))


# Each reference: table, key column, the table that should hold the key, and the money a row carries.
REFERENCES = [
    ("claims", "provider_id", "providers", "billed_amount"),
    ("claims", "member_id", "members", "billed_amount"),
    ("claims", "denial_category", "denial_codes", "billed_amount"),
    ("claim_arrivals", "provider_id", "providers", "billed_amount"),
    ("claim_arrivals", "member_id", "members", "billed_amount"),
    ("claim_arrivals", "denial_category", "denial_codes", "billed_amount"),
    ("appeals", "claim_id", "claims", None),
    ("remittances", "claim_id", "claims", "paid_amount"),
    ("actual_lines", "cost_center_id", "budget_lines", "amount"),
    ("budget_splits", "line_id", "budget_lines", "split_amount"),
    ("entry_types", "entry_id", "actual_lines", None),
]


def key_counts(read: Callable[[str], DataFrame], references: list = REFERENCES) -> DataFrame:
    """Per reference and key: rows, their money, and whether the other table lacks the key.

    Rows and the other table's keys are added up together, in one aggregation
    and without a join: a key that very many rows share counts as one row, and
    a task holds each of its keys once.
    """
    parts = []
    for table, key, target, amount in references:
        money = cents(amount) if amount else F.lit(None).cast(CENTS)
        rows = read(table).select(F.col(key).alias("_key"), F.lit(1).alias("_n"), money.alias("_money"), F.lit(False).alias("_known"))
        known = read(target).select(F.col(key).alias("_key"), F.lit(0).alias("_n"), F.lit(None).cast(CENTS).alias("_money"),
                                    F.lit(True).alias("_known"))
        keys = rows.union(known).groupBy("_key").agg(
            F.sum("_n").alias("row_count"), F.sum("_money").cast("decimal(38,2)").alias("amount"), F.max("_known").alias("_known"))
        parts.append(keys.filter("row_count > 0").select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), F.lit(target).alias("refers_to"),
            F.col("_key").cast("string").alias("key"), "row_count", "amount",
            (F.col("_key").isNotNull() & ~F.col("_known")).alias("is_orphan"), F.lit(amount is not None).alias("has_amount")))
    return reduce(DataFrame.unionByName, parts)


def reference_integrity(keys: DataFrame, references: list = REFERENCES) -> DataFrame:
    """One row per reference: its rows, those without a key, and those whose key the other table lacks.

    `keys` comes from :func:`key_counts`.  A reference without any rows has a row too.
    """
    names = ["table_name", "key_column", "refers_to"]
    listed = keys.sparkSession.createDataFrame([(t, k, r, a is not None) for t, k, r, a in references],
                                               "table_name string, key_column string, refers_to string, _money boolean")
    orphan = F.col("is_orphan")
    found = keys.groupBy(*names).agg(
        F.sum("row_count").alias("row_count"), F.sum(F.when(F.col("key").isNull(), F.col("row_count"))).alias("null_keys"),
        F.sum(F.when(orphan, F.col("row_count"))).alias("orphan_rows"), F.count(F.when(orphan, 1)).alias("orphan_keys"),
        F.sum(F.when(orphan, F.col("amount"))).alias("_amount"))
    counts = ["row_count", "null_keys", "orphan_rows", "orphan_keys"]
    return listed.join(found, names, "left").select(
        *names, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.when(F.col("_money"), F.coalesce(round_exact(F.col("_amount"), 2), F.lit(0.0))).alias("orphan_amount"))
