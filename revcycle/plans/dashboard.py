"""Dashboard datasets and the widget-side operations on them.

The five datasets are plain DataFrames; filters and chart roll-ups work on a
dataset's output, and rates are recomputed from additive parts rather than
averaged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.dates import to_date
from revcycle.functions.measures import DENIED, PAID, bucket_sort, count_if, count_status, sum_cents
from revcycle.functions.rounding import SCORE, fixed, mean, pct, round_exact
from revcycle.plans.finance import budget_status_monthly
from revcycle.plans.trends import _kpi_window, _rolling_mean


def ds_claims_trend(silver: DataFrame, start: str | dt.date = "2024-01-01") -> DataFrame:
    """Per service month and lob from `start`: counts, amounts, denial and collection rates."""
    g = silver.filter(F.col("service_month") >= F.lit(to_date(start))).groupBy(
        "service_month", "lob").agg(
        F.count(F.lit(1)).alias("total_claims"), count_status(DENIED).alias("denied_claims"),
        count_status(PAID).alias("paid_claims"), sum_cents("billed_amount").alias("_billed"),
        sum_cents("paid_amount").alias("_paid"))
    return g.select(
        "service_month", "lob", "total_claims", "denied_claims", "paid_claims",
        round_exact(F.col("_billed"), 0).alias("total_billed"),
        round_exact(F.col("_paid"), 0).alias("total_collected"),
        pct(F.col("denied_claims"), F.col("total_claims")).alias("denial_rate_pct"),
        pct(F.col("_paid"), F.col("_billed"), 2, scale=2).alias("collection_rate_pct"))


def ds_ar_aging(ar: DataFrame) -> DataFrame:
    """Per bucket and lob: counts, balance, mean score and days, bucket order and
    the bucket's share of the lob's (unrounded) balance."""
    g = ar.groupBy("aging_bucket", "lob").agg(
        F.count(F.lit(1)).alias("record_count"), sum_cents("balance_amount").alias("_balance"),
        F.sum(F.col("recovery_score").cast(SCORE)).alias("_score"),
        F.sum("days_outstanding").alias("_days"))
    g = g.withColumn("_lob_balance", F.sum("_balance").over(Window.partitionBy("lob")))
    return g.select(
        "aging_bucket", "lob", "record_count",
        round_exact(F.col("_balance"), 0).alias("total_balance"),
        mean(F.col("_score"), F.col("record_count"), 4, scale=4).alias("avg_recovery_score"),
        mean(F.col("_days"), F.col("record_count"), 1).alias("avg_days_outstanding"),
        bucket_sort("aging_bucket").alias("bucket_sort"),
        pct(F.col("_balance"), F.col("_lob_balance"), 2, scale=2).alias("pct_of_lob"))


def ds_budget_variance(budget: DataFrame, year: int = 2024, tolerance: float = 5) -> DataFrame:
    """One year's monthly budget status per department, with plain labels."""
    rows = budget.filter(F.col("year") == year)
    out = budget_status_monthly(rows, tolerance, ("Over Budget", "Under Budget", "On Track"))
    return out.orderBy("department", "period")


def ds_denial_breakdown(denials: DataFrame) -> DataFrame:
    """Per category, code, description, lob and state: denials, amounts, appeals, win rate."""
    keys = ["denial_category", "carc_code", "denial_description", "lob", "state"]
    g = denials.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("denial_count"), sum_cents("denial_amount").alias("_amount"),
        count_if(F.col("is_appealed")).alias("appealed_count"),
        count_if(F.col("appeal_outcome") == "approved").alias("_approved"))
    return g.select(
        *keys, "denial_count",
        round_exact(F.col("_amount"), 0).alias("total_denied_amount"),
        mean(F.col("_amount"), F.col("denial_count"), 2, scale=2).alias("avg_denied_amount"),
        "appealed_count",
        pct(F.col("_approved"), F.col("appealed_count")).alias("appeal_win_rate_pct"))


def ds_kpi_trend(kpi: DataFrame, rows: int = 7) -> DataFrame:
    """Every daily KPI column plus `rows`-row rolling means of both rates (r4)
    and of days in receivables (r1)."""
    w = _kpi_window(rows)
    return kpi.select(
        *kpi.columns,
        _rolling_mean("denial_rate", w, 4, 4).alias("rolling_7d_denial_rate"),
        _rolling_mean("collection_rate", w, 4, 4).alias("rolling_7d_collection_rate"),
        _rolling_mean("avg_days_in_ar", w, 1, 1).alias("rolling_7d_days_in_ar"))


def dashboard_filter(ds: DataFrame, date_col: str | None = None,
                     start: str | dt.date | None = None, end: str | dt.date | None = None,
                     selections: dict[str, list] | None = None) -> DataFrame:
    """Apply a dashboard's inclusive date range and dropdown selections to a dataset.

    A selection applies only when the dataset has that column; NULL never
    matches a selection.
    """
    out = ds
    if date_col is not None and date_col in ds.columns:
        if start is not None:
            out = out.filter(F.col(date_col) >= F.lit(to_date(start)))
        if end is not None:
            out = out.filter(F.col(date_col) <= F.lit(to_date(end)))
    for col, values in (selections or {}).items():
        if col in ds.columns:
            out = out.filter(F.col(col).isin(*values))
    return out


def widget_series(ds: DataFrame, x: str, series: str | None, values: list[str],
                  rates: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Roll a dataset up to a chart's axes by summing additive `values`.

    Each entry of `rates` (name -> (part, whole)) is recomputed as
    ``r2(100 * sum(part) / sum(whole))``, never averaged.  Money columns of
    the dataset are already rounded and are summed exactly as cents.
    """
    keys = [x] + ([series] if series else [])
    types = dict(ds.dtypes)
    aggs = []
    for v in values:
        if types[v] == "double":
            aggs.append(F.sum(fixed(v, 2)).cast("double").alias(v))
        else:
            aggs.append(F.sum(v).cast("bigint").alias(v))
    out = ds.groupBy(*keys).agg(*aggs)
    for name, (part, whole) in (rates or {}).items():
        out = out.withColumn(name, pct(F.col(part), F.col(whole)))
    return out


def kpi_threshold_flags(ds: DataFrame, target: float = 0.90, alert: float = 0.88) -> DataFrame:
    """Days whose rolling collection rate is below the target or the alert line."""
    v = fixed("rolling_7d_collection_rate", 4)
    return ds.select(
        "kpi_date", "rolling_7d_collection_rate",
        (v < F.lit(str(target)).cast("decimal(24,4)")).alias("below_target"),
        (v < F.lit(str(alert)).cast("decimal(24,4)")).alias("below_alert"))
