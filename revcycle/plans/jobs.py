"""Runnable jobs: each takes a Spark session and the folder holding the raw
feeds (``<data_dir>/<table>.parquet``) and returns its result as a DataFrame.

Reports build silver claims (and the gold tables they need) from the raw
feeds in the same plan, so a job's work grows with its inputs.  Jobs that
write tables put them in a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.dates import utc
from revcycle.operators import changes, medallion
from revcycle.plans import claims, dashboard, finance, metrics, payments, quality, refresh, trends
from revcycle.session import new_run_dir
from revcycle.sources import schemas, storage
from revcycle.sources.tables import RawTables, raw_path
from revcycle.streaming import file_log

DEFAULT_FILL_TS = utc("2025-01-01 00:00:00")
DEFAULT_AS_OF_TS = utc("2025-03-31 23:59:59.999999")


class Inputs:
    """Raw feeds of one folder and the silver and gold frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)

    @cached_property
    def silver(self) -> DataFrame:
        return medallion.silver_claims(self.raw.claims, self.raw.providers)

    @cached_property
    def denials(self) -> DataFrame:
        return medallion.silver_denials(self.silver, self.raw.appeals, self.raw.denial_codes)

    @cached_property
    def ar(self) -> DataFrame:
        return medallion.ar_aging(self.silver)

    @cached_property
    def kpi(self) -> DataFrame:
        return medallion.kpi_daily(self.silver, self.ar)

    @cached_property
    def budget(self) -> DataFrame:
        return medallion.budget_actuals(self.raw.budget_lines, self.raw.actual_lines)

    @cached_property
    def metric_tables(self) -> metrics.MetricTables:
        return metrics.MetricTables(self.ar, self.silver, self.denials, self.raw.providers)


# --- bronze, silver and gold builds -----------------------------------------

def bronze_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load members, providers and claims into bronze as received; row counts."""
    return refresh.bronze_load(spark, RawTables(spark, data_dir), root or new_run_dir(spark, "bronze"))


def member_plan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's plan type derived from the line of business."""
    return medallion.member_plan_type(RawTables(spark, data_dir).members)


def _write_build(spark: SparkSession, df: DataFrame, name: str,
                 partition_by: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Write a table under `root`, where it replaces an earlier build, or in a folder of its own."""
    return storage.write_and_read_back(spark, df, f"{root or new_run_dir(spark, name)}/{name}", partition_by)


def silver_claims_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write silver claims (partitioned by service month) and return it."""
    return _write_build(spark, Inputs(spark, data_dir).silver, "silver_claims", ["service_month"], root=root)


def silver_denials_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write silver denials and return it."""
    return _write_build(spark, Inputs(spark, data_dir).denials, "silver_denials", root=root)


def ar_aging_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the receivables aging table as of 2025-07-31 and return it."""
    return _write_build(spark, Inputs(spark, data_dir).ar, "gold_ar_aging", root=root)


def budget_actuals_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write budget against actuals per period and department and return it."""
    return _write_build(spark, Inputs(spark, data_dir).budget, "gold_budget_actuals", root=root)


def kpi_daily_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the daily KPI table and return it."""
    return _write_build(spark, Inputs(spark, data_dir).kpi, "gold_kpi_daily", root=root)


def kpi_month_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly KPI row of 2025-06."""
    return medallion.kpi_month_row(Inputs(spark, data_dir).silver, "2025-06")


def mask_member_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with birth dates masked (caller not allowed)."""
    return medallion.mask_columns(RawTables(spark, data_dir).members, ["date_of_birth"],
                                  allowed=False)


def gold_rebuild(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild silver and all gold tables in one run; row counts per table."""
    return refresh.gold_rebuild(spark, RawTables(spark, data_dir), root or new_run_dir(spark, "gold"))


# --- claim, denial and provider summaries -----------------------------------

def claims_member_preview(spark, data_dir):
    """First `n` claims by id with the member's full name (first, space, last)."""
    i = Inputs(spark, data_dir)
    return claims.claims_member_preview(i.silver, i.raw.members)


def claims_by_status(spark, data_dir):
    """Per status: count, billed and paid totals and mean billed, largest first."""
    return claims.claims_by_status(Inputs(spark, data_dir).silver)


def overall_rates(spark, data_dir):
    """Portfolio totals in exactly one row."""
    return claims.overall_rates(Inputs(spark, data_dir).silver)


def monthly_volume(spark, data_dir):
    """Per service month: volume, denials, billed and collected, denial rate."""
    return claims.monthly_volume(Inputs(spark, data_dir).silver)


def top_providers_billed(spark, data_dir):
    """The `n` providers with the largest rounded billed total (ties by id)."""
    i = Inputs(spark, data_dir)
    return claims.top_providers_billed(i.silver, i.raw.providers)


def specialty_denials(spark, data_dir):
    """Per provider specialty: volume, denial rate, billed and collection rate."""
    i = Inputs(spark, data_dir)
    return claims.specialty_denials(i.silver, i.raw.providers)


def lob_summary(spark, data_dir):
    """Per line of business: claims, denials, billed, paid, denial and collection rates."""
    return claims.lob_summary(Inputs(spark, data_dir).silver)


def state_financials(spark, data_dir):
    """Per claim state: billed, paid, member liability, uncollected and collection rate."""
    return claims.state_financials(Inputs(spark, data_dir).silver)


def denial_category_summary(spark, data_dir):
    """Per category and reason code: denials, amounts, appeal rate and win rate."""
    return claims.denial_category_summary(Inputs(spark, data_dir).denials)


def appeal_turnaround(spark, data_dir):
    """Per denial category: appeals filed, mean days from denial to the deciding
    appeal, the share filed within 30 days and the share approved."""
    return claims.appeal_turnaround(Inputs(spark, data_dir).denials)


def denial_heatmap(spark, data_dir):
    """Per state and category, in long form: denial count, total and mean amount."""
    return claims.denial_heatmap(Inputs(spark, data_dir).denials)


def monthly_revenue_by_lob(spark, data_dir):
    """Per lob and month from `start`: billed, collected, revenue gap and collection rate."""
    return claims.monthly_revenue_by_lob(Inputs(spark, data_dir).silver)


def top_members_billed(spark, data_dir):
    """The `n` members with the largest billed total, with state, plan and lob."""
    i = Inputs(spark, data_dir)
    return claims.top_members_billed(i.silver, i.raw.members)


def providers_by_specialty(spark, data_dir):
    """Per specialty: providers, in- and out-of-network counts, in-network share (r1)."""
    return claims.providers_by_specialty(RawTables(spark, data_dir).providers)


def days_to_submit_by_type(spark, data_dir):
    """Submission lag of PAID claims per type; flags types whose mean lag exceeds
    `risk_days`."""
    return claims.days_to_submit_by_type(Inputs(spark, data_dir).silver)


def top_denial_category_by_lob(spark, data_dir):
    """Most frequent denial category in each lob; tied categories all kept."""
    return claims.top_denial_category_by_lob(Inputs(spark, data_dir).silver)


def oon_rate_by_state(spark, data_dir):
    """Per claim state: claims served out of network and their share (r2)."""
    i = Inputs(spark, data_dir)
    return claims.oon_rate_by_state(i.silver, i.raw.providers)


def provider_write_off(spark, data_dir):
    """Providers with the highest share of recent claims denied and never appealed."""
    i = Inputs(spark, data_dir)
    return claims.provider_write_off(i.silver, i.raw.providers, i.denials)


# --- trends and rankings ------------------------------------------------------

def denial_trend_rolling(spark, data_dir):
    """Monthly denial rate (r4) per lob with change, 3-row mean, deviation and alert."""
    return trends.denial_trend_rolling(Inputs(spark, data_dir).silver)


def denial_spikes(spark, data_dir):
    """Only the spike months of the rolling trend, largest deviation first."""
    return trends.denial_spikes(Inputs(spark, data_dir).silver)


def denial_mom(spark, data_dir):
    """Monthly denial rate (r4) per lob against the previous month."""
    return trends.denial_mom(Inputs(spark, data_dir).silver)


def ytd_collections(spark, data_dir):
    """PAID claims per lob and month with year-to-date running totals of the rounded sums."""
    return trends.ytd_collections(Inputs(spark, data_dir).silver)


def kpi_rolling_7d(spark, data_dir):
    """Daily denial and collection fractions with `rows`-row rolling means (r4)."""
    return trends.kpi_rolling_7d(Inputs(spark, data_dir).kpi)


def collection_breach_months(spark, data_dir):
    """Per month, from each day's unrounded `rows`-row rolling collection mean: its monthly
    average and minimum as % (r2), days below `threshold` and a status."""
    return trends.collection_breach_months(Inputs(spark, data_dir).kpi)


def collection_trend_mom(spark, data_dir):
    """Monthly collection rate (r4) of one lob against the previous month."""
    return trends.collection_trend_mom(Inputs(spark, data_dir).silver)


def collection_yoy(spark, data_dir):
    """Monthly collection rate of one lob beside the same month one year earlier."""
    return trends.collection_yoy(Inputs(spark, data_dir).silver)


def provider_scorecard(spark, data_dir):
    """Rank providers within their specialty on denial rate, collection rate and volume;
    tier them and keep those with percentile at most `top`."""
    i = Inputs(spark, data_dir)
    return trends.provider_scorecard(i.silver, i.raw.providers)


def scorecard_oon_vs_specialty(spark, data_dir):
    """Out-of-network top performers with their denial rate against the specialty mean."""
    i = Inputs(spark, data_dir)
    return trends.scorecard_oon_vs_specialty(i.silver, i.raw.providers)


def provider_rank_in_state(spark, data_dir):
    """Providers with the highest denial rates in each claim state (ties at the cut kept)."""
    i = Inputs(spark, data_dir)
    return trends.provider_rank_in_state(i.silver, i.raw.providers)


def provider_peer_deviation(spark, data_dir):
    """Each provider's denial rate in a state against its state and specialty peers."""
    i = Inputs(spark, data_dir)
    return trends.provider_peer_deviation(i.silver, i.raw.providers)


def provider_scorecard_yoy(spark, data_dir):
    """Composite scores of two years side by side with denial rates and a trend."""
    i = Inputs(spark, data_dir)
    return trends.provider_scorecard_yoy(i.silver, i.raw.providers)


# --- receivables and budget ---------------------------------------------------

def ar_bucket_share(spark, data_dir):
    """Per bucket and lob: counts, balances, mean score and days, and the lob's share of the
    bucket's (rounded) balance."""
    return finance.ar_bucket_share(Inputs(spark, data_dir).ar)


def ar_at_risk(spark, data_dir):
    """Old, unlikely-to-recover receivables per state, lob and specialty with large
    exposure."""
    i = Inputs(spark, data_dir)
    return finance.ar_at_risk(i.ar, i.raw.providers)


def ar_critical_by_state(spark, data_dir):
    """Per claim state: receivables at risk and the critical subset with its balance."""
    i = Inputs(spark, data_dir)
    return finance.ar_critical_by_state(i.ar, i.silver, i.raw.providers)


def ar_recovery_waterfall(spark, data_dir):
    """Expected collections and write-offs per bucket and lob, with cumulative recovery in
    bucket order within each lob."""
    return finance.ar_recovery_waterfall(Inputs(spark, data_dir).ar)


def ar_writeoff_concentration(spark, data_dir):
    """Share of expected write-off sitting in the oldest bucket, per lob."""
    return finance.ar_writeoff_concentration(Inputs(spark, data_dir).ar)


def ar_high_risk_by_state(spark, data_dir):
    """Count per state of oldest-bucket receivables above `min_balance` scoring below
    `max_score`."""
    return finance.ar_high_risk_by_state(Inputs(spark, data_dir).ar)


def ar_at_risk_by_provider(spark, data_dir):
    """Providers with the largest oldest-bucket, low-score balances."""
    i = Inputs(spark, data_dir)
    return finance.ar_at_risk_by_provider(i.ar, i.raw.providers)


def ar_claim_join(spark, data_dir):
    """First `n` receivables by id with their claim's status, lob and amounts."""
    i = Inputs(spark, data_dir)
    return finance.ar_claim_join(i.ar, i.silver)


def ar_claim_denial_join(spark, data_dir):
    """First `n` receivables by id with claim status and, when denied, the denial details."""
    i = Inputs(spark, data_dir)
    return finance.ar_claim_denial_join(i.ar, i.silver, i.denials)


def budget_status_monthly(spark, data_dir):
    """Monthly budget, actuals and variance (r0) per department with a status label."""
    return finance.budget_status_monthly(Inputs(spark, data_dir).budget)


def budget_ytd(spark, data_dir):
    """Year-to-date budget, actuals and variance per department."""
    return finance.budget_ytd(Inputs(spark, data_dir).budget)


def budget_chronic_overspend(spark, data_dir):
    """Departments over budget by more than `tolerance` % in at least `min_months` months."""
    return finance.budget_chronic_overspend(Inputs(spark, data_dir).budget)


# --- metric layer -------------------------------------------------------------

def metric_base(spark, data_dir):
    """Receivable rows left-joined to their claim, denial and the claim's provider."""
    return metrics.metric_base(Inputs(spark, data_dir).metric_tables)


def metric_query(spark, data_dir):
    """All eleven measures per aging bucket and line of business."""
    return metrics.metric_query(metrics.rcm_finance(), Inputs(spark, data_dir).metric_tables,
                                ["aging_bucket", "lob"], metrics.ALL_MEASURES)


def mv_by_lob(spark, data_dir):
    """Per lob: denial rate, collection rate, receivable balance and record count."""
    return metrics.mv_by_lob(Inputs(spark, data_dir).metric_tables)


def mv_aging(spark, data_dir):
    """Per bucket and lob: records, balance, mean days, mean score, net recoverable."""
    return metrics.mv_aging(Inputs(spark, data_dir).metric_tables)


def mv_appeals(spark, data_dir):
    """Per denial category and reason code: records, denial, appeal and approval rates,
    balance."""
    return metrics.mv_appeals(Inputs(spark, data_dir).metric_tables)


def mv_monthly(spark, data_dir):
    """Per service month from `start`: both rates, balance and record count."""
    return metrics.mv_monthly(Inputs(spark, data_dir).metric_tables)


def mv_state_recovery(spark, data_dir):
    """Per receivable state: balance, net recoverable and their ratio as % (r1)."""
    return metrics.mv_state_recovery(Inputs(spark, data_dir).metric_tables)


def mv_high_value_risk(spark, data_dir):
    """Records and balance split by the high-value-risk flag added to the view."""
    return metrics.mv_high_value_risk(Inputs(spark, data_dir).metric_tables)


def mv_recoverable_check(spark, data_dir):
    """Per bucket: the net recoverable measure beside the same sum taken straight from AR."""
    return metrics.mv_recoverable_check(Inputs(spark, data_dir).metric_tables)


def mv_recovery_by_bucket(spark, data_dir):
    """Per bucket and lob: net recoverable, balance and recovery % (r2)."""
    return metrics.mv_recovery_by_bucket(Inputs(spark, data_dir).metric_tables)


def mv_state_lob_year(spark, data_dir):
    """Per state and lob for one service year (a filter, not a grouping column)."""
    return metrics.mv_state_lob_year(Inputs(spark, data_dir).metric_tables)


def mv_point_lookup(spark, data_dir):
    """Receivable balance of one lob in one bucket: exactly one row."""
    return metrics.mv_point_lookup(Inputs(spark, data_dir).metric_tables)


def mv_prior_auth_by_state(spark, data_dir):
    """Claims-rooted: prior-authorization denials as a share of all claims per state."""
    return metrics.mv_prior_auth_by_state(Inputs(spark, data_dir).metric_tables)


def mv_aging_trend(spark, data_dir):
    """Balance per service month and bucket for one lob over the last `months` months."""
    return metrics.mv_aging_trend(Inputs(spark, data_dir).metric_tables)


def mv_lob_collection_compare(spark, data_dir):
    """Claims-rooted: monthly collection rate of the given lobs side by side."""
    return metrics.mv_lob_collection_compare(Inputs(spark, data_dir).metric_tables)


# --- dashboard ------------------------------------------------------------------

def ds_claims_trend(spark, data_dir):
    """Per service month and lob from `start`: counts, amounts, denial and collection rates."""
    return dashboard.ds_claims_trend(Inputs(spark, data_dir).silver)


def ds_ar_aging(spark, data_dir):
    """Per bucket and lob: counts, balance, mean score and days, bucket order and the
    bucket's share of the lob's (unrounded) balance."""
    return dashboard.ds_ar_aging(Inputs(spark, data_dir).ar)


def ds_budget_variance(spark, data_dir):
    """One year's monthly budget status per department, with plain labels."""
    return dashboard.ds_budget_variance(Inputs(spark, data_dir).budget)


def ds_denial_breakdown(spark, data_dir):
    """Per category, code, description, lob and state: denials, amounts, appeals, win rate."""
    return dashboard.ds_denial_breakdown(Inputs(spark, data_dir).denials)


def ds_kpi_trend(spark, data_dir):
    """Every daily KPI column plus `rows`-row rolling means of both rates (r4) and of days
    in receivables (r1)."""
    return dashboard.ds_kpi_trend(Inputs(spark, data_dir).kpi)


def dashboard_filter(spark, data_dir):
    """The claims trend for March-August 2024, lobs MA and MCD (a department
    selection is ignored because the dataset has no such column)."""
    ds = dashboard.ds_claims_trend(Inputs(spark, data_dir).silver)
    return dashboard.dashboard_filter(ds, "service_month", "2024-03-01", "2024-08-01",
                                      {"lob": ["MA", "MCD"], "department": ["Finance"]})


def widget_series(spark, data_dir):
    """Denial count, appeals and amount by category and lob, with the appeal rate."""
    ds = dashboard.ds_denial_breakdown(Inputs(spark, data_dir).denials)
    return dashboard.widget_series(ds, "denial_category", "lob",
                                   ["denial_count", "appealed_count", "total_denied_amount"],
                                   {"appeal_rate_pct": ("appealed_count", "denial_count")})


def kpi_threshold_flags(spark, data_dir):
    """Days whose rolling collection rate is below the target or the alert line."""
    return dashboard.kpi_threshold_flags(dashboard.ds_kpi_trend(Inputs(spark, data_dir).kpi))


def dashboard_refresh(spark, data_dir, root=None):
    """Rebuild the gold state once, then write all five dashboard datasets from it."""
    return refresh.dashboard_refresh(spark, RawTables(spark, data_dir),
                                     root or new_run_dir(spark, "dashboard"))


# --- quality checks and the month-end job -----------------------------------------

def dq_required_tables(spark, data_dir):
    """Count each required table; a missing one stops the run with an error."""
    raw = RawTables(spark, data_dir)
    return quality.dq_required_tables(spark, {n: (lambda n=n: raw.read(n))
                                              for n in ("claims", "members", "providers")})


def dq_duplicate_keys(spark, data_dir):
    """Number of distinct non-NULL keys occurring in more than one row; any is a FAIL."""
    return quality.dq_duplicate_keys(RawTables(spark, data_dir).claims)


def dq_denial_rate_range(spark, data_dir):
    """The month's denial rate (r2) outside [lo, hi] is a WARN; NULL and the bounds pass."""
    return quality.dq_denial_rate_range(Inputs(spark, data_dir).silver)


def dq_invalid_amounts(spark, data_dir):
    """Rows with NULL, zero or negative billed amount (copies counted); any is a FAIL."""
    return quality.dq_invalid_amounts(RawTables(spark, data_dir).claims)


def dq_report(spark, data_dir):
    """The three claim checks in one result (duplicate keys, denial-rate range, invalid
    amounts). The range and amount checks share one scan."""
    return quality.dq_report(Inputs(spark, data_dir).silver)


def run_summary(spark, data_dir):
    """Per lob for one month: counts, billed and collected (r0) and denial rate."""
    return quality.run_summary(Inputs(spark, data_dir).silver)


def month_end_refresh(spark, data_dir):
    """Seed a fresh warehouse from the raw feeds and run the 2025-07 month end."""
    raw = RawTables(spark, data_dir)
    wh = refresh.Warehouse(spark, new_run_dir(spark, "warehouse"))
    refresh.seed_warehouse(spark, raw, wh)
    return refresh.month_end_refresh(spark, raw, wh, raw.claim_arrivals, month="2025-07")


# --- row-level changes, versions and table utilities --------------------------------

def keyed_append(spark, data_dir):
    """Append the landed batch to a stored copy of bronze claims, skipping known claims."""
    raw = RawTables(spark, data_dir)
    path = f"{new_run_dir(spark, 'append')}/bronze_claims"
    storage.write_overwrite(raw.claims, path)
    target = spark.read.schema(schemas.CLAIMS).parquet(path)
    storage.append_rows(changes.new_rows(target, raw.claim_arrivals, "claim_id"), path)
    return spark.read.schema(schemas.CLAIMS).parquet(path)


def claims_upsert(spark, data_dir):
    """Merge the cleaned batch into silver claims and write the merged table."""
    i = Inputs(spark, data_dir)
    source = medallion.upsert_source(i.raw.claim_arrivals, i.raw.providers)
    changes.assert_unique(source, ["claim_id"])
    merged = changes.merge_upsert(i.silver, source, ["claim_id"], check=False)
    return _write_build(spark, merged, "silver_claims", ["service_month"])


def silver_incremental_upsert(spark, data_dir):
    """Clean only the batch rows that are new to bronze and upsert them into silver."""
    i = Inputs(spark, data_dir)
    fresh = changes.new_rows(i.raw.claims, i.raw.claim_arrivals, "claim_id")
    merged = changes.merge_upsert(i.silver, medallion.clean_batch(fresh, i.raw.providers),
                                  ["claim_id"], check=False)
    return _write_build(spark, merged, "silver_claims", ["service_month"])


def kpi_monthly_upsert(spark, data_dir, month: str = "2025-07"):
    """Upsert the month's KPI row (after the batch) into the monthly KPI table."""
    i = Inputs(spark, data_dir)
    run = new_run_dir(spark, "kpi_monthly")
    target = storage.write_and_read_back(spark, medallion.kpi_monthly(i.silver),
                                         f"{run}/kpi_monthly_v0")
    after = medallion.silver_claims(changes.keyed_append(i.raw.claims, i.raw.claim_arrivals),
                                    i.raw.providers)
    merged = changes.merge_upsert(target, medallion.kpi_month_row(after, month), ["kpi_date"])
    return storage.write_and_read_back(spark, merged, f"{run}/kpi_monthly_v1")


def backfill_load_timestamp(spark, data_dir):
    """Backfill NULL load times in bronze claims and NULL creation times in members."""
    raw = RawTables(spark, data_dir)
    run = new_run_dir(spark, "backfill")
    storage.write_overwrite(changes.backfill_nulls(raw.members, "created_at", DEFAULT_FILL_TS),
                            f"{run}/bronze_members")
    return storage.write_and_read_back(
        spark, changes.backfill_nulls(raw.claims, "load_timestamp", DEFAULT_FILL_TS),
        f"{run}/bronze_claims")


def claims_as_of_load(spark, data_dir):
    """Rows as the table stood at `as_of_ts`: loaded by then, or in the initial load (NULL
    load time)."""
    return changes.as_of_load(RawTables(spark, data_dir).claims, DEFAULT_AS_OF_TS)


def load_history(spark, data_dir):
    """One row per load day (UTC date of the load time) with rows added and the running
    total; rows without a load time are the initial load, first."""
    return changes.load_history(RawTables(spark, data_dir).claims)


def restore_load(spark, data_dir):
    """Version bronze claims, then republish the 2025-03-31 state as the newest version."""
    raw = RawTables(spark, data_dir)
    path = f"{new_run_dir(spark, 'versions')}/bronze_claims"
    storage.write_snapshot(raw.claims, path, 0)
    first = storage.read_snapshot(spark, path, schemas.CLAIMS, 0)
    storage.write_snapshot(changes.as_of_load(first, DEFAULT_AS_OF_TS), path, 1)
    return storage.read_snapshot(spark, path, schemas.CLAIMS)


def table_inventory(spark, data_dir):
    """Register the eight source feeds in a fresh namespace and count their rows."""
    namespace = f"revcycle_{uuid.uuid4().hex[:8]}"
    names = ["claims", "claim_arrivals", "members", "providers", "appeals", "denial_codes",
             "budget_lines", "actual_lines"]
    storage.register_namespace(spark, namespace, new_run_dir(spark, "namespace"),
                               {n: raw_path(data_dir, n) for n in names})
    return storage.table_inventory(spark, namespace)


def table_detail(spark, data_dir):
    """Rows, columns, files and bytes of the Parquet table at `path` (``DESCRIBE DETAIL``)."""
    return storage.table_detail(spark, raw_path(data_dir, "claims"))


def export_report_csv(spark, data_dir):
    """Export the claims trend dataset as CSV and read it back."""
    ds = dashboard.ds_claims_trend(Inputs(spark, data_dir).silver)
    path = f"{new_run_dir(spark, 'export')}/ds_claims_trend_csv"
    storage.export_csv(ds, path)
    return storage.read_csv(spark, path, ds.schema)


# --- stored tables, payments and worklists ---------------------------------------------

def late_claims_restatement(spark, data_dir, root=None, month="2025-07"):
    """Merge the month's arrivals into silver claims stored under `root` and show how the figures
    of closed service months moved."""
    store = refresh.Warehouse(spark, root or new_run_dir(spark, "restatement"))
    return refresh.late_claims_restatement(store, RawTables(spark, data_dir), month)


def bronze_version_history(spark, data_dir):
    """Change bronze claims four times and return the history of versions that this leaves."""
    return refresh.bronze_version_history(spark, RawTables(spark, data_dir),
                                          f"{new_run_dir(spark, 'history')}/bronze_claims", DEFAULT_FILL_TS)


def stored_report_pack(spark, data_dir, root=None, rebuild=True):
    """Answer the standing finance reports from the tables stored under `root` and store them there."""
    return refresh.stored_report_pack(spark, RawTables(spark, data_dir), root or new_run_dir(spark, "reports"), rebuild)


def silver_rejects(spark, data_dir):
    """Write and return every bronze claims row that silver does not keep, with the reason."""
    return _write_build(spark, medallion.silver_rejects(RawTables(spark, data_dir).claims), "silver_rejects")


def recovery_worklist(spark, data_dir):
    """Every open receivable, ranked by the money it should still bring in."""
    i = Inputs(spark, data_dir)
    return finance.recovery_worklist(i.ar, i.denials)


def remittance_posting(spark, data_dir):
    """Write remittances reconciled with claims, and lines without a claim as a table of their own."""
    i = Inputs(spark, data_dir)
    root = new_run_dir(spark, "remittances")
    storage.write_overwrite(payments.unassigned_lines(i.raw.remittances), f"{root}/unassigned_remittances")
    return _write_build(spark, payments.remittance_posting(i.silver, i.raw.remittances), "posted_remittances", root=root)


def payer_payment_lag(spark, data_dir):
    """Days from claim submission to payment, and money remitted, per payer."""
    i = Inputs(spark, data_dir)
    return payments.payer_payment_lag(i.silver, i.raw.remittances)


def claims_metric_query(spark, data_dir):
    """All measures over all claims per service year, line of business and provider tier."""
    return metrics.claims_metric_query(Inputs(spark, data_dir).metric_tables)


def denial_rate_by_claim_type_month(spark, data_dir):
    """Monthly denial rate per claim type."""
    return claims.denial_rate_by_claim_type_month(Inputs(spark, data_dir).silver)


def member_liability_share(spark, data_dir):
    """Member liability as a share of the allowed amount per line of business and month."""
    return claims.member_liability_share(Inputs(spark, data_dir).silver)


def budget_line_type_mix(spark, data_dir):
    """Actual spend per year, department and expense type against the planned mix."""
    raw = RawTables(spark, data_dir)
    return finance.budget_line_type_mix(raw.budget_lines, raw.budget_splits, raw.actual_lines, raw.entry_types)


def ar_roll_forward(spark, data_dir):
    """Receivables from month-end to month-end per lob, December 2024 to July 2025."""
    return finance.ar_roll_forward(RawTables(spark, data_dir).claims)


def collections_runout(spark, data_dir):
    """Money still to come in for each service month."""
    i = Inputs(spark, data_dir)
    return payments.collections_runout(i.silver, i.raw.remittances)


def denial_change_drivers(spark, data_dir):
    """What each claim type, state, specialty and provider added to monthly changes in denial rates."""
    return trends.denial_change_drivers(Inputs(spark, data_dir).silver)


def reference_integrity(spark, data_dir):
    """Write the orphan keys of every reference as a table, and count them per reference."""
    keys = storage.write_and_read_back(spark, quality.key_counts(RawTables(spark, data_dir).read),
                                       f"{new_run_dir(spark, 'references')}/key_counts")
    storage.write_overwrite(keys.filter("is_orphan").drop("is_orphan", "has_amount"),
                            f"{new_run_dir(spark, 'references')}/orphan_keys")
    return quality.reference_integrity(keys)


def landing_file_log(spark, data_dir, root=None):
    """Per landed claim file, its new, repeated, known and invalid rows; with a lasting `root`, runs go on from the last."""
    return file_log.log_landed_files(spark, raw_path(data_dir, "claim_arrivals"), schemas.CLAIM_ARRIVALS,
                                     RawTables(spark, data_dir).claims, root or new_run_dir(spark, "landed-files"))
