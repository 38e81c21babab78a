"""Table-writing jobs: bronze load, gold rebuild, dashboard publish and the
month-end refresh.

Every job writes to folders under an output root it is given and reads each
written table back before the next step, which cuts the lineage (a lost
executor costs one stage, not the whole job).  The month-end refresh keeps
versions of each table.  Its new versions count once the one of bronze claims
is there, which is written last, after the quality checks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revcycle.functions.dates import add_months, month_start
from revcycle.functions.measures import DENIED, count_status, sum_cents
from revcycle.functions.rounding import pct, round_exact
from revcycle.operators import changes, medallion
from revcycle.plans import claims, dashboard, finance, quality
from revcycle.sources import schemas, storage
from revcycle.sources.tables import RawTables


def _counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(name_col), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_load(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Load raw members, providers and claims as received into bronze tables
    (declared schemas, overwrite) and count the rows read back."""
    stored = {
        "bronze_members": storage.write_and_read_back(spark, raw.members,
                                                      f"{out_dir}/bronze_members"),
        "bronze_providers": storage.write_and_read_back(spark, raw.providers,
                                                        f"{out_dir}/bronze_providers"),
        "bronze_claims": storage.write_and_read_back(spark, raw.claims,
                                                     f"{out_dir}/bronze_claims"),
    }
    return _counts(stored)


@dataclass
class GoldState:
    """Stored silver and gold tables of one rebuild, read back from disk."""

    silver: DataFrame
    denials: DataFrame
    ar: DataFrame
    budget: DataFrame
    kpi: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"silver_claims": self.silver, "silver_denials": self.denials,
                "gold_ar_aging": self.ar, "gold_budget_actuals": self.budget,
                "gold_kpi_daily": self.kpi}


def rebuild_gold(spark: SparkSession, raw: RawTables, out_dir: str,
                 as_of: dt.date | str = medallion.DEFAULT_AS_OF,
                 load_ts: dt.datetime | str = medallion.DEFAULT_LOAD_TS,
                 bronze: DataFrame | None = None) -> GoldState:
    """Rebuild silver claims and every gold table, each step reading the
    previous one from storage.  Silver is partitioned by service month."""
    bronze = raw.claims if bronze is None else bronze
    silver = storage.write_and_read_back(
        spark, medallion.silver_claims(bronze, raw.providers, load_ts),
        f"{out_dir}/silver_claims", partition_by=["service_month"])
    denials = storage.write_and_read_back(
        spark, medallion.silver_denials(silver, raw.appeals, raw.denial_codes),
        f"{out_dir}/silver_denials")
    ar = storage.write_and_read_back(spark, medallion.ar_aging(silver, as_of),
                                     f"{out_dir}/gold_ar_aging")
    budget = storage.write_and_read_back(
        spark, medallion.budget_actuals(raw.budget_lines, raw.actual_lines),
        f"{out_dir}/gold_budget_actuals")
    kpi = storage.write_and_read_back(spark, medallion.kpi_daily(silver, ar),
                                      f"{out_dir}/gold_kpi_daily")
    return GoldState(silver, denials, ar, budget, kpi)


def gold_rebuild(spark: SparkSession, raw: RawTables, out_dir: str, **kwargs) -> DataFrame:
    """Rebuild silver and gold in one run; one row per written table with its count."""
    return _counts(rebuild_gold(spark, raw, out_dir, **kwargs).as_dict())


def dashboard_datasets(state: GoldState) -> dict[str, DataFrame]:
    """The five dashboard datasets, with default parameters, from one gold state."""
    return {
        "ds_claims_trend": dashboard.ds_claims_trend(state.silver),
        "ds_ar_aging": dashboard.ds_ar_aging(state.ar),
        "ds_budget_variance": dashboard.ds_budget_variance(state.budget),
        "ds_denial_breakdown": dashboard.ds_denial_breakdown(state.denials),
        "ds_kpi_trend": dashboard.ds_kpi_trend(state.kpi),
    }


def dashboard_refresh(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Rebuild the gold state once, then write all five dashboard datasets from it."""
    state = rebuild_gold(spark, raw, f"{out_dir}/gold")
    written = {name: storage.write_and_read_back(spark, ds, f"{out_dir}/dashboard/{name}")
               for name, ds in dashboard_datasets(state).items()}
    return _counts(written, "dataset_name")


# ---------------------------------------------------------------------------
# Month-end refresh over a warehouse of snapshot-versioned tables.

BRONZE_CLAIMS, BRONZE_MEMBERS, BRONZE_PROVIDERS = "bronze_claims", "bronze_members", \
    "bronze_providers"
SILVER, DENIALS, AR, KPI_DAILY, KPI_MONTHLY = "silver_claims", "silver_denials", "gold_ar_aging", \
    "gold_kpi_daily", "kpi_monthly"
TABLES = (BRONZE_CLAIMS, BRONZE_MEMBERS, BRONZE_PROVIDERS, SILVER, DENIALS, AR, KPI_DAILY, KPI_MONTHLY)


@dataclass
class Warehouse:
    """Tables stored as ``<root>/<name>`` folders of ``snapshot_id`` partitions.

    A run writes all its tables under one id, bronze claims last.  The newest
    snapshot of bronze claims therefore tells which run finished last, and
    later snapshots of other tables are leftovers of runs that did not.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def snapshots(self, name: str) -> list[int]:
        try:
            return storage.snapshot_ids(self.spark, self.path(name))
        except AnalysisException:
            return []

    def exists(self, name: str) -> bool:
        return self.current_id(name) is not None

    def current_id(self, name: str) -> int | None:
        """The snapshot of a table that the last finished run left, if any."""
        finished = max(self.snapshots(BRONZE_CLAIMS), default=-1)
        return max((i for i in self.snapshots(name) if i <= finished), default=None)

    def next_id(self) -> int:
        """An id that no run has used, finished or not."""
        return 1 + max((i for name in TABLES for i in self.snapshots(name)), default=-1)

    def read(self, name: str, schema, snapshot_id: int | None = None) -> DataFrame:
        sid = self.current_id(name) if snapshot_id is None else snapshot_id
        if sid is None:
            raise quality.MissingTableError(f"table {name} does not exist in {self.root}")
        return storage.read_snapshot(self.spark, self.path(name), schema, sid)

    def publish(self, name: str, df: DataFrame, snapshot_id: int, operation: str = "write",
                keep: Iterable[storage.Part] = (), slice_by: str | None = None) -> None:
        storage.write_snapshot(df, self.path(name), snapshot_id, operation, keep, slice_by)

    def parts(self, name: str, replaced: Iterable = ()) -> list[storage.Part]:
        """What the table is made of now, without the slices that are replaced."""
        return storage.snapshot_parts(self.spark, self.path(name), self.current_id(name), replaced)


def merge_silver(store: Warehouse, source: DataFrame, snapshot_id: int) -> None:
    """Merge cleaned claims into stored silver, writing only the service months they touch.

    These are the months of the new rows and those of the rows they replace; a
    claim can move to another month.  Files of all other months stay as they are.
    """
    target = store.read(SILVER, schemas.SILVER_CLAIMS)
    months = changes.touched_slices(target, source, ["claim_id"], "service_month")
    merged = changes.merge_upsert(target.filter(changes.in_slices("service_month", months)), source,
                                  ["claim_id"], check=False)
    store.publish(SILVER, merged, snapshot_id, "merge", store.parts(SILVER, months), "service_month")


def seed_warehouse(spark: SparkSession, raw: RawTables, warehouse: Warehouse) -> None:
    """Publish the raw members, providers and claims as snapshot 0 of bronze."""
    warehouse.publish(BRONZE_MEMBERS, raw.members, 0)
    warehouse.publish(BRONZE_PROVIDERS, raw.providers, 0)
    warehouse.publish(BRONZE_CLAIMS, raw.claims, 0)


def previous_month(today: dt.date) -> dt.date:
    return add_months(month_start(today), -1)


def month_end_refresh(spark: SparkSession, raw: RawTables, warehouse: Warehouse,
                      batch: DataFrame, month: str | dt.date | None = "2025-07",
                      mode: str = "incremental",
                      load_ts: dt.datetime | str = medallion.DEFAULT_LOAD_TS,
                      as_of: dt.date | str = medallion.DEFAULT_AS_OF,
                      today: dt.date | None = None) -> DataFrame:
    """Month-end job.

    1. Stop with an error, before any write, if bronze claims, members or
       providers is missing (an empty table passes).
    2. Find the batch's claims that bronze does not hold yet.
    3. Write a new silver (incrementally from those, or in full) and run the
       quality report on it; a FAIL stops the run.
    4. Write denials, receivables aging and daily KPIs, and upsert the month's
       KPI row into the monthly KPI table.
    5. Append the new rows to bronze claims, which makes all these snapshots
       current at once, and return the month's run summary.

    Incrementally, the run writes only the new rows of bronze claims and the
    service months of silver that they touch.

    A run that stops earlier changes no current table, and a rerun does all of
    it again.  Rerunning a finished batch finds nothing new and writes nothing.
    """
    if mode not in ("incremental", "full"):
        raise ValueError(f"mode must be incremental or full, not {mode!r}")
    report_month = previous_month(today or dt.date.today()) if not month else month_start(month)

    quality.dq_required_tables(spark, {
        name: (lambda n=name, s=sch: warehouse.read(n, s)) if warehouse.exists(name) else None
        for name, sch in ((BRONZE_CLAIMS, schemas.CLAIMS), (BRONZE_MEMBERS, schemas.MEMBERS),
                          (BRONZE_PROVIDERS, schemas.PROVIDERS))}).collect()

    bronze_id = warehouse.current_id(BRONZE_CLAIMS)
    bronze = warehouse.read(BRONZE_CLAIMS, schemas.CLAIMS)
    providers = warehouse.read(BRONZE_PROVIDERS, schemas.PROVIDERS)
    new_id = warehouse.next_id()
    fresh = storage.write_and_read_back(spark, changes.new_rows(bronze, batch, "claim_id"),
                                        f"{warehouse.root}/_incoming/{uuid.uuid4().hex}")
    has_new = not fresh.isEmpty()
    silver_id = warehouse.current_id(SILVER)
    built_from_current = silver_id is not None and silver_id == bronze_id

    if not has_new and built_from_current:
        silver_now = warehouse.read(SILVER, schemas.SILVER_CLAIMS)
        return quality.run_summary(silver_now, report_month)

    if mode == "incremental" and built_from_current:
        merge_silver(warehouse, medallion.clean_batch(fresh, providers, load_ts), new_id)
    else:
        warehouse.publish(SILVER, medallion.silver_claims(bronze.unionByName(fresh), providers, load_ts), new_id,
                          slice_by="service_month")
    silver = warehouse.read(SILVER, schemas.SILVER_CLAIMS, new_id)
    quality.raise_on_failure(quality.dq_report(silver, report_month))

    warehouse.publish(DENIALS, medallion.silver_denials(silver, raw.appeals, raw.denial_codes), new_id)
    aging = medallion.ar_aging(silver, as_of)
    warehouse.publish(AR, aging, new_id)
    ar = warehouse.read(AR, aging.schema, new_id)
    warehouse.publish(KPI_DAILY, medallion.kpi_daily(silver, ar), new_id)

    kpi_row = medallion.kpi_month_row(silver, report_month)
    kpi_schema = kpi_row.schema
    if warehouse.exists(KPI_MONTHLY):
        target = warehouse.read(KPI_MONTHLY, kpi_schema)
    else:
        previous = (warehouse.read(SILVER, schemas.SILVER_CLAIMS, silver_id) if silver_id is not None
                    else medallion.silver_claims(bronze, providers, load_ts))
        target = medallion.kpi_monthly(previous)
    warehouse.publish(KPI_MONTHLY, changes.merge_upsert(target, kpi_row, ["kpi_date"]), new_id)
    warehouse.publish(BRONZE_CLAIMS, fresh, new_id, "append", warehouse.parts(BRONZE_CLAIMS))
    return quality.run_summary(silver, report_month)


def late_claims_restatement(store: Warehouse, raw: RawTables, month: str | dt.date = "2025-07",
                            load_ts: dt.datetime | str = medallion.DEFAULT_LOAD_TS) -> DataFrame:
    """Merge the month's arrivals into stored silver claims and show how closed months moved.

    Stores silver first where the warehouse has none.  Arrivals that it has
    merged already change nothing, and the figures then read the same before
    and after.  One row per service month found after the merge.
    """
    if not store.exists(BRONZE_CLAIMS):
        store.publish(BRONZE_CLAIMS, raw.claims, 0, "load")
    if not store.exists(SILVER):
        store.publish(SILVER, medallion.silver_claims(store.read(BRONZE_CLAIMS, schemas.CLAIMS), raw.providers, load_ts),
                      store.current_id(BRONZE_CLAIMS), "load", slice_by="service_month")
    before_id = store.current_id(SILVER)
    new_id = store.next_id()
    fresh = storage.write_and_read_back(
        store.spark, changes.new_rows(store.read(BRONZE_CLAIMS, schemas.CLAIMS), raw.claim_arrivals, "claim_id"),
        f"{store.root}/_incoming/{uuid.uuid4().hex}")
    if not fresh.isEmpty():
        merge_silver(store, medallion.clean_batch(fresh, raw.providers, load_ts), new_id)
        store.publish(BRONZE_CLAIMS, fresh, new_id, "append", store.parts(BRONZE_CLAIMS))

    def figures(snapshot_id: int | None, when: str) -> DataFrame:
        rows = store.read(SILVER, schemas.SILVER_CLAIMS, snapshot_id)
        return rows.groupBy(F.col("service_month").alias(f"_{when}")).agg(
            F.count(F.lit(1)).alias(f"claims_{when}"),
            round_exact(sum_cents("billed_amount"), 2).alias(f"billed_{when}"),
            round_exact(sum_cents("paid_amount"), 2).alias(f"paid_{when}"),
            pct(count_status(DENIED), F.count(F.lit(1))).alias(f"denial_rate_{when}_pct"))

    both = figures(None, "after").join(figures(before_id, "before"), F.col("_after").eqNullSafe(F.col("_before")), "left")
    both = both.fillna(0, ["claims_before", "billed_before", "paid_before"])
    restated = (F.col("_after") < F.lit(month_start(month))) & (F.col("claims_after") > F.col("claims_before"))
    return both.select(
        F.col("_after").alias("service_month"),
        *[f"{name}_{when}" for name in ("claims", "billed", "paid") for when in ("before", "after")],
        "denial_rate_before_pct", "denial_rate_after_pct", F.coalesce(restated, F.lit(False)).alias("is_restated"))


def bronze_version_history(spark: SparkSession, raw: RawTables, path: str, fill_ts: dt.datetime) -> DataFrame:
    """Load bronze claims, append the arrivals, fill in load times and restore the first version;
    then the history that these changes left: operation, commit time and rows of each version."""
    storage.write_snapshot(raw.claims, path, 0, "load")
    loaded = storage.read_snapshot(spark, path, schemas.CLAIMS, 0)
    storage.write_snapshot(changes.new_rows(loaded, raw.claim_arrivals), path, 1, "append",
                           storage.snapshot_parts(spark, path, 0))
    appended = storage.read_snapshot(spark, path, schemas.CLAIMS, 1)
    storage.write_snapshot(changes.backfill_nulls(appended, "load_timestamp", fill_ts), path, 2, "update")
    storage.restore_snapshot(spark, path, 0)
    return storage.snapshot_history(spark, path).withColumnRenamed(storage.SNAPSHOT_COL, "version").select(
        "version", "operation", "committed_at", "row_count")


GOLD_TABLES = ("silver_claims", "silver_denials", "gold_ar_aging", "gold_budget_actuals", "gold_kpi_daily")


def stored_gold(spark: SparkSession, root: str) -> GoldState:
    """The silver and gold tables that an earlier rebuild stored under `root`."""
    return GoldState(*[spark.read.parquet(f"{root}/{name}") for name in GOLD_TABLES])


def standing_reports(state: GoldState) -> dict[str, tuple[DataFrame, str | None]]:
    """The standing finance reports over stored tables, and the column that counts their records."""
    return {
        "claims_by_status": (claims.claims_by_status(state.silver), "claim_count"),
        "monthly_volume": (claims.monthly_volume(state.silver), "claims_submitted"),
        "lob_summary": (claims.lob_summary(state.silver), "total_claims"),
        "state_financials": (claims.state_financials(state.silver), "claim_count"),
        "denial_category_summary": (claims.denial_category_summary(state.denials), "denial_count"),
        "denial_heatmap": (claims.denial_heatmap(state.denials), "denial_count"),
        "ar_bucket_share": (finance.ar_bucket_share(state.ar), "record_count"),
        "ar_recovery_waterfall": (finance.ar_recovery_waterfall(state.ar), "record_count"),
        "budget_status_monthly": (finance.budget_status_monthly(state.budget), None),
        "budget_ytd": (finance.budget_ytd(state.budget), None),
    }


def stored_report_pack(spark: SparkSession, raw: RawTables, root: str, rebuild: bool = True) -> DataFrame:
    """Answer the standing reports from the tables stored under `root`, and store the answers beside them.

    With `rebuild`, the silver and gold tables are built anew first and replace
    those of an earlier run; without, the reports show the tables as they are.
    """
    if rebuild:
        rebuild_gold(spark, raw, root)
    counted = []
    for name, (report, records) in standing_reports(stored_gold(spark, root)).items():
        stored = storage.write_and_read_back(spark, report, f"{root}/reports/{name}")
        total = F.sum(records) if records else F.lit(None)
        counted.append(stored.agg(F.count(F.lit(1)).alias("row_count"), total.cast("bigint").alias("record_total"))
                       .select(F.lit(name).alias("report_name"), "row_count", "record_total"))
    return reduce(DataFrame.unionByName, counted)


# Reference SQL over the raw tables: silver of the claims before the batch and after its keyed append.
LATE_CLAIMS_RESTATEMENT_SQL = """
WITH appended AS (SELECT *, 0 AS is_new FROM claims UNION ALL BY NAME
  SELECT * EXCLUDE (file_name, arrived_at), 1 AS is_new FROM claim_arrivals a
  WHERE claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)),
valid AS (SELECT * FROM appended WHERE claim_id IS NOT NULL AND billed_amount > 0),
picked AS (SELECT * EXCLUDE (place), date_trunc('month', {service_date})::DATE AS service_month,
    upper(trim(claim_status)) AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY (load_timestamp IS NOT NULL) DESC,
    load_timestamp DESC NULLS LAST, {ties}) AS place FROM valid) WHERE place = 1),
sums AS (SELECT service_month, count(*) AS n1, count(*) FILTER (is_new = 0) AS n0,
    coalesce(sum(billed_amount::DECIMAL(18,2)) FILTER (is_new = 0), 0)::DOUBLE AS b0, sum(billed_amount::DECIMAL(18,2))::DOUBLE AS b1,
    coalesce(sum(paid_amount::DECIMAL(18,2)) FILTER (is_new = 0), 0)::DOUBLE AS p0, sum(paid_amount::DECIMAL(18,2))::DOUBLE AS p1,
    count(*) FILTER (status = 'DENIED' AND is_new = 0) AS d0, count(*) FILTER (status = 'DENIED') AS d1
  FROM picked GROUP BY service_month)
SELECT service_month, n0 AS claims_before, n1 AS claims_after, b0 AS billed_before, b1 AS billed_after, p0 AS paid_before,
  p1 AS paid_after, {before} AS denial_rate_before_pct, {after} AS denial_rate_after_pct,
  coalesce(service_month < DATE '2025-07-01' AND n1 > n0, false) AS is_restated
FROM sums
"""
