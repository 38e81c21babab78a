"""Jobs on stored tables: what a second run changes, and what it leaves alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import builders
from compare import rows_of
from revcycle.operators import medallion
from revcycle.operators.ranking import ranks_and_running_totals
from revcycle.plans import jobs, metrics, refresh
from revcycle.sources import schemas


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_restatement_replaces_silver_once(spark, small_dir, tmp_path):
    root = str(tmp_path)
    first = jobs.late_claims_restatement(spark, small_dir, root).collect()
    assert any(r.is_restated for r in first) and all(r.claims_after >= r.claims_before for r in first)
    store = refresh.Warehouse(spark, root)
    silver, current = store.read("silver_claims", schemas.SILVER_CLAIMS).collect(), store.current_id("silver_claims")
    again = jobs.late_claims_restatement(spark, small_dir, root).collect()
    assert store.current_id("silver_claims") == current
    assert rows_of(store.read("silver_claims", schemas.SILVER_CLAIMS).collect()) == rows_of(silver)
    assert {(r.service_month, r.claims_before, r.claims_after) for r in again} == {
        (r.service_month, r.claims_after, r.claims_after) for r in first}


def test_version_history(spark, small_dir):
    history = jobs.bronze_version_history(spark, small_dir).collect()
    assert [(r.version, r.operation) for r in history] == [(0, "load"), (1, "append"), (2, "update"), (3, "restore")]
    times, rows = [r.committed_at for r in history], [r.row_count for r in history]
    assert None not in times and times == sorted(times)
    assert rows[0] == rows[3] < rows[1] == rows[2]


def test_reports_of_stored_tables(spark, small_dir, data_root, tmp_path):
    """Without a rebuild, reports show the stored tables, whatever the inputs hold."""
    root = str(tmp_path)
    first = {r.report_name: r for r in jobs.stored_report_pack(spark, small_dir, root).collect()}
    silver = spark.read.parquet(f"{root}/silver_claims").count()
    assert {first[n].record_total for n in ("claims_by_status", "lob_summary", "state_financials")} == {silver}
    assert first["ar_bucket_share"].record_total == spark.read.parquet(f"{root}/gold_ar_aging").count()
    assert first["budget_ytd"].record_total is None and first["budget_ytd"].row_count > 0
    other = os.path.join(data_root, "odd")
    stored = jobs.stored_report_pack(spark, other, root, rebuild=False).collect()
    assert {r.report_name: r for r in stored} == first
    assert rows_of(spark.read.parquet(f"{root}/reports/lob_summary").collect()) == rows_of(jobs.lob_summary(spark, small_dir).collect())


def test_claims_view_takes_any_dimension_and_filter(spark, small_dir):
    tables = jobs.Inputs(spark, small_dir).metric_tables
    claims = tables.claims.count()
    for dims in (["aging_bucket", "denial_related"], ["carc_code", "specialty"], ["service_month", "state", "is_network"], []):
        found = metrics.claims_metric_query(tables, dims).collect()
        assert sum(r.claim_count for r in found) == claims
    rows = metrics.claims_metric_query(tables, ["lob"], F.col("aging_bucket") == "120+").collect()
    assert sum(r.claim_count for r in rows) == tables.ar.filter("aging_bucket = '120+'").count()
    with pytest.raises(metrics.MetricQueryError):
        metrics.claims_metric_query(tables, ["payer"])


def test_ranks_across_blocks_of_values(spark):
    """Values in several blocks, negative ones and ties among them."""
    values = [250_000, 250_000, 99_999, 100_000, 0, 0, 0, -1, -100_001, 7_000_000_000]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    got = rows_of((r.v, r.place, int(r.upto), int(r.total)) for r in
                  ranks_and_running_totals(df, "v", "place", "upto", "total").collect())
    assert got == rows_of((v, 1 + sum(o > v for o in values), sum(o for o in values if o >= v), sum(values)) for v in values)


def test_rejects_and_silver_add_up_to_the_distinct_rows(spark):
    rows = [dict(claim_id="A"), dict(claim_id="A"), dict(claim_id="A", lob=None), dict(claim_id="A", lob=None),
            dict(claim_id=None), dict(claim_id=None), dict(claim_id="B", billed_amount=None), dict(claim_id="B", billed_amount=0.0),
            dict(claim_id="C", load_timestamp=builders.ts("2025-01-01")), dict(claim_id="C")]
    bronze = builders.claims(spark, rows)
    rejects = medallion.silver_rejects(bronze).collect()
    assert len(rejects) + 2 == bronze.distinct().count()
    assert sorted((r.claim_id or "", r.reject_reason, r.copies) for r in rejects) == [
        ("", "missing_claim_id", 2), ("A", "superseded", 2), ("B", "invalid_amount", 1), ("B", "invalid_amount", 1),
        ("C", "superseded", 1)]
