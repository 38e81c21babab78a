"""Metric layer behaviour, report identities and plan shapes on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revcycle.plans import finance, jobs, metrics


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def inputs(spark, sf):
    return jobs.Inputs(spark, sf)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_metric_query_joins_only_what_it_uses(inputs):
    view, tables = metrics.rcm_finance(), inputs.metric_tables
    # recommended_action and appeal_level are read only through the denial join
    # (the code lookup and the deciding appeal).
    by_bucket = _plan(metrics.metric_query(view, tables, ["aging_bucket"], ["total_ar_balance"]))
    assert "appeal_level" not in by_bucket and "recommended_action" not in by_bucket
    by_code = _plan(metrics.metric_query(view, tables, ["carc_code"], ["record_count"]))
    assert "recommended_action" in by_code


def test_metric_query_rejects_unknown_fields(inputs):
    view, tables = metrics.rcm_finance(), inputs.metric_tables
    with pytest.raises(metrics.MetricQueryError):
        metrics.metric_query(view, tables, ["no_such_dimension"], ["record_count"])
    with pytest.raises(metrics.MetricQueryError):
        metrics.metric_query(view, tables, ["total_ar_balance"], ["record_count"])
    with pytest.raises(metrics.MetricQueryError):
        metrics.metric_query(view, tables, ["lob"], ["no_such_measure"])


def test_metric_base_keeps_the_receivable_count(inputs):
    assert metrics.metric_base(inputs.metric_tables).count() == inputs.ar.count()


def test_measure_without_dimensions_is_one_row_matching_a_manual_sum(inputs):
    view, tables = metrics.rcm_finance(), inputs.metric_tables
    row = metrics.metric_query(view, tables, [], ["total_ar_balance", "record_count"]).collect()
    assert len(row) == 1
    manual = inputs.ar.agg(F.sum(F.col("balance_amount").cast("decimal(18,2)")).alias("b"),
                           F.count(F.lit(1)).alias("n")).first()
    assert row[0]["record_count"] == manual["n"]
    assert abs(row[0]["total_ar_balance"] - float(manual["b"])) < 0.005


def test_recoverable_check_matches_on_every_bucket(spark, sf):
    assert all(r["matches"] for r in jobs.mv_recoverable_check(spark, sf).collect())


def test_waterfall_identities(inputs):
    rows = finance.ar_recovery_waterfall(inputs.ar).collect()
    assert rows
    by_lob: dict = {}
    for r in rows:
        # collections + write-off = balance, to the cent
        assert abs(r["expected_collections"] + r["expected_writeoff"] - r["total_balance"]) <= 0.011
        by_lob.setdefault(r["lob"], []).append(r)
    for lob_rows in by_lob.values():
        lob_rows.sort(key=lambda r: r["bucket_sort"])
        total = sum(r["expected_collections"] for r in lob_rows)
        assert abs(lob_rows[-1]["cumulative_expected_collections"] - total) < 0.01
        assert lob_rows[-1]["cumulative_recovery_pct_of_ar"] < 100


# Every registered job: no row-at-a-time Python and no all-pairs join.
JOB_NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
                   and n not in {"Inputs"})


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_plan_stays_in_the_jvm(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_metric_filter_makes_its_joins_and_redefined_dimensions_count(inputs):
    view, tables = metrics.rcm_finance(), inputs.metric_tables
    mine = F.col("specialty").isNotNull()
    found = metrics.metric_query(view, tables, [], ["record_count"], where=mine).first()
    listed = metrics.metric_query(view, tables, [], ["record_count"], where=mine, where_dims=["specialty"]).first()
    assert found == listed and found.record_count > 0
    lower = view.with_dimension("state", metrics.Dimension(F.lower("state")))
    states = metrics.metric_query(lower, tables, ["state"], ["record_count"]).collect()
    assert states and all(r.state is None or r.state == r.state.lower() for r in states)
