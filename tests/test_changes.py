"""Merges, keyed appends, backfills, versions and the month-end refresh."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from builders import claims, providers, ts
from compare import rows_of
from revcycle.operators import medallion
from revcycle.plans import quality, refresh
from revcycle.sources import schemas, storage
from revcycle.sources.tables import RawTables


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_snapshots_restore_keeps_history(spark):
    path = f"{_fresh_dir()}/versioned"
    df = claims(spark, [{"claim_id": "A"}, {"claim_id": "B",
                                            "load_timestamp": ts("2025-05-01 00:00:00")}])
    storage.write_snapshot(df, path, 0)
    storage.write_snapshot(df.filter("claim_id = 'A'"), path, 1)
    new_id = storage.restore_snapshot(spark, path, 0)
    assert new_id == 2
    assert storage.read_snapshot(spark, path, schemas.CLAIMS).count() == 2
    assert storage.read_snapshot(spark, path, schemas.CLAIMS, 1).count() == 1
    hist = storage.snapshot_history(spark, path).collect()
    assert [(r.snapshot_id, r.operation, r.row_count) for r in hist] == [
        (0, "write", 2), (1, "write", 1), (2, "restore", 2)]


def test_export_csv_round_trip(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "MA", 12345678.0, 12.34, None), ("2024-02-01", None, 0.5, None, 3)],
        "d string, lob string, big double, rate double, n long").withColumn(
        "d", F.to_date("d"))
    path = f"{_fresh_dir()}/export"
    storage.export_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert text.splitlines()[0] == "d,lob,big,rate,n"
    assert "12345678," in text and "E7" not in text
    back = storage.read_csv(spark, path, df.schema)
    assert rows_of(back.collect()) == rows_of(df.collect())


def test_table_detail_counts_files(spark):
    path = f"{_fresh_dir()}/t"
    spark.range(100).repartition(3).write.parquet(path)
    d = storage.table_detail(spark, path).first()
    assert (d.num_rows, d.num_columns, d.num_files) == (100, 1, 3) and d.size_in_bytes > 0


def test_dq_required_tables_stops_on_missing(spark):
    ok = quality.dq_required_tables(spark, {"a": lambda: spark.range(0)}).collect()
    assert [(r.table_name, r.row_count, r.status) for r in ok] == [("a", 0, "PASS")]
    with pytest.raises(quality.MissingTableError, match="claims"):
        quality.dq_required_tables(spark, {
            "a": lambda: spark.range(1),
            "claims": lambda: spark.read.parquet("/nonexistent/path/claims.parquet")})


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_month_end_refresh_modes_and_rerun(spark, small_dir):
    raw = RawTables(spark, small_dir)
    results = {}
    for mode in ("incremental", "full"):
        wh = refresh.Warehouse(spark, f"{_fresh_dir()}/wh")
        refresh.seed_warehouse(spark, raw, wh)
        first = refresh.month_end_refresh(spark, raw, wh, raw.claim_arrivals, "2025-07", mode)
        results[mode] = rows_of(first.collect())
        ids = {t: wh.snapshots(t) for t in ("bronze_claims", "silver_claims", "kpi_monthly")}
        again = refresh.month_end_refresh(spark, raw, wh, raw.claim_arrivals, "2025-07", mode)
        assert rows_of(again.collect()) == results[mode]
        assert {t: wh.snapshots(t) for t in ids} == ids     # the rerun wrote nothing
        kpi = wh.read("kpi_monthly", medallion.kpi_month_row(
            wh.read("silver_claims", schemas.SILVER_CLAIMS), "2025-07").schema)
        dates = [r.kpi_date for r in kpi.orderBy("kpi_date").collect()]
        assert len(dates) == len(set(dates)) and dates[-1].isoformat() == "2025-07-01"
    assert results["incremental"] == results["full"]
    assert results["full"]


def test_month_end_refresh_missing_table_writes_nothing(spark, small_dir):
    raw = RawTables(spark, small_dir)
    wh = refresh.Warehouse(spark, f"{_fresh_dir()}/wh")
    wh.publish("bronze_claims", raw.claims, 0)
    with pytest.raises(quality.MissingTableError):
        refresh.month_end_refresh(spark, raw, wh, raw.claim_arrivals, "2025-07")
    assert wh.snapshots("bronze_claims") == [0] and not wh.exists("silver_claims")


def test_inventory_leaves_out_temporary_views(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/three")
    spark.range(1).createOrReplaceTempView("passing_view")
    storage.register_namespace(spark, "inventory_test", f"{tmp_path}/namespace", {"three": f"{tmp_path}/three"})
    try:
        assert [tuple(r) for r in storage.table_inventory(spark, "inventory_test").collect()] == [("three", 3)]
    finally:
        spark.catalog.dropTempView("passing_view")
        spark.sql("DROP DATABASE inventory_test CASCADE")


def test_export_csv_keeps_spaces_line_breaks_and_all_digits(spark, tmp_path):
    rows = [(" MA ", 1e-12), ("two\nlines", 1e30), ("", 2.5), ('say "x", y', 0.1), (None, None), ("whole", 25.0)]
    df = spark.createDataFrame(rows, "name string, amount double")
    storage.export_csv(df, f"{tmp_path}/out")
    back = storage.read_csv(spark, f"{tmp_path}/out", df.schema).collect()
    assert {tuple(r) for r in back} == set(rows)


def test_month_end_leaves_files_of_untouched_months(spark):
    """A correction moves a claim to another month; the month it leaves has no other claim."""
    rows = [dict(claim_id=f"C{m}", service_date=f"2024-{m:02d}-10") for m in range(1, 7)] + [
        dict(claim_id="none", service_date="?")]
    raw = SimpleNamespace(members=spark.createDataFrame([], schemas.MEMBERS), claims=claims(spark, rows),
                          providers=providers(spark, [dict(provider_id="PRV-1")]))
    wh = refresh.Warehouse(spark, f"{_fresh_dir()}/wh")
    refresh.seed_warehouse(spark, raw, wh)
    wh.publish("silver_claims", medallion.silver_claims(raw.claims, raw.providers), 0, slice_by="service_month")

    def files():
        found = wh.read("silver_claims", schemas.SILVER_CLAIMS).select("service_month", "_metadata.file_path").distinct()
        return {(r.service_month.month if r.service_month else None): r.file_path for r in found.collect()}

    before = files()
    moved = claims(spark, [dict(claim_id="C2", service_date="2024-05-01", load_timestamp=ts("2025-01-01"))])
    refresh.merge_silver(wh, medallion.clean_batch(moved, raw.providers), 1)
    wh.publish("bronze_claims", moved, 1, "append", wh.parts("bronze_claims"))
    after = files()
    assert before.keys() - after.keys() == {2} and after[5] != before[5]
    assert {m: f for m, f in after.items() if m != 5} == {m: f for m, f in before.items() if m not in (2, 5)}
    assert sorted(r.claim_id for r in wh.read("silver_claims", schemas.SILVER_CLAIMS).collect()) == sorted(r["claim_id"] for r in rows)
    assert wh.read("silver_claims", schemas.SILVER_CLAIMS, 0).count() == len(rows)
    history = storage.snapshot_history(spark, wh.path("silver_claims")).collect()
    assert [(h.operation, h.row_count) for h in history] == [("write", 7), ("merge", 7)]
    assert history[0].committed_at <= history[1].committed_at
