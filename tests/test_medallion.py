"""Silver, denials, receivables aging, budget and KPI builds on hand-built rows."""

from __future__ import annotations

import datetime as dt

from builders import appeals, claims, denial_codes, providers, ts
from revcycle.operators import medallion


def _silver(spark, rows, prov=None):
    prov = prov if prov is not None else providers(spark, [{"provider_id": "PRV-1"}])
    return medallion.silver_claims(claims(spark, rows), prov)


def test_silver_drops_invalid_and_keeps_latest_load(spark):
    rows = [
        {"claim_id": None},
        {"claim_id": "C1", "billed_amount": None},
        {"claim_id": "C2", "billed_amount": 0.0},
        {"claim_id": "C3", "billed_amount": -5.0},
        {"claim_id": "C4", "claim_status": " denied", "load_timestamp": None},
        {"claim_id": "C4", "claim_status": "PAID ", "load_timestamp": ts("2025-02-01 00:00:00")},
        {"claim_id": "C4", "claim_status": "PENDING", "load_timestamp": ts("2025-01-01 00:00:00")},
        {"claim_id": "C5"}, {"claim_id": "C5"},          # exact copies count once
        {"claim_id": "C6", "provider_id": "PRV-404"},    # provider not in the master
    ]
    s = {r.claim_id: r for r in _silver(spark, rows).collect()}
    assert sorted(s) == ["C4", "C5", "C6"]
    assert s["C4"].claim_status == "PAID"
    assert s["C6"].specialty is None and s["C6"].is_network is None
    assert s["C5"].specialty == "PCP"


def test_silver_dates(spark):
    rows = [
        {"claim_id": "A", "service_date": "06/15/2024", "submit_date": "2024-06-20"},
        {"claim_id": "B", "service_date": "2024-02-30", "submit_date": ""},
        {"claim_id": "C", "service_date": " 2024-03-05 ", "submit_date": "2024-03-01"},
        {"claim_id": "D", "service_date": "20240715", "submit_date": "N/A"},
    ]
    s = {r.claim_id: r for r in _silver(spark, rows).collect()}
    assert s["A"].service_date_dt is None and s["A"].days_to_submit is None
    assert s["B"].service_date_dt is None and s["B"].submit_date_dt is None
    assert s["C"].service_date_dt == dt.date(2024, 3, 5)
    assert s["C"].service_month == dt.date(2024, 3, 1)
    assert s["C"].days_to_submit == -4
    assert s["D"].service_date_dt is None and s["D"].submit_date_dt is None


def test_member_plan_type_is_exact(spark):
    df = spark.createDataFrame([("M1", "MA"), ("M2", "MCD"), ("M3", "COM"), ("M4", "ma"),
                                ("M5", None), ("M6", "MA ")], "member_id string, lob string")
    got = {r.member_id: r.plan_type for r in medallion.member_plan_type(df).collect()}
    assert got == {"M1": "HMO", "M2": "Managed_Medicaid", "M3": "PPO", "M4": None,
                   "M5": None, "M6": None}


def test_aging_buckets_and_scores(spark):
    as_of = dt.date(2025, 7, 31)
    ages = {"A30": 30, "A31": 31, "A120": 120, "A121": 121, "A400": 400, "A0": 0}
    rows = [{"claim_id": k, "claim_status": "DENIED",
             "submit_date": (as_of - dt.timedelta(days=v)).isoformat(),
             "service_date": "2020-01-01"} for k, v in ages.items()]
    rows += [{"claim_id": "LATE", "claim_status": "PENDING", "submit_date": "2025-08-02"},
             {"claim_id": "PAID", "claim_status": "PAID"}]
    ar = {r.claim_id: r for r in medallion.ar_aging(_silver(spark, rows), as_of).collect()}
    assert sorted(ar) == sorted(ages)
    assert ar["A30"].aging_bucket == "0-30" and ar["A31"].aging_bucket == "31-60"
    assert ar["A120"].aging_bucket == "91-120" and ar["A121"].aging_bucket == "120+"
    assert ar["A400"].recovery_score == 0.05 and ar["A0"].recovery_score == 0.99
    assert ar["A30"].recovery_score == 0.85 and ar["A31"].recovery_score == 0.89
    assert ar["A121"].recovery_score == 0.29 and ar["A120"].recovery_score == 0.25
    assert ar["A400"].ar_id == "AR-A400" and ar["A400"].denial_related is True


def test_balance_is_exact(spark):
    rows = [{"claim_id": "X", "claim_status": "PENDING", "billed_amount": 0.3,
             "paid_amount": 0.1, "member_liability": 0.1}]
    ar = medallion.ar_aging(_silver(spark, rows)).first()
    assert ar.balance_amount == 0.1


def test_denials_pick_deciding_appeal(spark):
    rows = [{"claim_id": "D1", "claim_status": "DENIED", "denial_category": "prior_auth"},
            {"claim_id": "D2", "claim_status": "DENIED", "denial_category": "unknown_cat"},
            {"claim_id": "D3", "claim_status": "DENIED", "denial_category": None},
            {"claim_id": "P1", "claim_status": "PAID"}]
    apps = appeals(spark, [
        {"appeal_id": 1, "claim_id": "D1", "appeal_level": 1, "appeal_date": "2024-03-01",
         "appeal_outcome": "denied"},
        {"appeal_id": 2, "claim_id": "D1", "appeal_level": 2, "appeal_date": "2024-02-01",
         "appeal_outcome": " Approved "},
        {"appeal_id": 2, "claim_id": "D1", "appeal_level": 2, "appeal_date": "2024-02-01",
         "appeal_outcome": " Approved "},
        {"appeal_id": 3, "claim_id": "D2", "appeal_date": "bad-date"},
        {"appeal_id": 4, "claim_id": "NOPE", "appeal_date": "2024-01-01"},
    ])
    d = {r.claim_id: r for r in medallion.silver_denials(
        _silver(spark, rows), apps, denial_codes(spark)).collect()}
    assert sorted(d) == ["D1", "D2", "D3"]
    assert d["D1"].carc_code == "PA-1" and d["D1"].is_appealed is True
    assert d["D1"].appeal_outcome == "approved"
    assert d["D1"].appeal_date == dt.date(2024, 2, 1)
    assert d["D2"].carc_code is None and d["D2"].is_appealed is False
    assert d["D2"].appeal_date is None and d["D2"].appeal_outcome is None
    assert d["D3"].denial_id == "DEN-D3"


def test_budget_actuals(spark):
    budget = spark.createDataFrame(
        [(1, "2024-01", "IT", 10, "original", 100.0), (2, "2024-01", "IT", 11, "supplemental", -20.0),
         (3, "2024-02", "IT", 10, "original", None), (4, "2024-03", "HR", 12, "original", 0.0)],
        "line_id long, period string, department string, cost_center_id long, line_type string, "
        "budget_amount double")
    actual = spark.createDataFrame(
        [(1, 10, "IT", "2024-01", dt.date(2024, 2, 3), 84.0, None),
         (1, 10, "IT", "2024-01", dt.date(2024, 2, 3), 84.0, None),
         (2, 10, "IT", "2024-01", dt.date(2024, 1, 9), -4.0, None),
         (3, 10, None, "2024-01", dt.date(2024, 1, 9), 50.0, None),
         (4, 12, "HR", "2024-03", dt.date(2024, 3, 9), 5.0, None),
         (5, 10, "IT", "2024-04", dt.date(2024, 4, 9), 7.0, None)],
        "entry_id long, cost_center_id long, department string, period string, "
        "posting_date date, amount double, memo string")
    got = {(r.period, r.department): r for r in medallion.budget_actuals(budget, actual).collect()}
    jan = got[("2024-01", "IT")]
    assert (jan.budget_amount, jan.actual_amount, jan.variance_amount, jan.variance_pct) == \
        (80.0, 80.0, 0.0, 0.0)
    assert got[("2024-02", "IT")].budget_amount is None
    assert got[("2024-02", "IT")].variance_amount is None
    assert got[("2024-03", "HR")].variance_pct is None      # budget of 0
    apr = got[("2024-04", "IT")]
    assert apr.budget_amount is None and apr.actual_amount == 7.0 and apr.year == 2024
    assert apr.month == 4


def test_kpi_month_row_empty_month(spark):
    s = _silver(spark, [{"claim_id": "A"}])
    row = medallion.kpi_month_row(s, "2030-01").collect()
    assert len(row) == 1
    r = row[0]
    assert r.claims_received == 0 and r.denial_rate is None and r.collection_rate is None
    assert r.kpi_date == dt.date(2030, 1, 1) and r.avg_days_in_ar == 40.0


def test_kpi_daily_fractions(spark):
    rows = [{"claim_id": "A", "claim_status": "DENIED", "billed_amount": 300.0},
            {"claim_id": "B", "claim_status": "PAID", "billed_amount": 100.0, "paid_amount": 50.0},
            {"claim_id": "C", "claim_status": "PAID", "billed_amount": 200.0,
             "paid_amount": 100.0}]
    s = _silver(spark, rows)
    k = medallion.kpi_daily(s, medallion.ar_aging(s)).first()
    assert k.claims_received == 3 and k.claims_denied == 1 and k.denial_rate == 0.3333
    assert k.collection_rate == 0.25
    assert k.avg_days_in_ar == float(
        (dt.date(2025, 7, 31) - dt.date(2024, 1, 20)).days)


def test_mask_columns(spark):
    df = spark.createDataFrame([("M1", "1980-01-01"), ("M2", None)], "member_id string, "
                               "date_of_birth string")
    masked = medallion.mask_columns(df, ["date_of_birth"], allowed=False).collect()
    assert [r.date_of_birth for r in masked] == ["****", "****"]
    shown = medallion.mask_columns(df, ["date_of_birth"], allowed=True).collect()
    assert [r.date_of_birth for r in shown] == ["1980-01-01", None]
