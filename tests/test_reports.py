"""Report semantics on hand-built rows: ties, thresholds, first months and year ends."""

from __future__ import annotations

import datetime as dt

from builders import appeals, claims, denial_codes, providers
from revcycle.operators import medallion
from revcycle.plans import claims as reports
from revcycle.plans import finance, quality, trends


def _prov(spark):
    return providers(spark, [
        {"provider_id": "P1", "specialty": "PCP", "is_network": True},
        {"provider_id": "P2", "specialty": "PCP", "is_network": False},
        {"provider_id": "P3", "specialty": None, "is_network": None},
    ])


def _silver(spark, rows):
    return medallion.silver_claims(claims(spark, rows), _prov(spark))


def test_top_denial_category_keeps_ties(spark):
    rows = ([{"claim_id": f"a{i}", "claim_status": "DENIED", "denial_category": "x"}
             for i in range(2)]
            + [{"claim_id": f"b{i}", "claim_status": "DENIED", "denial_category": "y"}
               for i in range(2)]
            + [{"claim_id": "c", "claim_status": "DENIED", "denial_category": "z"},
               {"claim_id": "d", "claim_status": "DENIED", "denial_category": None, "lob": None},
               {"claim_id": "e", "claim_status": "DENIED", "denial_category": "z", "lob": None}])
    got = sorted((r.lob or "", r.denial_category, r.denial_count)
                 for r in reports.top_denial_category_by_lob(_silver(spark, rows)).collect())
    assert got == [("", "z", 1), ("MA", "x", 2), ("MA", "y", 2)]


def test_unknown_provider_drops_from_inner_join_reports(spark):
    rows = [{"claim_id": "a", "provider_id": "P1"}, {"claim_id": "b", "provider_id": "P2"},
            {"claim_id": "c", "provider_id": "NOPE"}, {"claim_id": "d", "provider_id": "P3"}]
    s = _silver(spark, rows)
    oon = reports.oon_rate_by_state(s, _prov(spark)).first()
    assert (oon.total_claims, oon.oon_claims, oon.in_network_claims) == (3, 1, 1)
    assert oon.oon_rate_pct == 33.33
    spec = {r.specialty: r.total_claims for r in reports.specialty_denials(s, _prov(spark))
            .collect()}
    assert spec == {"PCP": 2, None: 1}


def test_denied_without_denial_row_is_not_written_off(spark):
    rows = [{"claim_id": f"c{i}", "provider_id": "P1", "claim_status": "DENIED",
             "service_date": "2025-03-01"} for i in range(3)]
    s = _silver(spark, rows)
    den = medallion.silver_denials(s, appeals(spark, [{"appeal_id": 1, "claim_id": "c0"}]),
                                   denial_codes(spark)).filter("claim_id != 'c2'")
    r = reports.provider_write_off(s, _prov(spark), den, min_claims=1).first()
    assert (r.total_claims, r.denied_claims, r.written_off_claims) == (3, 3, 1)
    assert r.write_off_rate_pct == 33.33


def test_days_to_submit_flag_uses_unrounded_mean(spark):
    rows = [{"claim_id": "a", "service_date": "2024-01-01", "submit_date": "2024-01-31"},
            {"claim_id": "b", "service_date": "2024-01-01", "submit_date": "2024-02-01"},
            {"claim_id": "c", "service_date": "2024-01-05", "submit_date": "2024-01-01",
             "claim_type": "DME"}]
    got = {r.claim_type: r for r in reports.days_to_submit_by_type(_silver(spark, rows))
           .collect()}
    assert got["Professional"].avg_days_to_submit == 30.5
    assert got["Professional"].filing_flag == "⚠ Timely filing risk"
    assert got["DME"].min_days == -4 and got["DME"].filing_flag == "✓ OK"


def _monthly(spark, rates: dict[str, float]):
    """Ten claims per month with the given share denied."""
    rows = []
    for month, share in rates.items():
        for i in range(10):
            rows.append({"claim_id": f"{month}-{i}", "service_date": f"{month}-10",
                         "submit_date": f"{month}-12",
                         "claim_status": "DENIED" if i < round(share * 10) else "PAID"})
    return _silver(spark, rows)


def test_denial_trend_first_month_gap_and_alerts(spark):
    s = _monthly(spark, {"2024-01": 0.1, "2024-02": 0.1, "2024-04": 0.5, "2024-05": 0.1})
    t = {r.service_month.month: r for r in trends.denial_trend_rolling(s).collect()}
    assert t[1].prev_month_rate is None and t[1].mom_direction == "— (first month)"
    assert t[2].mom_direction == "→ Flat" and t[2].rolling_3m_avg == 10.0
    assert t[4].prev_month_rate == 10.0 and t[4].mom_change_ppts == 40.0   # gap not filled
    assert t[4].rolling_3m_avg == 23.3333 and t[4].trend_alert == "⚠ Spike — investigate"
    assert t[5].trend_alert == "✓ Improvement" and t[5].mom_direction == "↓ Better"
    spikes = trends.denial_spikes(s).collect()
    assert [r.service_month for r in spikes] == [dt.date(2024, 4, 1)]
    mom = {r.service_month.month: r for r in trends.denial_mom(s).collect()}
    assert mom[1].trend == "→ Flat" and mom[4].trend == "↑ Worse"


def test_ytd_resets_each_january(spark):
    rows = []
    for i, month in enumerate(["2024-11", "2024-12", "2025-01"]):
        rows.append({"claim_id": f"c{i}", "service_date": f"{month}-03", "paid_amount": 10.4,
                     "billed_amount": 20.6})
    got = {r.service_month: r for r in trends.ytd_collections(_silver(spark, rows)).collect()}
    assert got[dt.date(2024, 12, 1)].ytd_collected == 20.0
    assert got[dt.date(2024, 12, 1)].ytd_billed == 42.0
    assert got[dt.date(2025, 1, 1)].ytd_collected == 10.0


def test_scorecard_yoy_one_row_per_provider(spark):
    rows = []
    for pid, years in (("P1", [2024]), ("P2", [2025]), ("P3", [2024, 2025])):
        for y in years:
            for i in range(3):
                rows.append({"claim_id": f"{pid}-{y}-{i}", "provider_id": pid,
                             "service_date": f"{y}-05-0{i + 1}"})
    out = {r.provider_id: r for r in trends.provider_scorecard_yoy(
        _silver(spark, rows), _prov(spark), min_claims=1).collect()}
    assert sorted(out) == ["P1", "P2", "P3"]
    assert out["P1"].yoy_trend == "❌ No 2025 data"
    assert out["P2"].yoy_trend == "🆕 New in 2025"
    assert out["P3"].score_2024 is not None and out["P3"].score_2025 is not None


def test_rank_in_state_keeps_ties_at_cut(spark):
    rows = []
    prov = providers(spark, [{"provider_id": f"P{i}", "specialty": "PCP"} for i in range(5)])
    shares = [0.5, 0.4, 0.3, 0.3, 0.1]
    for i, share in enumerate(shares):
        for j in range(10):
            rows.append({"claim_id": f"{i}-{j}", "provider_id": f"P{i}",
                         "claim_status": "DENIED" if j < share * 10 else "PAID"})
    s = medallion.silver_claims(claims(spark, rows), prov)
    got = trends.provider_rank_in_state(s, prov, min_claims=10, k=3).collect()
    assert sorted(r.provider_id for r in got) == ["P0", "P1", "P2", "P3"]
    assert {r.state_specialty_avg_denial_rate for r in got} == {32.0}


def test_dq_range_bounds_and_empty_month(spark):
    rows = [{"claim_id": f"c{i}", "service_date": "2025-06-05",
             "claim_status": "DENIED" if i < 1 else "PAID"} for i in range(50)]
    s = _silver(spark, rows)
    r = quality.dq_denial_rate_range(s, "2025-06").first()
    assert (r.observed, r.status) == (2.0, "PASS")
    e = quality.dq_denial_rate_range(s, "2025-05").first()
    assert e.observed is None and e.status == "PASS"
    rows2 = [{"claim_id": f"c{i}", "service_date": "2025-06-05",
              "claim_status": "DENIED" if i < 1 else "PAID"} for i in range(51)]
    assert quality.dq_denial_rate_range(_silver(spark, rows2)).first().status == "WARN"


def test_dq_duplicates_and_invalid_amounts_on_bronze(spark):
    bronze = claims(spark, [{"claim_id": "A"}, {"claim_id": "A"}, {"claim_id": "A"},
                            {"claim_id": "B"}, {"claim_id": None}, {"claim_id": None},
                            {"claim_id": "C", "billed_amount": 0.0},
                            {"claim_id": None, "billed_amount": None}])
    d = quality.dq_duplicate_keys(bronze).first()
    assert (d.check, d.observed, d.status) == ("duplicate_claim_ids", 1.0, "FAIL")
    inv = quality.dq_invalid_amounts(bronze).first()
    assert (inv.observed, inv.status) == (2.0, "FAIL")
    report = quality.dq_report(medallion.silver_claims(bronze, _prov(spark)))
    assert {r.status for r in report.collect()} == {"PASS"}


def test_budget_status_tolerance_edges(spark):
    budget = spark.createDataFrame(
        [("2024-01", 2024, 1, "A", 100.0, 105.0, 5.0, 5.0),
         ("2024-01", 2024, 1, "B", 100.0, 94.99, -5.01, -5.01),
         ("2024-01", 2024, 1, "C", 100.0, 105.01, 5.01, 5.01),
         ("2024-01", 2024, 1, "D", 100.0, None, None, None)],
        "period string, year long, month long, department string, budget_amount double, "
        "actual_amount double, variance_amount double, variance_pct double")
    got = {r.department: r.budget_status for r in finance.budget_status_monthly(budget).collect()}
    assert got == {"A": "→ On Track", "B": "✓ Under Budget", "C": "⚠ Over Budget"}


def test_high_risk_thresholds_are_strict(spark):
    ar = spark.createDataFrame(
        [("AR-1", "FL", "120+", 10000.0, 0.05), ("AR-2", "FL", "120+", 10000.01, 0.2),
         ("AR-3", "FL", "120+", 10000.01, 0.1999), ("AR-4", "TX", "91-120", 50000.0, 0.1)],
        "ar_id string, state string, aging_bucket string, balance_amount double, "
        "recovery_score double")
    got = [(r.state, r.high_risk_count) for r in finance.ar_high_risk_by_state(ar).collect()]
    assert got == [("FL", 1)]


def test_appeal_turnaround_counts_the_day_boundary(spark):
    rows = [{"claim_id": f"c{i}", "provider_id": "P1", "claim_status": "DENIED",
             "denial_category": "coding", "submit_date": "2025-03-01"} for i in range(4)]
    filed = appeals(spark, [
        {"appeal_id": 1, "claim_id": "c0", "appeal_date": "2025-03-31",
         "appeal_outcome": " Approved "},
        {"appeal_id": 2, "claim_id": "c1", "appeal_date": "2025-04-01"},
        {"appeal_id": 3, "claim_id": "c2", "appeal_date": "not a date"},
    ])
    den = medallion.silver_denials(_silver(spark, rows), filed, denial_codes(spark))
    r = reports.appeal_turnaround(den).first()
    assert (r.denial_count, r.appealed_count) == (4, 2)
    assert r.avg_days_to_appeal == 30.5
    assert r.within_pct == 50.0
    assert r.approved_pct == 50.0
