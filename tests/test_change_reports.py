"""Roll-forward, run-out, change drivers and reference checks against plain versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from compare import duck
from revcycle.plans import jobs, quality


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def half_away(value: Fraction, digits: int) -> float:
    scaled = abs(value) * 10**digits
    whole = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    return float(Fraction(whole if value >= 0 else -whole, 10**digits))


def test_drivers_equal_a_plain_version_and_add_up(spark, folder):
    rows = [r for r in jobs.Inputs(spark, folder).silver.collect() if r.service_month and r.service_month.year == 2024]
    claims, denied = Counter(), Counter()
    for r in rows:
        for key in [None, *(("claim_type", r.claim_type), ("state", r.state), ("specialty", r.specialty), ("provider_id", r.provider_id))]:
            claims[r.lob, r.service_month, key] += 1
            denied[r.lob, r.service_month, key] += r.claim_status == "DENIED"
    expected = {}
    for lob in {r.lob for r in rows}:
        months = sorted({r.service_month for r in rows if r.lob == lob})
        for before, month in zip(months, months[1:]):
            at = lambda c, m, k=None: c[lob, m, k]
            total, total0, rate0 = at(claims, month), at(claims, before), Fraction(100 * at(denied, before), at(claims, before))
            for key in {k for (a, m, k) in claims if a == lob and m in (before, month) and k}:
                n, n0 = at(claims, month, key), at(claims, before, key)
                r0 = Fraction(100 * at(denied, before, key), n0) if n0 else rate0
                r = Fraction(100 * at(denied, month, key), n) if n else r0
                expected[month, lob, *key] = (n, at(denied, month, key), half_away(Fraction(n, total) * (r - r0), 4),
                                              half_away((Fraction(n, total) - Fraction(n0, total0)) * (r0 - rate0), 4))
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.denial_change_drivers(spark, folder).collect()}
    assert got == expected and got


def test_runout_equals_a_plain_version(spark, folder):
    last = (2025, 7)
    inputs = jobs.Inputs(spark, folder)
    served = {r.claim_id: r.service_month for r in inputs.silver.collect() if r.service_month and r.service_month < dt.date(2025, 8, 1)}
    paid, seen = defaultdict(Counter), set()
    for r in inputs.raw.remittances.collect():
        if r.remit_id in seen or r.claim_id not in served or not r.paid_at or r.paid_at >= dt.datetime(2025, 8, 1):
            continue
        seen.add(r.remit_id)
        month = served[r.claim_id]
        paid[month][max(0, (r.paid_at.year - month.year) * 12 + r.paid_at.month - month.month)] += round(r.paid_amount * 100)
    age = {m: (last[0] - m.year) * 12 + last[1] - m.month for m in paid}
    upto = lambda m, k: sum(v for lag, v in paid[m].items() if lag <= k) / 100
    growth = {}
    for k in range(max(age.values())):
        old = [m for m in paid if age[m] > k]
        base = sum(upto(m, k) for m in old)
        growth[k] = sum(upto(m, k + 1) for m in old) / base if base > 0 else 1.0
    got = {r.service_month: r for r in jobs.collections_runout(spark, folder).collect()}
    assert got.keys() == paid.keys()
    for month, r in got.items():
        total = now = upto(month, age[month])
        for k in range(age[month], max(age.values())):
            total *= growth[k]
        assert [r.paid_to_date, r.expected_total, r.expected_remaining] == pytest.approx([now, total, total - now], abs=0.0051)
        assert r.collected_pct == (pytest.approx(100 * now / total, abs=0.0051) if total else None)
    assert got[min(got)].expected_remaining == 0


def test_references_equal_plain_sql(spark, folder):
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.reference_integrity(spark, folder).collect()}
    tables = duck(folder)
    for table, key, target, amount in quality.REFERENCES:
        orphan = f"{key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)"
        money = f"coalesce(sum({amount}::DECIMAL(18,2)) FILTER ({orphan}), 0)::DOUBLE" if amount else "NULL"
        assert found.pop((table, key, target)) == tables.execute(
            f"SELECT count(*), count(*) FILTER ({key} IS NULL), count(*) FILTER ({orphan}), "
            f"count(DISTINCT {key}) FILTER ({orphan}), {money} FROM {table}").fetchone()
    assert not found


def test_references_need_no_join(spark, data_root, capsys):
    """A join would hold each key several times in a task: counted, known, and sorted on both sides."""
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
    quality.key_counts(read).explain()
    assert "Join" not in capsys.readouterr().out
