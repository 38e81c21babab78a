"""Pieces of DuckDB SQL text used by the reference queries that test the jobs.

They mirror the exact rounding of :mod:`revcycle.functions.rounding` with
HUGEINT arithmetic.
"""

from __future__ import annotations


def rr(n: str, d: str, k: int) -> str:
    """Exact half-away-from-zero ``round(n / d, k)`` of integer-valued n and d; NULL if d = 0."""
    n_, d_ = f"(({n})::HUGEINT)", f"(({d})::HUGEINT)"
    q = f"((2 * abs({n_}) * {10 ** k} + abs({d_})) // (2 * abs({d_})))"
    return (f"(CASE WHEN {d_} = 0 THEN NULL ELSE "
            f"(sign({n_}) * sign({d_}) * {q})::DOUBLE / {float(10 ** k)} END)")


def pct(part: str, whole: str, k: int = 2) -> str:
    """``round(100 * part / whole, k)`` of integer-valued part and whole."""
    return rr(f"({part})::HUGEINT * 100", whole, k)


def cents(expr: str) -> str:
    """An exact money sum in whole cents (HUGEINT)."""
    return f"(({expr}) * 100)::HUGEINT"


def money(col: str) -> str:
    return f"({col})::DECIMAL(18,2)"


def pdate(col: str) -> str:
    """A string as DATE when, trimmed, it is a valid YYYY-MM-DD date; else NULL."""
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d')::DATE END)")


def bucket_sort(col: str = "aging_bucket") -> str:
    return (f"(CASE {col} WHEN '0-30' THEN 1 WHEN '31-60' THEN 2 WHEN '61-90' THEN 3 "
            f"WHEN '91-120' THEN 4 WHEN '120+' THEN 5 END)::BIGINT")


def ri(n: str, d: str) -> str:
    """Exact half-away-from-zero ``round(n / d)`` of integer-valued n and d as HUGEINT;
    NULL if d = 0."""
    n_, d_ = f"(({n})::HUGEINT)", f"(({d})::HUGEINT)"
    return (f"(CASE WHEN {d_} = 0 THEN NULL ELSE sign({n_}) * sign({d_}) * "
            f"((2 * abs({n_}) + abs({d_})) // (2 * abs({d_}))) END)")
