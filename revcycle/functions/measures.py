"""Shared aggregate expressions and business labels.

DR (denial rate) is 100 * DENIED claims / all claims; CR (collection rate) is
100 * sum(paid_amount) / sum(billed_amount), NULL when billed sums to 0.
Money is summed as exact cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revcycle.functions.rounding import cents

# Claim statuses after cleaning.
PAID, DENIED, PENDING = "PAID", "DENIED", "PENDING"

# Aging buckets in their reporting order, numbered 1-5.
BUCKETS = ["0-30", "31-60", "61-90", "91-120", "120+"]

# Recovery-score line per aging bucket: (first day, last day, top score, bottom score).
# The score falls linearly from top on the first day to bottom on the last day, clamped.
RECOVERY_SCORE_LINES = {
    "0-30": (1, 30, 0.99, 0.85),
    "31-60": (31, 60, 0.89, 0.70),
    "61-90": (61, 90, 0.74, 0.45),
    "91-120": (91, 120, 0.54, 0.25),
    "120+": (121, 365, 0.29, 0.05),
}


def count_status(status: str, col: str = "claim_status") -> Column:
    return F.count(F.when(F.col(col) == status, True))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, True))


def sum_cents(col: str | Column) -> Column:
    """Exact sum of a money column (DECIMAL); NULL when no value."""
    return F.sum(cents(col))


def bucket_sort(col: str = "aging_bucket") -> Column:
    """Bucket position 1-5 as BIGINT; NULL for an unknown bucket."""
    c = F.col(col)
    expr = None
    for i, b in enumerate(BUCKETS, start=1):
        expr = F.when(c == b, F.lit(i)) if expr is None else expr.when(c == b, F.lit(i))
    return expr.cast("bigint")


def aging_bucket(days: Column) -> Column:
    """Bucket of a days-outstanding value: up to 30, 60, 90, 120, then 120+."""
    return (
        F.when(days <= 30, "0-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .when(days <= 120, "91-120")
        .otherwise("120+")
    )
