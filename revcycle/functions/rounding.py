"""Exact rounding, half away from zero.

Reports round their figures half away from zero on the exact value.  Two
things make that hard with doubles: a double sum depends on the order in
which partitions are combined, and ``round(1.005, 2)`` on a double depends on
its binary value.  So money is summed as DECIMAL (exact and order-free), and
a ratio ``n / d`` is rounded with integer arithmetic:

    q = (2 * |n| * 10**k + |d|) div (2 * |d|),   result = sign(n * d) * q / 10**k

which is the exact half-away-from-zero rounding of ``n / d`` to ``k`` digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT38 = DecimalType(38, 0)
CENTS = DecimalType(18, 2)
SCORE = DecimalType(9, 4)


def _lit_int(value: int) -> Column:
    return F.lit(value).cast(INT38)


def as_integer(col: Column, scale: int = 0) -> Column:
    """``col * 10**scale`` as DECIMAL(38,0); exact when col has at most `scale` decimals."""
    if scale:
        col = col * _lit_int(10**scale)
    return col.cast(INT38)


def cents(col: str | Column) -> Column:
    """A money column as DECIMAL(18,2), so that sums are exact."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def round_exact(value: Column, digits: int) -> Column:
    """Round an exact DECIMAL or integer value half away from zero; DOUBLE out.

    Spark rounds DECIMAL with HALF_UP, which is half away from zero.
    """
    return F.round(value, digits).cast("double")


def round_half_away_int(num: Column, den: Column) -> Column:
    """Integer nearest to num / den, halves away from zero; NULL when den is 0.

    `num` and `den` must be integer valued.  Returns DECIMAL(38,0).
    """
    n = num.cast(INT38)
    d = den.cast(INT38)
    x = F.abs(n) * _lit_int(2) + F.abs(d)
    y = F.abs(d) * _lit_int(2)
    q = ((x - x % y) / y).cast(INT38)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed)


def round_ratio(num: Column, den: Column, digits: int, scale: int = 0) -> Column:
    """Exact ``round(num / den, digits)``, half away from zero; DOUBLE out.

    `num` and `den` are exact numbers with at most `scale` decimals (counts,
    cent sums with scale 2, score sums with scale 4).  NULL when `den` is 0
    or NULL.
    """
    n = as_integer(num, scale) * _lit_int(10**digits)
    d = as_integer(den, scale)
    q = round_half_away_int(n, d)
    if digits == 0:
        return q.cast("double")
    return q.cast("double") / F.lit(float(10**digits))


def pct(part: Column, whole: Column, digits: int = 2, scale: int = 0) -> Column:
    """``round(100 * part / whole, digits)``; NULL when `whole` is 0."""
    return round_ratio(as_integer(part, scale) * _lit_int(100), as_integer(whole, scale), digits)


def mean(total: Column, count: Column, digits: int, scale: int = 0) -> Column:
    """Rounded mean from an exact total and a row count."""
    return round_ratio(as_integer(total, scale), as_integer(count, 0) * _lit_int(10**scale), digits)


def fixed(col: str | Column, scale: int) -> Column:
    """A value already rounded to `scale` digits, as an exact DECIMAL.

    Spark converts a double to DECIMAL through its shortest decimal text, so
    a rounded rate such as 12.3456 becomes exactly 12.3456.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(24, scale))


def exact_diff(a: str | Column, b: str | Column, scale: int) -> Column:
    """``a - b`` of two values rounded to `scale` digits, computed exactly; DOUBLE out."""
    return (fixed(a, scale) - fixed(b, scale)).cast("double")
