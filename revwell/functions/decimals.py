"""Exact decimal arithmetic for money and ratios.

Spark divides decimals to a limited scale (six places once precision runs
out) and then rounds again, which can round a value twice.  Ratios here are
computed on integers instead: both sides are scaled to whole numbers in
``decimal(38,0)`` and the quotient is rounded half away from zero with one
integral division, so every reported ratio is rounded exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)
MONEY = DecimalType(14, 2)
MONEY_SUM = DecimalType(38, 2)


def dec(value: str | int) -> Column:
    """A decimal literal (never a float)."""
    return F.lit(Decimal(str(value)))


def whole(value: int) -> Column:
    return F.lit(value).cast(WHOLE)


def unscaled(col: Column, scale: int) -> Column:
    """The integer ``col * 10**scale`` as ``decimal(38,0)``; exact when col has at most ``scale`` places."""
    if scale == 0:
        return col.cast(WHOLE)
    return (col.cast(DecimalType(38, scale)) * F.lit(10**scale)).cast(WHOLE)


def round_quotient(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero for integral decimals, as a bigint; null when den is 0 or null."""
    two = whole(2)
    a_num = F.abs(num)
    a_den = F.abs(den)
    quot = F.call_function("div", (two * a_num + a_den).cast(WHOLE), (two * a_den).cast(WHOLE))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (num != 0), -quot).otherwise(quot)
    return F.when(den != 0, signed)


def scaled_back(q: Column, scale: int, precision: int) -> Column:
    """Turn an integer count of ``10**-scale`` units back into ``decimal(precision, scale)``."""
    if scale == 0:
        return q.cast(DecimalType(precision, 0))
    return (q.cast(WHOLE) * F.lit(Decimal(1).scaleb(-scale))).cast(DecimalType(precision, scale))


def exact_ratio(
    num: Column,
    den: Column,
    scale: int,
    num_scale: int = 2,
    den_scale: int = 2,
    precision: int = 10,
) -> Column:
    """``num / den`` rounded once, half away from zero, to ``scale`` places.

    ``num_scale``/``den_scale`` are the decimal places the operands carry
    (0 for counts).  The result is ``decimal(precision, scale)``; it is null
    when the denominator is 0 or null.
    """
    n = unscaled(num, num_scale)
    d = unscaled(den, den_scale)
    k = den_scale - num_scale + scale
    if k >= 0:
        n = (n * whole(10**k)).cast(WHOLE)
    else:
        d = (d * whole(10 ** (-k))).cast(WHOLE)
    return scaled_back(round_quotient(n, d), scale, precision)


def round_money(col: Column, scale: int = 2, precision: int = 14) -> Column:
    """Round an exact decimal expression half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def sum_money(col: Column) -> Column:
    """Sum of a money column as ``decimal(38,2)``; null over no rows."""
    return F.sum(col).cast(MONEY_SUM)


def sum_money_or_zero(col: Column) -> Column:
    """Sum of a money column as ``decimal(38,2)``; 0 over no rows."""
    return F.coalesce(F.sum(col).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))


def sql_exact_ratio(num: str, den: str, scale: int, num_scale: int = 2, den_scale: int = 2, precision: int = 10) -> str:
    """The SQL (DuckDB) form of ``exact_ratio``: integer arithmetic in HUGEINT, rounded once."""
    k = den_scale - num_scale + scale
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    if k >= 0:
        n = f"({n} * {10 ** k})"
    else:
        d = f"({d} * {10 ** (-k)})"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"CAST(CASE WHEN ({den}) <> 0 THEN CAST({q} AS DECIMAL(38,0)) * {unit} END AS DECIMAL({precision},{scale}))"
