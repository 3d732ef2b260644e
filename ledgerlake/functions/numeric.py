"""Exact money arithmetic on Column expressions.

Amounts arrive as doubles. Money is carried as ``decimal(28,10)`` built from
the double's exact binary value, summed exactly, and rounded half away from
zero only once, on output. All of it stays inside JVM expressions so it is
code-generated with the rest of the stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,10)"

_TWO_52 = float(2**52)
_FIVE_10 = 5**10  # 10**10 == 2**10 * 5**10
_LOW21 = (1 << 21) - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal10(c: str | Column) -> Column:
    """The exact value of a double rounded half away from zero to 10 places.

    A plain cast goes through the shortest decimal text of the double
    (``12345678.9``), which differs from the binary value in the tenth place
    for large amounts. Here the magnitude is split into its integer part and
    a fraction ``lo``. ``lo * 2**k`` is an integer ``m`` below ``2**55`` for
    ``k = 53 - floor(log2(lo))``, and ``lo * 10**10 = m * 5**10 / 2**(k - 10)``
    is rounded with 64-bit integer arithmetic only: the low 21 bits of ``m``
    are multiplied apart, and what they leave below ``2**21`` can't change
    the result. Beyond a shift of 83 the fraction is less than half a unit.
    Values of ``2**52`` and above are integers already and are cast.
    """
    d = _col(c)
    a = F.abs(d)
    hi = F.floor(a)  # exact for |d| < 2**52
    lo = a - hi
    k = F.lit(53) - F.floor(F.log2(lo)).cast("int")
    s = k - F.lit(10)
    m = (lo * F.pow(F.lit(2.0), k)).cast("bigint")
    part_a = F.shiftright(m, 21) * F.lit(_FIVE_10)
    part_b = m.bitwiseAND(F.lit(_LOW21)) * F.lit(_FIVE_10)
    half = _shl(F.lit(1).cast("bigint"), s - F.lit(22))
    x = F.when((lo == 0) | (s > 83), F.lit(0).cast("bigint")).otherwise(
        _shr(part_a + F.shiftright(part_b, 21) + half, s - F.lit(21))
    )
    magnitude = hi.cast("decimal(17,0)") + x.cast("decimal(11,0)") * F.lit(0.0000000001).cast("decimal(10,10)")
    signed = F.when(d < 0, -magnitude).otherwise(magnitude).cast(MONEY)
    return (
        F.when(d.isNull() | F.isnan(d), F.lit(None).cast(MONEY))
        .when(a < F.lit(_TWO_52), signed)
        .otherwise(d.try_cast(MONEY))
    )


def _shr(v: Column, bits: Column) -> Column:
    return F.call_function("shiftright", v, bits)


def _shl(v: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", v, bits)


def round_money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Round half away from zero and give ``decimal(precision, scale)``."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def exact_mean(total: str | Column, n: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """``total / n`` rounded once, half away from zero; NULL when ``n`` is 0.

    The division runs at scale 22 so the single rounding to ``scale`` places
    is exact for any count below about 10**12.
    """
    total, n = _col(total), _col(n)
    q = total.cast("decimal(26,10)") / F.nullif(n, F.lit(0)).cast("decimal(12,0)")
    return round_money(q, precision, scale)


def exact_ratio(num: str | Column, den: str | Column, precision: int, scale: int = 2) -> Column:
    """``num / den`` of two counts, rounded once half away from zero."""
    num, den = _col(num), _col(den)
    q = num.cast("decimal(20,0)") / F.nullif(den, F.lit(0)).cast("decimal(20,0)")
    return round_money(q, precision, scale)


def whole_number(c: str | Column) -> Column:
    """Text holding an integer (an optional sign and digits, blanks around
    allowed) as ``bigint``; anything else, including decimals, exponents
    and out-of-range values, gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
