"""Exact and float rounding helpers as Spark column expressions.

Two rounding rules coexist in the product:

* Cleaning rounds provider floats to four places the way NumPy does:
  scale the binary value, round half to even, scale back.
* Analysis figures are exact decimals rounded half away from zero. A
  ratio is never formed as a double or as a Spark decimal quotient (which
  is itself rounded at some scale and could round twice); the numerator and
  denominator are kept as integers and the rounded quotient is found with
  integer division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

XG_SCALE = 4
"""Places kept for xG and pitch coordinates in the warehouse."""

XG_UNITS = 10**XG_SCALE
"""Integer units per 1.0 of a decimal(6,4) xG value."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_float(col: Column | str, places: int = 4) -> Column:
    """Round a double to ``places`` like NumPy: half to even on the binary value.

    NULL stays NULL and NaN stays NaN.
    """
    factor = float(10**places)
    return F.rint(_col(col) * F.lit(factor)) / F.lit(factor)


def decimal_units(col: Column | str, scale: int = XG_SCALE) -> Column:
    """Exact integer count of ``10**-scale`` units in a decimal column (bigint)."""
    return (_col(col) * F.lit(10**scale)).cast("bigint")


def round_ratio(num: Column, den: Column, scale: int, precision: int = 10) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are integral columns. A zero or NULL denominator gives
    NULL. The result is ``decimal(precision, scale)``. With ``q = |num| / |den|``
    the rounded magnitude is ``floor(q * 10**scale + 1/2)``, which in integers is
    ``(2 * |num| * 10**scale + |den|) div (2 * |den|)``.
    """
    n, d = num.cast("bigint"), den.cast("bigint")
    safe_d = F.when(d != 0, d)
    # The products can pass 64 bits: a bigint has up to 19 digits, and the factor adds its own.
    top = (F.abs(n).cast(DecimalType(20, 0)) * F.lit(Decimal(2 * 10**scale))).cast(DecimalType(38, 0))
    bottom = F.abs(safe_d).cast(DecimalType(20, 0))
    magnitude = F.call_function("div", top + bottom, bottom * F.lit(Decimal(2)))
    signed = F.when((n < 0) != (safe_d < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))
    return (signed.cast(DecimalType(19, 0)) * unit).cast(DecimalType(precision, scale))


def round_decimal(col: Column | str, scale: int, precision: int = 10) -> Column:
    """Round an exact decimal half away from zero and fix its type."""
    return F.round(_col(col), scale).cast(DecimalType(precision, scale))
