"""Exact money arithmetic and rounding.

Money arrives as doubles holding whole cents. Summing doubles drifts, and rounding a
double rounds its binary value, so 1.005 may become 1.00. Every sum of money and every
mean below is therefore computed in fixed-point decimals and rounded half away from
zero only at the end, then returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money in cents: 16 integer digits, 2 decimals. Sums widen to DECIMAL(28, 2).
MONEY = DecimalType(18, 2)
# Counts used as divisors; 20 digits keeps the quotient scale at 12 or more.
_COUNT = DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double holding cents as an exact DECIMAL(18, 2)."""
    return _col(c).cast(MONEY)


def exact_sum(c: Column | str, scale: int = 2) -> Column:
    """Sum of a cents (or ``scale``-place) column in exact decimals; NULL if all are NULL."""
    return F.sum(_col(c).cast(DecimalType(18, scale)))


def exact_mean(c: Column | str, scale: int = 2) -> Column:
    """Mean of non-NULL values of a ``scale``-place column, as an exact decimal quotient.

    Integers use ``scale=0``. The quotient keeps at least 12 decimals, so a later
    rounding to 1 or 2 places sees the true value, not a pre-rounded one.
    """
    c = _col(c)
    return F.try_divide(
        F.sum(c.cast(DecimalType(18, scale))), F.count(c).cast(_COUNT)
    )


def mean_rounded(c: Column | str, places: int = 2, scale: int = 2) -> Column:
    """Mean of the non-NULL values of a ``scale``-place column (cents: 2; integers: 0),
    rounded half away from zero to ``places`` with integer arithmetic, so the result
    is exact however many rows are averaged; NULL when all are NULL."""
    c = _col(c)
    return mean_of(F.sum(c.cast(DecimalType(18, scale))), F.count(c), places, scale)


def mean_of(total: Column, count: Column, places: int = 2, scale: int = 2) -> Column:
    """The mean of ``scale``-place values from their exact sum and their number, rounded
    like ``mean_rounded``."""
    factor = F.lit(10 ** scale).cast(DecimalType(20, 0))
    return round_quotient(total * factor, count.cast(DecimalType(20, 0)) * factor, places)


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero and return a double.

    Decimals round exactly. A double is first taken at its shortest decimal form, so
    1.005 rounds to 1.01 as written, not to the binary value just below it.
    """
    return F.round(_col(c), places).cast("double")


# Counts and money sums as ratio operands: 18 integer digits, 2 decimals. Narrow
# operands keep 14 decimals in the quotient, so rounding it to 2 places is exact
# unless the denominator exceeds about 10^12.
_RATIO = DecimalType(20, 2)


def ratio_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero; NULL when the
    denominator is 0 or NULL. Both sides may be counts or exact decimals."""
    num = numerator.cast(_RATIO) * F.lit(100).cast(DecimalType(3, 0))
    den = denominator.cast(_RATIO)
    return round_half_up(F.try_divide(num, den), places)


def round_quotient(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` for whole-number operands, rounded half away from
    zero with integer arithmetic only, so the result is exact at any size; NULL when
    the denominator is 0 or NULL. Returns a double."""
    scale = F.lit(10 ** places).cast(DecimalType(10, 0))
    num = numerator.cast(DecimalType(38, 0))
    den = F.nullif(denominator.cast(DecimalType(38, 0)), F.lit(0).cast(DecimalType(38, 0)))
    two = F.lit(2).cast(DecimalType(1, 0))
    magnitude = (F.abs(num) * scale * two + den).cast(DecimalType(38, 0))
    divisor = (den * two).cast(DecimalType(38, 0))
    # Floor division without a rounded quotient: remove the remainder first, so the
    # division below is exact.
    units = ((magnitude - F.pmod(magnitude, divisor)) / divisor).cast(DecimalType(38, 0))
    return (F.signum(num) * units / scale).cast("double")


def pct(flag: Column | str, places: int = 2) -> Column:
    """Percentage of rows where a boolean is true among rows where it is known.

    NULL flags are left out of both sides; NULL when no flag is known.
    """
    flag = _col(flag)
    return ratio_pct(F.count_if(flag), F.count(flag), places)
