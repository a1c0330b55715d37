"""Money arithmetic: rounding and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Places that a sum of money is settled at before it is rounded to cents.
SETTLED = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero on the shortest decimal text of a double.

    Spark's ``round`` on doubles works on that text, so ``1.005`` becomes
    ``1.01`` rather than the ``1.0`` that binary rounding gives. NULL and NaN
    are kept.
    """
    return F.round(_col(c), scale)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_sum(c: Column | str, scale: int) -> Column:
    """Round a sum or mean of money half away from zero.

    Adding doubles in another order moves the last binary digits. Rounding to
    ``SETTLED`` places first removes them, so an amount that ends on a half
    always rounds the same way. NULL, NaN and infinite sums are kept.
    """
    return F.round(F.round(_col(c), SETTLED), scale)
