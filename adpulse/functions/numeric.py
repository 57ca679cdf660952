"""Rounding, safe division and exact money arithmetic.

Money arrives as doubles holding whole cents. Summing doubles depends on the
order rows meet, so money is summed as ``decimal(18,2)`` (exact) and only cast
back to double at the end. Rounding multiplies by a power of ten and rounds
to an integer, halves away from zero, which keeps the result identical to
``round(x, n)`` in engines that round the scaled double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    scale = float(10**places)
    return F.round(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def r2(c: Column | str) -> Column:
    return round_to(c, 2)


def r4(c: Column | str) -> Column:
    return round_to(c, 4)


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as a double, NULL when b is 0 or NULL or a is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def money(c: Column | str) -> Column:
    """A double amount of whole cents as an exact decimal."""
    return _col(c).cast(MONEY)


def money_sum0(c: Column | str) -> Column:
    """Exact sum with NULL treated as 0; 0.0 for an empty group."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY)).cast("double")


def exact_ratio(a: Column, b: Column, places: int) -> Column:
    """a / b of two decimals, rounded once, halves away from zero; NULL when b is 0 or either is NULL."""
    return F.round(F.try_divide(a, b), places).cast("double")
