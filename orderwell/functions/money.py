"""Exact money and distance arithmetic.

Amounts arrive as doubles that carry at most four decimals (cents for money,
imputed revenues have four). Summing doubles drifts, and Spark's ``round`` on a
double differs from a decimal round on ties, so sums are taken over integer
units of 1/10,000 and rounded half away from zero with integer division. Long
sums stay inside whole-stage code generation, unlike wide decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point scale: every amount is an integer number of 1/10,000 units.
UNIT_DIGITS = 4
UNITS = 10 ** UNIT_DIGITS


def clean_double(c: Column | str) -> Column:
    """NaN becomes NULL, so it cannot poison sums or pass ``coalesce``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def to_units(c: Column | str) -> Column:
    """A double with at most four decimals as exact integer units (NULL, NaN -> NULL)."""
    return F.rint(clean_double(c) * F.lit(float(UNITS))).cast("bigint")


def units_to_double(c: Column | str) -> Column:
    """Integer units back to the nearest double of the exact decimal value."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double") / F.lit(float(UNITS))


def half_up_quotient(num: str, den: str) -> str:
    """SQL text of num / den, rounded half away from zero in integer arithmetic."""
    return (
        f"(CASE WHEN {num} < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({num}) + ({den})) div (2 * ({den})))"
    )


def rounded_units(sum_col: str, places: int) -> Column:
    """Round a sum held in units to ``places`` decimals, half away from zero.

    Returns a double; NULL stays NULL.
    """
    step = 10 ** (UNIT_DIGITS - places)
    expr = half_up_quotient(sum_col, str(step))
    return (F.expr(expr).cast("double") / F.lit(float(10 ** places))).alias(sum_col)


def rounded_mean(sum_col: str, count_col: str, places: int) -> Column:
    """Exact mean of a units sum over a count, rounded half away from zero.

    NULL when the count is zero or NULL.
    """
    step = 10 ** (UNIT_DIGITS - places)
    den = f"CAST({count_col} AS BIGINT) * {step}"
    expr = (
        f"CASE WHEN {count_col} IS NULL OR {count_col} = 0 OR {sum_col} IS NULL THEN NULL "
        f"ELSE {half_up_quotient(sum_col, den)} END"
    )
    return F.expr(expr).cast("double") / F.lit(float(10 ** places))


def exact_mean(sum_col: str, count_col: str) -> Column:
    """Unrounded mean: the exact sum as a double divided by the count."""
    return F.when(
        F.col(count_col) > 0,
        units_to_double(sum_col) / F.col(count_col).cast("double"),
    )


def round_cents_half_even(c: Column | str) -> Column:
    """Round a double to cents, ties to even (NumPy's rounding)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)
