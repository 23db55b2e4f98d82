"""Value repairs applied in staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwell.functions.money import clean_double


def clamp_min(c: Column | str, floor: int = 1) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL (unlike ``greatest``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < floor, F.lit(floor).cast("bigint")).otherwise(c)


def null_if_below(c: Column | str, floor: float = 0.0) -> Column:
    """Values below ``floor`` become NULL; others, zero and NULL unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(c, F.lit(floor)) < floor, F.lit(None).cast("double")).otherwise(c)


def net_from_gross(gross: Column | str, discount: Column | str) -> Column:
    """gross x (1 - discount), computed exactly in decimals and returned as a double."""
    gross = F.col(gross) if isinstance(gross, str) else gross
    discount = F.col(discount) if isinstance(discount, str) else discount
    g = clean_double(gross).cast("decimal(20,6)")
    d = clean_double(discount).cast("decimal(20,6)")
    return (g * (F.lit(1).cast("decimal(20,6)") - d)).cast("double")
