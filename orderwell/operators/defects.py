"""Planted defects: exact copies, blanked values and invalid values.

The demonstration build corrupts clean input on purpose so the repairs of the
staging layer have something to repair. Rows are picked by the lowest seeded
hash keys (see :mod:`orderwell.operators.ranking`), so the same input and seed
pick the same rows whatever the partitioning. A copy and its original have keys
of their own, so a defect can hit one of them alone.

``max_copies`` states how often a row can occur in the input at most (orders with
unique ids: once, and twice after copies were planted). It spares the search for
repeated rows, which shuffles a hash of every row, and does not change the choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.operators.ranking import lowest_hash_rows

_RANK = "_defect_rank"

# Seeds and counts of the demonstration build.
DUPLICATE_SEED = 9
MAX_DUPLICATES = 300
DUPLICATE_DIVISOR = 20
NULL_SEED, NULL_COUNT = 11, 120
INVALID_SEED, INVALID_COUNT = 12, 80
# Blanking and invalid values are planted only above this many rows.
DEFECT_GUARD_ROWS = 200


def default_duplicate_count(rows: int) -> int:
    """min(300, rows // 20): the demonstration build's number of copies."""
    return min(MAX_DUPLICATES, rows // DUPLICATE_DIVISOR)


def inject_duplicates(df: DataFrame, n: int | None = None, seed: int = DUPLICATE_SEED,
                      total: int | None = None, max_copies: int | None = None) -> DataFrame:
    """Every row, plus one exact copy of each of ``n`` rows at distinct positions."""
    total = df.count() if total is None else total
    n = default_duplicate_count(total) if n is None else n
    if n <= 0:
        return df
    ranked, rest = lowest_hash_rows(df, n, seed, total, _RANK, max_copies)
    copies = F.when(F.col(_RANK) <= n, 2).otherwise(1)
    doubled = (ranked.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
                     .select(*df.columns))
    return rest.unionByName(doubled)


def _set_on_lowest(df: DataFrame, column: str, value, n: int, seed: int,
                   total: int | None, guard_rows: int, max_copies: int | None) -> DataFrame:
    total = df.count() if total is None else total
    if total <= guard_rows or n <= 0:
        return df
    ranked, rest = lowest_hash_rows(df, n, seed, total, _RANK, max_copies)
    dtype = df.schema[column].dataType
    new = F.when(F.col(_RANK) <= n, F.lit(value).cast(dtype)).otherwise(F.col(column))
    changed = ranked.withColumn(column, new).select(*df.columns)
    return rest.unionByName(changed)


def inject_nulls(df: DataFrame, column: str = "net_revenue", n: int = NULL_COUNT,
                 seed: int = NULL_SEED, total: int | None = None,
                 guard_rows: int = DEFECT_GUARD_ROWS, max_copies: int | None = None) -> DataFrame:
    """Set ``column`` to NULL on exactly ``n`` rows (copies are separate positions).

    Applied only when the input has more than ``guard_rows`` rows.
    """
    return _set_on_lowest(df, column, None, n, seed, total, guard_rows, max_copies)


def inject_invalid(df: DataFrame, column: str = "trip_distance", value: float = -1.0,
                   n: int = INVALID_COUNT, seed: int = INVALID_SEED, total: int | None = None,
                   guard_rows: int = DEFECT_GUARD_ROWS, max_copies: int | None = None) -> DataFrame:
    """Write ``value`` into ``column`` on exactly ``n`` rows, chosen independently
    of any earlier defect. Applied only above ``guard_rows`` rows."""
    return _set_on_lowest(df, column, value, n, seed, total, guard_rows, max_copies)
