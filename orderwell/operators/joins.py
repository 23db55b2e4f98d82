"""Size-checked, skew-aware dimension joins.

A dimension is broadcast only after its row count has been checked against a
limit. Beyond the limit the join shuffles, and keys of the fact side that are
hot enough to overload one task are salted: their fact rows are spread over
``salt_buckets`` sub-keys and their dimension rows are replicated to match.
The hot-key list is bounded by construction (a key is hot only above a fixed
share of the rows, so there are at most 1/share of them) and is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# A fact key is hot when it holds more than this share of the fact rows.
HOT_KEY_SHARE = 0.01
# Sub-keys a hot key is split into.
SALT_BUCKETS = 64

_SALT, _HOT = "_join_salt", "_join_hot"


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` is within both limits (measured, not estimated).

    One aggregate adds up rows and text lengths, combined in each task.
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    width = sum(texts, F.lit(16 * len(df.columns))).cast("bigint")
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return found["rows"] <= max_rows and found["bytes"] <= max_bytes


def hot_keys(df: DataFrame, keys: list[str], share: float = HOT_KEY_SHARE,
             total: int | None = None) -> DataFrame:
    """Keys holding more than ``share`` of the rows of ``df``: at most 1/share rows."""
    total = df.count() if total is None else total
    limit = max(1, int(total * share))
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > limit).select(*keys).withColumn(_HOT, F.lit(True)))


def dimension_join(fact: DataFrame, dim: DataFrame, keys: list[str], how: str = "left",
                   max_broadcast_rows: int = BROADCAST_MAX_ROWS,
                   salt_buckets: int = SALT_BUCKETS, hot_share: float = HOT_KEY_SHARE,
                   extra_condition=None) -> DataFrame:
    """Join ``fact`` to ``dim`` on equal ``keys`` (NULL keys never match).

    Broadcasts ``dim`` when its checked size allows; otherwise a shuffle join
    with hot fact keys salted. ``extra_condition(fact, dim)`` may add a
    further equality between the two sides.
    """
    if fits_broadcast(dim, max_broadcast_rows):
        d = F.broadcast(dim)
        if extra_condition is None:
            return fact.join(d, keys, how)
        cond = [fact[k] == d[k] for k in keys] + [extra_condition(fact, d)]
        return fact.join(d, cond, how).drop(*[d[k] for k in keys])
    hot = F.broadcast(hot_keys(fact, keys, hot_share))
    # rows without a key match nothing and would otherwise all meet in one task
    spread = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys], F.coalesce(_HOT, F.lit(False)))
    salted_fact = (fact.join(hot, keys, "left")
                       .withColumn(_SALT, F.when(spread, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]),
                                                                      F.lit(salt_buckets)))
                                            .otherwise(F.lit(0)).cast("int"))
                       .drop(_HOT))
    salted_dim = (dim.join(hot, keys, "left")
                     .withColumn(_SALT, F.explode(F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                                                   .otherwise(F.array(F.lit(0)))))
                     .drop(_HOT))
    if extra_condition is None:
        return salted_fact.join(salted_dim, keys + [_SALT], how).drop(_SALT)
    cond = ([salted_fact[k] == salted_dim[k] for k in keys + [_SALT]]
            + [extra_condition(salted_fact, salted_dim)])
    joined = salted_fact.join(salted_dim, cond, how)
    return joined.drop(*[salted_dim[k] for k in keys + [_SALT]]).drop(salted_fact[_SALT])
