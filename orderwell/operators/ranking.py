"""Distributed dense ranking by a seeded row hash.

``hash_rank`` numbers the rows of a DataFrame 1..N in the order of a seeded
63-bit hash of their values and their copy number. It is the base of repeatable
sampling, dense surrogate keys and planted defects.

How it stays parallel and skew-proof:

1. The copies of a row are numbered 1..m, so that they have hashes of their own
   and are drawn one by one, not all or none. Only 63-bit hashes are shuffled to
   find out which rows repeat; all others are copy 1 and stay where they are.
   Repeated rows are collapsed with a grouped count, combined map-side, and
   expanded again. Large groups of copies are expanded in chunks by many tasks,
   which does not change any hash or rank.
2. Rows are split into hash-range buckets (the top bits of the hash) of similar
   size, small enough to keep every task busy, and numbered within their bucket.
   Only the columns that are used later travel with them.
3. Bucket offsets come from a table of bucket totals whose size is bounded by
   the bucket count, so it is broadcast. The hashes of step 1 yield the totals.

Because the order is a function of values, copy numbers and the seed only, the
same input receives the same ranks whatever the partitioning or file layout.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions.hashing import KEY_BITS, KEY_SPACE, row_key

# Rows per hash-range bucket; one bucket is sorted by one task.
ROWS_PER_BUCKET = 1 << 13
# At most 2^20 buckets, so the bucket offset table stays small enough to broadcast.
MAX_BUCKET_BITS = 20
# Copies expanded by one task before a copy group is split across tasks.
EXPAND_CHUNK = 1 << 20

# A bucket of so many times the usual size holds many copies of a row.
CROWDED = 4

# Hashes of repeated rows that are sent to every task at most (16 MB).
MAX_SENT_HASHES = 2_000_000

_K, _B, _M, _COPY, _C, _TIE, _SIZE = "_hr_key", "_hr_bucket", "_hr_mult", "_hr_copy", "_hr_chunk", "_hr_tie", "_hr_size"


def bucket_bits(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Number of hash bits that split ``rows`` into buckets of about ``rows_per_bucket``."""
    if rows <= rows_per_bucket:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(rows / rows_per_bucket)))


def _bucket(bits: int) -> Column:
    return F.shiftright(F.col(_K), KEY_BITS - bits)


def _opaque(key: Column) -> Column:
    """The same value, with a part that is not deterministic, so that the optimizer leaves it as it is.

    It would otherwise derive conditions from a hash for every subset of renamed or cast columns.
    """
    return key + 0 * F.spark_partition_id()


def _copy_key(columns: list[str], copy: int, seed: int) -> Column:
    """Hash key of a row's copy of this number, whether or not the row has that many."""
    return _opaque(row_key([*columns, F.lit(copy).cast("bigint")], seed))


def _collapsed(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_M))


def _expanded(grouped: DataFrame, seed: int, expand_chunk: int) -> DataFrame:
    """Every copy of the collapsed rows with its hash key, and a second hash that orders
    different rows of one key."""
    cols = [c for c in grouped.columns if c != _M]
    few = (grouped.where(F.col(_M) <= expand_chunk)
                  .withColumn(_COPY, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(_M)))))
    first, size = F.col(_C) * expand_chunk, F.lit(expand_chunk)
    many = (grouped.where(F.col(_M) > expand_chunk)
                   .withColumn(_C, F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                        F.floor((F.col(_M) - 1) / expand_chunk))))
                   .repartition(F.xxhash64(*cols, _C))
                   .withColumn(_COPY, F.explode(F.sequence(first + 1, F.least(first + size, F.col(_M))))))
    return (few.select(*cols, _COPY).unionByName(many.select(*cols, _COPY))
               .select(*cols, _opaque(row_key([*cols, _COPY], seed)).alias(_K), _opaque(F.xxhash64(*cols)).alias(_TIE)))


def keyed_copies(df: DataFrame, seed: int, expand_chunk: int = EXPAND_CHUNK, bits: int = 0) -> tuple[DataFrame, DataFrame]:
    """Every row of ``df`` with the hash key of its copy under ``seed``, and the number of
    rows in each bucket of ``bits`` hash bits.

    ``df`` is read three times: for the hashes, for single rows and for those whose
    hash repeats. The latter are grouped by all columns, which tells apart the rare
    rows that only share a hash.
    """
    hashed = df.withColumn(_K, _copy_key(df.columns, 1, seed))
    single = F.col(_M) == 1
    # one row per repeated hash, and one per bucket with the number of its single rows
    found = (hashed.groupBy(_K).agg(F.count(F.lit(1)).alias(_M))
                   .groupBy(F.when(~single, F.col(_K)).alias(_K), F.when(single, _bucket(bits)).alias(_B))
                   .agg(F.count(F.lit(1)).alias(_SIZE)).checkpoint(eager=True))
    sizes, repeated = found.where(F.col(_K).isNull()).select(_B, _SIZE), found.where(F.col(_K).isNotNull()).select(_K)
    hashes = repeated.count()
    if hashes == 0:
        return hashed.withColumn(_TIE, F.lit(None).cast("bigint")), sizes
    if hashes <= MAX_SENT_HASHES:
        repeated = F.broadcast(repeated)
    copies = _expanded(_collapsed(hashed.join(repeated, _K, "left_semi").select(*df.columns)).checkpoint(eager=True),
                       seed, expand_chunk)
    keyed = hashed.join(repeated, _K, "left_anti").withColumn(_TIE, F.lit(None).cast("bigint")).unionByName(copies)
    more = copies.groupBy(_bucket(bits).alias(_B)).agg(F.count(F.lit(1)).alias(_SIZE))
    return keyed, sizes.unionByName(more).groupBy(_B).agg(F.sum(_SIZE).alias(_SIZE))


def _rank_keyed(keyed: DataFrame, rank_col: str, sizes: DataFrame, bits: int, ties: tuple[str, ...] = (_TIE,)) -> DataFrame:
    """Replace the hash key by the dense rank in key order; ``sizes`` has the rows of each bucket.

    ``ties`` are the columns that order rows of one key.
    """
    cols = [c for c in keyed.columns if c not in (_K, _TIE)]
    # at most 2^MAX_BUCKET_BITS rows, broadcast by construction
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(sizes.select(_B, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias("_hr_offset")))
    order = Window.partitionBy(_B).orderBy(_K, *ties)
    return (keyed.withColumn(_B, _bucket(bits)).withColumn("_hr_place", F.row_number().over(order)).join(offsets, _B)
                 .select((F.col("_hr_offset") + F.col("_hr_place")).cast("bigint").alias(rank_col), *cols))


def hash_rank(df: DataFrame, seed: int, rank_col: str, total: int | None = None,
              rows_per_bucket: int = ROWS_PER_BUCKET, expand_chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Every row of ``df`` plus ``rank_col``: a dense rank 1..N in seeded hash order.

    ``total`` is the row count when already known (saves a count).
    """
    if rank_col in df.columns:
        raise ValueError(f"{rank_col} already exists")
    bits = bucket_bits(df.count() if total is None else total, rows_per_bucket)
    keyed, sizes = keyed_copies(df, seed, expand_chunk, bits)
    return _rank_keyed(keyed, rank_col, sizes, bits)


def key_threshold(wanted: int, total: int, margin: float = 0.05) -> int:
    """Hash-key bound below which about ``wanted`` of ``total`` rows fall, with headroom."""
    if total <= 0:
        return KEY_SPACE
    expected = wanted * (1.0 + margin) + 6.0 * math.sqrt(max(wanted, 1)) + 64.0
    frac = min(1.0, expected / total)
    return KEY_SPACE if frac >= 1.0 else int(frac * KEY_SPACE)


def lowest_hash_rows(df: DataFrame, n: int, seed: int, total: int, rank_col: str,
                     max_copies: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (candidates ranked by hash, the other rows).

    The candidates are all rows whose hash key lies below a threshold chosen so
    they number at least ``n`` (about ``n`` plus a small margin); they carry
    ``rank_col`` 1..C in hash order, so the ``n`` rows with the lowest hash keys
    are those with rank <= n. Only the candidates are sorted, however large
    ``df`` is; they are checkpointed to the shared checkpoint folder, which
    bounds the work a lost executor repeats.

    ``max_copies`` states that no row occurs more often than that in ``df``. Then
    only rows with a low key for one of so many copies are searched for copies,
    and nothing else is shuffled. The choice is the same.
    """
    threshold = key_threshold(n, total)
    keyed = None if max_copies else keyed_copies(df, seed)[0]
    while threshold < KEY_SPACE:
        if max_copies:
            low = reduce(or_, [_copy_key(df.columns, copy, seed) < threshold for copy in range(1, max_copies + 1)])
            near = _expanded(_collapsed(df.where(low)), seed, EXPAND_CHUNK).checkpoint(eager=True)
            rest = df.where(~low).unionByName(near.where(F.col(_K) >= threshold).select(*df.columns))
            candidates = near.where(F.col(_K) < threshold)
        else:
            candidates = keyed.where(F.col(_K) < threshold).checkpoint(eager=True)
            rest = keyed.where(F.col(_K) >= threshold).select(*df.columns)
        found = candidates.count()
        if found >= n:
            bits = bucket_bits(found)
            sizes = candidates.groupBy(_bucket(bits).alias(_B)).agg(F.count(F.lit(1)).alias(_SIZE))
            return _rank_keyed(candidates, rank_col, sizes, bits), rest
        threshold = min(KEY_SPACE, threshold * 2)
    return hash_rank(df, seed, rank_col, total), df.limit(0)


def assign_surrogate_key(df: DataFrame, key_col: str = "order_id", seed: int = 0,
                         total: int | None = None) -> DataFrame:
    """Dense ids 1..N on every row, in seeded hash order; ``key_col`` comes first."""
    ranked = hash_rank(df, seed, key_col, total=total)
    return ranked.select(key_col, *df.columns)


def number_rows(df: DataFrame, key_col: str = "order_id", seed: int = 0, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Dense ids 1..N on every row, in the hash order of the rows' values; ``key_col`` comes first.

    Equal rows have ids that follow each other. Which of them has which id makes no
    difference, so copies need no hash of their own, as they do in
    :func:`assign_surrogate_key`, and are not searched for. ``df`` is read twice, for
    the bucket sizes and for the rows. Buckets crowded with copies would each keep
    one task busy, so their rows come last and are numbered copy by copy.
    """
    usual = df.count()
    bits = bucket_bits(usual, rows_per_bucket)
    keyed = df.withColumn(_K, _opaque(row_key(df.columns, seed)))
    sizes = keyed.groupBy(_bucket(bits).alias(_B)).agg(F.count(F.lit(1)).alias(_SIZE)).checkpoint(eager=True)
    crowded = F.col(_SIZE) > CROWDED * max(rows_per_bucket, usual >> bits)
    count = sizes.agg(F.sum(F.when(crowded, F.col(_SIZE))).alias("crowded"), F.sum(F.when(~crowded, F.col(_SIZE))).alias("other")).first()
    if not count["crowded"]:
        return _rank_keyed(keyed, key_col, sizes, bits, tuple(df.columns))
    full = F.broadcast(sizes.where(crowded).select(_B))
    placed = keyed.withColumn(_B, _bucket(bits))
    copies = hash_rank(placed.join(full, _B, "left_semi").select(*df.columns), seed, key_col, count["crowded"], rows_per_bucket)
    others = _rank_keyed(placed.join(full, _B, "left_anti").drop(_B), key_col, sizes.where(~crowded), bits, tuple(df.columns))
    return others.unionByName(copies.withColumn(key_col, F.col(key_col) + (count["other"] or 0)))


def sample_cap(df: DataFrame, n: int = 300_000, seed: int = 42, total: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, repeatably for ``seed``.

    The kept rows are those with the ``n`` lowest seeded hash keys. With ``n``
    at least the row count the input is returned unchanged.
    """
    total = df.count() if total is None else total
    if n >= total:
        return df
    ranked, _ = lowest_hash_rows(df, n, seed, total, "_sample_rank")
    return ranked.where(F.col("_sample_rank") <= n).drop("_sample_rank")
