"""Seeded row hashing.

Random choices (sampling, surrogate keys, planted defects) are made by ordering
rows on a seeded 64-bit hash of their values. The result depends only on the
rows and the seed, never on partitioning, file layout or task scheduling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash keys are non-negative 63-bit integers.
KEY_BITS = 63
KEY_SPACE = 1 << KEY_BITS


def row_key(columns: list[Column | str], seed: int) -> Column:
    """Uniform non-negative 63-bit key of a row's values under ``seed``."""
    h = F.xxhash64(F.lit(int(seed)), *columns)
    return F.shiftrightunsigned(h, 1)
