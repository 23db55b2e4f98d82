"""Fact table: staged orders joined to the customer dimension.

Two shapes are offered. :func:`fct_orders` materialises the fact exactly as
the warehouse stores it: a staged row appears once per matching dimension row.
:func:`weighted_fact` keeps each staged row once with ``fact_rows``, the number
of fact rows it stands for. Marts that do not group by dimension attributes
read the weighted shape: it gives the same sums and means without multiplying
rows through a non-unique dimension, and the join runs against a per-key
summary of the dimension instead of the dimension itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.operators.joins import dimension_join
from orderwell.schemas import FACT_ORDER_COLUMNS

WEIGHT = "fact_rows"


def _calendar(df: DataFrame) -> DataFrame:
    return (df.withColumn("order_month", F.trunc(F.col("order_date"), "month"))
              .withColumn("pickup_hour", F.hour(F.col("order_date").cast("timestamp_ntz")).cast("bigint")))


def _segment_match(fact, dim):
    return fact["channel"] == dim["segment"]


def fct_orders(stg: DataFrame, dim: DataFrame, match_segment: bool = False) -> DataFrame:
    """Staged orders left-joined to the customer dimension on ``customer_id``.

    Each staged row appears once per dimension row with its key (once with
    NULL attributes if none). With ``match_segment`` the dimension row must
    also have ``segment`` equal to the order's channel, which is one-to-one for
    trips. Adds ``order_month`` (first of the month) and ``pickup_hour`` (the
    hour of the order date, so 0); drops gross revenue and pickup date.
    """
    d = dim.select("customer_id", "segment", "country")
    joined = dimension_join(stg, d, ["customer_id"], "left",
                            extra_condition=_segment_match if match_segment else None)
    return _calendar(joined).select(*FACT_ORDER_COLUMNS)


def weighted_fact(stg: DataFrame, dim: DataFrame, attrs: tuple[str, ...] = (),
                  match_segment: bool = False) -> DataFrame:
    """Staged rows with ``fact_rows``: how many fact rows each one stands for.

    The dimension is first reduced to one row per key and distinct ``attrs``
    with its row count, so a staged row is repeated only once per distinct
    attribute combination it needs. Unmatched rows weigh 1, as in a left join.
    """
    keys = ["customer_id"] + (["segment"] if match_segment else [])
    summary = dim.groupBy(*keys, *[a for a in attrs if a not in keys]).agg(
        F.count(F.lit(1)).alias(WEIGHT))
    joined = dimension_join(stg, summary, ["customer_id"], "left",
                            extra_condition=_segment_match if match_segment else None)
    drop = [c for c in ("segment",) if match_segment and c not in attrs and c in joined.columns]
    return _calendar(joined.withColumn(WEIGHT, F.coalesce(F.col(WEIGHT), F.lit(1)).cast("bigint")).drop(*drop))


def with_unit_weight(fact: DataFrame) -> DataFrame:
    """A materialised fact in the weighted shape (every row weighs 1)."""
    return fact if WEIGHT in fact.columns else fact.withColumn(WEIGHT, F.lit(1).cast("bigint"))
