"""Customer history across successive exports.

A version is a longest run of successive exports that show a customer unchanged. Exports may
arrive in any order: one that comes late is put between its neighbours, which can split a
version, fill a gap or join two versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwell.operators.joins import dimension_join
from orderwell.schemas import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA
from orderwell.sources.tables import Warehouse

HISTORY, EXPORTS = "customer_history", "customer_exports"
HISTORY_SCHEMA = T.StructType([*CUSTOMER_SCHEMA.fields, T.StructField("first_export", T.DateType()),
                               T.StructField("last_export", T.DateType())])
STATE = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]


def merge_export(history: DataFrame, customers: DataFrame, day: str, before: str | None, after: str | None) -> DataFrame:
    """``history`` with the export of ``day``, which lies between the exports ``before`` and ``after``.

    Only versions that reach one of the neighbours can change. They end at the neighbour, the new
    state comes between them, and equal states that touch are joined again. An earlier export of the
    same day is replaced.
    """
    at, left, right = (F.lit(d).cast("date") for d in (day, before, after))
    first, last = F.col("first_export"), F.col("last_export")
    near = F.coalesce(last >= left, F.lit(before is None)) & F.coalesce(first <= right, F.lit(after is None))
    touched = history.where(near)
    # a customer repeated with different data counts once
    chosen = customers.groupBy("customer_id").agg(F.max(F.struct(*STATE)).alias("s")).select("customer_id", "s.*")
    pieces = (touched.where(first <= left).withColumn("last_export", left)
              .unionByName(touched.where(last >= right).withColumn("first_export", right))
              .unionByName(chosen.withColumns({"first_export": at, "last_export": at})))
    order = Window.partitionBy("customer_id").orderBy("first_export")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in STATE])
    # pieces follow each other without a gap only around the new export
    touches = (first == at) | (F.lag("first_export").over(order) == at)
    begins = ~F.coalesce(same & touches, F.lit(False))
    runs = pieces.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order))
    joined = runs.groupBy(*CUSTOMER_COLUMNS, "_run").agg(F.min("first_export").alias("first_export"),
                                                          F.max("last_export").alias("last_export")).drop("_run")
    return history.where(~near).unionByName(joined)


def land_customer_export(warehouse: Warehouse, customers: DataFrame, day: str) -> DataFrame:
    """Take in the customer export of ``day`` (ISO date) and return the history stored with it.

    Exports may land in any order, and landing one again changes nothing.
    """
    spark = warehouse.spark
    if warehouse.exists(HISTORY):
        history = warehouse.read(HISTORY)
        days = {str(row.day) for row in warehouse.read(EXPORTS).collect()}  # one per export
    else:
        history, days = spark.createDataFrame([], HISTORY_SCHEMA), set()
    before = max((d for d in days if d < day), default=None)
    after = min((d for d in days if d > day), default=None)
    draft = warehouse.draft()
    stored = draft.replace(merge_export(history, customers, day, before, after), HISTORY)
    listed = spark.createDataFrame([(d,) for d in sorted(days | {day})], "day string")
    draft.replace(listed.select(F.to_date("day").alias("day")), EXPORTS)
    draft.commit()
    return stored


def valid_versions(warehouse: Warehouse) -> DataFrame:
    """Every version with valid_from and valid_to, the day of the first export that no longer shows it."""
    next_day = F.lead("day").over(Window.orderBy("day"))  # one row per export
    exports = warehouse.read(EXPORTS).select(F.col("day").alias("last_export"), next_day.alias("valid_to"))
    return (warehouse.read(HISTORY).join(F.broadcast(exports), "last_export")
                     .select(*CUSTOMER_COLUMNS, F.col("first_export").alias("valid_from"), "valid_to"))


def orders_with_history(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Every order once, with the segment and country of its customer that were valid on its day."""
    def valid(order: DataFrame, version: DataFrame):
        day = F.to_date(order["order_date"])
        return (day >= version["valid_from"]) & (version["valid_to"].isNull() | (day < version["valid_to"]))

    joined = dimension_join(orders.select("order_id", "customer_id", "order_date"),
                            versions.select("customer_id", "segment", "country", "valid_from", "valid_to"),
                            ["customer_id"], "left", extra_condition=valid)
    return joined.select("order_id", "customer_id", "order_date", "segment", "country", "valid_from", "valid_to")
