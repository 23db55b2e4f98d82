"""How far the values of two deliveries lie apart, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_drift(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """The largest difference between the cumulative shares of both sides, for each of ``columns``.

    This is the two-sample Kolmogorov-Smirnov distance. Equal values are counted first. The
    different values are then dealt out in ranges, whose totals carry the running counts from
    one range to the next, so no task puts a whole column in order. NULL and NaN are left out.
    """
    def counted(df: DataFrame, side: str) -> DataFrame:
        # 0.0 takes the place of -0.0, which equals it
        values = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) + F.lit(0.0) for c in columns]
        return (df.select(*[v.alias(c) for v, c in zip(values, columns)])
                  .unpivot([], columns, "column_name", "value").where("value is not null")
                  .groupBy("column_name", "value").agg(F.count("*").alias(side)))

    counts = counted(before, "a").unionByName(counted(after, "b"), allowMissingColumns=True)
    # stored, so that the ranges stay as they are
    ranged = (counts.repartitionByRange("column_name", "value")
                    .select("column_name", "value", F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b"),
                            F.spark_partition_id().alias("part")).checkpoint())
    parts = ranged.groupBy("column_name", "part").agg(F.sum("a").alias("part_a"), F.sum("b").alias("part_b"))
    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    column = Window.partitionBy("column_name")
    offsets = parts.select(F.col("column_name").alias("of"), F.col("part").alias("at"), *[
        F.coalesce(F.sum(f"part_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in "ab"], *[
        F.sum(f"part_{s}").over(column).alias(f"all_{s}") for s in "ab"])
    # one row per range and column
    placed = ranged.join(F.broadcast(offsets), (F.col("column_name") == F.col("of")) & (F.col("part") == F.col("at")))
    running = Window.partitionBy("column_name", "part").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda s: (F.col(f"before_{s}") + F.sum(s).over(running)) / F.nullif(f"all_{s}", F.lit(0))
    found = (placed.withColumn("apart", F.abs(share("a") - share("b")))
                   .groupBy("column_name").agg(F.max("all_a").alias("values_before"), F.max("all_b").alias("values_after"),
                                               F.max("apart").alias("distance")))
    listed = before.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(found, "column_name", "left").fillna({"values_before": 0, "values_after": 0})
