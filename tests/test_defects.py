from pyspark.sql import functions as F

from orderwell.operators.defects import inject_duplicates, inject_invalid, inject_nulls


def _orders(spark, n):
    return spark.createDataFrame([(i, float(i), 1.0) for i in range(1, n + 1)],
                                 "order_id long, net_revenue double, trip_distance double")


def test_duplicates_count_and_copies(spark):
    df = _orders(spark, 1000)
    out = inject_duplicates(df, seed=9)
    assert out.count() == 1000 + 50  # min(300, 1000 // 20)
    dup = out.groupBy("order_id").count().where("count > 1")
    assert dup.count() == 50 and dup.agg(F.max("count")).first()[0] == 2
    again = inject_duplicates(df.repartition(3), seed=9)
    assert out.exceptAll(again).count() == 0


def test_nulls_hit_distinct_positions_including_copies(spark):
    # every row present twice: a copy and its original are separate positions
    df = _orders(spark, 300).unionByName(_orders(spark, 300))
    out = inject_nulls(df, n=120, seed=11)
    assert out.count() == 600
    assert out.where(F.col("net_revenue").isNull()).count() == 120
    assert out.where(F.col("net_revenue").isNotNull()).exceptAll(df).count() == 0
    blanks = out.groupBy("order_id").agg(F.count_if(F.col("net_revenue").isNull()).alias("n"))
    assert blanks.where("n = 1").count() > 60  # most blanks leave the other copy alone


def test_guard_and_invalid(spark):
    small = _orders(spark, 200)
    assert inject_nulls(small).where("net_revenue IS NULL").count() == 0
    big = _orders(spark, 201)
    out = inject_invalid(inject_nulls(big))
    assert out.where("trip_distance = -1").count() == 80
    assert out.where("net_revenue IS NULL").count() == 120


def test_known_number_of_copies_leaves_the_choice_as_it_is(spark):
    once = _orders(spark, 3000)
    copied = inject_duplicates(once, max_copies=1).checkpoint()
    assert copied.exceptAll(inject_duplicates(once)).count() == 0 and copied.count() == 3150
    fast = inject_invalid(inject_nulls(copied, max_copies=2), max_copies=2)
    slow = inject_invalid(inject_nulls(copied))
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0
