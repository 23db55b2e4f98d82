from pyspark.sql import functions as F

from orderwell.operators.joins import dimension_join, fits_broadcast


def _sides(spark):
    # key 1 is hot: most fact rows carry it
    fact = spark.createDataFrame([(1, i) for i in range(400)] + [(k, k) for k in range(2, 40)] + [(None, -1)],
                                 "k int, v int")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (99, "z")], "k int, attr string")
    return fact, dim


def test_salted_join_equals_plain_join(spark):
    fact, dim = _sides(spark)
    plain = fact.join(dim, "k", "left")
    salted = dimension_join(fact, dim, ["k"], "left", max_broadcast_rows=0, salt_buckets=8, hot_share=0.1)
    assert sorted(salted.columns) == sorted(plain.columns)
    assert salted.select(*plain.columns).exceptAll(plain).count() == 0
    assert plain.exceptAll(salted.select(*plain.columns)).count() == 0


def test_broadcast_path_and_extra_condition(spark):
    fact, dim = _sides(spark)
    fact = fact.withColumn("attr", F.when(F.col("v") % 2 == 0, "a").otherwise("b"))
    small = dimension_join(fact, dim.withColumnRenamed("attr", "d_attr"), ["k"], "left",
                           extra_condition=lambda f, d: f["attr"] == d["d_attr"])
    big = dimension_join(fact, dim.withColumnRenamed("attr", "d_attr"), ["k"], "left", max_broadcast_rows=0,
                         salt_buckets=4, hot_share=0.1, extra_condition=lambda f, d: f["attr"] == d["d_attr"])
    assert small.count() == fact.count() and big.count() == fact.count()
    assert small.exceptAll(big.select(*small.columns)).count() == 0
    assert fits_broadcast(dim, 5) and not fits_broadcast(dim, 4)
