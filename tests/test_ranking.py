
from orderwell.operators.ranking import MAX_BUCKET_BITS, assign_surrogate_key, bucket_bits, hash_rank, number_rows, sample_cap


def _rows(spark, n=500, copies=40):
    base = [(i % 17, f"v{i % 23}", float(i) / 4) for i in range(n)]
    hot = [(1, "hot", 0.5)] * copies  # one group of identical rows
    odd = [(None, None, None), (None, None, None), (2, None, float("nan"))]
    return spark.createDataFrame(base + hot + odd, "a int, b string, c double")


def test_hash_rank_dense_and_partition_independent(spark):
    df = _rows(spark)
    n = df.count()
    one = hash_rank(df, 5, "r").collect()
    other = hash_rank(df.repartition(7, "b"), 5, "r", rows_per_bucket=16).collect()
    assert sorted(r.r for r in one) == list(range(1, n + 1))
    key = lambda r: (r.r, r.a, r.b, None if r.c is None or r.c != r.c else r.c)
    assert sorted(map(key, one)) == sorted(map(key, other))


def test_hash_rank_splits_large_copy_groups(spark):
    df = _rows(spark, n=50, copies=300)
    out = hash_rank(df, 1, "r", expand_chunk=16).collect()
    assert sorted(r.r for r in out) == list(range(1, df.count() + 1))
    assert sum(1 for r in out if r.b == "hot") == 300


def test_surrogate_key_keeps_every_row(spark):
    df = _rows(spark)
    keyed = assign_surrogate_key(df, "order_id")
    assert keyed.columns[0] == "order_id"
    assert keyed.drop("order_id").exceptAll(df).count() == 0
    assert df.exceptAll(keyed.drop("order_id")).count() == 0


def test_sample_cap_exact_subset_and_repeatable(spark):
    df = _rows(spark, n=3000)
    s1 = sample_cap(df, 250, seed=42)
    s2 = sample_cap(df.repartition(5), 250, seed=42)
    assert s1.count() == 250
    assert s1.exceptAll(df).count() == 0  # no row more often than in the input
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
    assert sample_cap(df, 10_000).count() == df.count()
    assert sample_cap(df, 250, seed=43).exceptAll(s1).count() > 0


def test_sample_and_keys_do_not_depend_on_file_layout(spark, data_dir, tmp_path):
    import os
    from orderwell.sources.trips import scan_trip_files
    src = os.path.join(data_dir, "sf0.001", "trips_2023_01.parquet")
    trips = spark.read.parquet(src)
    trips.coalesce(1).write.parquet(str(tmp_path / "one"))
    trips.repartition(5).write.parquet(str(tmp_path / "five"))
    one = scan_trip_files(spark, {"jan": str(tmp_path / "one")})
    five = scan_trip_files(spark, {"jan": str(tmp_path / "five")})
    a, b = sample_cap(one, 300, seed=7), sample_cap(five, 300, seed=7)
    assert a.count() == 300 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ka, kb = assign_surrogate_key(one), assign_surrogate_key(five)
    assert ka.exceptAll(kb).count() == 0 and kb.exceptAll(ka).count() == 0


def test_equal_rows_are_drawn_one_by_one(spark):
    # 30 % of the rows are identical; a fair sample holds about that share of them
    df = spark.createDataFrame([(i,) for i in range(1400)] + [(-1,)] * 600, "a int")
    for seed in range(4):
        hits = sample_cap(df, 400, seed=seed).where("a = -1").count()
        assert 80 <= hits <= 160


def test_order_does_not_depend_on_the_chunk_of_copies(spark):
    df = _rows(spark, n=100, copies=200)
    plain, chunked = hash_rank(df, 3, "r"), hash_rank(df, 3, "r", expand_chunk=7)
    assert plain.exceptAll(chunked).count() == 0 and chunked.count() == df.count()


def test_a_million_rows_are_ranked_by_many_tasks():
    assert 2 ** bucket_bits(1_000_000) >= 64
    assert 2 ** bucket_bits(10 ** 12) == 2 ** MAX_BUCKET_BITS  # bucket totals stay small


def test_rows_are_numbered_alike_whatever_the_partitioning(spark):
    df = _rows(spark, copies=300)
    value = lambda r: (r.order_id, r.a, r.b, None if r.c is None or r.c != r.c else r.c)
    for size in (16, 1024):  # the copies crowd a bucket, or fit into it
        one = number_rows(df, rows_per_bucket=size).collect()
        other = number_rows(df.repartition(7, "b"), rows_per_bucket=size).collect()
        assert sorted(r.order_id for r in one) == list(range(1, df.count() + 1))
        assert sorted(map(value, one)) == sorted(map(value, other))
        assert sum(r.b == "hot" for r in one) == 300
