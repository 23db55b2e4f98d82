from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderwell.functions.money import rounded_mean, rounded_units, to_units


def _half_up(x: Decimal, places: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_units_round_trip_and_ties(spark):
    values = [1.005, 2.675, -1.005, 0.125, 1234567.89, None, float("nan"), 0.0, -0.015]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(to_units("x").alias("u")).collect()
    expect = [None if v is None or v != v else int(Decimal(repr(v)) * 10000) for v in values]
    assert [r.u for r in got] == expect


def test_rounded_sum_and_mean_half_away_from_zero(spark):
    # sums in units of 1/10,000 that sit exactly on a rounding tie
    rows = [(12345, 2), (-12345, 2), (50, 1), (-50, 1), (125, 2), (-125, 2), (1, 3), (None, 0)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = df.select(rounded_units("s", 2).alias("r"), rounded_mean("s", "n", 2).alias("m"),
                    rounded_mean("s", "n", 3).alias("m3")).collect()
    for (s, n), r in zip(rows, got):
        if s is None:
            assert r.r is None and r.m is None
            continue
        exact = Decimal(s) / Decimal(10000)
        assert r.r == _half_up(exact, 2)
        assert r.m == _half_up(exact / n, 2)
        assert r.m3 == _half_up(exact / n, 3)


def test_sum_of_units_is_exact_where_doubles_drift(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,)] * 10, "x double")
    total = df.agg(F.sum(to_units("x")).alias("s")).select(rounded_units("s", 2).alias("r")).first().r
    assert total == 3.0


def test_rounding_matches_decimal_on_random_sums(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "s long, n long")
        got = df.select(rounded_units("s", 2).alias("r"), rounded_mean("s", "n", 2).alias("m"),
                        rounded_mean("s", "n", 3).alias("m3")).collect()
        for (s, n), r in zip(rows, got):
            exact = Decimal(s) / Decimal(10000)
            assert r.r == _half_up(exact, 2)
            assert r.m == _half_up(exact / n, 2)
            assert r.m3 == _half_up(exact / n, 3)

    check()
