"""Stored sketches against exact answers, revenue levels against all divisions, drift, refunds and text times."""

import datetime as dt
import itertools
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwell.operators import drift, refunds
from orderwell.operators.timestamps import read_timestamp
from orderwell.plans import demand_jobs, summaries, text_exports
from orderwell.schemas import TRIP_SCHEMA
from orderwell.sources.tables import Warehouse


def test_shared_customers_near_exact(spark, data_dir, tmp_path):
    path = os.path.join(data_dir, "sf0.1")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW retail_orders AS FROM '{path}/retail_orders.parquet'")
    exact = {r[:2]: r[2:] for r in con.execute(summaries.CUSTOMERS_SHARED_BETWEEN_MONTHS_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in summaries.customers_shared_between_months(spark, path).collect()}
    assert found.keys() == exact.keys()
    for months, (both, either) in exact.items():
        assert abs(found[months][1] - either) <= 0.05 * either
        assert abs(found[months][0] - both) <= max(0.05 * both, 0.005 * either)


def test_sketches_of_large_sets(spark):
    # more customers than a sketch keeps: two months share a third of theirs
    rows = spark.range(900_000).select(F.col("id").alias("customer_id"), F.lit(dt.datetime(2023, 1, 5)).alias("order_date"))
    later = spark.range(600_000, 1_500_000).select(F.col("id").alias("customer_id"), F.lit(dt.datetime(2023, 2, 5)).alias("order_date"))
    row = summaries.shared_customers(summaries.daily_customers(rows.unionByName(later))).first()
    assert abs(row.customers_either - 1_500_000) < 0.02 * 1_500_000 and abs(row.customers_both - 300_000) < 0.005 * 1_500_000


def test_fare_quantiles_within_rank(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    con, fares = duckdb.connect(), defaultdict(list)
    for name in ("trips_2023_01", "trips_2023_02"):
        for zone, day, fare in con.execute(f"""SELECT coalesce(CAST(PULocationID AS VARCHAR), '-1'), CAST(tpep_pickup_datetime AS DATE),
                fare_amount FROM '{path}/{name}.parquet' WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount)""").fetchall():
            for a, b in summaries.FARE_RANGES:
                if day and a <= str(day) <= b:
                    fares[a, b, zone].append(fare)
    found = summaries.zone_fare_quantiles(spark, path).collect()
    assert {(str(r.range_start), str(r.range_end), r.pickup_zone) for r in found} == fares.keys()
    for r in found:
        values = np.array(fares[str(r.range_start), str(r.range_end), r.pickup_zone])
        assert r.fares == len(values)
        for q, value in ((0.5, r.median_fare), (0.99, r.p99_fare)):
            assert value in values and (values <= value).mean() >= q - 0.01 and (values < value).mean() <= q + 0.01


def trip(**values):
    return tuple(values.get(f.name) for f in TRIP_SCHEMA.fields)


def test_drift_of_odd_values(spark):
    before = spark.createDataFrame([(1.0, None, -0.0), (2.0, None, 0.0), (float("nan"), None, 1.0)], "a double, b double, c double")
    after = spark.createDataFrame([(5.0, 1.0, 0.0), (7.0, 2.0, 0.0)], "a double, b double, c double")
    found = {r.column_name: tuple(r)[1:] for r in drift.value_drift(before, after, ["a", "b", "c"]).collect()}
    assert found == {"a": (2, 2, 1.0), "b": (0, 2, None), "c": (3, 2, pytest.approx(1 / 3))}


def test_refunds_take_back_one_charge_each(spark):
    at = dt.datetime(2023, 1, 5, 8)
    amounts = [10.0, 10.0, -10.0, -7.5, -7.5, 7.5, 3.0, 0.0, None]
    rows = [trip(tpep_pickup_datetime=at, total_amount=a) for a in amounts] + [trip(total_amount=-1.0)]
    assert [tuple(r) for r in refunds.net_daily_rides(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()] == [
        (dt.date(2023, 1, 5), 9, 2, 1, 4, 5.5)]


def test_text_times(spark):
    at = dt.datetime(2023, 2, 9, 17, 5, 30)
    texts = {"2023-02-09 17:05:30": (at, None), "02/09/2023 05:05:30 PM": (at, None), "9 Feb 2023 17:05:30": (at, None),
             "02/09/2023 12:00:00 AM": (dt.datetime(2023, 2, 9), None), "2023-02-31 10:00:00": (None, "impossible date"),
             "31 Feb 2023 10:00:00": (None, "impossible date"), "02/29/2023 01:00:00 AM": (None, "impossible date"),
             "31 Foo 2023 10:00:00": (None, "unreadable"), "2023-02-09 25:00:00": (None, "unreadable"), "unknown": (None, "unreadable"),
             "02/09/2023 13:00:00 PM": (None, "unreadable"), "": (None, "unreadable"), None: (None, None),
             "2023-03-12 02:30:00": (dt.datetime(2023, 3, 12, 2, 30), None)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", read_timestamp(F.col("t")).alias("r")).collect()
    assert {r.t: (r.r["at"], r.r.reason) for r in rows} == texts


def test_rejects_are_listed_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "text"))
    exports = {"jan": ["2023-01-31 10:00:00", "unknown", None], "feb": ["31 Feb 2023 10:00:00", "unknown", "unknown"]}
    for source in ("jan", "feb", "jan"):  # one lands again
        rows = spark.createDataFrame([(k, t) for k, t in enumerate(exports[source])], "n int, pickup_text string")
        text_exports.land_text_export(rows, source, warehouse)
    landed = text_exports.read_landed(spark, warehouse)
    assert landed.count() == 6 and landed.where("pickup_at is null").count() == 5
    rejected = sorted(map(tuple, text_exports.read_landed(spark, warehouse, text_exports.REJECTS).collect()))
    assert rejected == [("feb", "pickup_text", "31 Feb 2023 10:00:00", "impossible date"), ("feb", "pickup_text", "unknown", "unreadable"),
                        ("feb", "pickup_text", "unknown", "unreadable"), ("jan", "pickup_text", "unknown", "unreadable")]


def test_peak_trips_keep_wall_clock_hours(spark, tmp_path):
    # 02:30 on this day does not exist in New York
    rows = [trip(tpep_pickup_datetime=dt.datetime(2023, 3, 12, 2, 30), tpep_dropoff_datetime=dt.datetime(2023, 3, 12, 2, 50))]
    for name in ("trips_2023_01", "trips_2023_02"):
        spark.createDataFrame(rows, TRIP_SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = demand_jobs.peak_trips_in_progress(spark, str(tmp_path)).collect()
            assert [tuple(r) for r in found] == [(dt.datetime(2023, 3, 12, 2), 2, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
