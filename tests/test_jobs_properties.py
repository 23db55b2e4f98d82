"""Jobs whose result is not fixed by SQL, checked against brute-force
computations, exact round trips or stated bounds."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwell.plans import builds, retail_jobs, trip_layers, trip_marts, weather_jobs
from orderwell.plans.sql_text import TRIP_CTES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ["trips_2023_01", "trips_2023_02", "weather_documents", "retail_customers", "retail_orders"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_dense_ids_and_layers(spark, folder):
    trips = trip_layers.scan_monthly_trip_files(spark, folder)
    n = trips.count()
    raw = trip_layers.conform_trips_to_orders(spark, folder)
    ids = [r.order_id for r in raw.select("order_id").collect()]
    assert sorted(ids) == list(range(1, n + 1))
    stg = trip_layers.stage_trip_orders(spark, folder)
    assert stg.count() == trips.where("tpep_pickup_datetime IS NOT NULL").count()
    assert stg.where("trip_distance < 0 OR net_revenue IS NULL OR order_date IS NULL").count() == 0
    fact = trip_layers.trip_fact_orders(spark, folder)
    segs = trip_layers.conform_trips_to_customers(spark, folder).groupBy("customer_id").count()
    expected = stg.join(segs, "customer_id").agg(F.sum("count")).first()[0]
    assert fact.count() == expected
    matched = trip_layers.trip_fact_orders_matched_segment(spark, folder)
    assert matched.count() == stg.count()
    assert matched.where("segment <> channel").count() == 0


def test_previews_are_layer_rows(spark, folder):
    raw = trip_layers.conform_trips_to_orders(spark, folder)
    prev = trip_layers.preview_raw_trip_orders(spark, folder)
    assert prev.count() == 20 and prev.exceptAll(raw).count() == 0
    stg = trip_layers.stage_trip_orders(spark, folder)
    sprev = trip_layers.preview_staged_trip_orders(spark, folder)
    assert sprev.count() == 20 and sprev.exceptAll(stg).count() == 0


def test_defect_chain_counts(spark, folder):
    n = trip_layers.scan_monthly_trip_files(spark, folder).count()
    k = min(300, n // 20)
    dup = trip_layers.inject_duplicates(spark, folder)
    assert dup.count() == n + k
    assert dup.groupBy("order_id").count().where("count = 2").count() == k
    bad = trip_layers.inject_invalid(spark, folder)
    assert bad.count() == n + k
    assert bad.where("net_revenue IS NULL").count() == 120
    assert bad.where("trip_distance = -1").count() == 80


def test_sample_cap_subset(spark, folder):
    trips = trip_layers.scan_monthly_trip_files(spark, folder)
    s = trip_layers.sample_cap(spark, folder, n=1000, seed=42)
    assert s.count() == 1000 and s.exceptAll(trips).count() == 0


def test_approx_within_five_percent(spark, folder):
    exact = {r.order_month: r for r in trip_marts.trip_monthly_kpis(spark, folder).collect()}
    approx = {r.order_month: r for r in trip_marts.approx_monthly_kpis(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for m, e in exact.items():
        a = approx[m]
        assert abs(a.orders - e.orders) <= 0.05 * e.orders
        assert abs(a.active_customers - e.active_customers) <= 0.05 * e.active_customers
        assert (a.revenue, a.avg_order_value, a.avg_trip_distance) == (e.revenue, e.avg_order_value,
                                                                       e.avg_trip_distance)
    seg = {(r.payment_channel, r.pickup_zone): r.orders for r in trip_marts.trip_segment_performance(spark, folder).collect()}
    aseg = {(r.payment_channel, r.pickup_zone): r.approx_orders
            for r in trip_marts.approx_segment_orders(spark, folder).collect()}
    assert seg.keys() == aseg.keys()
    assert all(abs(aseg[k] - v) <= 0.05 * v for k, v in seg.items())


def test_regression_matches_least_squares(spark, folder):
    daily = weather_jobs.daily_rides_weather(spark, folder).where(
        "temp_c_mean IS NOT NULL AND precip_mm IS NOT NULL").collect()
    out = weather_jobs.weather_demand_regression(spark, folder).first()
    assert out.days == len(daily)
    if len(daily) < 3:
        assert out.intercept is None
        return
    x = np.array([[1.0, r.precip_mm, r.temp_c_mean] for r in daily])
    y = np.array([float(r.rides) for r in daily])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose([out.intercept, out.precip_coef, out.temp_coef], coef, rtol=1e-6, atol=1e-6)
    resid = y - x @ coef
    assert out.r_squared == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel=1e-6)


def test_derived_revenue(spark, folder, duck):
    got = {(r.order_id, r.quantity, r.unit_price): (r.gross_revenue, r.net_revenue)
           for r in retail_jobs.derive_order_revenue(spark, folder).collect()}
    rows = duck.execute("SELECT order_id, quantity, unit_price, discount_rate FROM retail_orders").fetchall()
    from decimal import Decimal
    for oid, q, price, disc in rows:
        gross = Decimal(q) * Decimal(repr(price))
        net = gross * (1 - Decimal(repr(disc)))
        g, n = got[(oid, q, price)]
        assert abs(Decimal(repr(g)) - gross) < Decimal("0.005")
        assert abs(Decimal(repr(n)) - net) <= Decimal("0.005")


def test_trip_report_summary(spark, folder, duck):
    out = trip_marts.report_summary(spark, folder).first()
    facts = duck.execute(f"{TRIP_CTES} SELECT sum(k) FROM f").fetchone()[0] or 0
    change = trip_marts.revenue_change(spark, folder).first().revenue_change_pct
    assert out.dataset_key == "nyc_taxi_weather" and out.fact_records == facts
    assert out.failed_checks == 0
    assert out.revenue_change_text == f"{change:.1f}%"
    checks = {r.test: r.value for r in trip_marts.trip_quality_report(spark, folder).collect()}
    assert set(checks.values()) == {0} and len(checks) == 4


def test_build_is_repeatable(spark, folder):
    first = {r.metric: r.value for r in builds.build_trip_warehouse(spark, folder).collect()}
    stored = trip_layers.conform_trips_to_orders(spark, folder).count()
    second = {r.metric: r.value for r in builds.build_trip_warehouse(spark, folder).collect()}
    assert first == second
    res = builds.build_with_fallback(spark, folder).first()
    assert (res.dataset_key, res.weather_loaded) == ("nyc_taxi_weather", True)
    assert stored == first["raw_orders"]


def test_weighted_marts_equal_marts_over_stored_fact(spark, folder):
    from orderwell.operators import marts
    from orderwell.sources.tables import Warehouse
    builds.build_trip_warehouse(spark, folder).collect()
    wh = Warehouse.for_mode(spark, "trips")
    fact = wh.read("fct_orders")
    for stored, direct in [("mart_kpis", marts.mart_kpis(fact)),
                           ("mart_segment_performance", marts.mart_segment_performance(fact)),
                           ("mart_customer_segments", marts.mart_customer_segments(fact))]:
        table = wh.read(stored)
        assert table.exceptAll(direct).count() == 0 and direct.exceptAll(table).count() == 0


def test_showcase_run_plants_and_repairs(spark, folder):
    n = trip_layers.scan_monthly_trip_files(spark, folder).count()
    out = {r.metric: r.value for r in builds.build_trip_warehouse_showcase(spark, folder).collect()}
    sampled = min(300_000, n)
    copies = min(300, sampled // 20)
    assert out["raw_orders"] == sampled + copies
    assert out["raw_order_duplicates"] == copies
    # fares default to 0, so every blanked revenue is imputed; negatives become NULL
    assert out["staging_null_net_revenue"] == 0 and out["negative_distance_after_cleaning"] == 0
    assert out["null_order_date_after_cleaning"] == 0
    assert out["failed_checks"] == (1 if copies else 0)
