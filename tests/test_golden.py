"""A seven-row warehouse worked out by hand: every repair, the dimension
fan-out, a copy that survives staging and a revenue tie."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderwell.operators import analytics
from orderwell.plans.builds import build_warehouse
from orderwell.schemas import CUSTOMER_SCHEMA, RAW_ORDER_SCHEMA
from orderwell.sources.tables import Warehouse
from orderwell.sources.weather import scan_weather_documents


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def raw_rows():
    rows = [
        (1, 1, "2023-01-05 08:30", "card", 1, 2.0, 10.0, 0.0, 12.0, 100),
        (1, 1, "2023-01-05 08:30", "card", 1, 2.0, 10.0, 0.0, 12.0, 100),
        (2, 1, "2023-01-05 09:00", "cash", 1, 4.0, 20.0, 0.0, 25.0, 100),
        (2, 1, "2023-01-05 09:00", "cash", 1, 4.0, 20.0, 0.0, None, 100),
        (3, 2, "2023-02-01 10:00", "card", -1, -1.0, 100.0, 0.1, None, 200),
        (4, 2, None, "card", 1, 1.0, 5.0, 0.0, 5.0, 200),
        (5, 9, "2023-02-02 23:59", "other", None, 0.0, None, 0.0, None, -1),
    ]
    out = []
    for oid, cid, d, ch, q, dist, gross, disc, net, pu in rows:
        t = ts(d)
        out.append((oid, cid, t, "Taxi Ride", ch, q, gross, gross, disc, net, dist, pu, 7,
                    t.date() if t else None))
    return out


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    raw = spark.createDataFrame(raw_rows(), RAW_ORDER_SCHEMA)
    signup = dt.datetime(2020, 1, 1)
    customers = spark.createDataFrame([(1, signup, "card", "US"), (1, signup, "cash", "US"),
                                       (2, signup, "card", "US")], CUSTOMER_SCHEMA)
    docs = spark.createDataFrame(
        [(dt.datetime(2023, 3, 1), (["2023-01-05", "2023-02-01"], [4.0, -2.0], [1.0, 0.0], [0.0, None]))],
        "fetched_at timestamp_ntz, daily struct<time:array<string>, temperature_2m_mean:array<double>,"
        " precipitation_sum:array<double>, snowfall_sum:array<double>>")
    root = str(tmp_path_factory.mktemp("golden"))
    plain = build_warehouse(spark, raw, customers, scan_weather_documents(docs), "key",
                            Warehouse(spark, root + "/plain"))
    matched = build_warehouse(spark, raw, customers, scan_weather_documents(docs), "key",
                              Warehouse(spark, root + "/matched"), match_segment=True)
    return plain, matched


def test_row_counts_and_checks(golden):
    plain, matched = golden
    counts = {r.layer: r.rows for r in plain.tables["layer_row_counts"].collect()}
    assert counts == {"raw_customers": 3, "raw_orders": 7, "stg_orders": 5, "fct_orders": 8}
    assert matched.tables["fct_orders"].count() == 5
    checks = {r.test: r.value for r in plain.tables["quality_report"].collect()}
    assert checks == {"raw_order_duplicates": 2, "staging_null_net_revenue": 1,
                      "negative_distance_after_cleaning": 0, "null_order_date_after_cleaning": 0}
    summary = {r.metric: r.value for r in plain.summary.collect()}
    assert summary["failed_checks"] == 2


def test_marts(golden):
    plain, _ = golden
    kpis = [tuple(r) for r in plain.tables["mart_kpis"].orderBy("order_month").collect()]
    assert kpis == [(dt.date(2023, 1, 1), 2, 1, 114.0, 19.0, 3.333),
                    (dt.date(2023, 2, 1), 2, 2, 90.0, 90.0, 0.0)]
    seg = plain.tables["mart_segment_performance"].orderBy(
        F.col("revenue").desc_nulls_last(), "payment_channel", "pickup_zone").collect()
    assert [tuple(r) for r in seg] == [
        ("card", "200", 90.0, 1, 90.0, None), ("cash", "100", 90.0, 1, 22.5, 4.0),
        ("card", "100", 24.0, 1, 12.0, 2.0), ("other", "-1", None, 1, None, 0.0)]
    weather = [tuple(r) for r in plain.tables["mart_weather_impact"].orderBy("order_month").collect()]
    assert weather == [(dt.date(2023, 1, 1), 4.0, 1.0, 6, 114.0, 3.333),
                       (dt.date(2023, 2, 1), -2.0, 0.0, 2, 90.0, 0.0)]
    change = analytics.revenue_change(plain.tables["mart_kpis"]).first()
    assert round(change.revenue_change_pct, 2) == -21.05


def test_report_bundle_round_trip(golden, spark):
    plain, _ = golden
    from orderwell.sources.report import load_report
    bundle = load_report(spark, f"{plain.tables['mart_kpis'].inputFiles()[0].rsplit('/', 4)[0]}/report")
    assert bundle["dataset_key"].first().dataset_key == "key"
    assert bundle["monthly_kpis"].count() == 2 and bundle["tests"].count() == 4


def test_staging_keeps_repaired_twin(golden):
    plain, _ = golden
    stg = plain.tables["stg_orders"]
    assert stg.where("order_id = 2").count() == 2
    assert sorted(r.net_revenue for r in stg.where("order_id = 2").collect()) == [20.0, 25.0]
    third = stg.where("order_id = 3").first()
    assert (third.quantity, third.trip_distance, third.net_revenue) == (1, None, 90.0)
