"""Physical-plan checks: no Python on the data path, filters and column
pruning reach the Parquet scans, small dimensions are broadcast."""

import os

import pytest

from orderwell.operators import facts, marts
from orderwell.plans import builds, diagnostics, inputs, retail_jobs, trip_layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_trip_marts_read_each_file_once(spark, folder):
    trips = inputs.trips(spark, folder)
    plan = _plan(trip_layers.trip_cube(trips))
    assert plan.count("FileScan parquet") == 2  # one per monthly file
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # only the columns the marts need are read
    assert "tip_amount" not in plan and "store_and_fwd_flag" not in plan
    # everything after it, the size check of the join included, reads the stored cube
    mart = _plan(marts.mart_kpis(trip_layers.weighted_trip_cube(trips), unique_order_ids=True))
    assert "FileScan" not in mart and "BroadcastHashJoin" in mart


def test_staged_trips_push_their_filter_down(spark, folder):
    assert "IsNotNull(tpep_pickup_datetime)" in _plan(trip_layers.staged_trips_unkeyed(inputs.trips(spark, folder)))


def test_layer_counts_read_each_file_once(spark, folder):
    assert _plan(diagnostics.layer_row_counts(spark, folder)).count("FileScan parquet") == 2


def test_retail_staging_plan(spark, folder):
    stg = retail_jobs._staged(spark, folder)
    plan = _plan(stg)
    assert "IsNotNull(order_date)" in plan
    assert "PythonUDF" not in plan


def test_weather_join_is_calendar_sized(spark, folder):
    trips = inputs.trips(spark, folder)
    weather = inputs.weather_days(spark, folder)
    from orderwell.operators.dimensions import dim_weather_daily
    plan = _plan(marts.mart_weather_impact(trip_layers.weighted_trip_cube(trips), dim_weather_daily(weather)))
    # the fact is aggregated per day before the weather join
    join_at = plan.find("BroadcastHashJoin")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]


def test_trip_build_reads_only_what_an_order_is_made_of(spark, folder, monkeypatch):
    built = {}
    monkeypatch.setattr(builds, "build_warehouse", lambda _, orders, *rest, **options: built.update(orders=orders))
    builds.trip_build(spark, folder)
    plan = _plan(built["orders"])
    assert "fare_amount" in plan and "tip_amount" not in plan


def test_retail_build_joins_customers_once(spark, folder, monkeypatch):
    joins, join = [], facts.dimension_join
    monkeypatch.setattr(facts, "dimension_join", lambda *sides, **options: joins.append(1) or join(*sides, **options))
    builds.retail_build(spark, folder)
    assert len(joins) == 1
