import os

from orderwell.plans import builds
from orderwell.sources.report import load_report
from orderwell.sources.tables import Warehouse, warehouse_root


def _copy(spark, src, dst, tables):
    for t in tables:
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(dst, f"{t}.parquet"))


def test_missing_trip_file_falls_back_to_retail(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    landed = str(tmp_path / "landed")
    _copy(spark, src, landed, ["trips_2023_01", "retail_customers", "retail_orders"])  # February never landed
    row = builds.build_with_fallback(spark, landed).first()
    assert (row.dataset_key, row.weather_loaded) == ("synthetic_fallback", False)
    wh = Warehouse.for_mode(spark, "retail")
    # the report lies beside the warehouses of all modes
    assert load_report(spark, f"{warehouse_root(spark)}/report")["dataset_key"].first().dataset_key == "synthetic_fallback"
    # no earlier weather survives a run without weather
    assert wh.read("dim_weather_daily").count() == 0 and wh.read("mart_weather_impact").count() == 0


def test_trips_without_weather_still_build_from_trips(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    landed = str(tmp_path / "landed")
    _copy(spark, src, landed, ["trips_2023_01", "trips_2023_02"])
    row = builds.build_with_fallback(spark, landed).first()
    assert (row.dataset_key, row.weather_loaded) == ("nyc_taxi_weather", False)
    wh = Warehouse.for_mode(spark, "trips")
    assert wh.read("mart_weather_impact").count() == 0 and wh.read("mart_kpis").count() > 0


def test_latest_build_owns_the_report(spark, data_dir):
    from orderwell.plans.builds import load_current_report
    found = {r.dataset: r for r in load_current_report(spark, f"{data_dir}/sf0.001").collect()}
    assert {r.dataset_key for r in found.values()} == {"synthetic_fallback"}
    assert found["weather_impact"].rows == 0 and found["tests"].rows == 4
