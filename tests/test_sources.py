import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderwell.schemas import TRIP_SCHEMA
from orderwell.sources.trips import TripSchemaError, cast_status, check_trip_schema, scan_trip_files
from orderwell.sources.weather import read_weather_json, scan_weather_documents
from pyspark.sql import types as T


def _trip_row(vendor):
    t = dt.datetime(2023, 1, 1, 8, 0)
    return (vendor, t, t, 1.0, 1.5, 1.0, "N", 142, 1, 1, 5.0, 0.0, 0.5, 0.0, 0.0, 1.0, 7.0, 2.5, 0.0)


def test_drifting_files_append_by_name(spark, tmp_path):
    jan = spark.createDataFrame([_trip_row(1)], TRIP_SCHEMA)
    # the second file types the vendor as int and the rate code as bigint, columns in another order
    feb = (spark.createDataFrame([_trip_row(2)], TRIP_SCHEMA)
           .withColumn("VendorID", F.col("VendorID").cast("int"))
           .withColumn("RatecodeID", F.col("RatecodeID").cast("bigint")))
    feb = feb.select(*reversed(feb.columns))
    jan.write.parquet(str(tmp_path / "jan.parquet"))
    feb.write.parquet(str(tmp_path / "feb.parquet"))
    out = scan_trip_files(spark, {"jan": str(tmp_path / "jan.parquet"), "feb": str(tmp_path / "feb.parquet")})
    assert out.schema == TRIP_SCHEMA
    assert sorted(r.VendorID for r in out.collect()) == [1, 2]
    checks = {c.column_name: c.status for c in check_trip_schema("feb", feb.schema)}
    assert checks["VendorID"] == "cast" and checks["RatecodeID"] == "cast" and checks["fare_amount"] == "ok"


def test_missing_or_incompatible_column_names_file_and_column(spark, tmp_path):
    bad = spark.createDataFrame([_trip_row(1)], TRIP_SCHEMA).drop("total_amount")
    bad.write.parquet(str(tmp_path / "bad.parquet"))
    with pytest.raises(TripSchemaError, match="bad.*total_amount"):
        scan_trip_files(spark, {"bad": str(tmp_path / "bad.parquet")})
    assert cast_status(T.StringType(), T.DoubleType()) == "incompatible"
    assert cast_status(T.DoubleType(), T.LongType()) == "incompatible"
    assert cast_status(None, T.LongType()) == "missing"


def test_weather_json_documents(spark, tmp_path):
    # a made-up daily-weather response: parallel lists, one NULL element
    doc = {"fetched_at": "2023-03-01T06:00:00", "latitude": 40.7, "longitude": -74.0, "timezone": "UTC",
           "daily_units": {"time": "iso8601"},
           "daily": {"time": ["2023-01-05", "2023-02-01"], "temperature_2m_mean": [4.0, -2.0],
                     "precipitation_sum": [1.0, 0.0], "snowfall_sum": [0.0, None]}}
    (tmp_path / "doc.json").write_text(json.dumps(doc, indent=2))
    days = scan_weather_documents(read_weather_json(spark, str(tmp_path / "doc.json"))).orderBy("day").collect()
    assert [(r.day, r.temperature_2m_mean, r.precipitation_sum, r.snowfall_sum) for r in days] == [
        (dt.date(2023, 1, 5), 4.0, 1.0, 0.0), (dt.date(2023, 2, 1), -2.0, 0.0, None)]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "fetched_at timestamp_ntz, daily struct<time:array<string>,"
                                       " temperature_2m_mean:array<double>, precipitation_sum:array<double>,"
                                       " snowfall_sum:array<double>>")


def test_missing_measure_list_and_strict_dates(spark):
    t = dt.datetime(2023, 4, 1)
    docs = _docs(spark, [(t, (["2023-03-01", "2023-03-02"], [1.0, None], [0.0, 2.0], None))])
    rows = scan_weather_documents(docs).collect()
    assert [r.snowfall_sum for r in rows] == [None, None]
    assert [r.temperature_2m_mean for r in sorted(rows, key=lambda r: r.day)] == [1.0, None]
    bad = _docs(spark, [(t, (["2023-03-01", "not a date"], [1.0, 2.0], [0.0, 0.0], [0.0, 0.0]))])
    with pytest.raises(Exception, match="unparseable weather date"):
        scan_weather_documents(bad).collect()


def test_newest_fetch_wins_even_when_null(spark):
    from orderwell.operators.dimensions import dim_weather_daily
    old, new = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    docs = _docs(spark, [(old, (["2022-12-30", "2022-12-31"], [1.0, 2.0], [1.0, 1.0], [0.0, 0.0])),
                         (new, (["2022-12-31"], [None], [3.0], [0.5])),
                         (new, (["2022-12-31"], [None], [3.0], [0.5]))])
    out = {r.pickup_date: tuple(r)[1:] for r in dim_weather_daily(scan_weather_documents(docs)).collect()}
    assert out == {dt.date(2022, 12, 30): (1.0, 1.0, 0.0), dt.date(2022, 12, 31): (None, 3.0, 0.5)}


def test_served_weather_response_without_fetch_time(spark, tmp_path):
    from orderwell.operators.dimensions import dim_weather_daily
    from orderwell.plans import inputs
    folder = tmp_path / "weather_documents"
    folder.mkdir()
    # a made-up response in the form the service gives
    (folder / "a.json").write_text(
        '{"latitude": 40.7, "daily": {"time": ["2023-01-01", "2023-01-02"], "temperature_2m_mean": [1.5, 2.5],'
        ' "precipitation_sum": [0.0, 3.0], "snowfall_sum": [null, 0.7]}}')
    days = dim_weather_daily(inputs.weather_days(spark, str(tmp_path))).orderBy("pickup_date").collect()
    assert [(d.temp_c_mean, d.precip_mm, d.snow_mm) for d in days] == [(1.5, 0.0, None), (2.5, 3.0, 0.7)]


def test_report_with_repeated_order_id(spark):
    from orderwell.operators.quality import quality_report
    raw = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 3.0)], "order_id long, net_revenue double")
    stg = spark.createDataFrame([(1.0, 1.0, None)], "net_revenue double, trip_distance double, order_date date")
    found = {r.test: r.value for r in quality_report(raw, stg).collect()}
    assert found["raw_order_duplicates"] == 1 and found["null_order_date_after_cleaning"] == 1


def test_responses_written_at_the_same_moment(spark, tmp_path):
    import os
    from orderwell.operators.dimensions import dim_weather_daily
    for k, temperature in enumerate([1.5, 9.0, 4.0]):
        folder = tmp_path / "served" / f"{k}"
        folder.mkdir(parents=True)
        # a made-up response without a fetch time
        (folder / "a.json").write_text(json.dumps({"daily": {"time": ["2023-01-01"], "temperature_2m_mean": [temperature],
                                                             "precipitation_sum": [0.0], "snowfall_sum": [0.0]}}))
        os.utime(folder / "a.json", (1_700_000_000, 1_700_000_000))
    days = dim_weather_daily(scan_weather_documents(read_weather_json(spark, str(tmp_path / "served")))).collect()
    assert [d.temp_c_mean for d in days] == [4.0]


def test_surplus_keys_are_counted_exactly(spark):
    from orderwell.operators.quality import check_duplicate_keys

    count = lambda keys: check_duplicate_keys(spark.createDataFrame([(k,) for k in keys], "order_id long")).first()["value"]
    assert count([]) == 0
    assert count([None, None]) == 2
    assert count([0, 63, 64, -1, -64, -65, 2**63 - 1, -2**63]) == 0
    assert count([5, 5, 69, None, -1, -1, -1]) == 4


def test_preview_has_the_lowest_ids_and_rows_without_one(spark):
    from orderwell.plans.builds import first_orders

    orders = spark.createDataFrame([(None, 2), (7, 1), (3, 9), (3, 4), (8, 0), (None, 1)], "order_id long, quantity long")
    rows = lambda n: [tuple(r) for r in first_orders(orders, n).collect()]
    assert rows(1) == [(None, 1)]
    assert rows(3) == [(None, 1), (None, 2), (3, 4)]
    assert len(rows(20)) == 6
