"""The batch logic of the streaming jobs, driven with static batches."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from orderwell.operators.dimensions import dim_weather_daily
from orderwell.sources.weather import scan_weather_documents
from orderwell.streaming.monthly_kpis import kpis_from_partials, partial_aggregates
from orderwell.streaming.weather_upsert import merge_batch, newest_per_day, read_weather_table


def _docs(spark, rows):
    return spark.createDataFrame(rows, "fetched_at timestamp_ntz, daily struct<time:array<string>,"
                                       " temperature_2m_mean:array<double>, precipitation_sum:array<double>,"
                                       " snowfall_sum:array<double>>")


def test_weather_merge_is_order_independent(spark, tmp_path):
    # made-up documents: a later fetch revises a day, one document lands twice
    a = (dt.datetime(2023, 1, 10), (["2023-01-01", "2023-01-02"], [1.0, 2.0], [0.0, 0.5], [0.0, 0.0]))
    b = (dt.datetime(2023, 2, 10), (["2023-01-02", "2023-02-01"], [None, -3.0], [1.5, 0.0], [0.2, None]))
    c = (dt.datetime(2023, 3, 10), (["2023-02-28"], [4.0], [2.0], [0.0]))
    expected = sorted(tuple(r) for r in dim_weather_daily(scan_weather_documents(_docs(spark, [a, b, c]))).collect())
    for i, order in enumerate(itertools.permutations([a, b, c, a])):
        if i % 6:
            continue
        table = str(tmp_path / f"weather-{i}")
        handle = merge_batch(spark, table)
        for batch_id, doc in enumerate(order):
            handle(newest_per_day(scan_weather_documents(_docs(spark, [doc]))), batch_id)
        got = sorted(tuple(r) for r in read_weather_table(spark, table).collect())
        assert got == expected


def test_kpi_partials_add_up_to_one_pass(spark):
    rows = [(dt.date(2023, 1, 5), 1, 10.0, 1.0), (dt.date(2023, 1, 6), 2, 20.0, None),
            (dt.date(2023, 2, 1), 1, 5.5, 3.25), (dt.date(2023, 1, 31), 1, 1.0, 0.0)]
    staged = spark.createDataFrame(rows, "order_date date, customer_id long, net_revenue double, trip_distance double")
    whole = kpis_from_partials(partial_aggregates(staged, 0))
    split = kpis_from_partials(partial_aggregates(staged.where(F.col("order_date") < "2023-01-31"), 0)
                               .unionByName(partial_aggregates(staged.where(F.col("order_date") >= "2023-01-31"), 1)))
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in split.collect())
    jan = {r.order_month: r for r in whole.collect()}[dt.date(2023, 1, 1)]
    assert (jan.orders, jan.active_customers, jan.revenue, jan.avg_order_value, jan.avg_trip_distance) == (
        3, 2, 31.0, 10.33, 0.5)
