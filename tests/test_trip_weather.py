"""Trips that wait for their day's weather, driven with static batches."""

import datetime as dt
import itertools

from orderwell.schemas import TRIP_SCHEMA
from orderwell.streaming.trip_weather import WAIT_DAYS, read_trips_with_weather, trip_batch, weather_batch

# Made-up documents: fetch time and, per day listed, temperature and precipitation.
DOCUMENTS = [
    (dt.datetime(2023, 1, 3), {"2023-01-01": (1.0, 0.1), "2023-01-02": (None, 0.2)}),
    (dt.datetime(2023, 1, 9), {"2023-01-01": (9.0, 9.0), "2023-01-05": (5.0, None), "2023-01-20": (8.0, 8.0)}),
    (dt.datetime(2023, 3, 1), {"2023-01-08": (7.0, 7.0), "2023-02-08": (2.0, 2.0), "2023-02-07": (3.0, 3.0)}),
]
PICKUPS = [dt.datetime(2023, 1, 1, 23, 59, 59), dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 5, 8), dt.datetime(2023, 1, 5, 8),
           dt.datetime(2023, 1, 8, 3), dt.datetime(2023, 1, 20, 4), dt.datetime(2023, 2, 7, 1), dt.datetime(2023, 2, 8, 1),
           dt.datetime(2002, 12, 31), dt.datetime(2023, 3, 2), None]


def _documents(spark, docs):
    rows = [(at, (list(days), [t for t, _ in days.values()], [p for _, p in days.values()], None)) for at, days in docs]
    return spark.createDataFrame(rows, "fetched_at timestamp_ntz, daily struct<time:array<string>,temperature_2m_mean:"
                                       "array<double>, precipitation_sum:array<double>, snowfall_sum:array<double>>")


def _expected(pickup, docs):
    start = dt.datetime.combine(pickup.date(), dt.time())
    usable = [(at, *days[str(pickup.date())]) for at, days in docs
              if str(pickup.date()) in days and start <= at < start + dt.timedelta(WAIT_DAYS)]
    return (pickup, *min(usable, key=lambda w: w[0], default=(None, None, None)))


def _land_trips(spark, folder, table, pickups, batch_id):
    columns = {"VendorID": "1L", "tpep_dropoff_datetime": "pickup", "store_and_fwd_flag": "'N'"}
    rows = spark.createDataFrame([(p,) for p in pickups], "pickup timestamp_ntz")
    path = f"{folder}/trips-{batch_id}"
    rows.selectExpr(*[f"cast({columns.get(f.name, 'pickup' if f.name == 'tpep_pickup_datetime' else '1')} as "
                      f"{f.dataType.simpleString()}) as {f.name}" for f in TRIP_SCHEMA]).write.parquet(path)
    batch = spark.createDataFrame([(path,)], "path string")
    for _ in range(2):  # a repeated batch replaces its first attempt
        trip_batch(spark, table)(batch, batch_id)


def _read(spark, table, as_of=None):
    rows = read_trips_with_weather(spark, table, as_of)
    key = lambda row: tuple((v is None, str(v)) for v in row)
    return sorted(map(tuple, rows.select("pickup_at", "weather_fetched_at", "temp_c_mean", "precip_mm").collect()), key=key)


def test_result_does_not_depend_on_the_order_of_documents(spark, tmp_path):
    whole = sorted((_expected(p, DOCUMENTS) for p in PICKUPS if p), key=lambda r: tuple((v is None, str(v)) for v in r))
    for i, order in enumerate(list(itertools.permutations(DOCUMENTS))[::2]):
        table = str(tmp_path / f"table-{i}")
        for batch_id, doc in enumerate([*order, order[0]]):
            for _ in range(1 + batch_id % 2):
                weather_batch(spark, table)(_documents(spark, [doc]), batch_id)
            if batch_id < 2:
                _land_trips(spark, str(tmp_path / f"landing-{i}"), table, PICKUPS[batch_id::2], batch_id)
        assert _read(spark, table, dt.datetime(9999, 12, 31)) == whole


def test_trips_wait_until_weather_arrives_or_the_wait_is_over(spark, tmp_path):
    table = str(tmp_path / "table")
    _land_trips(spark, str(tmp_path), table, PICKUPS, 0)
    assert _read(spark, table) == []  # no document yet, so no time has passed
    weather_batch(spark, table)(_documents(spark, DOCUMENTS[:1]), 0)
    assert [r[0] for r in _read(spark, table)] == [dt.datetime(2002, 12, 31), *PICKUPS[:2]]
    last_moment = dt.datetime(2023, 1, 8 + WAIT_DAYS)
    assert PICKUPS[4] not in [r[0] for r in _read(spark, table, last_moment - dt.timedelta(seconds=1))]
    assert (PICKUPS[4], None, None, None) in _read(spark, table, last_moment)
