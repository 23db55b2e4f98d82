import os

import pytest
from pyspark.sql import functions as F

from orderwell.plans import incremental
from orderwell.plans.incremental import KPIS, land_trip_file, read_kpis
from orderwell.sources.tables import Draft, Warehouse
from orderwell.sources.trips import read_trip_file, table_path


def _partition_files(root):
    out = {}
    base = os.path.join(root, KPIS)
    for d in sorted(os.listdir(base)):
        if d.startswith("order_month="):
            out[d.split("=", 1)[1]] = sorted(f for _, _, files in os.walk(os.path.join(base, d)) for f in files
                                             if f.endswith(".parquet"))
    return out


def test_only_touched_months_are_rewritten(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "incremental")
    jan = read_trip_file(spark, table_path(folder, "trips_2023_01"), "trips_2023_01")
    feb = read_trip_file(spark, table_path(folder, "trips_2023_02"), "trips_2023_02")
    land_trip_file(spark, jan, "trips_2023_01", root)
    before = _partition_files(root)
    touched = {str(r.order_month) for r in land_trip_file(spark, feb, "trips_2023_02", root).collect()}
    after = _partition_files(root)
    untouched = set(before) - touched
    assert untouched, "the second file should leave some month alone"
    for month in untouched:
        assert after[month] == before[month]
    for month in touched & set(before):
        assert after[month] != before[month]
    # landing a file again changes nothing
    first = sorted(tuple(r) for r in read_kpis(spark, root).collect())
    land_trip_file(spark, feb, "trips_2023_02", root)
    assert sorted(tuple(r) for r in read_kpis(spark, root).collect()) == first
    # late rows of the second file reach an earlier month
    late = feb.where(F.trunc("tpep_pickup_datetime", "month") < F.lit("2023-02-01").cast("date"))
    assert late.count() > 0


def test_corrected_file_replaces_its_old_months(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    jan, feb = (read_trip_file(spark, table_path(folder, t), t) for t in ("trips_2023_01", "trips_2023_02"))
    inside = feb.where("tpep_pickup_datetime >= '2023-02-01' and tpep_pickup_datetime < '2023-03-01'")
    changed, direct = str(tmp_path / "changed"), str(tmp_path / "direct")
    for trips, source in ((jan, "jan"), (feb, "feb"), (inside, "feb")):
        land_trip_file(spark, trips, source, changed)
    for trips, source in ((jan, "jan"), (inside, "feb")):
        land_trip_file(spark, trips, source, direct)
    assert sorted(map(tuple, read_kpis(spark, changed).collect())) == sorted(map(tuple, read_kpis(spark, direct).collect()))


def test_landing_that_dies_halfway_changes_nothing(spark, data_dir, tmp_path, monkeypatch):
    folder, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "landings")
    jan, feb = (read_trip_file(spark, table_path(folder, t), t) for t in ("trips_2023_01", "trips_2023_02"))
    land_trip_file(spark, jan, "jan", root)
    land_trip_file(spark, feb, "feb", root)
    before = sorted(map(tuple, read_kpis(spark, root).collect()))

    def dies(self, build=False):
        raise OSError("made up for the test: the job is lost before the switch")

    with monkeypatch.context() as broken:
        broken.setattr(Draft, "commit", dies)
        with pytest.raises(OSError):
            land_trip_file(spark, feb.limit(100), "feb", root)
    assert sorted(map(tuple, read_kpis(spark, root).collect())) == before
    land_trip_file(spark, feb.limit(100), "feb", root)
    assert read_kpis(spark, root).agg(F.sum("orders")).first()[0] == jan.where("tpep_pickup_datetime is not null").count() + (
        feb.limit(100).where("tpep_pickup_datetime is not null").count())
    # only the sums of the new version count
    assert set(Warehouse(spark, root).folders(f"{incremental.SUMS}/")) == {"sums/jan", "sums/feb"}
