"""Versions of stored tables: readers of earlier results, halted builds, whole switches."""

import os
import subprocess
import sys

import duckdb
import pytest
from orderwell.sources.report import load_report, publish_report
from orderwell.sources.tables import Draft, Warehouse, read_if_exists


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_earlier_result_stays_readable(spark, warehouse):
    first = warehouse.replace(spark.range(5), "t")
    warehouse.replace(first.selectExpr("id + 10 AS id"), "t")  # reads the table it replaces
    assert sorted(r.id for r in first.collect()) == list(range(5))
    assert sorted(r.id for r in warehouse.read("t").collect()) == list(range(10, 15))


def test_build_shows_all_tables_at_once(spark, warehouse):
    for k in (1, 2):
        draft = warehouse.draft()
        for table in ("a", "b"):
            draft.replace(spark.range(k), table)
            assert warehouse.exists("b") == (k == 2)  # nothing of the draft shows
        draft.commit(build=True)
    lost = warehouse.draft()  # a build that never ends
    lost.replace(spark.range(9), "a")
    assert [warehouse.read(t).count() for t in ("a", "b")] == [2, 2]
    before, after = warehouse.builds(2)
    assert (warehouse.read("a", before).count(), warehouse.read("a", after).count()) == (1, 2)
    warehouse.replace(spark.range(7), "a")  # a single table is not a build
    assert warehouse.builds(5) == [before, after] and warehouse.read("a").count() == 7
    with pytest.raises(LookupError):
        warehouse.read("c")


def test_build_killed_halfway(spark, warehouse):
    warehouse.replace(spark.range(3), "t")
    code = f"""
import os, sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
from pyspark.sql import SparkSession
from orderwell.sources.tables import Warehouse
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
Warehouse(spark, {warehouse.root!r}).draft().replace(spark.range(100), "t")
os._exit(9)
"""
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, timeout=300).returncode == 9
    assert warehouse.read("t").count() == 3


def test_report_switches_whole(spark, tmp_path, monkeypatch):
    from orderwell.sources import report
    root = str(tmp_path / "report")
    bundle = lambda n: {name: spark.range(n) for name in report.REPORT_DATASETS if name != "dataset_key"}
    publish_report(spark, bundle(1), "old", root)
    loaded = load_report(spark, root)
    written = []

    def dies(self, df, table, partition_by=None):
        written.append(table)
        if len(written) == 4:
            raise OSError("made up for the test: storage is full")
        return replace(self, df, table, partition_by)

    replace = Draft.replace
    with monkeypatch.context() as broken:
        broken.setattr(Draft, "replace", dies)
        with pytest.raises(OSError):
            publish_report(spark, bundle(2), "new", root)
    assert load_report(spark, root)["monthly_kpis"].count() == 1
    publish_report(spark, bundle(3), "new", root)
    assert load_report(spark, root)["dataset_key"].first().dataset_key == "new"
    assert loaded["monthly_kpis"].count() == 1 and loaded["dataset_key"].first().dataset_key == "old"


def test_only_a_missing_folder_counts_as_missing(spark, tmp_path):
    assert read_if_exists(spark.read.parquet, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("made-up content that is no Parquet file")
    with pytest.raises(Exception):
        read_if_exists(spark.read.parquet, str(tmp_path / "broken"))
