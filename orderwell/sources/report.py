"""The report bundle: the datasets a dashboard reads, stored as tables.

Each dataset has its own folder under the bundle root. A publish switches all of
them at once, so a reader never sees two reports mixed. The dataset key (which
source the run used) is a one-row dataset of its own. Loading returns every
dataset with the rows and types it was published with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwell.sources.tables import Warehouse

# Datasets of a bundle, in publishing order.
REPORT_DATASETS = [
    "monthly_kpis", "segment_performance", "weather_impact", "raw_orders_sample",
    "stg_orders_sample", "tests", "row_counts", "dataset_key",
]

DATASET_KEY_SCHEMA = T.StructType([T.StructField("dataset_key", T.StringType())])


def publish_report(spark: SparkSession, datasets: dict[str, DataFrame], dataset_key: str,
                   root: str) -> DataFrame:
    """Write every dataset (plus the dataset key) under ``root``; return (dataset, rows)."""
    bundle = dict(datasets)
    bundle["dataset_key"] = spark.createDataFrame([(dataset_key,)], DATASET_KEY_SCHEMA)
    counts, draft = [], Warehouse(spark, root.rstrip("/")).draft()
    for name in REPORT_DATASETS:
        if name not in bundle:
            raise ValueError(f"report bundle lacks {name}")
        counts.append(draft.replace(bundle[name], name).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                      .select(F.lit(name).alias("dataset"), "rows"))
    draft.commit(build=True)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every dataset of the bundle published last, by name."""
    folders = Warehouse(spark, root.rstrip("/")).folders()
    return {name: spark.read.parquet(folders[name]) for name in REPORT_DATASETS}
