"""Full warehouse builds: trip mode, retail mode, the seeded demonstration run
and the entry point that falls back from trips to retail exports.

A build replaces every table of its warehouse (raw, staging, dimensions, fact,
marts, checks) at once when all are written, then publishes the report bundle.
Every table is written once and read back, so later layers start from stored
files. Ids and picks are seeded and ordered, so a second run stores the same
contents.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwell.functions.codes import RETAIL_DATASET_KEY, TRIP_DATASET_KEY
from orderwell.operators import (
    conform, defects, dimensions, facts, marts, quality, ranking, staging,
)
from orderwell.plans import inputs
from orderwell.plans.sql_text import RETAIL_CTES, TRIP_CTES
from orderwell.schemas import WEATHER_DAILY_SCHEMA, WEATHER_IMPACT_SCHEMA
from orderwell.sources.report import load_report, publish_report
from orderwell.sources.tables import Warehouse, warehouse_root
from orderwell.sources.trips import DEFAULT_TRIP_TABLES, read_trip_file, trip_paths
from orderwell.sources.weather import scan_weather_documents

log = logging.getLogger(__name__)

TRIP_MODE = "trips"
RETAIL_MODE = "retail"
# Rows of the exported segment mart and of each layer preview.
EXPORT_SEGMENTS = 100
PREVIEW_ROWS = 20
# Seed and size of the demonstration run's trip sample.
SHOWCASE_SAMPLE_ROWS = 300_000
SHOWCASE_SAMPLE_SEED = 42

METRIC_SCHEMA = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.LongType())])


@dataclass
class BuildResult:
    """Stored tables and summary of one build."""

    dataset_key: str
    tables: dict[str, DataFrame]
    report: DataFrame
    summary: DataFrame


def first_orders(orders: DataFrame, n: int) -> DataFrame:
    """The ``n`` orders of the lowest ids, those without an id first.

    The ids are read first, on their own; only parts of the table that hold low ones are read whole.
    """
    last = orders.select("order_id").orderBy("order_id").limit(n).agg(F.max("order_id")).first()[0]
    low = F.col("order_id").isNull() if last is None else F.col("order_id").isNull() | (F.col("order_id") <= last)
    return orders.where(low).orderBy("order_id", *[c for c in orders.columns if c != "order_id"]).limit(n)


def build_warehouse(spark: SparkSession, raw_orders: DataFrame, raw_customers: DataFrame,
                    weather_days: DataFrame | None, dataset_key: str, warehouse: Warehouse,
                    raw_ids_unique: bool = False, match_segment: bool = False) -> BuildResult:
    """Replace every table of ``warehouse`` from the raw order and customer layers.

    ``raw_ids_unique`` states that raw order ids are a dense surrogate key (trip
    mode without planted copies), which lets staging skip its deduplication.
    ``match_segment`` also joins the fact on ``channel = segment``. Without
    weather, empty typed weather tables replace any earlier ones.
    """
    wh = warehouse.draft()
    t = {}
    t["raw_customers"] = wh.replace(raw_customers, "raw_customers")
    t["raw_orders"] = wh.replace(raw_orders, "raw_orders")
    t["stg_orders"] = wh.replace(staging.stage_orders(t["raw_orders"], rows_distinct=raw_ids_unique), "stg_orders")
    t["dim_customers"] = wh.replace(dimensions.dim_customers(t["raw_customers"]), "dim_customers")
    t["fct_orders"] = wh.replace(facts.fct_orders(t["stg_orders"], t["dim_customers"], match_segment),
                                 "fct_orders")
    if raw_ids_unique:
        # One pass over the staged orders feeds every mart through a cube, whose
        # size is bounded by the calendar and the key domains rather than by
        # the number of orders. Customers are joined to the cube.
        t["agg_staged_daily"] = wh.replace(marts.order_cube(t["stg_orders"], marts.STAGED_CUBE_KEYS), "agg_staged_daily")
        weighted = facts.weighted_fact(t["agg_staged_daily"], t["dim_customers"], match_segment=match_segment)
        t["agg_orders_daily"] = wh.replace(marts.order_cube(weighted), "agg_orders_daily")
        mart_input = t["agg_orders_daily"]
        segment_input = facts.weighted_fact(t["agg_staged_daily"], t["dim_customers"], ("segment", "country"), match_segment)
    else:
        # the stored fact saves joining orders and customers again for each mart
        mart_input = segment_input = t["fct_orders"]
    t["mart_kpis"] = wh.replace(marts.mart_kpis(mart_input, unique_order_ids=raw_ids_unique), "mart_kpis")
    t["mart_segment_performance"] = wh.replace(
        marts.mart_segment_performance(mart_input, unique_order_ids=raw_ids_unique), "mart_segment_performance")
    t["mart_customer_segments"] = wh.replace(
        marts.mart_customer_segments(segment_input, unique_order_ids=raw_ids_unique), "mart_customer_segments")
    if weather_days is not None:
        t["dim_weather_daily"] = wh.replace(dimensions.dim_weather_daily(weather_days), "dim_weather_daily")
        t["mart_weather_impact"] = wh.replace(marts.mart_weather_impact(mart_input, t["dim_weather_daily"]),
                                              "mart_weather_impact")
    else:
        t["dim_weather_daily"] = wh.replace_empty(WEATHER_DAILY_SCHEMA, "dim_weather_daily")
        t["mart_weather_impact"] = wh.replace_empty(WEATHER_IMPACT_SCHEMA, "mart_weather_impact")
    checks = wh.replace(quality.quality_report(t["raw_orders"], t["stg_orders"]), "quality_report")
    counts = wh.replace(quality.layer_row_counts({k: t[k] for k in
                                                  ("raw_customers", "raw_orders", "stg_orders", "fct_orders")}),
                        "layer_row_counts")
    t["quality_report"], t["layer_row_counts"] = checks, counts
    wh.commit(build=True)
    datasets = {
        # marts are small; the bundle stores them in display order
        "monthly_kpis": marts.sort_rows(t["mart_kpis"]),
        "segment_performance": marts.top_segments(t["mart_segment_performance"], EXPORT_SEGMENTS).drop("position"),
        "weather_impact": marts.sort_rows(t["mart_weather_impact"]),
        "raw_orders_sample": first_orders(t["raw_orders"], PREVIEW_ROWS),
        "stg_orders_sample": first_orders(t["stg_orders"], PREVIEW_ROWS),
        "tests": checks,
        "row_counts": counts,
    }
    # one bundle beside the warehouses of all modes: always that of the latest build
    report = publish_report(spark, datasets, dataset_key, f"{warehouse.root.rpartition('/')[0]}/report")
    summary = (counts.select(F.col("layer").alias("metric"), F.col("rows").alias("value"))
               .unionByName(checks.select(F.col("test").alias("metric"), "value"))
               .unionByName(quality.failed_check_count(checks)
                            .select(F.lit("failed_checks").alias("metric"), F.col("failed_checks").alias("value"))))
    return BuildResult(dataset_key, t, report, summary)


def trip_build(spark: SparkSession, source_dir: str, match_segment: bool = False,
               with_weather: bool = True, weather: DataFrame | None = None,
               files: tuple[str, ...] = DEFAULT_TRIP_TABLES) -> BuildResult:
    """Trip warehouse from the monthly ``files`` and the weather documents.

    ``weather`` holds other documents to use than those of ``source_dir``;
    without ``with_weather`` none are used.
    """
    trips = inputs.trips(spark, source_dir, tables=files)
    if weather is None and with_weather:
        weather = inputs.weather_documents(spark, source_dir)
    return build_warehouse(
        spark, conform.number_trip_orders(trips), conform.trips_to_customers(trips),
        None if weather is None else scan_weather_documents(weather),
        TRIP_DATASET_KEY, Warehouse.for_mode(spark, TRIP_MODE), raw_ids_unique=True,
        match_segment=match_segment)


def build_trip_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the trip warehouse; one (metric, value) row per count and check."""
    return trip_build(spark, source_dir).summary


def retail_build(spark: SparkSession, source_dir: str) -> BuildResult:
    """Warehouse from the retail exports, without weather."""
    raw_orders = conform.land_retail_orders(inputs.retail_orders(spark, source_dir))
    raw_customers = conform.retail_customers_layer(inputs.retail_customers(spark, source_dir))
    return build_warehouse(spark, raw_orders, raw_customers, None, RETAIL_DATASET_KEY,
                           Warehouse.for_mode(spark, RETAIL_MODE))


def build_retail_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the warehouse from the retail exports; one (metric, value) row each."""
    return retail_build(spark, source_dir).summary


def showcase_build(spark: SparkSession, source_dir: str, sample_rows: int = SHOWCASE_SAMPLE_ROWS,
                   seed: int = SHOWCASE_SAMPLE_SEED) -> BuildResult:
    """The demonstration run: a seeded sample of trips with planted copies, NULL
    revenues and negative distances, then the full build."""
    wh = Warehouse.for_mode(spark, "showcase")
    trips = inputs.trips(spark, source_dir)
    sampled = wh.replace(ranking.sample_cap(trips, sample_rows, seed), "sampled_trips")
    conformed = wh.replace(conform.conform_trip_orders(sampled), "conformed_orders")
    total = conformed.count()
    copied = wh.replace(defects.inject_duplicates(conformed, total=total, max_copies=1), "copied_orders")
    rows = copied.count()
    blanked = defects.inject_nulls(copied, total=rows, max_copies=2)
    corrupted = defects.inject_invalid(blanked, total=rows, max_copies=2)
    weather = inputs.weather_days(spark, source_dir)
    return build_warehouse(spark, corrupted, conform.trips_to_customers(sampled), weather,
                           TRIP_DATASET_KEY, wh)


def build_trip_warehouse_showcase(spark: SparkSession, source_dir: str) -> DataFrame:
    """The demonstration run; one (metric, value) row per count and check."""
    return showcase_build(spark, source_dir).summary


def probe_trip_source(spark: SparkSession, paths: dict[str, str]) -> str | None:
    """Why the trip source cannot be used, or None when every file reads under the trip schema.

    Resolves each file's schema and checks it, then reads one row; a failure
    later in the run is not caught here and fails the run.
    """
    try:
        for source, path in paths.items():
            read_trip_file(spark, path, source).take(1)
    except Exception as exc:
        return f"{type(exc).__name__}: {exc}".splitlines()[0]
    return None


def probe_weather(spark: SparkSession, source_dir: str) -> bool:
    try:
        inputs.weather_documents(spark, source_dir).take(1)
        return True
    except Exception as exc:
        log.warning("weather documents unavailable (%s); weather tables will be empty",
                    str(exc).splitlines()[0])
        return False


def fallback_build(spark: SparkSession, source_dir: str) -> tuple[BuildResult, bool]:
    """Build from trips and weather when the trip source loads, else from the retail exports."""
    reason = probe_trip_source(spark, trip_paths(source_dir, DEFAULT_TRIP_TABLES))
    if reason is not None:
        log.warning("trip source failed to load (%s); building from the retail exports", reason)
        return retail_build(spark, source_dir), False
    weather_ok = probe_weather(spark, source_dir)
    return trip_build(spark, source_dir, with_weather=weather_ok), weather_ok


def build_with_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry point of a warehouse run: one row with the dataset key used and
    whether weather was loaded."""
    result, weather_ok = fallback_build(spark, source_dir)
    schema = T.StructType([T.StructField("dataset_key", T.StringType()),
                           T.StructField("weather_loaded", T.BooleanType())])
    return spark.createDataFrame([(result.dataset_key, weather_ok)], schema)


def load_current_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a dashboard loads after a trip build and a later retail build.

    Both publish to one place; each dataset of the bundle found there is returned
    with its row count and the source it came from.
    """
    trip_build(spark, source_dir)
    retail_build(spark, source_dir)
    bundle = load_report(spark, f"{warehouse_root(spark)}/report")
    key = bundle["dataset_key"].first()["dataset_key"]
    rows = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), F.lit(key).alias("dataset_key"), "rows")
            for name, df in bundle.items()]
    return reduce(DataFrame.unionByName, rows)


def publish_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the trip build and return each published dataset with its row count."""
    return trip_build(spark, source_dir).report



def _metrics_sql(ctes: str, raw_customers: str, raw_orders: str, stg: str, fct: str, dup: str,
                 stg_table: str) -> str:
    return f"""{ctes},
c AS (SELECT {raw_customers} AS raw_customers, {raw_orders} AS raw_orders, {stg} AS stg_orders,
             {fct} AS fct_orders, {dup} AS raw_order_duplicates,
             (SELECT count(*) FILTER (WHERE net_revenue IS NULL) FROM {stg_table}) AS staging_null_net_revenue,
             (SELECT count(*) FILTER (WHERE trip_distance < 0) FROM {stg_table}) AS negative_distance_after_cleaning,
             (SELECT count(*) FILTER (WHERE order_date IS NULL) FROM {stg_table}) AS null_order_date_after_cleaning)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  UNPIVOT c ON raw_customers, raw_orders, stg_orders, fct_orders, raw_order_duplicates,
     staging_null_net_revenue, negative_distance_after_cleaning, null_order_date_after_cleaning
  INTO NAME metric VALUE value)
UNION ALL
SELECT 'failed_checks', CAST((raw_order_duplicates > 0)::INT + (staging_null_net_revenue > 0)::INT
       + (negative_distance_after_cleaning > 0)::INT + (null_order_date_after_cleaning > 0)::INT AS BIGINT) FROM c"""


def _trip_metrics_sql() -> str:
    return _metrics_sql(
        TRIP_CTES,
        "(SELECT count(*) FROM (SELECT DISTINCT customer_id, channel FROM (SELECT coalesce(VendorID, 0) AS "
        "customer_id, CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' ELSE 'other' END AS channel "
        "FROM trips)))",
        "(SELECT count(*) FROM trips)", "(SELECT count(*) FROM st)", "(SELECT sum(k) FROM f)", "0", "st")


def _retail_metrics_sql() -> str:
    return _metrics_sql(
        RETAIL_CTES,
        "(SELECT count(*) FROM retail_customers)", "(SELECT count(*) FROM retail_orders)",
        "(SELECT count(*) FROM st)", "(SELECT count(*) FROM f)",
        "(SELECT count(*) - count(DISTINCT order_id) FROM retail_orders)", "st")


BUILD_TRIP_WAREHOUSE_SQL = _trip_metrics_sql()
BUILD_RETAIL_WAREHOUSE_SQL = _retail_metrics_sql()


def _publish_sql() -> str:
    return f"""{TRIP_CTES},
m AS (SELECT count(DISTINCT date_trunc('month', order_date)) AS months,
             least(100, count(DISTINCT (channel, pu_location_id))) AS segs FROM st)
SELECT 'monthly_kpis' AS dataset, CAST(months AS BIGINT) AS rows FROM m
UNION ALL SELECT 'segment_performance', CAST(segs AS BIGINT) FROM m
UNION ALL SELECT 'weather_impact', CAST(months AS BIGINT) FROM m
UNION ALL SELECT 'raw_orders_sample', CAST(least(20, (SELECT count(*) FROM trips)) AS BIGINT)
UNION ALL SELECT 'stg_orders_sample', CAST(least(20, (SELECT count(*) FROM st)) AS BIGINT)
UNION ALL SELECT 'tests', CAST(4 AS BIGINT)
UNION ALL SELECT 'row_counts', CAST(4 AS BIGINT)
UNION ALL SELECT 'dataset_key', CAST(1 AS BIGINT)"""


PUBLISH_REPORT_SQL = _publish_sql()

BUILD_WITH_FALLBACK_SQL = "SELECT 'nyc_taxi_weather' AS dataset_key, true AS weather_loaded"
