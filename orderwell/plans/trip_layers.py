"""Trip-mode layers: scanning, keys, sampling, planted defects, raw, staging,
customers and fact, each as a job of (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators import conform, defects, facts, marts, ranking, staging
from orderwell.operators.joins import dimension_join
from orderwell.plans import inputs
from orderwell.plans.sql_text import ALL_TRIPS, CHANNEL
from orderwell.schemas import TRIP_SCHEMA
from orderwell.sources.tables import Warehouse
from orderwell.sources.trips import DEFAULT_TRIP_TABLES, schema_drift_report, trip_paths

TRIP_MODE = "trips"
# Rows of each layer shown side by side in the report.
PREVIEW_ROWS = 20


def scan_monthly_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both monthly trip files as one table, each checked and cast to the trip schema."""
    return inputs.trips(spark, source_dir)


SCAN_MONTHLY_TRIP_FILES_SQL = ALL_TRIPS


def trip_schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file and schema column: found type, expected type, status."""
    return schema_drift_report(spark, trip_paths(source_dir, DEFAULT_TRIP_TABLES))


def sample_cap(spark: SparkSession, source_dir: str, n: int = 300_000, seed: int = 42) -> DataFrame:
    """At most ``n`` trip rows drawn without replacement, repeatably for ``seed``."""
    return ranking.sample_cap(inputs.trips(spark, source_dir), n, seed)


def assign_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip row with a dense ``order_id`` 1..N."""
    return ranking.assign_surrogate_key(inputs.trips(spark, source_dir), "order_id")


def conform_trips_to_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders layer of the trip build, stored as ``raw_orders``."""
    raw = conform.conform_trip_orders(inputs.trips(spark, source_dir))
    return Warehouse.for_mode(spark, TRIP_MODE).replace(raw, "raw_orders")


def conform_trips_to_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip customers, one per distinct (vendor, payment segment), stored as
    ``raw_customers`` and ``dim_customers``."""
    wh = Warehouse.for_mode(spark, TRIP_MODE)
    raw = wh.replace(conform.trips_to_customers(inputs.trips(spark, source_dir)), "raw_customers")
    return wh.replace(raw, "dim_customers")


CONFORM_TRIPS_TO_CUSTOMERS_SQL = f"""WITH trips AS ({ALL_TRIPS})
SELECT DISTINCT coalesce(VendorID, 0) AS customer_id, TIMESTAMP '2020-01-01 00:00:00' AS signup_date,
       {CHANNEL} AS segment, 'US' AS country
FROM trips"""


def _conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.conform_trip_orders(inputs.trips(spark, source_dir))


def _conformed_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    # The defect steps read their input several times (count, candidates,
    # pass-through rows); reading the stored raw layer keeps them from
    # recomputing the dense keys each time.
    return Warehouse.for_mode(spark, TRIP_MODE).replace(_conformed(spark, source_dir), "raw_orders")


def inject_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed trip orders plus copies of min(300, N // 20) of them (seed 9)."""
    return defects.inject_duplicates(_conformed_stored(spark, source_dir), max_copies=1)


def _with_copies_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.for_mode(spark, TRIP_MODE)
    return wh.replace(defects.inject_duplicates(_conformed_stored(spark, source_dir), max_copies=1), "defect_copies")


def inject_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The copied orders with net revenue blanked on 120 rows (seed 11)."""
    return defects.inject_nulls(_with_copies_stored(spark, source_dir), max_copies=2)


def inject_invalid(spark: SparkSession, source_dir: str) -> DataFrame:
    """The blanked orders with distance -1 on 80 independently chosen rows (seed 12)."""
    copies = _with_copies_stored(spark, source_dir)
    total = copies.count()
    blanked = defects.inject_nulls(copies, total=total, max_copies=2)
    return defects.inject_invalid(blanked, total=total, max_copies=2)


def stage_trip_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trip orders, stored as ``stg_orders``.

    Every raw row has its own surrogate id, so whole-row deduplication cannot
    remove anything and is skipped.
    """
    stg = staging.stage_orders(_conformed(spark, source_dir), rows_distinct=True)
    return Warehouse.for_mode(spark, TRIP_MODE).replace(stg, "stg_orders")


def _staged_and_dim(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    trips = inputs.trips(spark, source_dir)
    stg = staging.stage_orders(conform.conform_trip_orders(trips), rows_distinct=True)
    return stg, conform.trips_to_customers(trips)


def trip_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip fact joined on vendor alone (a trip repeats once per segment of its
    vendor), stored as ``fct_orders``."""
    stg, dim = _staged_and_dim(spark, source_dir)
    return Warehouse.for_mode(spark, TRIP_MODE).replace(facts.fct_orders(stg, dim), "fct_orders")


def trip_fact_orders_matched_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip fact joined on vendor and payment segment: each staged trip once."""
    stg, dim = _staged_and_dim(spark, source_dir)
    return facts.fct_orders(stg, dim, match_segment=True)


def lowest_keyed_orders(trips: DataFrame, m: int) -> DataFrame:
    """The ``m`` raw trip orders with the lowest surrogate ids, with those ids.

    Ids follow the seeded hash order, so the lowest ``m`` are found by ranking
    only the rows below a hash threshold; their ranks equal their ids in the
    full layer. No full shuffle is needed.
    """
    total = trips.count()
    ranked, _ = ranking.lowest_hash_rows(trips, min(m, total), 0, total, "order_id")
    return conform.trips_to_orders(ranked.where(F.col("order_id") <= m))


def preview_raw_trip_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty rows of the raw trip orders layer: those with the lowest ids."""
    return lowest_keyed_orders(inputs.trips(spark, source_dir), PREVIEW_ROWS)


def preview_staged_trip_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty rows of the staged trip orders layer: those with the lowest ids."""
    trips = inputs.trips(spark, source_dir)
    total = trips.count()
    m = PREVIEW_ROWS
    while True:
        stg = staging.stage_orders(lowest_keyed_orders(trips, m), rows_distinct=True)
        if m >= total or stg.count() >= PREVIEW_ROWS:
            return stg.orderBy("order_id").limit(PREVIEW_ROWS)
        m *= 2


def staged_trips_unkeyed(trips: DataFrame) -> DataFrame:
    """Staged trips without order ids: one row per trip with a pickup time.

    Aggregates that count trips rather than distinct ids read this shape and
    avoid the two shuffles of the dense key.
    """
    return staging.stage_orders(conform.trips_to_orders(trips, id_col=None), rows_distinct=True)


def trip_cube(trips: DataFrame) -> DataFrame:
    """All trips summed per day, vendor, channel and pickup zone, each counted once.

    Trips without a pickup time are summed under a NULL day: they are not
    staged, but their payment types belong to the vendor's segments.
    """
    orders = staging.repair_orders(conform.trips_to_orders(trips, id_col=None))
    return marts.order_cube(orders.withColumn("order_month", F.trunc("order_date", "month")))


def weighted_trip_cube(trips: DataFrame) -> DataFrame:
    """The trip fact as an order cube, from one pass over the trips.

    The fact repeats a trip once per payment segment of its vendor, so sums are
    multiplied by that number. Both the sums and the vendors' segments come from
    the same small table, which is stored once.
    """
    cube = trip_cube(trips).checkpoint()
    segments = (cube.select("customer_id", "channel").distinct()
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("segments")))
    staged = dimension_join(cube.where(F.col("order_date").isNotNull()), segments, ["customer_id"])
    # staged orders are counted once, whatever their number of fact rows
    repeated = [m for m in marts.MEASURES if m != "_n"]
    return staged.withColumns({m: F.col(m) * F.col("segments") for m in repeated}).drop("segments")


def staged_trips_with_hour(trips: DataFrame) -> DataFrame:
    """Staged trip measures keeping the pickup hour the order date loses."""
    staged = trips.where(F.col("tpep_pickup_datetime").isNotNull())
    return staged.select(
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.coalesce(F.nanvl("total_amount", F.lit(None).cast("double")), F.lit(0.0)).alias("net_revenue"),
        F.when(F.coalesce(F.nanvl("trip_distance", F.lit(None).cast("double")), F.lit(0.0)) < 0,
               F.lit(None).cast("double"))
         .otherwise(F.coalesce(F.nanvl("trip_distance", F.lit(None).cast("double")), F.lit(0.0)))
         .alias("trip_distance"),
    )


def _drift_sql() -> str:
    expected = ", ".join(f"({i}, '{f.name}', '{f.dataType.simpleString()}')"
                         for i, f in enumerate(TRIP_SCHEMA.fields))
    # DuckDB type names of a file's columns as Spark's short names
    spark_name = ("CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
                  "WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' "
                  "WHEN 'FLOAT' THEN 'float' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
                  "WHEN 'DATE' THEN 'date' ELSE lower(column_type) END")
    found = " UNION ALL ".join(
        f"SELECT '{t}' AS source, column_name, {spark_name} AS found_type FROM (DESCRIBE {t})"
        for t in DEFAULT_TRIP_TABLES)
    sources = ", ".join(f"('{t}')" for t in DEFAULT_TRIP_TABLES)
    return f"""WITH expected(pos, column_name, expected_type) AS (VALUES {expected}),
found AS ({found})
SELECT s.source, e.column_name, f.found_type, e.expected_type,
       CASE WHEN f.found_type IS NULL THEN 'missing'
            WHEN f.found_type = e.expected_type THEN 'ok'
            WHEN f.found_type IN ('tinyint', 'smallint', 'int', 'bigint') AND e.expected_type IN ('bigint', 'double')
              THEN 'cast'
            WHEN f.found_type = 'float' AND e.expected_type = 'double' THEN 'cast'
            ELSE 'incompatible' END AS status
FROM (VALUES {sources}) s(source) CROSS JOIN expected e
LEFT JOIN found f ON f.source = s.source AND f.column_name = e.column_name"""


TRIP_SCHEMA_DRIFT_REPORT_SQL = _drift_sql()
