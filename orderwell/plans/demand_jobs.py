"""Demand jobs: how many trips run at once, and which zones react to rain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.operators import dimensions
from orderwell.plans import inputs
from orderwell.plans.sql_text import ALL_TRIPS, DIM_WEATHER

# Longest time between pickup and drop-off that counts as one trip.
MAX_TRIP_HOURS = 24
FIRST_DAY, LAST_DAY = "2023-01-01", "2023-02-28"


def peak_trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most trips under way at the same moment in each clock hour.

    Each trip is cut at the hours it spans. Starts and ends are summed per
    instant before they are put in order, so an hour holds 3,600 rows at most,
    however many trips it has.
    """
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    trips = inputs.trips(spark, source_dir).where(
        (end > start) & (end <= start + F.expr(f"interval {MAX_TRIP_HOURS} hours"))).select(
        start.alias("begun"), end.alias("ended"))
    # wall-clock hours: date_trunc would pass through the session's time zone
    hour = lambda c: F.col(c) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.date_part(F.lit("SECOND"), c))
    spans = F.sequence(hour("begun"), hour("ended"), F.expr("interval 1 hour"))
    parts = (trips.withColumn("hour_start", F.explode(spans)).where("ended > hour_start")
                  .withColumn("next", F.col("hour_start") + F.expr("interval 1 hour")))
    started = (F.col("begun") >= F.col("hour_start")).cast("bigint")
    changes = parts.select("hour_start", F.inline(F.array(
        F.struct(F.greatest("begun", "hour_start").alias("at"), F.lit(1).alias("change"), started.alias("started")),
        F.struct(F.least("ended", "next").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("started")))))
    instants = changes.groupBy("hour_start", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    running = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (instants.withColumn("under_way", F.sum("change").over(running))
                    .groupBy("hour_start").agg(F.max("under_way").alias("peak_trips"), F.sum("started").alias("trips_started")))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""WITH t AS (
  SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM ({ALL_TRIPS})
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL {MAX_TRIP_HOURS} HOUR),
h AS (SELECT a, b, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS hour_start FROM t),
p AS (SELECT hour_start, greatest(a, hour_start) AS a, b, (a >= hour_start)::INT AS s FROM h WHERE b > hour_start)
SELECT m.hour_start, CAST(max(n) AS BIGINT) AS peak_trips, CAST(any_value(s) AS BIGINT) AS trips_started FROM (
  SELECT x.hour_start, x.a, (SELECT count(*) FROM p y WHERE y.hour_start = x.hour_start AND y.a <= x.a AND y.b > x.a) AS n
  FROM (SELECT DISTINCT hour_start, a FROM p) x) m
JOIN (SELECT hour_start, sum(s) AS s FROM p GROUP BY 1) c USING (hour_start) GROUP BY 1"""


def zone_weather_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone, the correlation of daily rides with precipitation.

    Days without a ride in a zone count as zero rides: their part of the sums
    comes from the totals over all days, so no row per zone and day is made up.
    """
    days = (dimensions.dim_weather_daily(inputs.weather_days(spark, source_dir))
            .where(F.col("precip_mm").isNotNull() & F.col("pickup_date").between(FIRST_DAY, LAST_DAY))
            .select("pickup_date", F.col("precip_mm").alias("rain")))
    total = days.agg(F.count("*").alias("days"), F.avg("rain").alias("mean"), F.max("rain").alias("most"),
                     F.min("rain").alias("least"), F.var_pop("rain").alias("spread"))
    daily = (inputs.trips(spark, source_dir)
             .groupBy(F.coalesce(F.col("PULocationID").cast("string"), F.lit("-1")).alias("pickup_zone"),
                      F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(F.count("*").alias("n")))
    # one row of weather totals and one row per counted day
    known = daily.join(F.broadcast(days), "pickup_date").join(F.broadcast(total))
    sums = known.groupBy("pickup_zone", "days", "most", "least", "spread").agg(
        F.sum("n").alias("rides"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (F.col("rain") - F.col("mean"))).alias("shared"))
    uneven = F.col("days") * F.col("squares") - F.col("rides") * F.col("rides")
    corr = F.col("shared") / F.sqrt(uneven.cast("double") * F.col("spread"))
    return sums.select("pickup_zone", "rides", "days", F.when(
        (F.col("days") > 1) & (uneven > 0) & (F.col("most") > F.col("least")), corr).alias("corr_rides_precip"))


ZONE_WEATHER_SENSITIVITY_SQL = f"""WITH w AS (
  SELECT pickup_date, precip_mm FROM ({DIM_WEATHER})
  WHERE precip_mm IS NOT NULL AND pickup_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'),
t AS (SELECT coalesce(CAST(PULocationID AS VARCHAR), '-1') AS pickup_zone, CAST(tpep_pickup_datetime AS DATE) AS pickup_date
      FROM ({ALL_TRIPS})),
z AS (SELECT DISTINCT pickup_zone FROM t SEMI JOIN w USING (pickup_date)),
d AS (SELECT z.pickup_zone, w.pickup_date, w.precip_mm, count(t.pickup_date) AS n
      FROM z CROSS JOIN w LEFT JOIN t ON t.pickup_zone = z.pickup_zone AND t.pickup_date = w.pickup_date GROUP BY ALL)
SELECT pickup_zone, CAST(sum(n) AS BIGINT) AS rides, count(*) AS days,
       CASE WHEN count(*) > 1 AND min(n) < max(n) AND min(precip_mm) < max(precip_mm) THEN corr(n, precip_mm) END
         AS corr_rides_precip
FROM d GROUP BY 1"""
