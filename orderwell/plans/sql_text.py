"""Shared fragments of the SQL that states what the jobs return.

That SQL is written for an in-process SQL engine (DuckDB dialect) over
the input tables registered as views under their table names. The tests run
it beside the Spark jobs and compare the results.
"""

from __future__ import annotations

# Sum of amounts as integer units of 1/10,000.
def units(expr: str) -> str:
    return f"CAST(round(({expr}) * 10000) AS BIGINT)"


def round_sum(sum_units: str, places: int) -> str:
    """A units sum rounded half away from zero to ``places`` decimals, as double."""
    step = 10 ** (4 - places)
    return (f"CAST(sign({sum_units}) * ((2 * abs({sum_units}) + {step}) // (2 * {step})) AS DOUBLE)"
            f" / {10 ** places}")


def round_mean(sum_units: str, n: str, places: int) -> str:
    """Exact mean of a units sum over ``n``, rounded half away from zero, as double."""
    step = 10 ** (4 - places)
    return (f"CASE WHEN coalesce({n}, 0) = 0 THEN NULL ELSE "
            f"CAST(sign({sum_units}) * ((2 * abs({sum_units}) + {step} * {n}) // (2 * {step} * {n})) AS DOUBLE)"
            f" / {10 ** places} END")


def exact_mean(sum_units: str, n: str) -> str:
    return f"CASE WHEN coalesce({n}, 0) = 0 THEN NULL ELSE (CAST({sum_units} AS DOUBLE) / 10000) / {n} END"


CHANNEL = "CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' ELSE 'other' END"

# Both monthly trip files as one table under the trip schema.
TRIPS = """
    SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
           CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag,
           CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
           CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
    FROM {table}"""

ALL_TRIPS = (TRIPS.format(table="trips_2023_01") + "\n    UNION ALL" + TRIPS.format(table="trips_2023_02"))

# Staged trips: one row per trip with a pickup time, repaired as staging does.
STAGED_TRIPS = f"""
    SELECT coalesce(VendorID, 0) AS customer_id,
           {CHANNEL} AS channel,
           tpep_pickup_datetime AS pickup_ts,
           CAST(tpep_pickup_datetime AS DATE) AS order_date,
           coalesce(fare_amount, 0) AS gross_revenue,
           coalesce(total_amount, 0) AS net_revenue,
           CASE WHEN coalesce(trip_distance, 0) < 0 THEN NULL ELSE coalesce(trip_distance, 0) END AS trip_distance,
           coalesce(PULocationID, -1) AS pu_location_id,
           coalesce(DOLocationID, -1) AS do_location_id
    FROM trips WHERE tpep_pickup_datetime IS NOT NULL"""

# Per vendor: number of distinct payment segments across all trips.
VENDOR_SEGMENTS = f"""
    SELECT coalesce(VendorID, 0) AS customer_id, count(DISTINCT {CHANNEL}) AS k
    FROM trips GROUP BY 1"""

TRIP_CTES = f"""WITH trips AS ({ALL_TRIPS}),
st AS ({STAGED_TRIPS}),
seg AS ({VENDOR_SEGMENTS}),
f AS (SELECT st.*, seg.k FROM st JOIN seg USING (customer_id))"""

# Latest-fetched weather per listed day.
WEATHER_DAYS = """
    SELECT d.fetched_at, CAST(d.t AS DATE) AS day, d.temp, d.precip, d.snow
    FROM (SELECT fetched_at,
                 unnest(daily.time) AS t,
                 unnest(daily.temperature_2m_mean) AS temp,
                 unnest(daily.precipitation_sum) AS precip,
                 unnest(coalesce(daily.snowfall_sum, list_transform(daily.time, lambda x: CAST(NULL AS DOUBLE)))) AS snow
          FROM weather_documents) d"""

DIM_WEATHER = f"""
    SELECT day AS pickup_date, temp AS temp_c_mean, precip AS precip_mm, snow AS snow_mm
    FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC) AS newest
          FROM ({WEATHER_DAYS}))
    WHERE newest = 1"""

# Retail staging, exact imputation, whole-row distinct.
STAGED_RETAIL = """
    SELECT DISTINCT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
           CAST(order_date AS DATE) AS pickup_date, product_category, channel,
           CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS quantity,
           CAST(NULL AS DOUBLE) AS trip_distance, unit_price, gross_revenue, discount_rate,
           coalesce(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END,
                    CAST(CAST(gross_revenue AS DECIMAL(20,6)) * (1 - CAST(discount_rate AS DECIMAL(20,6))) AS DOUBLE))
             AS net_revenue,
           CAST(NULL AS BIGINT) AS pu_location_id, CAST(NULL AS BIGINT) AS do_location_id
    FROM retail_orders WHERE order_date IS NOT NULL"""

RETAIL_CTES = f"""WITH st AS ({STAGED_RETAIL}),
f AS (SELECT st.*, c.segment, c.country,
             CAST(date_trunc('month', st.order_date) AS DATE) AS order_month
      FROM st LEFT JOIN retail_customers c USING (customer_id))"""
