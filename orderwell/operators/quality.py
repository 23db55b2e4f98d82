"""Data-quality checks and defect profiles.

Checks are exception counts: each returns ``(test, value)`` rows and none
stops a build. Several counts over one table are taken in a single aggregation
so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.codes import payment_channel, vendor_key
from orderwell.functions.money import clean_double, to_units, units_to_double
from orderwell.functions.repairs import net_from_gross
from orderwell.operators.staging import repair_orders

# Names of the four checks of a build, in report order.
DUPLICATE_KEYS = "raw_order_duplicates"
NULL_NET_REVENUE = "staging_null_net_revenue"
NEGATIVE_DISTANCE = "negative_distance_after_cleaning"
MISSING_ORDER_DATE = "null_order_date_after_cleaning"
CHECK_ORDER = [DUPLICATE_KEYS, NULL_NET_REVENUE, NEGATIVE_DISTANCE, MISSING_ORDER_DATE]


def _as_checks(row_df: DataFrame, names: list[str]) -> DataFrame:
    """One-row frame of named counts -> (test, value) rows."""
    return row_df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("test"), F.col(n).cast("bigint").alias("value")) for n in names
    ])).alias("_c")).select("_c.test", "_c.value")


def duplicate_key_count(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows minus distinct non-NULL integer keys: every surplus copy and every NULL key count.

    Keys are noted as bits, 64 neighbours in one number, so that tasks which hold
    runs of keys pass on little.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.col(key), F.lit(64)).cast("int"))
    words = df.groupBy(F.shiftright(key, 6)).agg(F.count(F.lit(1)).alias("rows"), F.bit_or(bit).alias("seen"))
    zero = F.lit(0).cast("bigint")
    return words.agg((F.coalesce(F.sum("rows"), zero) - F.coalesce(F.sum(F.bit_count("seen")), zero)).alias(DUPLICATE_KEYS))


def check_duplicate_keys(raw: DataFrame, key: str = "order_id") -> DataFrame:
    return _as_checks(duplicate_key_count(raw, key), [DUPLICATE_KEYS])


def staging_check_counts(stg: DataFrame) -> DataFrame:
    """The three staging checks in one pass: NULL net revenue, negative distance,
    NULL order date (NaN counts as NULL)."""
    return stg.agg(
        F.count_if(clean_double("net_revenue").isNull()).alias(NULL_NET_REVENUE),
        F.count_if(F.col("trip_distance") < 0).alias(NEGATIVE_DISTANCE),
        F.count_if(F.col("order_date").isNull()).alias(MISSING_ORDER_DATE),
    )


def check_null_values(stg: DataFrame) -> DataFrame:
    return _as_checks(staging_check_counts(stg), [NULL_NET_REVENUE])


def check_below_min(stg: DataFrame) -> DataFrame:
    return _as_checks(staging_check_counts(stg), [NEGATIVE_DISTANCE])


def check_missing_dates(stg: DataFrame) -> DataFrame:
    return _as_checks(staging_check_counts(stg), [MISSING_ORDER_DATE])


def quality_report(raw: DataFrame, stg: DataFrame) -> DataFrame:
    """The four checks of a build as ``(test, value)`` rows.

    The raw table and the staged table are each scanned once.
    """
    staged = staging_check_counts(stg)
    return check_duplicate_keys(raw).unionByName(
        _as_checks(staged, [NULL_NET_REVENUE, NEGATIVE_DISTANCE, MISSING_ORDER_DATE]))


def failed_check_count(report: DataFrame) -> DataFrame:
    """Number of checks with a value above 0, and the number of checks."""
    return report.agg(
        F.count_if(F.col("value") > 0).cast("bigint").alias("failed_checks"),
        F.count(F.lit(1)).cast("bigint").alias("checks"),
    )


def layer_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(layer, rows)`` row per named table."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("layer"), "rows")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def staging_impact(raw: DataFrame) -> DataFrame:
    """Rows that each cleaning step of staging touches, and the revenue it adds or removes.

    Steps follow each other as in staging, and a row may count under several. Raw
    rows less the undated and the collapsed ones are the staged rows, and raw
    revenue plus all effects is the staged revenue.
    """
    dated = F.col("order_date").isNotNull()
    net = to_units("net_revenue")
    imputed = dated & net.isNull()
    derived = to_units(net_from_gross("gross_revenue", "discount_rate"))
    alone = raw.agg(
        _effect("undated_dropped", F.count_if(~dated), -F.sum(F.when(~dated, net))),
        _effect("quantity_raised", F.count_if(dated & (F.col("quantity") < 1)), F.lit(0)),
        _effect("net_revenue_imputed", F.count_if(imputed), F.sum(F.when(imputed, derived))))
    repaired = repair_orders(raw.where(dated))
    equal = repaired.groupBy(*repaired.columns).agg((F.count(F.lit(1)) - 1).alias("surplus")).where("surplus > 0")
    collapsed = equal.agg(_effect("duplicates_collapsed", F.sum("surplus"), -F.sum(F.col("surplus") * net)))
    effects = lambda df: df.select(F.inline(F.array(*df.columns)))
    return effects(alone).unionByName(effects(collapsed))


def _effect(repair: str, rows: Column, units: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.struct(F.lit(repair).alias("repair"), F.coalesce(rows, zero).alias("rows"),
                    units_to_double(F.coalesce(units, zero)).alias("revenue_effect")).alias(repair)


def raw_trip_exception_counts(trips_with_source: DataFrame, file_months: dict[str, str]) -> DataFrame:
    """Per trip file: rows and the defects the warehouse repairs.

    ``file_months`` maps each source to the first day of the month it is named
    for; a pickup outside that calendar month counts as outside.
    """
    months = F.create_map(*[x for s, m in file_months.items() for x in (F.lit(s), F.lit(m).cast("date"))])
    month_start = F.element_at(months, F.col("source"))
    pickup_month = F.trunc(F.col("tpep_pickup_datetime"), "month")
    return trips_with_source.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("tpep_pickup_datetime").isNull()).alias("null_pickup"),
        F.count_if(F.col("VendorID").isNull()).alias("null_vendor"),
        F.count_if(F.col("total_amount").isNull()).alias("null_total_amount"),
        F.count_if(F.col("trip_distance") < 0).alias("negative_distance"),
        F.count_if(pickup_month != month_start).alias("pickup_outside_file_month"),
    ).select("source", *[F.col(c).cast("bigint").alias(c) for c in
                         ["rows", "null_pickup", "null_vendor", "null_total_amount",
                          "negative_distance", "pickup_outside_file_month"]])


def dimension_key_fanout(dim: DataFrame, mode: str, key: str = "customer_id") -> DataFrame:
    """Keys with more than one dimension row, and their row counts."""
    return (dim.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("dimension_rows"))
               .where(F.col("dimension_rows") > 1)
               .select(F.lit(mode).alias("mode"), F.col(key).cast("bigint").alias("customer_id"),
                       "dimension_rows"))


def trip_dimension_pairs(trips: DataFrame) -> DataFrame:
    """Distinct (vendor, payment segment) pairs: the trip customer dimension's keys."""
    return trips.select(vendor_key("VendorID").alias("customer_id"),
                        payment_channel("payment_type").alias("segment")).distinct()


def surviving_duplicates(stg: DataFrame) -> DataFrame:
    """Order ids with more than one staged row, and their row counts."""
    return (stg.groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("staged_rows"))
               .where(F.col("staged_rows") > 1))


def unmatched_days(staged_days: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Per pickup day with no weather document listing it: the rides that day.

    ``staged_days`` has one row per staged trip with ``pickup_date``;
    ``weather_days`` one row per listed date. Trips are pre-aggregated per day
    before the anti-join, so the join is as small as the calendar.
    """
    rides = staged_days.groupBy("pickup_date").agg(F.count(F.lit(1)).cast("bigint").alias("rides"))
    listed = weather_days.select(F.col("pickup_date")).distinct()
    return rides.join(listed, "pickup_date", "left_anti")


def orphan_customers(stg: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids of staged orders that no customer row has (NULL included),
    with the number of staged rows each.

    Orders are pre-aggregated per customer id, so hot customers cost one row
    each before the anti-join.
    """
    per_key = stg.groupBy("customer_id").agg(F.count(F.lit(1)).cast("bigint").alias("staged_rows"))
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return per_key.join(known, "customer_id", "left_anti")


def revenue_derivation_issues(orders: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Order rows whose stored gross or net revenue disagrees with
    quantity x unit price x (1 - discount) by more than ``tolerance``.

    Expected values are exact decimal products, unrounded. NULL or NaN net
    revenue always fails.
    """
    q = F.col("quantity").cast("decimal(20,0)")
    price = clean_double("unit_price").cast("decimal(20,6)")
    disc = clean_double("discount_rate").cast("decimal(20,6)")
    exp_gross = q * price
    exp_net = exp_gross * (F.lit(1).cast("decimal(20,6)") - disc)
    gross = clean_double("gross_revenue").cast("decimal(20,6)")
    net = clean_double("net_revenue").cast("decimal(20,6)")
    tol = F.lit(tolerance).cast("decimal(10,6)")
    bad = (F.abs(gross - exp_gross) > tol) | net.isNull() | (F.abs(net - exp_net) > tol)
    return orders.where(bad).select(
        "order_id", "quantity", "gross_revenue",
        clean_double("net_revenue").alias("net_revenue"),
        exp_gross.cast("double").alias("expected_gross"),
        exp_net.cast("double").alias("expected_net"),
    )
