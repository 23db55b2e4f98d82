"""Each job against the SQL that states its result, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from orderwell.plans import (
    builds, demand_jobs, diagnostics, discounts, incremental, reports, retail_jobs, revenue_jobs, trip_layers, trip_marts, weather_jobs,
)

JOBS = {
    "fill_trip_weather_gaps": (weather_jobs.fill_trip_weather_gaps, weather_jobs.FILL_TRIP_WEATHER_GAPS_SQL),
    "trip_value_drift": (diagnostics.trip_value_drift, diagnostics.TRIP_VALUE_DRIFT_SQL),
    "discount_payoff": (discounts.discount_payoff, discounts.DISCOUNT_PAYOFF_SQL),
    "scan_monthly_trip_files": (trip_layers.scan_monthly_trip_files, trip_layers.SCAN_MONTHLY_TRIP_FILES_SQL),
    "trip_schema_drift_report": (trip_layers.trip_schema_drift_report, trip_layers.TRIP_SCHEMA_DRIFT_REPORT_SQL),
    "conform_trips_to_customers": (trip_layers.conform_trips_to_customers,
                                   trip_layers.CONFORM_TRIPS_TO_CUSTOMERS_SQL),
    "trip_monthly_kpis": (trip_marts.trip_monthly_kpis, trip_marts.TRIP_MONTHLY_KPIS_SQL),
    "trip_monthly_kpis_matched_segment": (trip_marts.trip_monthly_kpis_matched_segment,
                                          trip_marts.MONTHLY_KPIS_ONE_ROW_PER_TRIP_SQL),
    "trip_segment_performance": (trip_marts.trip_segment_performance, trip_marts.TRIP_SEGMENT_PERFORMANCE_SQL),
    "top_segments": (trip_marts.top_segments, trip_marts.TOP_SEGMENTS_SQL),
    "trip_weather_impact": (trip_marts.trip_weather_impact, trip_marts.TRIP_WEATHER_IMPACT_SQL),
    "hourly_pickup_profile": (trip_marts.hourly_pickup_profile, trip_marts.HOURLY_PICKUP_PROFILE_SQL),
    "revenue_change": (trip_marts.revenue_change, trip_marts.REVENUE_CHANGE_SQL),
    "revenue_hierarchy_channel_zone": (trip_marts.revenue_hierarchy_channel_zone,
                                       trip_marts.REVENUE_HIERARCHY_CHANNEL_ZONE_SQL),
    "monthly_metric_series": (trip_marts.monthly_metric_series, trip_marts.MONTHLY_METRIC_SERIES_SQL),
    "peak_trips_in_progress": (demand_jobs.peak_trips_in_progress, demand_jobs.PEAK_TRIPS_IN_PROGRESS_SQL),
    "zone_weather_sensitivity": (demand_jobs.zone_weather_sensitivity, demand_jobs.ZONE_WEATHER_SENSITIVITY_SQL),
    "customer_retention_cohorts": (retail_jobs.customer_retention_cohorts, retail_jobs.CUSTOMER_RETENTION_COHORTS_SQL),
    "revenue_change_drivers": (revenue_jobs.revenue_change_drivers, revenue_jobs.REVENUE_CHANGE_DRIVERS_SQL),
    "customer_revenue_concentration": (revenue_jobs.customer_revenue_concentration, revenue_jobs.CUSTOMER_REVENUE_CONCENTRATION_SQL),
    "staging_impact_report": (revenue_jobs.staging_impact_report, revenue_jobs.STAGING_IMPACT_REPORT_SQL),
    "report_headlines": (reports.report_headlines, reports.REPORT_HEADLINES_SQL),
    "reconcile_trip_warehouse": (reports.reconcile_trip_warehouse, reports.RECONCILE_TRIP_WAREHOUSE_SQL),
    "trip_quality_report": (trip_marts.trip_quality_report, trip_marts.TRIP_QUALITY_REPORT_SQL),
    "check_negative_distance": (trip_marts.check_negative_distance, trip_marts.CHECK_NEGATIVE_DISTANCE_SQL),
    "report_summary": (trip_marts.report_summary, trip_marts.REPORT_SUMMARY_SQL),
    "scan_weather_documents": (weather_jobs.scan_weather_documents, weather_jobs.SCAN_WEATHER_DOCUMENTS_SQL),
    "dim_weather_daily": (weather_jobs.dim_weather_daily, weather_jobs.DIM_WEATHER_DAILY_SQL),
    "daily_rides_weather": (weather_jobs.daily_rides_weather, weather_jobs.DAILY_RIDES_WEATHER_SQL),
    "weather_demand_correlation": (weather_jobs.weather_demand_correlation,
                                   weather_jobs.WEATHER_DEMAND_CORRELATION_SQL),
    "unmatched_weather_days": (weather_jobs.unmatched_weather_days, weather_jobs.UNMATCHED_WEATHER_DAYS_SQL),
    "land_retail_raw_orders": (retail_jobs.land_retail_raw_orders, retail_jobs.LAND_RETAIL_RAW_ORDERS_SQL),
    "stage_retail_orders": (retail_jobs.stage_retail_orders, retail_jobs.STAGE_RETAIL_ORDERS_SQL),
    "dim_retail_customers": (retail_jobs.dim_retail_customers, retail_jobs.DIM_RETAIL_CUSTOMERS_SQL),
    "retail_fact_orders": (retail_jobs.retail_fact_orders, retail_jobs.RETAIL_FACT_ORDERS_SQL),
    "retail_monthly_kpis": (retail_jobs.retail_monthly_kpis, retail_jobs.RETAIL_MONTHLY_KPIS_SQL),
    "retail_segment_performance": (retail_jobs.retail_segment_performance,
                                   retail_jobs.RETAIL_SEGMENT_PERFORMANCE_SQL),
    "retail_customer_segments": (retail_jobs.retail_customer_segments, retail_jobs.RETAIL_CUSTOMER_SEGMENTS_SQL),
    "revenue_hierarchy_segment": (retail_jobs.revenue_hierarchy_segment,
                                  retail_jobs.REVENUE_HIERARCHY_SEGMENT_SQL),
    "check_duplicate_order_keys": (retail_jobs.check_duplicate_order_keys,
                                   retail_jobs.CHECK_DUPLICATE_ORDER_KEYS_SQL),
    "check_null_net_revenue": (retail_jobs.check_null_net_revenue, retail_jobs.CHECK_NULL_NET_REVENUE_SQL),
    "check_missing_order_dates": (retail_jobs.check_missing_order_dates,
                                  retail_jobs.CHECK_MISSING_ORDER_DATES_SQL),
    "retail_quality_report": (retail_jobs.retail_quality_report, retail_jobs.RETAIL_QUALITY_REPORT_SQL),
    "failed_check_count": (retail_jobs.failed_check_count, retail_jobs.FAILED_CHECK_COUNT_SQL),
    "surviving_duplicate_orders": (retail_jobs.surviving_duplicate_orders,
                                   retail_jobs.SURVIVING_DUPLICATE_ORDERS_SQL),
    "orphan_order_customers": (retail_jobs.orphan_order_customers, retail_jobs.ORPHAN_ORDER_CUSTOMERS_SQL),
    "revenue_derivation_check": (retail_jobs.revenue_derivation_check, retail_jobs.REVENUE_DERIVATION_CHECK_SQL),
    "raw_trip_exception_counts": (diagnostics.raw_trip_exception_counts,
                                  diagnostics.RAW_TRIP_EXCEPTION_COUNTS_SQL),
    "dimension_key_fanout": (diagnostics.dimension_key_fanout, diagnostics.DIMENSION_KEY_FANOUT_SQL),
    "layer_row_counts": (diagnostics.layer_row_counts, diagnostics.LAYER_ROW_COUNTS_SQL),
    "build_trip_warehouse": (builds.build_trip_warehouse, builds.BUILD_TRIP_WAREHOUSE_SQL),
    "build_retail_warehouse": (builds.build_retail_warehouse, builds.BUILD_RETAIL_WAREHOUSE_SQL),
    "publish_report": (builds.publish_trip_report, builds.PUBLISH_REPORT_SQL),
    "refresh_changed_months": (incremental.refresh_changed_months, trip_marts.MONTHLY_KPIS_ONE_ROW_PER_TRIP_SQL),
    "zone_daily_demand": (trip_marts.zone_daily_demand, trip_marts.ZONE_DAILY_DEMAND_SQL),
    "payment_mix_by_month": (trip_marts.payment_mix_by_month, trip_marts.PAYMENT_MIX_BY_MONTH_SQL),
    "fare_component_check": (diagnostics.fare_component_check, diagnostics.FARE_COMPONENT_CHECK_SQL),
    "trip_duration_profile": (diagnostics.trip_duration_profile, diagnostics.TRIP_DURATION_PROFILE_SQL),
    "vendor_monthly_kpis": (trip_marts.vendor_monthly_kpis, trip_marts.VENDOR_MONTHLY_KPIS_SQL),
}

TABLES = ["trips_2023_01", "trips_2023_02", "weather_documents", "retail_customers", "retail_orders"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, source, name):
    folder, con = source
    job, sql = JOBS[name]
    df = job(spark, folder)
    got = df.collect()
    res = con.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert _rows(got) == _rows(res.fetchall())
