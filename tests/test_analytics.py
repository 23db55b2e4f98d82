import datetime as dt

import numpy as np
import pytest

from orderwell.operators.analytics import revenue_change, revenue_hierarchy, weather_correlation
from orderwell.schemas import KPI_SCHEMA


def _kpis(spark, rows):
    return spark.createDataFrame([(dt.date(2023, m, 1), 1, 1, r, r, None) for m, r in rows], KPI_SCHEMA)


def test_revenue_change_cases(spark):
    empty = revenue_change(_kpis(spark, [])).first()
    assert empty.revenue_change_pct == 0.0 and empty.first_month is None and empty.months == 0
    one = revenue_change(_kpis(spark, [(1, 50.0)])).first()
    assert one.revenue_change_pct == 0.0 and one.months == 1
    zero = revenue_change(_kpis(spark, [(1, 0.0), (2, 10.0)])).first()
    assert zero.revenue_change_pct == pytest.approx(10.0 / 1e-9 * 100)
    normal = revenue_change(_kpis(spark, [(2, 90.0), (1, 114.0)])).first()
    assert round(normal.revenue_change_pct, 2) == -21.05
    assert (normal.first_month, normal.last_month) == (dt.date(2023, 1, 1), dt.date(2023, 2, 1))
    missing = revenue_change(_kpis(spark, [(1, None), (2, 10.0)])).first()
    assert missing.revenue_change_pct is None


def test_hierarchy_keeps_null_labels_apart_from_parents(spark):
    rows = spark.createDataFrame(
        [("a", "x", 10.0, 2.0), ("a", None, 30.0, 4.0), ("b", "y", 0.0, None), (None, "z", 5.0, 1.0)],
        "segment string, country string, revenue double, avg_order_value double")
    out = {(r.level, r.segment, r.country): (r.revenue, r.avg_order_value)
           for r in revenue_hierarchy(rows, ["segment", "country"]).collect()}
    assert out[(2, "a", None)] == (30.0, 4.0)          # a leaf whose label is NULL
    assert out[(1, "a", None)] == (40.0, (10 * 2 + 30 * 4) / 40)
    assert out[(1, "b", None)] == (0.0, None)          # no weight
    assert out[(1, None, None)] == (5.0, 1.0)
    assert len(out) == 7 and all(level >= 1 for level, _, _ in out)


def test_correlation_matches_numpy_and_nulls_constant_series(spark):
    rows = [(10, 10.0, 0.0, 3.0), (20, 21.5, 1.0, 2.0), (15, 14.0, 0.5, 2.5), (40, 41.0, 3.0, -1.0)]
    df = spark.createDataFrame([(r, v, p, t) for r, v, p, t in rows],
                               "rides long, revenue_exact double, precip_mm double, temp_c_mean double")
    out = weather_correlation(df).first()
    rides = np.array([r[0] for r in rows], float)
    assert out.days == 4
    assert out.corr_rides_precip == pytest.approx(np.corrcoef(rides, [r[2] for r in rows])[0, 1])
    assert out.corr_rides_temp == pytest.approx(np.corrcoef(rides, [r[3] for r in rows])[0, 1])
    flat = spark.createDataFrame([(r, v, 1.0, t) for r, v, _, t in rows],
                                 "rides long, revenue_exact double, precip_mm double, temp_c_mean double")
    assert weather_correlation(flat).first().corr_rides_precip is None


def test_regression_needs_three_days_and_a_unique_fit(spark):
    from orderwell.operators.analytics import weather_regression
    schema = "rides long, revenue_exact double, precip_mm double, temp_c_mean double"
    two = spark.createDataFrame([(10, 1.0, 0.0, 1.0), (12, 1.0, 1.0, 2.0)], schema)
    assert weather_regression(two).first().intercept is None
    flat = spark.createDataFrame([(10, 1.0, 1.0, 1.0), (12, 1.0, 1.0, 2.0), (15, 1.0, 1.0, 4.0)], schema)
    out = weather_regression(flat).first()
    assert out.days == 3 and out.precip_coef is None and out.r_squared is None
    exact = spark.createDataFrame([(int(5 + 2 * p - t), 1.0, float(p), float(t))
                                   for p, t in [(0, 0), (1, 0), (0, 1), (2, 3), (3, 1)]], schema)
    fit = weather_regression(exact).first()
    assert (round(fit.intercept, 9), round(fit.precip_coef, 9), round(fit.temp_coef, 9)) == (5.0, 2.0, -1.0)
    assert fit.r_squared == pytest.approx(1.0)
