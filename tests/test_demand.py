"""Seasonal indices, forecasts and backtests against DuckDB, and recovery of
a known seasonal pattern."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bodega.operators import metrics, synthesis
from bodega.plans import demand
from compare import assert_same_rows, duck, scale_dir

CASES = [
    ("seasonal_indices", demand.run_seasonal_indices, demand.SEASONAL_INDICES_SQL),
    ("forecast_demand", demand.run_forecast_demand, demand.FORECAST_DEMAND_SQL),
    ("forecast_backtest", demand.run_forecast_backtest, demand.FORECAST_BACKTEST_SQL),
    ("apply_mapping", demand.run_apply_mapping, demand.APPLY_MAPPING_SQL),
    ("seasonal_baseline", demand.run_seasonal_baseline, demand.SEASONAL_BASELINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, scale, name, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck(d).execute(sql).df(), rel=1e-7)


def test_forecast_recovers_planned_seasonality(spark):
    start = dt.date(2024, 1, 1)
    days = spark.range(0, 730).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("sale_date"))
    rows = days.select(F.lit("DC1").alias("dc_id"), "sale_date", F.lit(200).alias("base"))
    planned = synthesis.seasonal_baseline(rows, "sale_date", "base", start)
    sales = planned.select("dc_id", "sale_date", F.col("expected_orders").alias("orders_delivered"))
    idx = {(r.period_type, r.period): r.seasonal_index
           for r in metrics.seasonal_indices(sales).collect()}
    ratio = idx[("weekday", 5)] / idx[("weekday", 6)]
    assert abs(ratio - 1.18 / 0.80) < 0.02
    # Mean-ratio month indices also carry the trend between June and
    # December of each year (about half a year of 5 % growth).
    assert abs(idx[("month", 12)] / idx[("month", 6)] - 1.28 / 0.92 * 1.025) < 0.01
    fc = metrics.forecast_demand(sales, 28).collect()
    assert len(fc) == 28
    truth = {r.sale_date: r.expected_orders for r in synthesis.seasonal_baseline(
        spark.range(730, 758).select(F.lit("DC1").alias("dc_id"),
                                     F.date_add(F.lit(start), F.col("id").cast("int")).alias("sale_date"),
                                     F.lit(200).alias("base")), "sale_date", "base", start).collect()}
    errors = [abs(r.expected_orders - truth[r.forecast_date]) / truth[r.forecast_date] for r in fc]
    assert max(errors) < 0.05


def test_zero_demand_center_gets_unit_indices_and_zero_forecast(spark):
    sales = spark.createDataFrame([("Z", dt.date(2024, 1, d), 0) for d in range(1, 11)],
                                  "dc_id string, sale_date date, orders_delivered bigint")
    assert {r.seasonal_index for r in metrics.seasonal_indices(sales).collect()} == {1.0}
    assert {r.expected_orders for r in metrics.forecast_demand(sales, 5).collect()} == {0.0}
