"""Demand jobs: expected daily orders from the planning rule, fitted
seasonal indices, forecasts over a horizon and a hold-out backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.operators import metrics, synthesis
from bodega.operators.lookups import last_wins
from bodega.operators.regional import date_bounds
from bodega.sources.tables import read_table

#: Planned orders for a center whose region is missing or not in the table.
DEFAULT_BASE_ORDERS = 120


def center_base_orders(sales_keys: DataFrame, centers: DataFrame, regions: DataFrame,
                       default: int = DEFAULT_BASE_ORDERS) -> DataFrame:
    """``(dc_id, region, base_orders)`` for each distinct ``dc_id`` of
    ``sales_keys``: the center's last-wins region and that region's base
    orders, ``default`` when the region is missing or unmapped."""
    winners = last_wins(centers, "dc_id", ["region"], ["updated_at", "dc_code"])
    ids = sales_keys.select("dc_id").distinct()
    base = regions.select(F.col("region").alias("_r"), F.col("base_orders").alias("_b")) \
                  .dropDuplicates(["_r"])
    j = ids.join(winners, "dc_id", "left").join(base, F.col("region") == F.col("_r"), "left")
    return j.select("dc_id", "region",
                    F.coalesce(F.col("_b"), F.lit(default)).cast("long").alias("base_orders"))


def run_apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, "daily_sales")
    centers = read_table(spark, data_dir, "dist_centers")
    regions = read_table(spark, data_dir, "sales_regions")
    return center_base_orders(sales, centers, regions)


def run_seasonal_baseline(spark: SparkSession, data_dir: str,
                          origin: dt.date | None = None) -> DataFrame:
    sales = read_table(spark, data_dir, "daily_sales")
    centers = read_table(spark, data_dir, "dist_centers")
    regions = read_table(spark, data_dir, "sales_regions")
    origin = origin or date_bounds(sales, "sale_date")[0]
    days = sales.where(F.col("sale_date").isNotNull()).select("dc_id", "sale_date").distinct()
    with_base = days.join(center_base_orders(sales, centers, regions), "dc_id")
    return synthesis.seasonal_baseline(with_base, "sale_date", "base_orders", origin) \
                    .select("dc_id", "sale_date", "base_orders", "expected_orders")


def run_seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.seasonal_indices(read_table(spark, data_dir, "daily_sales"))


def run_forecast_demand(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    return metrics.forecast_demand(read_table(spark, data_dir, "daily_sales"), horizon)


def run_forecast_backtest(spark: SparkSession, data_dir: str, holdout_days: int = 28) -> DataFrame:
    return metrics.forecast_backtest(read_table(spark, data_dir, "daily_sales"), holdout_days)


# --- the same results as DuckDB SQL -----------------------------------------------------------

def _model_sql(rows: str) -> str:
    """CTEs fitting the seasonal model over the relation ``rows`` (dc_id,
    sale_date, y): stats m, index tables wk and mo, fit f."""
    return f"""
m AS (SELECT dc_id, avg(y) AS mean, min(sale_date) AS first_day, max(sale_date) AS last_day
      FROM {rows} GROUP BY dc_id),
wk AS (SELECT dc_id, isodow(sale_date) - 1 AS wd, avg(y) AS pm FROM {rows} GROUP BY ALL),
mo AS (SELECT dc_id, month(sale_date) AS mo, avg(y) AS pm FROM {rows} GROUP BY ALL),
adj AS (SELECT r.dc_id, CAST(datediff('day', m.first_day, r.sale_date) AS DOUBLE) AS t,
               r.y / ((CASE WHEN m.mean = 0 OR w.pm IS NULL THEN 1 ELSE w.pm / m.mean END)
                      * (CASE WHEN m.mean = 0 OR o.pm IS NULL THEN 1 ELSE o.pm / m.mean END)) AS ya
        FROM {rows} r JOIN m USING (dc_id)
        LEFT JOIN wk w ON w.dc_id = r.dc_id AND w.wd = isodow(r.sale_date) - 1
        LEFT JOIN mo o ON o.dc_id = r.dc_id AND o.mo = month(r.sale_date)),
f AS (SELECT dc_id, coalesce(regr_slope(ya, t), 0) AS b,
             avg(ya) FILTER (WHERE ya IS NOT NULL)
               - coalesce(regr_slope(ya, t), 0) * avg(t) FILTER (WHERE ya IS NOT NULL) AS a
      FROM adj GROUP BY dc_id)"""


def _expected_sql(day: str) -> str:
    return f"""CASE WHEN m.mean = 0 THEN 0.0 ELSE
       (f.a + f.b * datediff('day', m.first_day, {day}))
       * (CASE WHEN w.pm IS NULL THEN 1 ELSE w.pm / m.mean END)
       * (CASE WHEN o.pm IS NULL THEN 1 ELSE o.pm / m.mean END) END"""


SEASONAL_INDICES_SQL = f"""
WITH s AS (SELECT dc_id, sale_date, CAST(orders_delivered AS DOUBLE) AS y FROM daily_sales
           WHERE sale_date IS NOT NULL),
{_model_sql('s')},
grid AS (SELECT dc_id, 'weekday' AS period_type, p AS period FROM m, range(0, 7) g(p)
         UNION ALL SELECT dc_id, 'month', p FROM m, range(1, 13) g(p))
SELECT g.dc_id, g.period_type, CAST(g.period AS INTEGER) AS period,
       CASE WHEN m.mean = 0 OR coalesce(w.pm, o.pm) IS NULL THEN 1.0
            ELSE coalesce(w.pm, o.pm) / m.mean END AS seasonal_index
FROM grid g JOIN m USING (dc_id)
LEFT JOIN wk w ON g.period_type = 'weekday' AND w.dc_id = g.dc_id AND w.wd = g.period
LEFT JOIN mo o ON g.period_type = 'month' AND o.dc_id = g.dc_id AND o.mo = g.period
"""

FORECAST_DEMAND_SQL = f"""
WITH s AS (SELECT dc_id, sale_date, CAST(orders_delivered AS DOUBLE) AS y FROM daily_sales
           WHERE sale_date IS NOT NULL),
{_model_sql('s')},
days AS (SELECT m.dc_id, CAST(m.last_day + INTERVAL (h) DAY AS DATE) AS forecast_date
         FROM m, range(1, 29) g(h))
SELECT d.dc_id, d.forecast_date, {_expected_sql('d.forecast_date')} AS expected_orders
FROM days d JOIN m USING (dc_id) JOIN f USING (dc_id)
LEFT JOIN wk w ON w.dc_id = d.dc_id AND w.wd = isodow(d.forecast_date) - 1
LEFT JOIN mo o ON o.dc_id = d.dc_id AND o.mo = month(d.forecast_date)
"""

FORECAST_BACKTEST_SQL = f"""
WITH s AS (SELECT dc_id, sale_date, CAST(orders_delivered AS DOUBLE) AS y FROM daily_sales
           WHERE sale_date IS NOT NULL),
ranked AS (SELECT dc_id, sale_date, row_number() OVER (PARTITION BY dc_id ORDER BY sale_date DESC) AS rk
           FROM (SELECT DISTINCT dc_id, sale_date FROM s)),
train AS (SELECT s.* FROM s JOIN ranked USING (dc_id, sale_date) WHERE rk > 28),
held AS (SELECT s.* FROM s JOIN ranked USING (dc_id, sale_date) WHERE rk <= 28),
{_model_sql('train')},
scored AS (SELECT h.dc_id, h.y, {_expected_sql('h.sale_date')} AS e
           FROM held h JOIN m USING (dc_id) JOIN f USING (dc_id)
           LEFT JOIN wk w ON w.dc_id = h.dc_id AND w.wd = isodow(h.sale_date) - 1
           LEFT JOIN mo o ON o.dc_id = h.dc_id AND o.mo = month(h.sale_date))
SELECT m.dc_id, CAST(count(sc.y) FILTER (WHERE sc.y > 0) AS BIGINT) AS scored_days,
       avg(abs(sc.y - sc.e) / sc.y) FILTER (WHERE sc.y > 0) AS mape
FROM m LEFT JOIN scored sc USING (dc_id) GROUP BY m.dc_id
"""

APPLY_MAPPING_SQL = """
WITH w AS (SELECT dc_id, arg_max_null(region, (updated_at, dc_code)) AS region
           FROM dist_centers GROUP BY dc_id),
ids AS (SELECT DISTINCT dc_id FROM daily_sales)
SELECT ids.dc_id, w.region, CAST(coalesce(r.base_orders, 120) AS BIGINT) AS base_orders
FROM ids LEFT JOIN w USING (dc_id) LEFT JOIN sales_regions r ON r.region = w.region
"""

SEASONAL_BASELINE_SQL = f"""
WITH b AS ({APPLY_MAPPING_SQL}),
o AS (SELECT min(sale_date) AS origin FROM daily_sales),
d AS (SELECT DISTINCT dc_id, sale_date FROM daily_sales WHERE sale_date IS NOT NULL)
SELECT d.dc_id, d.sale_date, b.base_orders,
       b.base_orders
       * [1.05, 1.02, 1.00, 1.03, 1.12, 1.18, 0.80][isodow(d.sale_date)]
       * [1.15, 1.10, 1.08, 0.98, 0.95, 0.92, 0.94, 0.96, 0.97, 1.00, 1.05, 1.28][month(d.sale_date)]
       * (1 + 0.05 * datediff('day', o.origin, d.sale_date) / 365.0) AS expected_orders
FROM d JOIN b USING (dc_id), o
"""

DEMAND_ANOMALIES_SQL = f"""
WITH s AS (SELECT dc_id, sale_date, CAST(orders_delivered AS DOUBLE) AS y FROM daily_sales
           WHERE sale_date IS NOT NULL),
{_model_sql('s')},
x AS (SELECT d.sale_date, d.dc_id, d.orders_delivered, {_expected_sql('d.sale_date')} AS expected_orders
      FROM daily_sales d JOIN m USING (dc_id) JOIN f USING (dc_id)
      LEFT JOIN wk w ON w.dc_id = d.dc_id AND w.wd = isodow(d.sale_date) - 1
      LEFT JOIN mo o ON o.dc_id = d.dc_id AND o.mo = month(d.sale_date))
SELECT *, orders_delivered / expected_orders - 1 AS deviation FROM x
WHERE expected_orders > 0 AND abs(orders_delivered / expected_orders - 1) > 0.3
"""
