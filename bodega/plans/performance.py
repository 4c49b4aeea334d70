"""Commercial performance jobs: regional gross margin per day and each
center's monthly service level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.functions.exprs import MONEY_SUM, round_even
from bodega.operators.lookups import last_wins
from bodega.operators.regional import group_members
from bodega.sources.tables import read_table


def regional_gross_margin(sales: DataFrame, centers: DataFrame) -> DataFrame:
    """Per region and sale date over the sales of the region's centers:
    revenue, discount, cost of goods, gross margin (revenue - discount -
    cost) and margin share of revenue (NULL when revenue is 0).  Sums are
    exact and rounded half to even afterwards."""
    money = ["revenue_cop", "discount_cop", "cogs_cop"]
    per_key_day = (sales.where(F.col("sale_date").isNotNull())
                        .groupBy("dc_id", "sale_date")
                        .agg(*[F.sum(F.col(c).cast(MONEY_SUM)).alias(c) for c in money]))
    j = group_members(centers).join(per_key_day, "dc_id")
    totals = j.groupBy("region", "sale_date").agg(*[F.sum(c).alias(c) for c in money])
    margin = F.col("revenue_cop") - F.col("discount_cop") - F.col("cogs_cop")
    return totals.select(
        "region", "sale_date",
        round_even(F.col("revenue_cop"), 0).alias("total_revenue_cop"),
        round_even(F.col("discount_cop"), 0).alias("total_discount_cop"),
        round_even(F.col("cogs_cop"), 0).alias("total_cogs_cop"),
        round_even(margin, 0).alias("gross_margin_cop"),
        F.try_divide(margin.cast("double"), F.col("revenue_cop").cast("double")).alias("margin_pct"))


def center_service_level(sales: DataFrame) -> DataFrame:
    """Per center and month: delivered and cancelled orders, cancelled share
    of all orders, units, returned share of units and order-weighted fill
    rate.  Rows without a sale date are left out; repeated loads count."""
    rows = sales.where(F.col("sale_date").isNotNull())
    agg = rows.groupBy("dc_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("orders_delivered").alias("orders_delivered"),
        F.sum("orders_cancelled").alias("orders_cancelled"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("returns_units").alias("returns_units"),
        F.sum(F.col("fill_rate_pct") * F.col("orders_delivered")).alias("_fw"))
    orders = F.col("orders_delivered") + F.col("orders_cancelled")
    return agg.select(
        "dc_id", "month", F.col("sales_rows").cast("long"),
        F.col("orders_delivered").cast("long"), F.col("orders_cancelled").cast("long"),
        F.try_divide(F.col("orders_cancelled").cast("double"), orders.cast("double")).alias("cancel_share"),
        F.col("units_sold").cast("long"), F.col("returns_units").cast("long"),
        F.try_divide(F.col("returns_units").cast("double"), F.col("units_sold").cast("double"))
         .alias("return_share"),
        F.try_divide(F.col("_fw"), F.col("orders_delivered").cast("double")).alias("fill_rate_pct"))


def center_capacity_use(sales: DataFrame, centers: DataFrame) -> DataFrame:
    """Per center and month: units sold against the center's monthly
    capacity (its last-wins row by ``updated_at`` then ``dc_code``).
    ``capacity_use`` is NULL when the center is absent or its capacity is 0
    or missing.  Sales are summed per (center, month) before the lookup."""
    capacity = last_wins(centers, "dc_id", ["monthly_capacity_units"], ["updated_at", "dc_code"])
    units = (sales.where(F.col("sale_date").isNotNull())
                  .groupBy("dc_id", F.trunc("sale_date", "month").alias("month"))
                  .agg(F.sum("units_sold").alias("units_sold")))
    j = units.join(capacity, "dc_id", "left")
    cap = F.col("monthly_capacity_units")
    return j.select("dc_id", "month", F.col("units_sold").cast("long"),
                    cap.cast("long").alias("monthly_capacity_units"),
                    F.when(cap != 0, F.col("units_sold").cast("double") / cap.cast("double"))
                     .alias("capacity_use"))


def run_center_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return center_capacity_use(read_table(spark, data_dir, "daily_sales"),
                               read_table(spark, data_dir, "dist_centers"))


def run_regional_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_gross_margin(read_table(spark, data_dir, "daily_sales"),
                                 read_table(spark, data_dir, "dist_centers"))


def run_center_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return center_service_level(read_table(spark, data_dir, "daily_sales"))


REGIONAL_GROSS_MARGIN_SQL = """
WITH members AS (SELECT DISTINCT region, dc_id FROM dist_centers
                 WHERE region IS NOT NULL AND dc_id IS NOT NULL),
t AS (SELECT m.region, s.sale_date,
             sum(CAST(s.revenue_cop AS DECIMAL(38,4))) AS r,
             sum(CAST(s.discount_cop AS DECIMAL(38,4))) AS d,
             sum(CAST(s.cogs_cop AS DECIMAL(38,4))) AS c
      FROM daily_sales s JOIN members m USING (dc_id)
      WHERE s.sale_date IS NOT NULL GROUP BY 1, 2)
SELECT region, sale_date,
       CAST(round_even(r, 0) AS DOUBLE) AS total_revenue_cop,
       CAST(round_even(d, 0) AS DOUBLE) AS total_discount_cop,
       CAST(round_even(c, 0) AS DOUBLE) AS total_cogs_cop,
       CAST(round_even(r - d - c, 0) AS DOUBLE) AS gross_margin_cop,
       CASE WHEN r <> 0 THEN CAST(r - d - c AS DOUBLE) / CAST(r AS DOUBLE) END AS margin_pct
FROM t
"""

CENTER_SERVICE_LEVEL_SQL = """
SELECT dc_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS sales_rows,
       CAST(sum(orders_delivered) AS BIGINT) AS orders_delivered,
       CAST(sum(orders_cancelled) AS BIGINT) AS orders_cancelled,
       CAST(sum(orders_cancelled) AS DOUBLE)
           / nullif(CAST(sum(orders_delivered) + sum(orders_cancelled) AS DOUBLE), 0) AS cancel_share,
       CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(returns_units) AS BIGINT) AS returns_units,
       CAST(sum(returns_units) AS DOUBLE) / nullif(CAST(sum(units_sold) AS DOUBLE), 0) AS return_share,
       sum(fill_rate_pct * orders_delivered) / nullif(CAST(sum(orders_delivered) AS DOUBLE), 0)
           AS fill_rate_pct
FROM daily_sales WHERE sale_date IS NOT NULL GROUP BY ALL
"""

CENTER_CAPACITY_USE_SQL = """
WITH c AS (SELECT dc_id, arg_max_null(monthly_capacity_units, (updated_at, dc_code)) AS cap
           FROM dist_centers GROUP BY dc_id),
u AS (SELECT dc_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(units_sold) AS units
      FROM daily_sales WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT u.dc_id, u.month, CAST(u.units AS BIGINT) AS units_sold,
       CAST(c.cap AS BIGINT) AS monthly_capacity_units,
       CASE WHEN c.cap <> 0 THEN CAST(u.units AS DOUBLE) / c.cap END AS capacity_use
FROM u LEFT JOIN c USING (dc_id)
"""
