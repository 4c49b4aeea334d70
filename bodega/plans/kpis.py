"""Regional daily KPI tables.

The flagship job builds a dense region-by-day table of delivered orders,
units, revenue and average ticket from daily sales.  Its plan is one scan of
each input, a partial + final aggregate of sales per ``(dc_id, day)``, a join
to the distinct region memberships, a second aggregate per region and day,
and a left join from the region-by-day spine.  The spine and every table after
the first aggregate are bounded by regions x calendar days, whatever the size
of the sales table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.functions import draws
from bodega.functions.exprs import average_ticket
from bodega.operators import metrics, regional
from bodega.sources.tables import publish_table, read_table

KPI_COLUMNS = ["kpi_date", "region", "total_dcs", "total_orders", "total_units",
               "total_revenue_cop", "avg_ticket_cop", "is_filled"]


def regional_daily_kpis(centers: DataFrame, sales: DataFrame, regions: DataFrame,
                        start: dt.date | None = None, end: dt.date | None = None,
                        mode: str = "zero", seed: int = 42,
                        region_order: str | None = None) -> DataFrame:
    """Dense region x day KPI table.

    ``mode="zero"`` fills region-days without sales with zeros; ``"synthetic"``
    draws their totals and adds the five drawn stand-in measures.  Both flag
    filled rows in ``is_filled``.  When ``region_order`` names an order column
    of ``regions``, a ``row_id`` (region position x days + day offset, from 0)
    is added so that later steps can address rows.
    """
    lo, hi = regional.date_bounds(sales, "sale_date")
    start = start or lo
    end = end or hi
    keys = regions.select("region")
    if region_order:
        # Region position from the small region table, not from a window over
        # the output.
        keys = regions.select("region", (F.dense_rank().over(Window.orderBy(region_order)) - 1)
                              .alias("_rpos"))
    spine = regional.date_spine(keys, start, end, "kpi_date")
    totals = regional.rollup_daily(sales, centers).withColumnRenamed("sale_date", "kpi_date")
    filled = regional.fill_gaps(spine, totals, ["region", "kpi_date"], mode, seed)
    dcs = regional.count_members(centers, regions)
    out = filled.join(dcs, "region", "left").withColumn(
        "avg_ticket_cop", average_ticket("total_revenue_cop", "total_orders"))
    cols = [F.col(c) for c in KPI_COLUMNS]
    if mode == "synthetic":
        k = ["region", "kpi_date"]
        first_year = start.year if start else None
        cols += [
            draws.clipped_normal(seed, "kpi_fill_rate", k, 0.94, 0.04, 0.70, 1.0, 3).alias("fill_rate_pct"),
            draws.clipped_normal(seed, "kpi_osa", k, 0.92, 0.05, 0.65, 1.0, 3).alias("osa_pct"),
            draws.uniform_int(seed, "kpi_active_pos", k, 3000, 45000).alias("active_pos"),
            draws.uniform_int(seed, "kpi_new_pos", k, 20, 500).alias("new_pos"),
            F.when(F.year("kpi_date") != F.lit(first_year),
                   F.bround(draws.normal(seed, "kpi_yoy", k, 0.05, 0.06), 4))
             .cast("double").alias("yoy_revenue_growth"),
        ]
    if region_order:
        n_days = (end - start).days + 1 if start and end else 0
        cols.append((F.col("_rpos") * F.lit(n_days) + F.datediff("kpi_date", F.lit(start)))
                    .cast("long").alias("row_id"))
    return out.select(*cols)


def regional_daily_kpis_computed(centers: DataFrame, sales: DataFrame, regions: DataFrame,
                                 pos: DataFrame) -> DataFrame:
    """KPI table whose stand-in measures are computed from facts: weighted
    fill rate, active and new outlets, and year-over-year revenue growth."""
    base = regional_daily_kpis(centers, sales, regions)
    fill = regional.regional_fill_rate(sales, centers).withColumnRenamed("sale_date", "kpi_date")
    outlets = metrics.outlet_activity(pos).withColumnRenamed("activity_date", "kpi_date")
    j = base.join(fill, ["region", "kpi_date"], "left").join(outlets, ["region", "kpi_date"], "left")
    j = metrics.yoy_growth(j)
    return j.select(*KPI_COLUMNS, "fill_rate_pct",
                    F.coalesce("active_pos", F.lit(0)).cast("long").alias("active_pos"),
                    F.coalesce("new_pos", F.lit(0)).cast("long").alias("new_pos"),
                    "yoy_revenue_growth")


def reconcile_rollup(kpis: DataFrame, sales: DataFrame, centers: DataFrame) -> DataFrame:
    """Recompute regional daily totals from sales and compare them with a
    published KPI table: ``match``, ``mismatch``, ``no_facts`` or ``no_kpi``."""
    facts = regional.rollup_daily(sales, centers).select(
        "region", F.col("sale_date").alias("kpi_date"),
        F.col("total_orders").alias("fact_orders"), F.col("total_units").alias("fact_units"),
        F.col("total_revenue_cop").alias("fact_revenue_cop"), F.lit(True).alias("_f"))
    pub = kpis.select("region", "kpi_date", F.col("total_orders").alias("kpi_orders"),
                      F.col("total_units").alias("kpi_units"),
                      F.col("total_revenue_cop").alias("kpi_revenue_cop"), F.lit(True).alias("_k"))
    j = pub.join(facts, (pub.region.eqNullSafe(facts.region)) & (pub.kpi_date == facts.kpi_date),
                 "full_outer")
    same = (F.col("kpi_orders").eqNullSafe(F.col("fact_orders"))
            & F.col("kpi_units").eqNullSafe(F.col("fact_units"))
            & F.col("kpi_revenue_cop").eqNullSafe(F.col("fact_revenue_cop")))
    status = (F.when(pub._k.isNull(), F.lit("no_kpi")).when(facts._f.isNull(), F.lit("no_facts"))
               .when(same, F.lit("match")).otherwise(F.lit("mismatch")))
    return j.select(F.coalesce(pub.region, facts.region).alias("region"),
                    F.coalesce(pub.kpi_date, facts.kpi_date).alias("kpi_date"),
                    status.alias("status"), "kpi_orders", "kpi_units", "kpi_revenue_cop",
                    "fact_orders", "fact_units", "fact_revenue_cop")


def audit_kpis(kpis: DataFrame, regions: DataFrame, growth_min: float = -1.0,
               growth_max: float = 10.0) -> DataFrame:
    """Violations per KPI rule: zero units with positive revenue, regions
    outside the region table, growth outside [growth_min, growth_max]."""
    known = regions.select(F.col("region").alias("_r"), F.lit(True).alias("_known")).distinct()
    j = kpis.join(known, F.col("region") == F.col("_r"), "left")
    agg = j.agg(
        F.count_if((F.col("total_units") == 0) & (F.col("total_revenue_cop") > 0))
         .alias("units_zero_with_revenue"),
        F.count_if(F.col("region").isNotNull() & F.col("_known").isNull()).alias("region_unknown"),
        F.count_if(~F.col("yoy_revenue_growth").between(growth_min, growth_max)).alias("growth_range"))
    return agg.select(F.expr("stack(3, 'units_zero_with_revenue', units_zero_with_revenue, "
                             "'region_unknown', region_unknown, 'growth_range', growth_range) "
                             "AS (rule, violations)")).select("rule", F.col("violations").cast("long"))


# --- jobs over a folder of tables -------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "dist_centers"), read_table(spark, data_dir, "daily_sales"),
            read_table(spark, data_dir, "sales_regions"))


def run_regional_daily_kpis(spark: SparkSession, data_dir: str, namespace: str = "bodega") -> DataFrame:
    """Flagship: publish the zero-filled regional daily KPI table and return it."""
    centers, sales, regions = _inputs(spark, data_dir)
    return publish_table(spark, regional_daily_kpis(centers, sales, regions), "regional_daily_kpis",
                         namespace)


def run_regional_daily_kpis_synthetic(spark: SparkSession, data_dir: str,
                                      namespace: str = "bodega", seed: int = 42) -> DataFrame:
    centers, sales, regions = _inputs(spark, data_dir)
    kpis = regional_daily_kpis(centers, sales, regions, mode="synthetic", seed=seed)
    return publish_table(spark, kpis, "regional_daily_kpis_synthetic", namespace)


def run_regional_daily_kpis_computed(spark: SparkSession, data_dir: str,
                                     namespace: str = "bodega") -> DataFrame:
    centers, sales, regions = _inputs(spark, data_dir)
    pos = read_table(spark, data_dir, "pos_activity")
    return publish_table(spark, regional_daily_kpis_computed(centers, sales, regions, pos),
                         "regional_daily_kpis_computed", namespace)


def run_region_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    _, sales, regions = _inputs(spark, data_dir)
    lo, hi = regional.date_bounds(sales, "sale_date")
    return regional.date_spine(regions.select("region"), lo, hi, "day")


def run_centers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    centers, _, regions = _inputs(spark, data_dir)
    return regional.count_members(centers, regions)


def run_daily_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    centers, sales, _ = _inputs(spark, data_dir)
    return regional.rollup_daily(sales, centers)


def run_region_member_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    centers, sales, _ = _inputs(spark, data_dir)
    return regional.member_rows(sales, centers).select("region", *sales.columns)


def run_fill_region_day_gaps(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    centers, sales, regions = _inputs(spark, data_dir)
    kpis = regional_daily_kpis(centers, sales, regions, mode="synthetic", seed=seed)
    return kpis.select("kpi_date", "region", "total_orders", "total_units", "total_revenue_cop",
                       "is_filled")


def run_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, "daily_sales")
    return sales.select("dc_id", "sale_date", "orders_delivered", "revenue_cop",
                        average_ticket("revenue_cop", "orders_delivered").alias("avg_ticket_cop"))


def run_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    centers, sales, regions = _inputs(spark, data_dir)
    kpis = regional_daily_kpis(centers, sales, regions)
    return metrics.yoy_growth(kpis).select("kpi_date", "region", "total_revenue_cop",
                                           "yoy_revenue_growth")


def run_regional_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    centers, sales, _ = _inputs(spark, data_dir)
    return regional.regional_fill_rate(sales, centers)


# --- the same results as DuckDB SQL over views named after the tables -------------------------

_MEMBERS_SQL = """
members AS (SELECT DISTINCT region, dc_id FROM dist_centers
            WHERE region IS NOT NULL AND dc_id IS NOT NULL),
totals AS (SELECT m.region, s.sale_date,
                  CAST(sum(s.orders_delivered) AS BIGINT) AS total_orders,
                  CAST(sum(s.units_sold) AS BIGINT) AS total_units,
                  CAST(round_even(sum(CAST(s.revenue_cop AS DECIMAL(38,4))), 0) AS DOUBLE)
                      AS total_revenue_cop,
                  CAST(count(*) AS BIGINT) AS sales_rows,
                  sum(s.fill_rate_pct * s.orders_delivered)
                      / nullif(CAST(sum(s.orders_delivered) AS DOUBLE), 0) AS fill_rate_pct
           FROM daily_sales s JOIN members m USING (dc_id)
           WHERE s.sale_date IS NOT NULL GROUP BY 1, 2)"""

DAILY_SALES_ROLLUP_SQL = f"""
WITH {_MEMBERS_SQL}
SELECT region, sale_date, total_orders, total_units, total_revenue_cop, sales_rows FROM totals
"""

REGIONAL_FILL_RATE_SQL = f"""
WITH {_MEMBERS_SQL}
SELECT region, sale_date, fill_rate_pct FROM totals
"""

REGION_MEMBER_SALES_SQL = """
WITH members AS (SELECT DISTINCT region, dc_id FROM dist_centers
                 WHERE region IS NOT NULL AND dc_id IS NOT NULL)
SELECT m.region, s.* FROM daily_sales s JOIN members m USING (dc_id)
WHERE s.sale_date IS NOT NULL
"""

CENTERS_PER_REGION_SQL = """
SELECT r.region, CAST(count(c.region) AS BIGINT) AS total_dcs
FROM sales_regions r LEFT JOIN dist_centers c ON c.region = r.region
GROUP BY r.region
"""

REGION_DATE_SPINE_SQL = """
SELECT r.region, CAST(g.d AS DATE) AS day
FROM sales_regions r,
     (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM daily_sales) b,
     generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
"""

REGIONAL_DAILY_KPIS_SQL = f"""
WITH {_MEMBERS_SQL},
spine AS ({REGION_DATE_SPINE_SQL}),
dcs AS (SELECT region, count(*) AS n FROM dist_centers WHERE region IS NOT NULL GROUP BY 1),
k AS (SELECT sp.day AS kpi_date, sp.region, CAST(coalesce(dcs.n, 0) AS BIGINT) AS total_dcs,
             coalesce(t.total_orders, 0) AS total_orders,
             coalesce(t.total_units, 0) AS total_units,
             coalesce(t.total_revenue_cop, 0.0) AS total_revenue_cop,
             t.region IS NULL AS is_filled
      FROM spine sp
      LEFT JOIN totals t ON t.region = sp.region AND t.sale_date = sp.day
      LEFT JOIN dcs ON dcs.region = sp.region)
SELECT kpi_date, region, total_dcs, total_orders, total_units, total_revenue_cop,
       CAST(round_even(total_revenue_cop / greatest(total_orders, 1), 0) AS DOUBLE) AS avg_ticket_cop,
       is_filled
FROM k
"""

AVERAGE_TICKET_SQL = """
SELECT dc_id, sale_date, orders_delivered, revenue_cop,
       CAST(round_even(revenue_cop / greatest(orders_delivered, 1), 0) AS DOUBLE) AS avg_ticket_cop
FROM daily_sales
"""

YOY_GROWTH_SQL = f"""
WITH kpis AS ({REGIONAL_DAILY_KPIS_SQL})
SELECT a.kpi_date, a.region, a.total_revenue_cop,
       CASE WHEN p.total_revenue_cop <> 0 THEN a.total_revenue_cop / p.total_revenue_cop - 1 END
           AS yoy_revenue_growth
FROM kpis a LEFT JOIN kpis p
  ON p.region = a.region AND p.kpi_date = CAST(a.kpi_date - INTERVAL 1 YEAR AS DATE)
"""

REGIONAL_DAILY_KPIS_COMPUTED_SQL = f"""
WITH kp AS ({REGIONAL_DAILY_KPIS_SQL}),
fr AS ({REGIONAL_FILL_RATE_SQL}),
s AS (SELECT DISTINCT region, activity_date, pos_id FROM pos_activity
      WHERE pos_id IS NOT NULL AND activity_date IS NOT NULL),
f AS (SELECT region, pos_id, min(activity_date) AS activity_date FROM s GROUP BY ALL),
act AS (SELECT region, activity_date, count(*) AS n FROM s GROUP BY ALL),
nw AS (SELECT region, activity_date, count(*) AS n FROM f GROUP BY ALL)
SELECT k.kpi_date, k.region, k.total_dcs, k.total_orders, k.total_units, k.total_revenue_cop,
       k.avg_ticket_cop, k.is_filled, fr.fill_rate_pct,
       CAST(coalesce(act.n, 0) AS BIGINT) AS active_pos, CAST(coalesce(nw.n, 0) AS BIGINT) AS new_pos,
       CASE WHEN p.total_revenue_cop <> 0 THEN k.total_revenue_cop / p.total_revenue_cop - 1 END
           AS yoy_revenue_growth
FROM kp k
LEFT JOIN fr ON fr.region = k.region AND fr.sale_date = k.kpi_date
LEFT JOIN act ON act.region = k.region AND act.activity_date = k.kpi_date
LEFT JOIN nw ON nw.region = k.region AND nw.activity_date = k.kpi_date
LEFT JOIN kp p ON p.region = k.region AND p.kpi_date = CAST(k.kpi_date - INTERVAL 1 YEAR AS DATE)
"""
