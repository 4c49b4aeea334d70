"""Outlet jobs: exact active and first-seen outlets, and the approximate
dashboard measures (HyperLogLog++ distinct outlets, ticket quantiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.functions.exprs import MONEY_SUM
from bodega.operators import metrics
from bodega.operators.nearest import nearest_places
from bodega.operators.segments import add_segments
from bodega.sources.tables import read_table

RECENCY_FREQUENCY_VALUE = ["recency_days", "purchase_days", "ticket_cop"]


def outlet_measures(pos: DataFrame) -> DataFrame:
    """Per outlet: days since its last purchase, days with purchases and their value; repeated rows count once.

    Purchases are dealt by outlet first, so that all three steps need no other shuffle.
    """
    value = F.sum(F.col("ticket_value_cop").cast(MONEY_SUM)).alias("_t")
    days = pos.repartition("pos_id").distinct().groupBy("pos_id", "activity_date").agg(value)
    latest = pos.agg(F.max("activity_date")).first()[0]
    return days.groupBy("pos_id").agg(
        F.datediff(F.lit(latest), F.max("activity_date")).cast("long").alias("recency_days"),
        F.count("activity_date").alias("purchase_days"),
        F.coalesce(F.sum("_t").cast("double"), F.lit(0.0)).alias("ticket_cop"))


def outlet_segments(pos: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """``k`` groups of outlets that buy alike, numbered from the group with the greatest mean value on."""
    grouped = add_segments(outlet_measures(pos), RECENCY_FREQUENCY_VALUE, "pos_id", k, seed)
    worth = grouped.groupBy("segment").agg(F.avg("ticket_cop").alias("v")).collect()
    ranks = [r.segment for r in sorted(worth, key=lambda r: (-r.v, r.segment))]
    number = F.array_position(F.array(*map(F.lit, ranks)), F.col("segment")) - 1 if ranks else F.lit(None)
    return grouped.withColumn("segment", number.cast("int"))


def run_outlet_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    return outlet_segments(read_table(spark, data_dir, "pos_activity"), k, seed)


def run_outlet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.outlet_activity(read_table(spark, data_dir, "pos_activity"))


def run_outlet_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.outlet_churn(read_table(spark, data_dir, "pos_activity"))


def run_approx_active_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_outlets(read_table(spark, data_dir, "pos_activity"))


def run_approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_quantiles(read_table(spark, data_dir, "pos_activity"))


OUTLET_ACTIVITY_SQL = """
WITH s AS (SELECT DISTINCT region, activity_date, pos_id FROM pos_activity
           WHERE pos_id IS NOT NULL AND activity_date IS NOT NULL),
f AS (SELECT region, pos_id, min(activity_date) AS activity_date FROM s GROUP BY ALL)
SELECT a.region, a.activity_date, CAST(a.n AS BIGINT) AS active_pos,
       CAST(coalesce(n.n, 0) AS BIGINT) AS new_pos
FROM (SELECT region, activity_date, count(*) AS n FROM s GROUP BY ALL) a
LEFT JOIN (SELECT region, activity_date, count(*) AS n FROM f GROUP BY ALL) n
  ON n.region IS NOT DISTINCT FROM a.region AND n.activity_date = a.activity_date
"""

OUTLET_CHURN_SQL = """
WITH s AS (SELECT DISTINCT region, CAST(date_trunc('month', activity_date) AS DATE) AS month, pos_id
           FROM pos_activity WHERE pos_id IS NOT NULL AND activity_date IS NOT NULL),
p AS (SELECT region, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, pos_id FROM s),
j AS (SELECT coalesce(s.region, p.region) AS region, coalesce(s.month, p.month) AS month,
             s.pos_id IS NOT NULL AS c, p.pos_id IS NOT NULL AS pv
      FROM s FULL OUTER JOIN p ON s.region IS NOT DISTINCT FROM p.region AND s.month = p.month
                              AND s.pos_id = p.pos_id)
SELECT region, month, CAST(count(*) FILTER (WHERE c) AS BIGINT) AS active_outlets,
       CAST(count(*) FILTER (WHERE c AND pv) AS BIGINT) AS retained_outlets,
       CAST(count(*) FILTER (WHERE NOT c AND pv) AS BIGINT) AS churned_outlets,
       CAST(count(*) FILTER (WHERE NOT c AND pv) AS DOUBLE) / nullif(count(*) FILTER (WHERE pv), 0)
           AS churn_rate
FROM j GROUP BY ALL HAVING count(*) FILTER (WHERE c) > 0
"""


def run_nearest_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest distribution center of every registered outlet, and how far it is.

    Of a center listed several times the latest row counts, ties going to the
    greater ``dc_code``.
    """
    centers = read_table(spark, data_dir, "dist_centers")
    latest = (centers.groupBy("dc_id")
              .agg(F.max_by(F.struct("latitude", "longitude"), F.struct("updated_at", "dc_code")).alias("_place"))
              .select("dc_id", "_place.latitude", "_place.longitude"))
    return nearest_places(read_table(spark, data_dir, "outlet_register"), "record_id", latest, "dc_id")


NEAREST_CENTERS_SQL = """
WITH centers AS (
  SELECT dc_id, latitude AS lat, longitude AS lon FROM dist_centers
  QUALIFY row_number() OVER (PARTITION BY dc_id ORDER BY updated_at DESC, dc_code DESC) = 1),
pairs AS (
  SELECT o.record_id, c.dc_id, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - o.latitude) / 2), 2)
         + cos(radians(o.latitude)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - o.longitude) / 2), 2)))) AS km
  FROM (FROM outlet_register WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)) o,
       (FROM centers WHERE lat IS NOT NULL AND lon IS NOT NULL AND (lat <> 0 OR lon <> 0)) c),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY km, dc_id) = 1)
SELECT o.record_id, n.dc_id, n.km AS distance_km FROM outlet_register o LEFT JOIN nearest n USING (record_id)
"""
