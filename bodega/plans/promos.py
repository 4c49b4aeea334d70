"""Promotion jobs: live promotions per purchase key, the volume each
promotion captured, and regional promotion coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bodega.operators import promotions
from bodega.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pos_activity"), read_table(spark, data_dir, "trade_promos")


def run_match_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, promos = _inputs(spark, data_dir)
    return promotions.match_promotions(pos, promos)


def run_promo_matched_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, promos = _inputs(spark, data_dir)
    return promotions.promo_matched_volume(pos, promos)


def run_promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, promos = _inputs(spark, data_dir)
    return promotions.promo_uplift(pos, promos)


def run_regional_promo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, promos = _inputs(spark, data_dir)
    return promotions.regional_promo_coverage(pos, promos)


# --- the same results as DuckDB SQL: the pairs, enumerated directly ---------------------------

_LIVE_ON = """
  t.start_date <= p.activity_date AND p.activity_date <= t.end_date
  AND (t.region = p.region OR t.region = 'ALL')
  AND (t.target_channel = p.channel OR t.target_channel = 'ALL')
  AND (t.target_brand = p.brand OR t.target_brand = 'ALL')"""

MATCH_PROMOTIONS_SQL = f"""
WITH k AS (SELECT activity_date, region, channel, brand, count(*) AS pos_rows
           FROM pos_activity WHERE activity_date IS NOT NULL GROUP BY ALL)
SELECT p.activity_date, p.region, p.channel, p.brand, CAST(p.pos_rows AS BIGINT) AS pos_rows,
       CAST(count(DISTINCT t.promo_id) AS BIGINT) AS live_promos
FROM k p LEFT JOIN trade_promos t ON {_LIVE_ON}
GROUP BY ALL
"""

PROMO_MATCHED_VOLUME_SQL = f"""
SELECT t.promo_id, CAST(count(p.activity_date) AS BIGINT) AS matched_rows,
       CAST(coalesce(sum(p.units_purchased), 0) AS BIGINT) AS matched_units,
       CAST(coalesce(sum(CAST(p.ticket_value_cop AS DECIMAL(38,4))), 0) AS DOUBLE) AS matched_ticket_cop
FROM trade_promos t LEFT JOIN pos_activity p ON {_LIVE_ON}
GROUP BY t.promo_id
"""

REGIONAL_PROMO_COVERAGE_SQL = f"""
WITH c AS (SELECT p.activity_date, p.region, p.promo_applied,
                  EXISTS (SELECT 1 FROM trade_promos t WHERE {_LIVE_ON}) AS covered
           FROM pos_activity p WHERE p.activity_date IS NOT NULL)
SELECT region, CAST(date_trunc('month', activity_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS pos_rows,
       CAST(count(*) FILTER (WHERE covered) AS BIGINT) AS covered_rows,
       CAST(count(*) FILTER (WHERE promo_applied) AS BIGINT) AS flagged_rows,
       count(*) FILTER (WHERE covered) / count(*) AS covered_share
FROM c GROUP BY ALL
"""

PROMO_UPLIFT_SQL = f"""
WITH w AS (SELECT promo_id, region, target_channel, target_brand, 'live' AS phase,
                  start_date AS ws, end_date AS we FROM trade_promos
           UNION ALL
           SELECT promo_id, region, target_channel, target_brand, 'before',
                  CASE WHEN end_date >= start_date
                       THEN CAST(start_date - INTERVAL (datediff('day', start_date, end_date) + 1) DAY AS DATE) END,
                  CASE WHEN end_date >= start_date THEN CAST(start_date - INTERVAL 1 DAY AS DATE) END
           FROM trade_promos),
v AS (SELECT w.promo_id, w.phase, count(p.activity_date) AS r, coalesce(sum(p.units_purchased), 0) AS u
      FROM w LEFT JOIN pos_activity p
        ON w.ws <= p.activity_date AND p.activity_date <= w.we
       AND (w.region = p.region OR w.region = 'ALL')
       AND (w.target_channel = p.channel OR w.target_channel = 'ALL')
       AND (w.target_brand = p.brand OR w.target_brand = 'ALL')
      GROUP BY ALL),
a AS (SELECT promo_id,
             sum(r) FILTER (WHERE phase = 'live') AS lr, sum(u) FILTER (WHERE phase = 'live') AS lu,
             sum(r) FILTER (WHERE phase = 'before') AS br, sum(u) FILTER (WHERE phase = 'before') AS bu
      FROM v GROUP BY promo_id)
SELECT promo_id, CAST(lr AS BIGINT) AS live_rows, CAST(lu AS BIGINT) AS live_units,
       CAST(br AS BIGINT) AS before_rows, CAST(bu AS BIGINT) AS before_units,
       CAST(lu AS DOUBLE) / nullif(lr, 0) AS live_units_per_row,
       CAST(bu AS DOUBLE) / nullif(br, 0) AS before_units_per_row,
       (CAST(lu AS DOUBLE) / nullif(lr, 0)) / nullif(CAST(bu AS DOUBLE) / nullif(br, 0), 0) - 1 AS uplift
FROM a
"""
