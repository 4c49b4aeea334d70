"""Center-key jobs: valid keys in numbering order, the sales prefix, the
last-wins region lookup, seeded row picks and parent-key sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.operators import defects, lookups, synthesis
from bodega.sources.tables import read_table


def run_valid_center_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.valid_keys(read_table(spark, data_dir, "dist_centers"))


def run_head_fraction_centers(spark: SparkSession, data_dir: str, fraction: float = 0.7) -> DataFrame:
    keys = lookups.valid_keys(read_table(spark, data_dir, "dist_centers"))
    return lookups.head_fraction(keys, fraction).select("dc_id", "rank")


def run_lookup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = read_table(spark, data_dir, "pos_activity")
    centers = read_table(spark, data_dir, "dist_centers")
    per_id = pos.groupBy("dc_id").agg(F.count(F.lit(1)).cast("long").alias("pos_rows"))
    return lookups.lookup_last_wins(per_id, centers).select("dc_id", "pos_rows", "matched", "dc_region")


def run_pick_rows(spark: SparkSession, data_dir: str, n: int = 15, seed: int = 42) -> DataFrame:
    centers = read_table(spark, data_dir, "dist_centers")
    return defects.pick_rows(centers, ["dc_code"], n, seed, "pick_rows",
                             F.col("region").isNotNull()).select("dc_code")


def run_sample_foreign_keys(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One parent center per generated row; as many rows as purchases, and at
    least 100 per parent."""
    parents = lookups.valid_keys(read_table(spark, data_dir, "dist_centers"))
    k = parents.count()
    n = max(100 * k, read_table(spark, data_dir, "pos_activity").count())
    rows = spark.range(0, n, 1, max(spark.sparkContext.defaultParallelism, n // 1_000_000 + 1)) \
                .withColumnRenamed("id", "row_id")
    return synthesis.sample_foreign_keys(rows, parents.select("dc_id", "rank"), "dc_id", max(k, 1), seed) \
                    .select("row_id", "dc_id")


VALID_CENTER_KEYS_SQL = """
WITH f AS (SELECT dc_id, min(TRY_CAST(regexp_replace(dc_code, '[^0-9]', '', 'g') AS BIGINT)) AS first_seq
           FROM dist_centers WHERE region IS NOT NULL GROUP BY dc_id)
SELECT dc_id, first_seq, row_number() OVER (ORDER BY first_seq NULLS FIRST, dc_id) AS rank FROM f
"""

HEAD_FRACTION_CENTERS_SQL = f"""
WITH v AS ({VALID_CENTER_KEYS_SQL})
SELECT dc_id, rank FROM v WHERE rank <= floor((SELECT count(*) FROM v) * 0.7)
"""

LOOKUP_LAST_WINS_SQL = """
WITH w AS (SELECT dc_id, arg_max_null(region, (updated_at, dc_code)) AS dc_region
           FROM dist_centers GROUP BY dc_id)
SELECT p.dc_id, CAST(count(*) AS BIGINT) AS pos_rows, w.dc_id IS NOT NULL AS matched, w.dc_region
FROM pos_activity p LEFT JOIN w USING (dc_id) GROUP BY ALL
"""
