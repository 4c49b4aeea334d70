"""Ingestion jobs: typed loading, conforming, publishing and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bodega.sources import tables


def run_load_raw_tables(spark: SparkSession, data_dir: str, namespace: str = "raw") -> DataFrame:
    return tables.load_raw_tables(spark, data_dir, namespace)


def run_conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.parquet(tables.table_path(data_dir, "daily_sales"))
    return tables.conform_schema(raw, tables.SCHEMAS["daily_sales"])


def run_publish_table(spark: SparkSession, data_dir: str, namespace: str = "published",
                      name: str = "trade_promos") -> DataFrame:
    return tables.publish_table(spark, tables.read_table(spark, data_dir, "trade_promos"), name,
                                namespace)


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.table_row_counts({n: tables.read_table(spark, data_dir, n) for n in tables.RAW_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}"
    for n in tables.RAW_TABLES)

LOAD_RAW_TABLES_SQL = TABLE_ROW_COUNTS_SQL

CONFORM_SCHEMA_SQL = """
SELECT sale_date, dc_id, orders_delivered, orders_cancelled, units_sold,
       CASE WHEN isnan(revenue_cop) THEN NULL ELSE revenue_cop END AS revenue_cop,
       CASE WHEN isnan(discount_cop) THEN NULL ELSE discount_cop END AS discount_cop,
       CASE WHEN isnan(cogs_cop) THEN NULL ELSE cogs_cop END AS cogs_cop,
       CASE WHEN isnan(fill_rate_pct) THEN NULL ELSE fill_rate_pct END AS fill_rate_pct,
       returns_units
FROM daily_sales
"""

PUBLISH_TABLE_SQL = "SELECT * FROM trade_promos"
