"""Single-defect jobs over the given tables.

Each plants one workshop defect on exactly ``min(n, eligible)`` rows picked
by seed and returns the whole table with only those rows changed.  The
keyless tables (sales, purchases) are addressed by stored row position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bodega.operators import defects as dfx
from bodega.sources.tables import ROW_REF, SCHEMAS, read_table


CENTER_KEY = ["dc_code"]


def _centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dist_centers")


def run_inject_nulls(spark: SparkSession, data_dir: str, n: int = 15, seed: int = 42) -> DataFrame:
    return dfx.inject_nulls(_centers(spark, data_dir), CENTER_KEY, "region", n, seed, "D01")


def run_inject_constants(spark: SparkSession, data_dir: str, n: int = 12, seed: int = 42) -> DataFrame:
    return dfx.inject_constants(_centers(spark, data_dir), CENTER_KEY,
                                {"latitude": 0.0, "longitude": 0.0}, n, seed, "D03")


def run_inject_value_list(spark: SparkSession, data_dir: str, seed: int = 42,
                          values: tuple = (0, 0, -3, 250, 320, 999, 1500, -7)) -> DataFrame:
    return dfx.inject_value_list(_centers(spark, data_dir), CENTER_KEY, "dock_count", values, seed, "D06")


def run_inject_duplicate_keys(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return dfx.inject_duplicate_keys(_centers(spark, data_dir), CENTER_KEY, "dc_id", n, seed, "D04")


def run_inject_case_drift(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    return dfx.inject_case_drift(_centers(spark, data_dir), CENTER_KEY, "dc_type", n, seed, "D05")


def run_inject_offset(spark: SparkSession, data_dir: str, n: int = 40, delta: float = 0.25,
                      seed: int = 42) -> DataFrame:
    sales = read_table(spark, data_dir, "daily_sales", row_ref=True)
    out = dfx.inject_offset(sales, [ROW_REF], "fill_rate_pct", delta, n, seed, "D10")
    return out.select(*SCHEMAS["daily_sales"].names)


def run_inject_orphan_keys(spark: SparkSession, data_dir: str, n: int = 80, seed: int = 42,
                           template: str = "DC-ZZ-9%03d") -> DataFrame:
    pos = read_table(spark, data_dir, "pos_activity", row_ref=True)
    out = dfx.inject_orphan_keys(pos, [ROW_REF], "dc_id", template, n, seed, "D14")
    return out.select(*SCHEMAS["pos_activity"].names)


def run_inject_inverted_interval(spark: SparkSession, data_dir: str, n: int = 3, days: int = 10,
                                 seed: int = 42) -> DataFrame:
    promos = read_table(spark, data_dir, "trade_promos")
    return dfx.inject_inverted_interval(promos, ["promo_id"], "start_date", "end_date", days, n, seed, "D15")
