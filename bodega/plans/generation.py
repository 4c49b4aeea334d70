"""Keyed random columns over the given tables, as used to generate test data.

Each job adds draws to every row of a real table, keyed by that table's row
key, so the work grows with the table and the same seed gives the same
values on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.functions import draws
from bodega.functions.exprs import round_even
from bodega.operators import synthesis
from bodega.operators.synthesis import Measure
from bodega.plans.datasets import DC_TYPE_WEIGHTS, DC_TYPES
from bodega.plans.demand import run_seasonal_baseline
from bodega.sources.tables import read_table

CENTER_MEASURES = [
    Measure("draw_int", "int", lo=0, hi=10220),
    Measure("draw_real", "real", lo=80000, hi=220000, scale_by="dock_count", trunc=True),
    Measure("draw_flag", "flag", p=0.45),
    Measure("draw_normal", "normal", mean=0.94, sd=0.04, lo=0.70, hi=1.0, places=3),
]


def run_add_random_measures(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    centers = read_table(spark, data_dir, "dist_centers").select("dc_code", "dock_count")
    return synthesis.add_random_measures(centers, ["dc_code"], CENTER_MEASURES, seed) \
                    .select("dc_code", "draw_int", "draw_real", "draw_flag", "draw_normal")


def run_add_weighted_category(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    centers = read_table(spark, data_dir, "dist_centers").select("dc_code")
    return synthesis.add_weighted_category(centers, ["dc_code"], "drawn_type", DC_TYPES,
                                           DC_TYPE_WEIGHTS, seed)


def run_add_conditional_draw(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    centers = read_table(spark, data_dir, "dist_centers").select("dc_code", "region")
    boxes = read_table(spark, data_dir, "sales_regions").select("region", "lat_min", "lat_max",
                                                                "lon_min", "lon_max")
    spec = [("latitude", "lat_min", "lat_max", 6), ("longitude", "lon_min", "lon_max", 6)]
    return synthesis.add_conditional_draw(centers, boxes, "region", ["dc_code"], spec, seed) \
                    .select("dc_code", "region", "latitude", "longitude")


def run_add_noisy_mapping(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    promos = read_table(spark, data_dir, "trade_promos").select("promo_id", "brand")
    return synthesis.add_noisy_mapping(promos, ["promo_id"], "brand", 0.8, "ALL",
                                       "drawn_target_brand", seed)


def run_add_random_dates(spark: SparkSession, data_dir: str, span: int = 330, seed: int = 42) -> DataFrame:
    promos = read_table(spark, data_dir, "trade_promos").select("promo_id")
    year = F.regexp_extract("promo_id", r"^PRM-(\d{4})", 1).try_cast("int")
    return synthesis.add_random_dates(promos, ["promo_id"], year, span, (5, 40), seed=seed) \
                    .select("promo_id", "drawn_start", "drawn_end")


def run_add_optional_measure(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    promos = read_table(spark, data_dir, "trade_promos").select("promo_id")
    k = ["promo_id"]
    value = round_even(draws.uniform_real(seed, "drawn_budget", k, 2e7, 9e8), 0)
    return synthesis.add_optional_measure(promos, k, "drawn_budget_cop", value,
                                          synthesis.chance_present(seed, "drawn_budget", k, 0.8))


def run_derive_sales_measures(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    base = run_seasonal_baseline(spark, data_dir)
    return synthesis.derive_sales_measures(base, seed=seed).select(
        "sale_date", "dc_id", "orders_delivered", "orders_cancelled", "units_sold", "revenue_cop",
        "discount_cop", "cogs_cop", "fill_rate_pct", "returns_units")
