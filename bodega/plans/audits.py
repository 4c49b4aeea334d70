"""Governance jobs: rule checks, the measured data-quality report, per-table
audits, quarantine of bad purchase rows and removal of repeated loads.

Purchase rules are evaluated on one partial aggregate of the purchase table
per ``(brand, region, dc_id)``: one scan, map-side combining, and a result
bounded by vocabulary x centers.  Only that small table meets the catalog,
region and center tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.functions.exprs import broadcast_if_small
from bodega.operators import quality
from bodega.sources.tables import publish_table, read_table

#: Center types as they must be spelled.
DC_TYPES = ["Plant", "Regional DC", "Cross-Dock", "Mega-DC"]
#: Bounds of a plausible dock count, inclusive.
DOCK_MIN, DOCK_MAX = 4, 48
#: Plausible year-over-year growth, inclusive.
GROWTH_MIN, GROWTH_MAX = -1.0, 10.0


def _dc_type_vocab(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in DC_TYPES], "dc_type string")


#: Last day the tables cover; later openings lie in the future.
AS_OF = dt.date(2025, 6, 30)


# --- rule checks ------------------------------------------------------------------------------

def not_null_findings(centers: DataFrame, sales: DataFrame, promos: DataFrame) -> DataFrame:
    return quality.union_all([
        quality.check_not_null(centers, "dist_centers", ["region"], "dc_code"),
        quality.check_not_null(sales, "daily_sales", ["sale_date"], "dc_id"),
        quality.check_not_null(promos, "trade_promos", ["promo_name"], "promo_id"),
    ])


def range_findings(centers: DataFrame, sales: DataFrame, pos: DataFrame,
                   as_of: dt.date) -> DataFrame:
    return quality.union_all([
        quality.check_range(centers, "dist_centers", "dock_count", DOCK_MIN, DOCK_MAX, "dc_code"),
        quality.check_range(centers, "dist_centers", "opened_date", None, as_of, "dc_code"),
        quality.check_range(sales, "daily_sales", "revenue_cop", 0, None, "dc_id"),
        quality.check_range(sales, "daily_sales", "fill_rate_pct", 0, 1, "dc_id"),
        quality.check_range(pos, "pos_activity", "units_purchased", 0, None, "pos_id"),
    ])


def unique_findings(centers: DataFrame, sales: DataFrame) -> DataFrame:
    sales_key = F.concat_ws("|", F.col("dc_id"), F.date_format("sale_date", "yyyy-MM-dd"))
    return quality.union_all([
        quality.check_unique(centers.where(F.col("dc_id").isNotNull()), "dist_centers",
                             F.col("dc_id")),
        quality.check_unique(sales.where(F.col("sale_date").isNotNull() & F.col("dc_id").isNotNull()),
                             "daily_sales", sales_key),
    ])


def domain_findings(spark: SparkSession, centers: DataFrame, pos: DataFrame, regions: DataFrame,
                    brands: DataFrame, channels: DataFrame) -> DataFrame:
    return quality.union_all([
        quality.check_domains(centers, "dist_centers", [("dc_type", _dc_type_vocab(spark), "dc_type"),
                                                        ("region", regions, "region")]),
        quality.check_domains(pos, "pos_activity", [("region", regions, "region"),
                                                    ("brand", brands, "brand"),
                                                    ("channel", channels, "channel")]),
    ])


def row_rule_findings(centers: DataFrame, sales: DataFrame, promos: DataFrame) -> DataFrame:
    return quality.union_all([
        quality.check_row_rule(centers, "dist_centers", "zero_coords",
                               (F.col("latitude") == 0) & (F.col("longitude") == 0), "dc_code"),
        quality.check_row_rule(sales, "daily_sales", "zero_revenue",
                               (F.col("revenue_cop") == 0) & (F.col("units_sold") > 0), "dc_id"),
        quality.check_row_rule(promos, "trade_promos", "inverted_interval",
                               F.col("end_date") < F.col("start_date"), "promo_id"),
        quality.check_row_rule(promos, "trade_promos", "percentage_over_100",
                               (F.col("discount_type") == "percentage")
                               & (F.col("discount_value") > 100), "promo_id"),
    ])


# --- purchases: one aggregate, then small joins -----------------------------------------------

def pos_label_groups(pos: DataFrame, centers: DataFrame, brands: DataFrame,
                     regions: DataFrame) -> DataFrame:
    """Purchase rows per ``(brand, region, dc_id)`` with label flags.

    Columns: brand, region, dc_id, rows, negative_units, null_category,
    brand_known, brand_case, region_known, dc_known (flags NULL when the
    label is NULL).
    """
    groups = pos.groupBy("brand", "region", "dc_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("units_purchased") < 0).alias("negative_units"),
        F.count_if(F.col("category").isNull()).alias("null_category"))
    brand_v = brands.select(F.col("brand").alias("_b")).where(F.col("_b").isNotNull()).distinct()
    brand_l = brand_v.select(F.lower("_b").alias("_lb")).distinct()
    region_v = regions.select(F.col("region").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    dc_v = centers.select(F.col("dc_id").alias("_d")).where(F.col("_d").isNotNull()).distinct()
    g = (groups.join(brand_v, F.col("brand") == F.col("_b"), "left")
               .join(brand_l, F.lower("brand") == F.col("_lb"), "left")
               .join(region_v, F.col("region") == F.col("_r"), "left")
               .join(dc_v, F.col("dc_id") == F.col("_d"), "left"))

    def flag(label: str, known: Column) -> Column:
        return F.when(F.col(label).isNotNull(), known)

    return g.select("brand", "region", "dc_id", "rows", "negative_units", "null_category",
                    flag("brand", F.col("_b").isNotNull()).alias("brand_known"),
                    flag("brand", F.col("_b").isNull() & F.col("_lb").isNotNull()).alias("brand_case"),
                    flag("region", F.col("_r").isNotNull()).alias("region_known"),
                    flag("dc_id", F.col("_d").isNotNull()).alias("dc_known"))


def _count_where(cond: Column, weight: str = "rows") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("long")


def dq_report(spark: SparkSession, centers: DataFrame, sales: DataFrame, pos: DataFrame,
              promos: DataFrame, regions: DataFrame, brands: DataFrame,
              as_of: dt.date) -> DataFrame:
    """``(table_name, rule, violations, rows, rate)`` for every rule, zeros included."""
    center_rules = ["region_not_null", "opened_not_future", "zero_coords", "dc_type_domain",
                    "dock_count_range"]
    per_id = centers.groupBy("dc_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("region").isNull()).alias("region_not_null"),
        F.count_if(F.col("opened_date") > F.lit(as_of)).alias("opened_not_future"),
        F.count_if((F.col("latitude") == 0) & (F.col("longitude") == 0)).alias("zero_coords"),
        F.count_if(F.col("dc_type").isNotNull() & ~F.col("dc_type").isin(*DC_TYPES)).alias("dc_type_domain"),
        F.count_if(~F.col("dock_count").between(DOCK_MIN, DOCK_MAX)).alias("dock_count_range"))
    c = per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        *[F.coalesce(F.sum(r), F.lit(0)).cast("long").alias(r) for r in center_rules],
        _count_where(F.col("dc_id").isNotNull() & (F.col("_n") > 1), "_n").alias("dc_id_unique"))
    s = sales.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("revenue_cop") == 0) & (F.col("units_sold") > 0)).alias("zero_revenue"),
        F.count_if(F.col("revenue_cop") < 0).alias("revenue_not_negative"),
        F.count_if(F.col("sale_date").isNull()).alias("sale_date_not_null"),
        F.count_if(~F.col("fill_rate_pct").between(0, 1)).alias("fill_rate_range"))
    p = pos_label_groups(pos, centers, brands, regions).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        _count_where(F.col("brand_known") == F.lit(False)).alias("brand_domain"),
        F.coalesce(F.sum("negative_units"), F.lit(0)).cast("long").alias("units_not_negative"),
        _count_where(F.col("region_known") == F.lit(False)).alias("region_domain"),
        _count_where(F.col("dc_known") == F.lit(False)).alias("dc_id_exists"))
    t = promos.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("end_date") < F.col("start_date")).alias("interval_order"),
        F.count_if((F.col("discount_type") == "percentage") & (F.col("discount_value") > 100))
         .alias("percentage_max_100"),
        F.count_if(F.col("promo_name").isNull()).alias("promo_name_not_null"))
    parts = [
        _stack(c, "dist_centers", ["region_not_null", "opened_not_future", "zero_coords",
                                   "dc_id_unique", "dc_type_domain", "dock_count_range"]),
        _stack(s, "daily_sales", ["zero_revenue", "revenue_not_negative", "sale_date_not_null",
                                  "fill_rate_range"]),
        _stack(p, "pos_activity", ["brand_domain", "units_not_negative", "region_domain",
                                   "dc_id_exists"]),
        _stack(t, "trade_promos", ["interval_order", "percentage_max_100", "promo_name_not_null"]),
    ]
    out = quality.union_all(parts)
    return out.withColumn("rate", F.try_divide(F.col("violations").cast("double"),
                                               F.col("rows").cast("double")))


def _stack(agg_row: DataFrame, table_name: str, rules: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
    return agg_row.select(F.lit(table_name).alias("table_name"), F.col("rows").cast("long").alias("rows"),
                          F.expr(f"stack({len(rules)}, {pairs}) AS (rule, violations)")) \
                  .select("table_name", "rule", "violations", "rows")


# --- per-table audits -------------------------------------------------------------------------

def audit_centers(spark: SparkSession, centers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per center row and workshop defect it shows."""
    dup = (centers.where(F.col("dc_id").isNotNull()).groupBy("dc_id").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select("dc_id", F.lit(True).alias("_dup")))
    lowered = [t.lower() for t in DC_TYPES]
    c = centers.join(dup, "dc_id", "left")
    rules = [
        ("region_null", F.col("region").isNull()),
        ("opened_future", F.col("opened_date") > F.lit(as_of)),
        ("zero_coords", (F.col("latitude") == 0) & (F.col("longitude") == 0)),
        ("dc_id_repeated", F.col("_dup").isNotNull()),
        ("dc_type_case", ~F.col("dc_type").isin(*DC_TYPES) & F.lower("dc_type").isin(*lowered)),
        ("dc_type_unknown", ~F.col("dc_type").isin(*DC_TYPES) & ~F.lower("dc_type").isin(*lowered)),
        ("dock_count_range", ~F.col("dock_count").between(DOCK_MIN, DOCK_MAX)),
    ]
    return _row_rules(c, ["dc_code", "dc_id"], rules)


def audit_trade_promos(promos: DataFrame) -> DataFrame:
    rules = [
        ("interval_inverted", F.col("end_date") < F.col("start_date")),
        ("percentage_over_100", (F.col("discount_type") == "percentage")
         & (F.col("discount_value") > 100)),
        ("name_null", F.col("promo_name").isNull()),
    ]
    return _row_rules(promos, ["promo_id"], rules)


def _row_rules(df: DataFrame, ids: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    hits = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                     for name, cond in rules]))
    return df.select(*ids, F.explode(hits).alias("rule"))


def audit_daily_sales(sales: DataFrame) -> DataFrame:
    """Per center and rule, how many sales rows show the defect."""
    per_dc = sales.groupBy("dc_id").agg(
        F.count_if((F.col("revenue_cop") == 0) & (F.col("units_sold") > 0)).alias("zero_revenue"),
        F.count_if(F.col("revenue_cop") < 0).alias("revenue_negative"),
        F.count_if(F.col("sale_date").isNull()).alias("sale_date_null"),
        F.count_if(~F.col("fill_rate_pct").between(0, 1)).alias("fill_rate_range"))
    rules = ["zero_revenue", "revenue_negative", "sale_date_null", "fill_rate_range"]
    stacked = per_dc.select("dc_id", F.expr(
        f"stack({len(rules)}, " + ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
        + ") AS (rule, violations)"))
    repeats = quality.repeated_rows(sales, ["dc_id"]).select(
        "dc_id", F.lit("repeated_row").alias("rule"), F.col("extra_rows").alias("violations"))
    return stacked.unionByName(repeats).where(F.col("violations") > 0)


def audit_pos_activity(pos: DataFrame, centers: DataFrame, brands: DataFrame,
                       regions: DataFrame) -> DataFrame:
    """Per center and rule, how many purchase rows show the defect."""
    g = pos_label_groups(pos, centers, brands, regions)
    per_dc = g.groupBy("dc_id").agg(
        _count_where(F.col("brand_case") == F.lit(True)).alias("brand_case"),
        _count_where((F.col("brand_known") == F.lit(False)) & (F.col("brand_case") == F.lit(False)))
        .alias("brand_unknown"),
        F.sum("negative_units").cast("long").alias("units_negative"),
        _count_where(F.col("region_known") == F.lit(False)).alias("region_unknown"),
        _count_where(F.col("dc_known") == F.lit(False)).alias("dc_orphan"))
    rules = ["brand_case", "brand_unknown", "units_negative", "region_unknown", "dc_orphan"]
    stacked = per_dc.select("dc_id", F.expr(
        f"stack({len(rules)}, " + ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
        + ") AS (rule, violations)"))
    repeats = quality.repeated_rows(pos, ["dc_id"]).select(
        "dc_id", F.lit("repeated_row").alias("rule"), F.col("extra_rows").alias("violations"))
    return stacked.unionByName(repeats).where(F.col("violations") > 0)


def quarantine_pos(pos: DataFrame, centers: DataFrame, brands: DataFrame,
                   regions: DataFrame, materialize: bool = False) -> DataFrame:
    """Every purchase row with ``reasons``, the sorted rules it breaks (empty
    for a clean row).  Label reasons come from the small table of label
    groups that break a rule, broadcast when its size allows; with
    ``materialize`` that table is computed once and checkpointed, for callers
    that use the result more than once."""
    g = pos_label_groups(pos, centers, brands, regions)
    bad = g.where((F.col("brand_known") == F.lit(False)) | (F.col("region_known") == F.lit(False))
                  | (F.col("dc_known") == F.lit(False))) \
           .select(F.col("brand").alias("_gb"), F.col("region").alias("_gr"),
                   F.col("dc_id").alias("_gd"),
                   (F.col("brand_known") == F.lit(False)).alias("_bu"),
                   (F.col("region_known") == F.lit(False)).alias("_ru"),
                   (F.col("dc_known") == F.lit(False)).alias("_do"))
    j = pos.join(broadcast_if_small(bad, materialize=materialize), F.col("brand").eqNullSafe(F.col("_gb"))
                 & F.col("region").eqNullSafe(F.col("_gr")) & F.col("dc_id").eqNullSafe(F.col("_gd")),
                 "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("_bu") == F.lit(True), F.lit("brand_unknown")),
        F.when(F.col("category").isNull(), F.lit("category_null")),
        F.when(F.col("_do") == F.lit(True), F.lit("dc_orphan")),
        F.when(F.col("_ru") == F.lit(True), F.lit("region_unknown")),
        F.when(F.col("units_purchased") < 0, F.lit("units_negative"))))
    return j.select(*pos.columns, reasons.alias("reasons"))


# --- jobs over a folder of tables -------------------------------------------------------------

def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    centers, sales, promos = _read(spark, data_dir, "dist_centers", "daily_sales", "trade_promos")
    return not_null_findings(centers, sales, promos)


def run_check_range(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    centers, sales, pos = _read(spark, data_dir, "dist_centers", "daily_sales", "pos_activity")
    return range_findings(centers, sales, pos, as_of)


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    centers, sales = _read(spark, data_dir, "dist_centers", "daily_sales")
    return unique_findings(centers, sales)


def run_check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    centers, pos, regions, brands, channels = _read(
        spark, data_dir, "dist_centers", "pos_activity", "sales_regions", "brand_catalog",
        "sales_channels")
    return domain_findings(spark, centers, pos, regions, brands, channels)


def run_check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, centers = _read(spark, data_dir, "pos_activity", "dist_centers")
    return quality.check_foreign_key(pos, centers, "dc_id")


def run_check_row_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    centers, sales, promos = _read(spark, data_dir, "dist_centers", "daily_sales", "trade_promos")
    return row_rule_findings(centers, sales, promos)


def run_dq_report(spark: SparkSession, data_dir: str, namespace: str = "bodega",
                  as_of: dt.date = AS_OF) -> DataFrame:
    centers, sales, pos, promos, regions, brands = _read(
        spark, data_dir, "dist_centers", "daily_sales", "pos_activity", "trade_promos",
        "sales_regions", "brand_catalog")
    report = dq_report(spark, centers, sales, pos, promos, regions, brands, as_of)
    return publish_table(spark, report, "dq_report", namespace)


def run_audit_centers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return audit_centers(spark, read_table(spark, data_dir, "dist_centers"), as_of)


def run_audit_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_daily_sales(read_table(spark, data_dir, "daily_sales"))


def run_audit_pos_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, centers, brands, regions = _read(spark, data_dir, "pos_activity", "dist_centers",
                                          "brand_catalog", "sales_regions")
    return audit_pos_activity(pos, centers, brands, regions)


def run_audit_trade_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_trade_promos(read_table(spark, data_dir, "trade_promos"))


def run_quarantine_pos_activity(spark: SparkSession, data_dir: str,
                                namespace: str = "bodega") -> DataFrame:
    """Publish the clean purchase rows and the quarantined rows (with reasons)
    as two tables and return the quarantine.

    Each table is written by its own scan of the purchases joined to the
    cached, broadcast table of bad label groups: a second scan costs less
    than writing and rereading an intermediate copy of every row.
    """
    pos, centers, brands, regions = _read(spark, data_dir, "pos_activity", "dist_centers",
                                          "brand_catalog", "sales_regions")
    checked = quarantine_pos(pos, centers, brands, regions, materialize=True)
    publish_table(spark, checked.where(F.size("reasons") == 0).drop("reasons"),
                  "pos_activity_clean", namespace)
    return publish_table(spark, checked.where(F.size("reasons") > 0), "pos_activity_quarantine",
                         namespace)


def run_dedupe_pos_activity(spark: SparkSession, data_dir: str, namespace: str = "bodega") -> DataFrame:
    pos = read_table(spark, data_dir, "pos_activity")
    return publish_table(spark, pos.distinct(), "pos_activity_deduped", namespace)


def run_dedupe_daily_sales(spark: SparkSession, data_dir: str, namespace: str = "bodega") -> DataFrame:
    sales = read_table(spark, data_dir, "daily_sales")
    return publish_table(spark, sales.distinct(), "daily_sales_deduped", namespace)


def run_brand_category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, brands = _read(spark, data_dir, "pos_activity", "brand_catalog")
    return quality.brand_category_mismatch(pos, brands)


# --- the same results as DuckDB SQL -----------------------------------------------------------

_DC_TYPES_SQL = ", ".join(f"'{t}'" for t in DC_TYPES)
_AS_OF_SQL = "(SELECT max(sale_date) FROM daily_sales)"

CHECK_NOT_NULL_SQL = """
SELECT 'dist_centers' AS table_name, 'region' AS column_name, dc_code AS row_ref
FROM dist_centers WHERE region IS NULL
UNION ALL SELECT 'daily_sales', 'sale_date', dc_id FROM daily_sales WHERE sale_date IS NULL
UNION ALL SELECT 'trade_promos', 'promo_name', promo_id FROM trade_promos WHERE promo_name IS NULL
"""

CHECK_RANGE_SQL = f"""
SELECT 'dist_centers' AS table_name, 'dock_count' AS column_name, dc_code AS row_ref
FROM dist_centers WHERE dock_count < {DOCK_MIN} OR dock_count > {DOCK_MAX}
UNION ALL SELECT 'dist_centers', 'opened_date', dc_code FROM dist_centers
WHERE opened_date > {_AS_OF_SQL}
UNION ALL SELECT 'daily_sales', 'revenue_cop', dc_id FROM daily_sales WHERE revenue_cop < 0
UNION ALL SELECT 'daily_sales', 'fill_rate_pct', dc_id FROM daily_sales
WHERE fill_rate_pct < 0 OR fill_rate_pct > 1
UNION ALL SELECT 'pos_activity', 'units_purchased', pos_id FROM pos_activity WHERE units_purchased < 0
"""

CHECK_UNIQUE_SQL = """
SELECT 'dist_centers' AS table_name, dc_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM dist_centers WHERE dc_id IS NOT NULL GROUP BY dc_id HAVING count(*) > 1
UNION ALL
SELECT 'daily_sales', dc_id || '|' || strftime(sale_date, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM daily_sales WHERE sale_date IS NOT NULL AND dc_id IS NOT NULL
GROUP BY dc_id, sale_date HAVING count(*) > 1
"""

_DOMAIN_ONE = """
SELECT '{t}' AS table_name, '{c}' AS column_name, v.value,
       CASE WHEN s.suggestion IS NOT NULL THEN 'wrong_case' ELSE 'unknown' END AS finding,
       s.suggestion, v.occurrences
FROM (SELECT {c} AS value, CAST(count(*) AS BIGINT) AS occurrences FROM {t}
      WHERE {c} IS NOT NULL GROUP BY 1) v
LEFT JOIN (SELECT lower(x) AS lx, min(x) AS suggestion FROM ({vocab}) GROUP BY 1) s
  ON lower(v.value) = s.lx
WHERE v.value NOT IN (SELECT x FROM ({vocab}) WHERE x IS NOT NULL)
"""

CHECK_DOMAIN_SQL = " UNION ALL ".join([
    _DOMAIN_ONE.format(t="dist_centers", c="dc_type",
                       vocab=f"SELECT unnest([{_DC_TYPES_SQL}]) AS x"),
    _DOMAIN_ONE.format(t="dist_centers", c="region", vocab="SELECT region AS x FROM sales_regions"),
    _DOMAIN_ONE.format(t="pos_activity", c="region", vocab="SELECT region AS x FROM sales_regions"),
    _DOMAIN_ONE.format(t="pos_activity", c="brand", vocab="SELECT brand AS x FROM brand_catalog"),
    _DOMAIN_ONE.format(t="pos_activity", c="channel", vocab="SELECT channel AS x FROM sales_channels"),
])

CHECK_FOREIGN_KEY_SQL = """
SELECT dc_id, CAST(count(*) AS BIGINT) AS orphan_rows FROM pos_activity p
WHERE dc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dist_centers c WHERE c.dc_id = p.dc_id)
GROUP BY dc_id
"""

CHECK_ROW_RULE_SQL = """
SELECT 'dist_centers' AS table_name, 'zero_coords' AS rule, dc_code AS row_ref FROM dist_centers
WHERE latitude = 0 AND longitude = 0
UNION ALL SELECT 'daily_sales', 'zero_revenue', dc_id FROM daily_sales
WHERE revenue_cop = 0 AND units_sold > 0
UNION ALL SELECT 'trade_promos', 'inverted_interval', promo_id FROM trade_promos
WHERE end_date < start_date
UNION ALL SELECT 'trade_promos', 'percentage_over_100', promo_id FROM trade_promos
WHERE discount_type = 'percentage' AND discount_value > 100
"""

DQ_REPORT_SQL = f"""
WITH c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE region IS NULL) AS region_not_null,
             count(*) FILTER (WHERE opened_date > {_AS_OF_SQL}) AS opened_not_future,
             count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_coords,
             count(*) FILTER (WHERE dc_type NOT IN ({_DC_TYPES_SQL})) AS dc_type_domain,
             count(*) FILTER (WHERE dock_count < {DOCK_MIN} OR dock_count > {DOCK_MAX})
                 AS dock_count_range
           FROM dist_centers),
d AS (SELECT coalesce(sum(n), 0) AS dc_id_unique FROM
        (SELECT count(*) AS n FROM dist_centers WHERE dc_id IS NOT NULL GROUP BY dc_id
         HAVING count(*) > 1)),
s AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE revenue_cop = 0 AND units_sold > 0) AS zero_revenue,
             count(*) FILTER (WHERE revenue_cop < 0) AS revenue_not_negative,
             count(*) FILTER (WHERE sale_date IS NULL) AS sale_date_not_null,
             count(*) FILTER (WHERE fill_rate_pct < 0 OR fill_rate_pct > 1) AS fill_rate_range
      FROM daily_sales),
p AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE brand NOT IN (SELECT brand FROM brand_catalog)) AS brand_domain,
             count(*) FILTER (WHERE units_purchased < 0) AS units_not_negative,
             count(*) FILTER (WHERE region NOT IN (SELECT region FROM sales_regions)) AS region_domain,
             count(*) FILTER (WHERE dc_id NOT IN (SELECT dc_id FROM dist_centers
                                                  WHERE dc_id IS NOT NULL)) AS dc_id_exists
      FROM pos_activity),
t AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE end_date < start_date) AS interval_order,
             count(*) FILTER (WHERE discount_type = 'percentage' AND discount_value > 100)
                 AS percentage_max_100,
             count(*) FILTER (WHERE promo_name IS NULL) AS promo_name_not_null
      FROM trade_promos),
u AS (
  SELECT 'dist_centers' AS table_name, 'region_not_null' AS rule, region_not_null AS v, n FROM c
  UNION ALL SELECT 'dist_centers', 'opened_not_future', opened_not_future, n FROM c
  UNION ALL SELECT 'dist_centers', 'zero_coords', zero_coords, n FROM c
  UNION ALL SELECT 'dist_centers', 'dc_id_unique', d.dc_id_unique, c.n FROM c, d
  UNION ALL SELECT 'dist_centers', 'dc_type_domain', dc_type_domain, n FROM c
  UNION ALL SELECT 'dist_centers', 'dock_count_range', dock_count_range, n FROM c
  UNION ALL SELECT 'daily_sales', 'zero_revenue', zero_revenue, n FROM s
  UNION ALL SELECT 'daily_sales', 'revenue_not_negative', revenue_not_negative, n FROM s
  UNION ALL SELECT 'daily_sales', 'sale_date_not_null', sale_date_not_null, n FROM s
  UNION ALL SELECT 'daily_sales', 'fill_rate_range', fill_rate_range, n FROM s
  UNION ALL SELECT 'pos_activity', 'brand_domain', brand_domain, n FROM p
  UNION ALL SELECT 'pos_activity', 'units_not_negative', units_not_negative, n FROM p
  UNION ALL SELECT 'pos_activity', 'region_domain', region_domain, n FROM p
  UNION ALL SELECT 'pos_activity', 'dc_id_exists', dc_id_exists, n FROM p
  UNION ALL SELECT 'trade_promos', 'interval_order', interval_order, n FROM t
  UNION ALL SELECT 'trade_promos', 'percentage_max_100', percentage_max_100, n FROM t
  UNION ALL SELECT 'trade_promos', 'promo_name_not_null', promo_name_not_null, n FROM t)
SELECT table_name, rule, CAST(v AS BIGINT) AS violations, CAST(n AS BIGINT) AS rows,
       CAST(v AS DOUBLE) / n AS rate
FROM u
"""

AUDIT_CENTERS_SQL = f"""
WITH c AS (SELECT *, count(*) OVER (PARTITION BY dc_id) AS n FROM dist_centers)
SELECT dc_code, dc_id, 'region_null' AS rule FROM c WHERE region IS NULL
UNION ALL SELECT dc_code, dc_id, 'opened_future' FROM c WHERE opened_date > {_AS_OF_SQL}
UNION ALL SELECT dc_code, dc_id, 'zero_coords' FROM c WHERE latitude = 0 AND longitude = 0
UNION ALL SELECT dc_code, dc_id, 'dc_id_repeated' FROM c WHERE dc_id IS NOT NULL AND n > 1
UNION ALL SELECT dc_code, dc_id, 'dc_type_case' FROM c
WHERE dc_type NOT IN ({_DC_TYPES_SQL}) AND lower(dc_type) IN (SELECT lower(unnest([{_DC_TYPES_SQL}])))
UNION ALL SELECT dc_code, dc_id, 'dc_type_unknown' FROM c
WHERE dc_type NOT IN ({_DC_TYPES_SQL}) AND lower(dc_type) NOT IN (SELECT lower(unnest([{_DC_TYPES_SQL}])))
UNION ALL SELECT dc_code, dc_id, 'dock_count_range' FROM c
WHERE dock_count < {DOCK_MIN} OR dock_count > {DOCK_MAX}
"""

AUDIT_TRADE_PROMOS_SQL = """
SELECT promo_id, 'interval_inverted' AS rule FROM trade_promos WHERE end_date < start_date
UNION ALL SELECT promo_id, 'percentage_over_100' FROM trade_promos
WHERE discount_type = 'percentage' AND discount_value > 100
UNION ALL SELECT promo_id, 'name_null' FROM trade_promos WHERE promo_name IS NULL
"""

AUDIT_DAILY_SALES_SQL = """
WITH r AS (
  SELECT dc_id, 'zero_revenue' AS rule, count(*) FILTER (WHERE revenue_cop = 0 AND units_sold > 0) AS v
  FROM daily_sales GROUP BY dc_id
  UNION ALL SELECT dc_id, 'revenue_negative', count(*) FILTER (WHERE revenue_cop < 0)
  FROM daily_sales GROUP BY dc_id
  UNION ALL SELECT dc_id, 'sale_date_null', count(*) FILTER (WHERE sale_date IS NULL)
  FROM daily_sales GROUP BY dc_id
  UNION ALL SELECT dc_id, 'fill_rate_range', count(*) FILTER (WHERE fill_rate_pct < 0 OR fill_rate_pct > 1)
  FROM daily_sales GROUP BY dc_id
  UNION ALL SELECT dc_id, 'repeated_row', sum(n - 1) FROM
    (SELECT sale_date, dc_id, orders_delivered, orders_cancelled, units_sold, revenue_cop,
            discount_cop, cogs_cop, fill_rate_pct, returns_units, count(*) AS n
     FROM daily_sales GROUP BY ALL HAVING count(*) > 1) GROUP BY dc_id)
SELECT dc_id, rule, CAST(v AS BIGINT) AS violations FROM r WHERE v > 0
"""

AUDIT_POS_ACTIVITY_SQL = """
WITH p AS (SELECT *,
             brand NOT IN (SELECT brand FROM brand_catalog) AS b_out,
             lower(brand) IN (SELECT lower(brand) FROM brand_catalog) AS b_low
           FROM pos_activity),
r AS (
  SELECT dc_id, 'brand_case' AS rule, count(*) FILTER (WHERE b_out AND b_low) AS v FROM p GROUP BY dc_id
  UNION ALL SELECT dc_id, 'brand_unknown', count(*) FILTER (WHERE b_out AND NOT b_low) FROM p GROUP BY dc_id
  UNION ALL SELECT dc_id, 'units_negative', count(*) FILTER (WHERE units_purchased < 0) FROM p GROUP BY dc_id
  UNION ALL SELECT dc_id, 'region_unknown',
         count(*) FILTER (WHERE region NOT IN (SELECT region FROM sales_regions)) FROM p GROUP BY dc_id
  UNION ALL SELECT dc_id, 'dc_orphan',
         count(*) FILTER (WHERE dc_id NOT IN (SELECT dc_id FROM dist_centers WHERE dc_id IS NOT NULL))
         FROM p GROUP BY dc_id
  UNION ALL SELECT dc_id, 'repeated_row', sum(n - 1) FROM
    (SELECT activity_date, pos_id, dc_id, region, channel, brand, category, units_purchased,
            ticket_value_cop, promo_applied, sku_count, received_at, count(*) AS n
     FROM pos_activity GROUP BY ALL HAVING count(*) > 1) GROUP BY dc_id)
SELECT dc_id, rule, CAST(v AS BIGINT) AS violations FROM r WHERE v > 0
"""

QUARANTINE_POS_ACTIVITY_SQL = """
WITH p AS (SELECT *, list_sort(list_filter([
             CASE WHEN brand NOT IN (SELECT brand FROM brand_catalog) THEN 'brand_unknown' END,
             CASE WHEN category IS NULL THEN 'category_null' END,
             CASE WHEN dc_id NOT IN (SELECT dc_id FROM dist_centers WHERE dc_id IS NOT NULL)
                  THEN 'dc_orphan' END,
             CASE WHEN region NOT IN (SELECT region FROM sales_regions) THEN 'region_unknown' END,
             CASE WHEN units_purchased < 0 THEN 'units_negative' END], lambda x: x IS NOT NULL)) AS reasons
           FROM pos_activity)
SELECT * FROM p WHERE len(reasons) > 0
"""

DEDUPE_POS_ACTIVITY_SQL = "SELECT DISTINCT * FROM pos_activity"
DEDUPE_DAILY_SALES_SQL = "SELECT DISTINCT * FROM daily_sales"

BRAND_CATEGORY_MISMATCH_SQL = """
SELECT brand, category, CAST(count(*) AS BIGINT) AS rows FROM pos_activity p
WHERE brand IS NOT NULL AND category IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM brand_catalog b WHERE b.brand = p.brand AND b.category = p.category)
GROUP BY brand, category
"""
