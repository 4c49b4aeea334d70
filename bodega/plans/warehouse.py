"""Jobs that keep published tables: facts by month, the curated model and purchases that arrive as text."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bodega.plans.governance import curate_centers
from bodega.sources.releases import publish_months, publish_together
from bodega.sources.tables import read_table

#: Spellings that a text field may have for each type, white space around it aside.
SPELLINGS = {
    T.LongType: r"[+-]?\d+",
    T.DoubleType: r"(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|[+-]?inf(inity)?",
    T.BooleanType: r"(?i)true|false",
    T.DateType: r"\d{4}-\d{2}-\d{2}",
    T.TimestampType: r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?",
}


def publish_monthly_facts(spark: SparkSession, sales: DataFrame, purchases: DataFrame, namespace: str = "monthly",
                          months: Sequence[dt.date | None] | None = None) -> DataFrame:
    """Publish daily sales and purchases by month; returns the rows per table and month, read back."""
    facts = {"daily_sales": (sales, "sale_date"), "pos_activity": (purchases, "activity_date")}
    counts = [publish_months(spark, df, name, day, namespace, months)
              .groupBy(F.trunc(day, "month").alias("month")).agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "month", "row_count") for name, (df, day) in facts.items()]
    return counts[0].union(counts[1])


# --- curated model ----------------------------------------------------------------------------

def broken_rules(rules: dict[str, Column]) -> Column:
    """Names of the rules that a row breaks; a rule that is NULL is not broken."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def _known(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag``: whether ``keys`` has the row's ``column``."""
    known = keys.select(column).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(known, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def check_sales(sales: DataFrame, centers: DataFrame) -> DataFrame:
    """Distinct sales rows with the ``rules`` they break."""
    rows = _known(sales.distinct(), "dc_id", centers, "_center")
    return rows.select(*sales.columns, broken_rules({
        "date_missing": F.col("sale_date").isNull(),
        "revenue_negative": F.col("revenue_cop") < 0,
        "revenue_zero_with_units": (F.col("revenue_cop") == 0) & (F.col("units_sold") > 0),
        "fill_rate_range": ~F.col("fill_rate_pct").between(0, 1),
        "center_unknown": ~F.col("_center")}).alias("rules"))


def check_purchases(purchases: DataFrame, centers: DataFrame, regions: DataFrame, brands: DataFrame) -> DataFrame:
    """Distinct purchases with the ``rules`` they break and the catalog's spelling of their brand."""
    def plain(brand: str) -> Column:
        return F.lower(F.regexp_replace(brand, r"^\s+|\s+$", ""))

    rows = _known(_known(purchases.distinct(), "dc_id", centers, "_center"), "region", regions, "_region")
    spelled = brands.groupBy(plain("brand").alias("_plain")).agg(F.min("brand").alias("_brand"))
    rows = rows.withColumn("_plain", plain("brand")).join(F.broadcast(spelled), "_plain", "left")
    return rows.withColumn("rules", broken_rules({
        "units_negative": F.col("units_purchased") < 0,
        "region_unknown": ~F.col("_region"),
        "center_unknown": ~F.col("_center"),
        "brand_unknown": F.col("_brand").isNull()})).withColumn(
        "brand", F.when(F.size("rules") == 0, F.col("_brand")).otherwise(F.col("brand"))).select(
        *purchases.columns, "rules")


def check_promos(promos: DataFrame) -> DataFrame:
    """Distinct promotions with the ``rules`` they break."""
    return promos.distinct().withColumn("rules", broken_rules({
        "interval_inverted": F.col("end_date") < F.col("start_date"),
        "percentage_over_100": (F.col("discount_type") == "percentage") & (F.col("discount_value") > 100)}))


def build_curated_model(spark: SparkSession, centers: DataFrame, sales: DataFrame, purchases: DataFrame,
                        promos: DataFrame, regions: DataFrame, brands: DataFrame,
                        namespace: str = "curated") -> DataFrame:
    """Publish the star schema that reports join, and count what was left out.

    Each table is checked and written once, with the rules each row breaks.
    ``namespace`` then has the clean rows under the table's own name and the
    others as ``rejected_<table>``.  All four tables change at one moment.
    """
    sources = {"dist_centers": centers, "daily_sales": sales, "pos_activity": purchases, "trade_promos": promos}
    no_rules = F.array().cast("array<string>").alias("rules")
    checked = publish_together(spark, {
        "checked_dist_centers": curate_centers(centers, regions).select("*", no_rules),
        "checked_daily_sales": check_sales(sales, centers),
        "checked_pos_activity": check_purchases(purchases, centers, regions, brands),
        "checked_trade_promos": check_promos(promos)}, namespace)
    counts = []
    for name, source in sources.items():
        columns = ", ".join(f"`{c}`" for c in source.columns)
        for view, kept, test in ((name, columns, "= 0"), (f"rejected_{name}", f"{columns}, rules", "> 0")):
            if not spark.catalog.tableExists(f"{namespace}.{view}"):
                spark.sql(f"CREATE VIEW `{namespace}`.`{view}` AS SELECT {kept} "
                          f"FROM `{namespace}`.`checked_{name}` WHERE size(rules) {test}")
        total = source.agg(F.count("*").alias("input_rows"))
        left = checked[f"checked_{name}"].agg(F.count_if(F.size("rules") > 0).alias("rejected_rows"),
                                              F.count_if(F.size("rules") == 0).alias("curated_rows"))
        counts.append(total.join(left).select(
            F.lit(name).alias("table_name"), "input_rows",
            (F.col("input_rows") - F.col("rejected_rows") - F.col("curated_rows")).alias("repeated_rows"),
            "rejected_rows", "curated_rows"))
    return counts[0].union(counts[1]).union(counts[2]).union(counts[3])


# --- records that arrive as text --------------------------------------------------------------

def parse_text(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns of ``records``, whose columns are all text, and ``unreadable``, the names of those that
    hold no value of their type.

    White space around numbers, dates and booleans does not matter; an empty
    one is NULL, and so is NaN.  Timestamps without a zone are UTC.  Strings
    stay as they are.  Nothing raises.
    """
    typed, bad = [], []
    for field in schema.fields:
        raw = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            typed.append(raw)
            continue
        text = F.btrim(raw, F.lit(" \t\n\x0b\f\r"))
        number = isinstance(field.dataType, (T.LongType, T.DoubleType))
        missing = (text == "") | (F.lower(text) == "nan") if number else text == ""
        value = text
        if isinstance(field.dataType, T.TimestampType):
            value = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
        value = F.when(text.rlike(f"^(?:{SPELLINGS[type(field.dataType)]})$"), value.try_cast(field.dataType))
        typed.append(F.when(~missing, value).alias(field.name))
        bad.append(F.when(~missing & value.isNull(), F.lit(field.name)))
    return records.select(*typed, F.array_compact(F.array(*bad)).alias("unreadable"), F.struct("*").alias("_record"))


def load_text_records(spark: SparkSession, records: DataFrame, schema: T.StructType, name: str,
                      namespace: str = "loaded") -> DataFrame:
    """Publish readable ``records`` as typed table ``name`` and the others, text unchanged, as
    ``unreadable_<name>`` with the names of their ``unreadable`` columns; returns the typed table.

    Both tables change at one moment, and each record is in exactly one.
    """
    parsed = parse_text(records, schema)
    return publish_together(spark, {
        name: parsed.where(F.size("unreadable") == 0).select(*schema.names),
        f"unreadable_{name}": parsed.where(F.size("unreadable") > 0).select("_record.*", "unreadable")},
        namespace)[name]


# --- jobs over a folder of tables -------------------------------------------------------------

def run_publish_monthly_facts(spark: SparkSession, data_dir: str,
                              months: Sequence[dt.date | None] | None = None) -> DataFrame:
    return publish_monthly_facts(spark, read_table(spark, data_dir, "daily_sales"),
                                 read_table(spark, data_dir, "pos_activity"), months=months)


def run_build_curated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("dist_centers", "daily_sales", "pos_activity", "trade_promos", "sales_regions", "brand_catalog")
    return build_curated_model(spark, *[read_table(spark, data_dir, n) for n in names])


PUBLISH_MONTHLY_FACTS_SQL = """
SELECT 'daily_sales' AS table_name, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS row_count
FROM daily_sales GROUP BY ALL
UNION ALL
SELECT 'pos_activity', CAST(date_trunc('month', activity_date) AS DATE), count(*) FROM pos_activity GROUP BY ALL
"""

BUILD_CURATED_MODEL_SQL = """
WITH s AS (SELECT DISTINCT * FROM daily_sales), p AS (SELECT DISTINCT * FROM pos_activity),
t AS (SELECT DISTINCT * FROM trade_promos),
c AS (
  SELECT 'daily_sales' AS table_name, (SELECT count(*) FROM daily_sales) AS input_rows, count(*) AS kept,
         count(*) FILTER (sale_date IS NULL OR revenue_cop < 0 OR (revenue_cop = 0 AND units_sold > 0)
                          OR fill_rate_pct NOT BETWEEN 0 AND 1
                          OR dc_id NOT IN (SELECT dc_id FROM dist_centers WHERE dc_id IS NOT NULL)) AS rejected_rows
  FROM s
  UNION ALL
  SELECT 'pos_activity', (SELECT count(*) FROM pos_activity), count(*),
         count(*) FILTER (units_purchased < 0 OR region NOT IN (SELECT region FROM sales_regions)
                          OR dc_id NOT IN (SELECT dc_id FROM dist_centers WHERE dc_id IS NOT NULL)
                          OR lower(trim(brand)) NOT IN (SELECT lower(trim(brand)) FROM brand_catalog)) FROM p
  UNION ALL
  SELECT 'trade_promos', (SELECT count(*) FROM trade_promos), count(*),
         count(*) FILTER (end_date < start_date OR (discount_type = 'percentage' AND discount_value > 100)) FROM t
  UNION ALL
  SELECT 'dist_centers', count(*), count(DISTINCT dc_id), 0 FROM dist_centers)
SELECT table_name, input_rows, input_rows - kept AS repeated_rows, rejected_rows, kept - rejected_rows AS curated_rows
FROM c
"""
