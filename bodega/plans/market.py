"""Market reports over purchases: brand distribution, totals with every
subtotal, deliveries against purchases, and promotions that are live at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.functions.exprs import MONEY_SUM
from bodega.operators.promotions import WILDCARD
from bodega.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"


def label_key(label: str) -> Column:
    """A label without its case and outer white space."""
    return F.lower(F.btrim(F.col(label), F.lit(SPACE)))


def brand_distribution(pos: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of active outlets that bought each catalog brand, per region and month.

    ``numeric_distribution`` counts outlets, ``weighted_distribution`` weighs
    them by everything they bought in that region and month.  Purchases are
    summed per outlet first, so later steps grow with outlets and months.
    """
    brands = catalog.where("brand is not null").select("brand", label_key("brand").alias("_key")).distinct()
    known = brands.select("_key").distinct().withColumn("_known", F.col("_key"))
    outlets = (pos.withColumns({"month": F.trunc("activity_date", "month"), "_key": label_key("brand")})
               .join(known, "_key", "left").groupBy("region", "month", "pos_id")
               .agg(F.sum(F.col("ticket_value_cop").cast(MONEY_SUM)).alias("_value"),
                    F.collect_set("_known").alias("_bought")))
    # the entry without a key stands for all active outlets
    counted = (outlets.select("region", "month", "pos_id", "_value",
                              F.explode(F.array_append("_bought", F.lit(None).cast("string"))).alias("_key"))
               .groupBy("region", "month", "_key")
               .agg(F.count("pos_id").alias("n"), F.sum(F.when(F.col("pos_id").isNotNull(), F.col("_value")))
                    .cast("double").alias("value")))
    per_month = counted.groupBy("region", "month").agg(
        F.max(F.when(F.col("_key").isNull(), F.struct("n", "value"))).alias("_all"),
        F.map_from_entries(F.collect_list(F.when(F.col("_key").isNotNull(), F.struct(
            "_key", F.struct("n", "value"))))).alias("_by_brand"))
    rows = per_month.crossJoin(brands).withColumn("_own", F.try_element_at("_by_brand", F.col("_key")))
    buying = F.coalesce("_own.n", F.lit(0))
    return rows.select(
        "region", "month", "brand", F.col("_all.n").alias("active_outlets"), buying.alias("buying_outlets"),
        F.try_divide(buying.cast("double"), F.col("_all.n").cast("double")).alias("numeric_distribution"),
        F.try_divide(F.coalesce("_own.value", F.lit(0.0)), F.col("_all.value")).alias("weighted_distribution"))


def purchase_cube(pos: DataFrame) -> DataFrame:
    """Purchase totals for every subset of region, channel, category and month.

    ``level`` names the dimensions of a row.  Sums are formed from one row per
    combination.  To count outlets, the combinations of each outlet meet in one
    row, which counts once for each value of each subset, so purchases are
    shuffled once and not once per subset.
    """
    dims = ["region", "channel", "category", "month"]
    subsets = [[d for i, d in enumerate(dims) if mask >> i & 1] for mask in range(2 ** len(dims))]
    rows = pos.withColumn("month", F.trunc("activity_date", "month"))
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims])
    sums = (rows.groupBy(*dims).agg(F.count("*").alias("n"), F.sum("units_purchased").alias("u"),
                                    F.sum(F.col("ticket_value_cop").cast(MONEY_SUM)).alias("t"))
            .cube(*dims).agg(level.alias("level"), F.sum("n").alias("n"), F.sum("u").alias("u"), F.sum("t").alias("t"))
            .select("level", *dims, "n", F.lit(0).cast("long").alias("o"), "u", "t"))

    def values(subset: list[str]) -> Column:
        """The different values of ``subset`` among an outlet's combinations."""
        kinds = dict(rows.dtypes)
        return F.array_distinct(F.transform("_bought", lambda x: F.struct(
            F.lit(",".join(subset)).alias("level"),
            *[(x[d] if d in subset else F.lit(None).cast(kinds[d])).alias(d) for d in dims])))

    outlets = (rows.where("pos_id is not null").groupBy("pos_id").agg(F.collect_set(F.struct(*dims)).alias("_bought"))
               .select(F.inline(F.concat(*map(values, subsets)))).groupBy("level", *dims).agg(F.count("*").alias("o")))
    nothing = [F.lit(None).cast(sums.schema[c].dataType).alias(c) for c in ("u", "t")]
    return (sums.union(outlets.select("level", *dims, F.lit(0).cast("long").alias("n"), "o", *nothing))
            .groupBy("level", *dims)
            .agg(F.sum("n").alias("pos_rows"), F.sum("o").alias("outlets"), F.sum("u").alias("units"),
                 F.sum("t").cast("double").alias("ticket_cop")))


def sell_in_sell_out(sales: DataFrame, pos: DataFrame) -> DataFrame:
    """Units delivered to and bought from each center's outlets, per month.

    Only days that both tables cover are compared; re-sent copies count once.
    """
    def span(table: DataFrame, day: str, name: str) -> DataFrame:
        return table.agg(F.min(day).alias(f"{name}_from"), F.max(day).alias(f"{name}_to"))

    none = F.lit(0).cast("long")
    delivered = sales.distinct().groupBy("dc_id", F.col("sale_date").alias("day")).agg(
        F.sum(F.coalesce("units_sold", none) - F.coalesce("returns_units", none)).alias("delivered"),
        none.alias("bought"))
    bought = pos.distinct().groupBy("dc_id", F.col("activity_date").alias("day")).agg(
        none.alias("delivered"), F.sum(F.coalesce("units_purchased", none)).alias("bought"))
    common = span(sales, "sale_date", "s").crossJoin(span(pos, "activity_date", "p")).select(
        F.when(F.col("s_from").isNotNull() & F.col("p_from").isNotNull(), F.greatest("s_from", "p_from"))
        .alias("_from"), F.least("s_to", "p_to").alias("_to"))
    months = (delivered.union(bought).crossJoin(common).where("day between _from and _to")
              .groupBy("dc_id", F.trunc("day", "month").alias("month"))
              .agg(F.sum("delivered").alias("delivered_units"), F.sum("bought").alias("bought_units")))
    return months.withColumn("sell_out_share", F.when(
        F.col("delivered_units") > 0, F.col("bought_units").cast("double") / F.col("delivered_units")))


def promo_overlap(promos: DataFrame, regions: DataFrame, channels: DataFrame, brands: DataFrame) -> DataFrame:
    """Live promotions per region, day, channel and brand, where there is one.

    Starts and ends become +1 and -1 events per label triple; a running sum
    gives stretches of days with an equal count, and only those are spread over
    days and, for the wildcard, over all labels.
    """
    labels = ["region", "target_channel", "target_brand"]
    live = (promos.where("end_date >= start_date")
            .select("promo_id", "start_date", "end_date", *labels).distinct())
    events = live.select(*labels, F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("step")))))
    order = Window.partitionBy(*labels).orderBy("day")
    stretches = (events.groupBy(*labels, "day").agg(F.sum("step").alias("step"))
                 .select(*labels, "day", F.sum("step").over(order).alias("n"),
                         F.lead("day").over(order).alias("next")).where("n > 0"))
    found = stretches.select(*labels, "n", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"))
    for label, table, name in zip(labels, (regions, channels, brands), ("region", "channel", "brand"), strict=True):
        names = table.where(F.col(name).isNotNull()).select(F.col(name).alias(f"_{name}"))
        reach = names.select(F.col(f"_{name}").alias(label), f"_{name}").union(
            names.select(F.lit(WILDCARD).alias(label), f"_{name}")).distinct()
        found = found.join(reach, label).drop(label)
    return (found.groupBy(F.col("_region").alias("region"), "day", F.col("_channel").alias("channel"),
                          F.col("_brand").alias("brand")).agg(F.sum("n").alias("live_promos")))


def run_brand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_distribution(read_table(spark, data_dir, "pos_activity"),
                              read_table(spark, data_dir, "brand_catalog"))


def run_purchase_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_cube(read_table(spark, data_dir, "pos_activity"))


def run_sell_in_sell_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return sell_in_sell_out(read_table(spark, data_dir, "daily_sales"),
                            read_table(spark, data_dir, "pos_activity"))


def run_promo_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_overlap(*[read_table(spark, data_dir, t) for t in
                           ("trade_promos", "sales_regions", "sales_channels", "brand_catalog")])


# --- the same results as DuckDB SQL -----------------------------------------------------------

BRAND_DISTRIBUTION_SQL = r"""
WITH p AS (SELECT region, CAST(date_trunc('month', activity_date) AS DATE) AS month, pos_id,
                  lower(trim(brand, E' \t\n\r')) AS k, CAST(ticket_value_cop AS DECIMAL(38,4)) AS v FROM pos_activity),
o AS (SELECT region, month, pos_id, sum(v) AS v, list(DISTINCT k) AS ks FROM p GROUP BY ALL),
b AS (SELECT DISTINCT brand FROM brand_catalog WHERE brand IS NOT NULL)
SELECT region, month, brand, count(pos_id) AS active_outlets,
       count(pos_id) FILTER (WHERE bought) AS buying_outlets,
       count(pos_id) FILTER (WHERE bought) / count(pos_id) AS numeric_distribution,
       CAST(coalesce(sum(v) FILTER (WHERE bought), 0) AS DOUBLE) / nullif(CAST(sum(v) AS DOUBLE), 0) AS weighted_distribution
FROM (SELECT o.*, b.brand, coalesce(list_contains(ks, lower(trim(b.brand, E' \t\n\r'))), false) AS bought FROM o, b)
GROUP BY ALL
"""

PURCHASE_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS level,
       region, channel, category, month, count(*) AS pos_rows, count(DISTINCT pos_id) AS outlets,
       CAST(sum(units_purchased) AS BIGINT) AS units,
       CAST(sum(CAST(ticket_value_cop AS DECIMAL(38,4))) AS DOUBLE) AS ticket_cop
FROM (SELECT *, CAST(date_trunc('month', activity_date) AS DATE) AS month FROM pos_activity)
GROUP BY CUBE (region, channel, category, month)
"""

SELL_IN_SELL_OUT_SQL = """
WITH b AS (SELECT greatest((SELECT min(sale_date) FROM daily_sales), (SELECT min(activity_date) FROM pos_activity)) AS lo,
                  least((SELECT max(sale_date) FROM daily_sales), (SELECT max(activity_date) FROM pos_activity)) AS hi),
r AS (SELECT dc_id, sale_date AS day, units_sold - returns_units AS d, 0 AS p FROM (SELECT DISTINCT * FROM daily_sales)
      UNION ALL
      SELECT dc_id, activity_date, 0, units_purchased FROM (SELECT DISTINCT * FROM pos_activity))
SELECT dc_id, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS delivered_units, CAST(coalesce(sum(p), 0) AS BIGINT) AS bought_units,
       CASE WHEN sum(d) > 0 THEN CAST(sum(p) AS DOUBLE) / sum(d) END AS sell_out_share
FROM r, b WHERE day BETWEEN lo AND hi GROUP BY ALL
"""

PROMO_OVERLAP_SQL = """
SELECT r.region, CAST(d.day AS DATE) AS day, c.channel, b.brand, count(DISTINCT t.promo_id) AS live_promos
FROM trade_promos t
JOIN (SELECT DISTINCT region FROM sales_regions) r ON t.region IN (r.region, 'ALL')
JOIN (SELECT DISTINCT channel FROM sales_channels) c ON t.target_channel IN (c.channel, 'ALL')
JOIN (SELECT DISTINCT brand FROM brand_catalog) b ON t.target_brand IN (b.brand, 'ALL'),
LATERAL (SELECT unnest(generate_series(t.start_date, t.end_date, INTERVAL 1 DAY)) AS day) d
GROUP BY ALL
"""
