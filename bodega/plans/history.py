"""Jobs over change feeds: the history of each center, lookups as of a moment
and the refresh of published tables after late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.functions.exprs import average_ticket, broadcast_if_small
from bodega.operators import regional
from bodega.plans.kpis import KPI_COLUMNS, regional_daily_kpis
from bodega.sources.releases import publish_months, publish_together
from bodega.sources.tables import read_table

CENTER_STATE = ["region", "dc_type", "dock_count", "monthly_capacity_units"]
SECONDS_PER_WEEK = 7 * 86400


# --- versions of each center ------------------------------------------------------------------

def effective_changes(changes: DataFrame) -> DataFrame:
    """The change that counts at each moment of a center: the one with the greatest ``change_id``."""
    rest = [c for c in changes.columns if c not in ("dc_id", "changed_at")]
    last = F.max_by(F.struct(*rest), "change_id")
    return changes.groupBy("dc_id", "changed_at").agg(last.alias("_last")).select(
        "dc_id", "changed_at", "_last.*").select(changes.columns)


def center_versions(changes: DataFrame) -> DataFrame:
    """Every version of each center with the period in which it was valid.

    A version is an unbroken period, as long as possible, in which the center
    is open and its attributes stay the same.  The order and repetition of the
    changes make no difference.
    """
    state = F.when(F.col("op") != "delete", F.struct(*CENTER_STATE))
    turns = (effective_changes(changes).select("dc_id", F.col("changed_at").alias("valid_from"), state.alias("_state"))
             .withColumn("_before", F.lag("_state").over(Window.partitionBy("dc_id").orderBy("valid_from")))
             .where(~F.col("_state").eqNullSafe(F.col("_before"))))
    following = F.lead("valid_from").over(Window.partitionBy("dc_id").orderBy("valid_from"))
    return (turns.withColumn("valid_to", following).where("_state is not null")
            .select("dc_id", "_state.*", "valid_from", "valid_to"))


def update_center_history(spark: SparkSession, changes: DataFrame, namespace: str = "history",
                          start_anew: bool = False) -> DataFrame:
    """Bring the published ``center_history`` up to date with further ``changes``, late ones included.

    The effective changes are published beside the history, because a late
    change may bring back one that had no effect before.  Only centers named in
    ``changes`` are worked out again.  With ``start_anew`` earlier changes are
    forgotten.  Returns the history.
    """
    log, history = effective_changes(changes), None
    if not start_anew and spark.catalog.tableExists(f"{namespace}.center_history"):
        touched = log.select("dc_id").distinct()
        log = effective_changes(spark.table(f"{namespace}.effective_center_changes").unionByName(log))
        untouched = spark.table(f"{namespace}.center_history").join(touched, "dc_id", "left_anti")
        history = untouched.unionByName(center_versions(log.join(touched, "dc_id", "left_semi")))
    return publish_together(spark, {"effective_center_changes": log,
                                    "center_history": center_versions(log) if history is None else history},
                            namespace)["center_history"]


def region_as_of(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """``purchases`` with the region and type that their center had when they arrived.

    Versions are cut by week, within the weeks in which purchases arrived, so
    the join is on equal (center, week) and a purchase meets only the versions
    of its week.  The cut versions are broadcast after a check of their number;
    beyond that the join is shuffled, a large center spreads over its weeks and
    adaptive execution splits what is still too large.
    """
    week = F.floor(F.unix_timestamp("received_at") / SECONDS_PER_WEEK)
    first, last = purchases.agg(F.min(week), F.max(week)).first()
    begin = F.greatest(F.floor(F.unix_timestamp("valid_from") / SECONDS_PER_WEEK), F.lit(first))
    end = F.least(F.coalesce(F.floor(F.unix_timestamp("valid_to") / SECONDS_PER_WEEK), F.lit(last)), F.lit(last))
    cut = (versions.withColumns({"_begin": begin, "_end": end}).where("_begin <= _end")
           .select(F.col("dc_id").alias("_dc"), F.explode(F.sequence("_begin", "_end")).alias("_week"),
                   F.col("region").alias("center_region"), F.col("dc_type").alias("center_type"),
                   F.col("valid_from").alias("version_from"), F.col("valid_to").alias("_to")))
    valid = ((F.col("dc_id") == F.col("_dc")) & (week == F.col("_week"))
             & (F.col("version_from") <= F.col("received_at"))
             & (F.col("_to").isNull() | (F.col("_to") > F.col("received_at"))))
    return purchases.join(broadcast_if_small(cut, materialize=True), valid, "left").select(
        *purchases.columns, "center_region", "center_type", "version_from")


# --- late corrections to daily sales ----------------------------------------------------------

def last_corrections(changes: DataFrame) -> DataFrame:
    """The last change of each center and sale date."""
    rest = [c for c in changes.columns if c not in ("dc_id", "sale_date")]
    last = F.max_by(F.struct(*rest), F.struct("changed_at", "change_id"))
    return changes.groupBy("dc_id", "sale_date").agg(last.alias("_last")).select("dc_id", "sale_date", "_last.*")


def correct_sales(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """``sales`` with all rows of a corrected center-day replaced by its correction, or removed."""
    kept = sales.join(corrections, ["dc_id", "sale_date"], "left_anti").select(sales.columns)
    return kept.union(corrections.where("op <> 'delete'").select(sales.columns))


def refresh_regional_kpis(spark: SparkSession, published: DataFrame, corrected: DataFrame, corrections: DataFrame,
                          centers: DataFrame, regions: DataFrame, namespace: str = "refreshed") -> DataFrame:
    """Renew the region-days of the ``published`` KPI table that ``corrections`` touch.

    ``published`` is the table ``namespace.regional_daily_kpis``, laid out by
    month; only months with a renewed day are written, and only sales of
    renewed days are read.  Days that the corrected sales add or no longer
    reach are added or dropped.  Returns the whole table with ``is_refreshed``.
    """
    key = ["region", "kpi_date"]
    touched = (regional.group_members(centers).join(corrections.select("dc_id", "sale_date"), "dc_id")
               .select("region", F.col("sale_date").alias("kpi_date")).distinct())
    spine = regional.date_spine(regions.select("region"), *regional.date_bounds(corrected, "sale_date"), "kpi_date")
    kept = published.join(spine, key, "left_semi").join(touched, key, "left_anti")
    due = spine.join(kept, key, "left_anti")
    days = due.select(F.col("kpi_date").alias("sale_date")).distinct()
    totals = regional.rollup_daily(corrected.join(days, "sale_date", "left_semi"), centers).fillna(0)
    renewed = (regional.fill_gaps(due, totals.withColumnRenamed("sale_date", "kpi_date"), key)
               .join(regional.count_members(centers, regions), "region")
               .withColumn("avg_ticket_cop", average_ticket("total_revenue_cop", "total_orders")).select(KPI_COLUMNS))
    dropped = published.join(spine, key, "left_anti")
    months = due.select("kpi_date").union(dropped.select("kpi_date")).select(F.trunc("kpi_date", "month")).distinct()
    table = publish_months(spark, kept.select(KPI_COLUMNS).union(renewed), "regional_daily_kpis", "kpi_date", namespace,
                           [r[0] for r in months.collect()])
    flags = touched.withColumn("is_refreshed", F.lit(True))
    return table.join(flags, key, "left").select(*KPI_COLUMNS, F.coalesce("is_refreshed", F.lit(False))
                                                 .alias("is_refreshed"))


def correct_and_refresh(spark: SparkSession, sales: DataFrame, changes: DataFrame, centers: DataFrame,
                        regions: DataFrame, namespace: str = "refreshed") -> DataFrame:
    """Publish daily sales and their KPI table, apply late corrections to both and return the refreshed KPIs."""
    stored = publish_months(spark, sales, "daily_sales", "sale_date", namespace)
    published = publish_months(spark, regional_daily_kpis(centers, stored, regions).fillna(0), "regional_daily_kpis",
                               "kpi_date", namespace)
    corrections = last_corrections(changes)
    months = [r[0] for r in corrections.select(F.trunc("sale_date", "month")).distinct().collect()]
    corrected = publish_months(spark, correct_sales(stored, corrections), "daily_sales", "sale_date", namespace, months)
    return refresh_regional_kpis(spark, published, corrected, corrections, centers, regions, namespace)


# --- jobs over a folder of tables -------------------------------------------------------------

def run_build_center_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return update_center_history(spark, read_table(spark, data_dir, "center_changes"), start_anew=True)


def run_center_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_as_of(read_table(spark, data_dir, "pos_activity"),
                        center_versions(read_table(spark, data_dir, "center_changes")))


def run_refresh_regional_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return correct_and_refresh(spark, *[read_table(spark, data_dir, n) for n in (
        "daily_sales", "sales_changes", "dist_centers", "sales_regions")])


CENTER_HISTORY_SQL = """
WITH e AS (SELECT *, CASE WHEN op <> 'delete' THEN {'a': region, 'b': dc_type, 'c': dock_count, 'd': monthly_capacity_units}
                     END AS state
           FROM center_changes
           QUALIFY row_number() OVER (PARTITION BY dc_id, changed_at ORDER BY change_id DESC) = 1),
l AS (SELECT *, lag(state) OVER (PARTITION BY dc_id ORDER BY changed_at) AS earlier FROM e),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY dc_id ORDER BY changed_at) AS valid_to
      FROM l WHERE state IS DISTINCT FROM earlier)
SELECT dc_id, region, dc_type, dock_count, monthly_capacity_units, changed_at AS valid_from, valid_to
FROM v WHERE state IS NOT NULL
"""

CENTER_REGION_AS_OF_SQL = f"""
SELECT p.*, h.region AS center_region, h.dc_type AS center_type, h.valid_from AS version_from
FROM pos_activity p LEFT JOIN ({CENTER_HISTORY_SQL}) h
  ON h.dc_id = p.dc_id AND h.valid_from <= p.received_at AND (h.valid_to IS NULL OR h.valid_to > p.received_at)
"""
