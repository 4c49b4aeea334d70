"""Center versions, lookups as of a moment and the refresh after corrections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bodega.plans import history, kpis
from bodega.sources import releases
from bodega.sources.tables import read_table
from compare import assert_same_rows, duck, scale_dir


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(history.run_build_center_history, history.CENTER_HISTORY_SQL),
                                     (history.run_center_region_as_of, history.CENTER_REGION_AS_OF_SQL)])
def test_matches_duckdb_sql(spark, scale, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck(d).execute(sql).df())


def test_changes_in_portions_and_any_order_give_the_same_history(spark):
    changes = read_table(spark, scale_dir("sf0.01"), "center_changes")
    part = F.pmod(F.xxhash64("change_id"), F.lit(3))
    for n, i in enumerate((2, 0, 1, 0)):
        got = history.update_center_history(spark, changes.where(part == i), "portions", start_anew=n == 0)
    assert same(got, history.center_versions(changes))


def test_a_late_change_revives_one_that_had_no_effect(spark):
    def change(no, day, region):
        return f"C{no}", dt.datetime(2024, 1, day), "A", "upsert", region, "Plant", 5, 1

    schema = read_table(spark, scale_dir("odd"), "center_changes").schema
    first = spark.createDataFrame([change(1, 1, "North"), change(2, 9, "North")], schema)
    assert history.update_center_history(spark, first, "late", start_anew=True).count() == 1
    got = history.update_center_history(spark, spark.createDataFrame([change(3, 5, "South")], schema), "late")
    assert [(r.region, r.valid_from.day) for r in got.orderBy("valid_from").collect()] == [
        ("North", 1), ("South", 5), ("North", 9)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_kpis_equal_a_full_rebuild(spark, scale):
    names = ("daily_sales", "sales_changes", "dist_centers", "sales_regions")
    sales, changes, centers, regions = [read_table(spark, scale_dir(scale), n) for n in names]
    got = history.correct_and_refresh(spark, sales, changes, centers, regions, f"refresh_{scale[:2]}")
    corrections = history.last_corrections(changes)
    corrected = history.correct_sales(sales, corrections)
    rebuilt = kpis.regional_daily_kpis(centers, corrected, regions).fillna(0)
    assert same(got.drop("is_refreshed"), rebuilt)
    assert same(spark.table(f"refresh_{scale[:2]}.daily_sales"), corrected)
    again = history.refresh_regional_kpis(spark, spark.table(f"refresh_{scale[:2]}.regional_daily_kpis"), corrected,
                                          corrections, centers, regions, f"refresh_{scale[:2]}")
    assert same(again.drop("is_refreshed"), rebuilt)
    named = {(r.region, r.sale_date) for r in centers.join(changes, "dc_id").select(
        centers.region, "sale_date").where(centers.region.isNotNull()).distinct().collect()}
    dates = {r[0] for r in rebuilt.select("kpi_date").distinct().collect()}
    known = {r[0] for r in regions.select("region").collect()}
    assert {(r.region, r.kpi_date) for r in got.where("is_refreshed").collect()} == {
        (g, d) for g, d in named if d in dates and g in known}


def test_corrections_that_move_the_date_range(spark):
    sales = read_table(spark, scale_dir("sf0.01"), "daily_sales")
    schema = read_table(spark, scale_dir("sf0.01"), "sales_changes").schema
    centers, regions = [read_table(spark, scale_dir("sf0.01"), n) for n in ("dist_centers", "sales_regions")]
    one = centers.where("region is not null").first().dc_id
    late = dt.date(2025, 9, 2)
    rows = [("C1", dt.datetime(2025, 9, 3), "upsert", late, one, 3, 0, 30, 300.0, 0.0, 0.0, None, None)]
    small = sales.where("sale_date >= '2025-05-01'")
    got = history.correct_and_refresh(spark, small, spark.createDataFrame(rows, schema), centers, regions, "moved")
    assert got.agg(F.max("kpi_date")).first()[0] == late
    untouched = releases.month_folders(spark, "regional_daily_kpis", "moved")
    assert len({f.rsplit("/", 1)[0] for f in untouched.values()}) == 2
