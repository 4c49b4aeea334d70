"""Publishing by month and together, the curated model and text records."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from bodega.plans import warehouse
from bodega.sources import releases, tables
from compare import assert_same_rows, duck, scale_dir

MARCH, APRIL = dt.date(2024, 3, 1), dt.date(2024, 4, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (warehouse.run_publish_monthly_facts, warehouse.PUBLISH_MONTHLY_FACTS_SQL),
    (warehouse.run_build_curated_model, warehouse.BUILD_CURATED_MODEL_SQL)])
def test_matches_duckdb_sql(spark, scale, job, sql):
    d = scale_dir(scale)
    for _ in range(2):  # a rerun gives the same
        assert_same_rows(job(spark, d), duck(d).execute(sql).df())


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_one_month_is_replaced_and_all_others_keep_their_files(spark):
    sales = tables.read_table(spark, scale_dir("sf0.01"), "daily_sales")
    assert same(releases.publish_months(spark, sales, "sales", "sale_date", "months"), sales)
    before = releases.month_folders(spark, "sales", "months")
    assert releases.NO_MONTH in before
    changed = sales.withColumn("units_sold", F.col("units_sold") + 1)
    got = releases.publish_months(spark, changed, "sales", "sale_date", "months", [dt.date(2024, 3, 17)])
    in_march = F.coalesce(F.trunc("sale_date", "month") == F.lit(MARCH), F.lit(False))
    assert same(got, sales.where(~in_march).union(changed.where(in_march)))
    after = releases.month_folders(spark, "sales", "months")
    assert {m for m in before if before[m] != after[m]} == {"2024-03-01"}
    assert same(releases.read_month(spark, "sales", MARCH, "months"), changed.where(in_march))
    got = releases.publish_months(spark, sales.limit(0), "sales", "sale_date", "months", [APRIL, None])
    assert got.where("sale_date is null or trunc(sale_date, 'month') = '2024-04-01'").isEmpty()


def test_an_interrupted_replacement_changes_nothing(spark):
    sales = tables.read_table(spark, scale_dir("odd"), "daily_sales")
    releases.publish_months(spark, sales, "sales", "sale_date", "stopped")
    broken = sales.withColumn("units_sold", F.raise_error(F.lit("stopped on purpose")).cast("long"))
    with pytest.raises(Exception, match="stopped on purpose"):
        releases.publish_months(spark, broken, "sales", "sale_date", "stopped", [MARCH])
    assert same(spark.table("stopped.sales"), sales)


def test_tables_published_together_change_together(spark):
    first = {"a": spark.range(3), "b": spark.range(30, 33)}
    releases.publish_together(spark, first, "pair")
    failing = {"a": spark.range(9), "b": spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))}
    with pytest.raises(Exception, match="stop"):
        releases.publish_together(spark, failing, "pair")
    assert same(spark.table("pair.a"), first["a"]) and same(spark.table("pair.b"), first["b"])
    releases.publish_together(spark, {"a": spark.range(9), "b": spark.range(1)}, "pair")
    assert [spark.table(f"pair.{t}").count() for t in "ab"] == [9, 1]


def test_readers_never_miss_a_table_that_is_published_again(spark):
    tables.publish_table(spark, spark.range(100), "polled", "polling")
    seen, stop = set(), threading.Event()

    def poll():
        while not stop.is_set():
            try:
                seen.add(spark.table("polling.polled").count())
            except Exception as error:
                seen.add(str(error)[:200])

    reader = threading.Thread(target=poll)
    reader.start()
    for size in (200, 100, 200, 100):
        tables.publish_table(spark, spark.range(size), "polled", "polling", keep_versions=3)
    stop.set()
    reader.join()
    assert seen <= {100, 200}
    assert len(tables._written["polling.polled"]) == 3


def test_rejected_rows_name_every_broken_rule(spark):
    centers = spark.createDataFrame([("A",)], "dc_id string")
    day = dt.date(2024, 1, 1)
    rows = [(day, "A", 5.0, 1, 0.5), (day, "A", 5.0, 1, 0.5), (None, "Z", -1.0, 1, 2.0), (day, "A", 0.0, 3, None),
            (day, "A", None, None, None)]
    sales = spark.createDataFrame(rows, "sale_date date, dc_id string, revenue_cop double, units_sold long, "
                                        "fill_rate_pct double")
    got = sorted(tuple(r.rules) for r in warehouse.check_sales(sales, centers).collect())
    assert got == [(), (), ("date_missing", "revenue_negative", "fill_rate_range", "center_unknown"),
                   ("revenue_zero_with_units",)]


def test_kept_purchases_take_the_catalog_spelling(spark):
    d = scale_dir("sf0.01")
    warehouse.run_build_curated_model(spark, d)
    kept = {r.brand for r in spark.table("curated.pos_activity").select("brand").distinct().collect()}
    assert kept <= {r.brand for r in tables.read_table(spark, d, "brand_catalog").collect()}
    assert spark.table("curated.rejected_pos_activity").where("size(rules) = 0").isEmpty()


def test_text_records_are_typed_or_set_aside(spark):
    """Texts made up for this test, most of them broken on purpose."""
    schema = tables._schema(("s", tables.S), ("n", tables.L), ("x", tables.D), ("b", tables.B), ("d", tables.DT),
                            ("t", tables.TS))
    good = [(" Keep ", " 12 ", "1e3", " TRUE", "2024-02-29", "2024-01-01 10:00:00.000001"),
            (None, "", "NaN", " ", None, "2024-01-01T10:00:00+02:00"), ("", "NaN", "-.5", "false", "", "")]
    bad = [("a", "1.5", "1f", "yes", "2024-02-30", "2024-01-01"), ("b", "99999999999999999999", "1", None, "2024", None)]
    records = spark.createDataFrame(good + bad, "s string, n string, x string, b string, d string, t string")
    typed = warehouse.load_text_records(spark, records, schema, "made_up", "texts").collect()
    assert set(map(tuple, typed)) == {
        (" Keep ", 12, 1000.0, True, dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 10, 0, 0, 1)),
        (None, None, None, None, None, dt.datetime(2024, 1, 1, 8)), ("", None, -0.5, False, None, None)}
    aside = {r.s: r for r in spark.table("texts.unreadable_made_up").collect()}
    assert aside["a"].unreadable == ["n", "x", "b", "d", "t"] and aside["a"].d == "2024-02-30"
    assert aside["b"].unreadable == ["n", "d"]
