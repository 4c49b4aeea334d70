"""Typed loading, conforming and publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bodega.plans import ingest
from bodega.sources import tables
from compare import assert_same_rows, duck, scale_dir


@pytest.mark.parametrize("name,job,sql", [
    ("table_row_counts", ingest.run_table_row_counts, ingest.TABLE_ROW_COUNTS_SQL),
    ("load_raw_tables", ingest.run_load_raw_tables, ingest.LOAD_RAW_TABLES_SQL),
    ("conform_schema", ingest.run_conform_schema, ingest.CONFORM_SCHEMA_SQL),
    ("publish_table", ingest.run_publish_table, ingest.PUBLISH_TABLE_SQL),
])
def test_matches_duckdb_sql(spark, name, job, sql):
    d = scale_dir("odd")
    assert_same_rows(job(spark, d), duck(d).execute(sql).df())


def test_conform_turns_nan_into_null_and_casts(spark):
    raw = spark.createDataFrame([(1, float("nan"), "x", 5)], "a int, b double, c string, extra int")
    schema = tables._schema(("c", tables.S), ("a", tables.L), ("b", tables.D))
    row = tables.conform_schema(raw, schema).collect()[0]
    assert (row.c, row.a, row.b) == ("x", 1, None)
    assert tables.conform_schema(raw, schema).columns == ["c", "a", "b"]


def test_conform_fails_on_missing_or_uncastable_columns(spark):
    raw = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(ValueError, match="missing"):
        tables.conform_schema(raw, tables._schema(("z", tables.L)))
    with pytest.raises(ValueError, match="cannot be cast"):
        tables.conform_schema(raw, tables._schema(("a", tables.L)))


def test_publishing_twice_leaves_one_copy(spark):
    d = scale_dir("sf0.01")
    promos = tables.read_table(spark, d, "trade_promos")
    tables.publish_table(spark, promos, "promos_twice", "pub_test")
    again = tables.publish_table(spark, promos, "promos_twice", "pub_test")
    assert again.count() == promos.count()
    assert again.exceptAll(promos).count() == 0
    # A catalog that forgot the table (a new session) still allows publishing.
    spark.sql("DROP TABLE pub_test.promos_twice")
    third = tables.publish_table(spark, promos, "promos_twice", "pub_test")
    assert third.count() == promos.count()


def test_row_reference_is_stable_and_unique(spark):
    d = scale_dir("odd")
    a = tables.read_table(spark, d, "pos_activity", row_ref=True)
    assert a.select(tables.ROW_REF).distinct().count() == a.count()
    b = a.repartition(9).where(F.col("units_purchased") < 0).select(tables.ROW_REF, "pos_id")
    c = a.where(F.col("units_purchased") < 0).select(tables.ROW_REF, "pos_id")
    assert sorted(map(tuple, b.collect())) == sorted(map(tuple, c.collect()))
