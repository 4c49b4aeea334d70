"""A center holding a third of all rows: results stay exact when adaptive
execution splits its partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from bodega.operators import regional
from bodega.plans import audits
from bodega.sources.tables import read_table
from compare import scale_dir

SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _hot(spark):
    d = scale_dir("sf0.01")
    sales = read_table(spark, d, "daily_sales")
    hot_id = sales.groupBy("dc_id").count().orderBy(F.desc("count"), "dc_id").first()["dc_id"]
    # Eight more copies of every row of the busiest center.
    hot = (sales.where(F.col("dc_id") == hot_id)
                .select("*", F.explode(F.sequence(F.lit(1), F.lit(8))).alias("_c")).drop("_c"))
    return sales.unionByName(hot), read_table(spark, d, "dist_centers"), hot_id


def _with(spark, settings, fn):
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return fn()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_member_rows_and_rollup_are_exact_under_skew_splitting(spark):
    sales, centers, hot_id = _hot(spark)
    share = sales.where(F.col("dc_id") == hot_id).count() / sales.count()
    assert share > 1 / 3
    plain_members = sorted(map(tuple, regional.member_rows(sales, centers).collect()))
    plain_rollup = sorted(map(tuple, regional.rollup_daily(sales, centers).collect()))
    split_members = _with(spark, SKEW_SETTINGS,
                          lambda: sorted(map(tuple, regional.member_rows(sales, centers).collect())))
    split_rollup = _with(spark, SKEW_SETTINGS,
                         lambda: sorted(map(tuple, regional.rollup_daily(sales, centers).collect())))
    assert plain_members == split_members
    assert plain_rollup == split_rollup


def test_audit_counts_are_exact_under_skew_splitting(spark):
    sales, _, hot_id = _hot(spark)
    plain = sorted(map(tuple, audits.audit_daily_sales(sales).collect()))
    split = _with(spark, SKEW_SETTINGS, lambda: sorted(map(tuple, audits.audit_daily_sales(sales).collect())))
    assert plain == split
    repeated = {r.dc_id: r.violations for r in audits.audit_daily_sales(sales).collect() if r.rule == "repeated_row"}
    assert repeated[hot_id] >= 8 * sales.where(F.col("dc_id") == hot_id).count() // 9 - 1
