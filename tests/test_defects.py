"""Defect planting laws and the full round trip."""

from __future__ import annotations

from pyspark.sql import functions as F
from bodega.plans import injections
from bodega.sources.tables import ROW_REF, read_table
from compare import scale_dir


def _diff_codes(before, after, col):
    j = before.alias("a").join(after.alias("b"), "dc_code")
    return j.where(~F.col(f"a.{col}").eqNullSafe(F.col(f"b.{col}"))).count()


def test_orphan_keys_are_new_distinct_and_absent(spark):
    d = scale_dir("sf0.01")
    after = injections.run_inject_orphan_keys(spark, d)
    new = {r.dc_id for r in after.where(F.col("dc_id").startswith("DC-ZZ-9")).collect()}
    assert new == {f"DC-ZZ-9{i:03d}" for i in range(80)}
    known = {r.dc_id for r in read_table(spark, d, "dist_centers").collect()}
    assert not new & known
    assert after.count() == read_table(spark, d, "pos_activity").count()
