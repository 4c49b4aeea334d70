"""Keyed draws and generated tables: bounds, shares, means and independence
from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bodega.functions import draws
from bodega.plans import generation
from bodega.sources.tables import read_table
from compare import scale_dir


def _share_ok(hits: int, n: int, p: float) -> bool:
    return abs(hits / n - p) <= 3 * math.sqrt(p * (1 - p) / n)


def test_draws_do_not_depend_on_partitioning(spark):
    base = spark.range(20_000).withColumnRenamed("id", "k")
    cols = [draws.uniform(1, "u", ["k"]).alias("u"), draws.normal(1, "z", ["k"]).alias("z"),
            draws.uniform_int(1, "i", ["k"], 3, 9).alias("i"),
            draws.weighted_choice(1, "c", ["k"], ["a", "b", "c"], [0.2, 0.3, 0.5]).alias("c")]
    one = base.coalesce(1).select("k", *cols).collect()
    many = base.repartition(17).select("k", *cols).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    u = [r.u for r in one]
    assert 0 < min(u) and max(u) < 1 and abs(sum(u) / len(u) - 0.5) < 3 * math.sqrt(1 / 12 / len(u))
    assert {r.i for r in one} == set(range(3, 9))
    assert _share_ok(sum(r.c == "c" for r in one), len(one), 0.5)


def test_null_keys_are_told_apart(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    a, b = [r[0] for r in df.select(draws.key_hash(1, "s", ["x", "y"])).collect()]
    assert a != b


def test_draw_jobs_over_given_tables(spark):
    d = scale_dir("sf0.1")
    m = generation.run_add_random_measures(spark, d).collect()
    assert all(0 <= r.draw_int <= 10219 and 0.70 <= r.draw_normal <= 1.0 for r in m)
    dates = generation.run_add_random_dates(spark, d).collect()
    assert all(5 <= (r.drawn_end - r.drawn_start).days <= 39 for r in dates)
    box = generation.run_add_conditional_draw(spark, d).collect()
    regions = {r.region: r for r in read_table(spark, d, "sales_regions").collect()}
    assert all(regions[r.region].lat_min <= r.latitude <= regions[r.region].lat_max for r in box)
    budgets = generation.run_add_optional_measure(spark, d).collect()
    assert all(r.drawn_budget_cop is None or 2e7 <= r.drawn_budget_cop <= 9e8 for r in budgets)


def test_noisy_mapping_keeps_the_source_at_its_rate(spark):
    from bodega.operators import synthesis
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("k"), F.lit("Korvo").alias("brand"))
    out = synthesis.add_noisy_mapping(rows, ["k"], "brand", 0.8, "ALL", "target", seed=4).collect()
    assert {r.target for r in out} == {"Korvo", "ALL"}
    assert _share_ok(sum(r.target == "Korvo" for r in out), len(out), 0.8)
