"""Center keys, prefixes, last-wins lookups, picks and parent sampling."""

from __future__ import annotations

import collections

import pytest

from bodega.operators import  synthesis
from bodega.plans import centers
from compare import assert_same_rows, duck, scale_dir

CASES = [
    ("valid_center_keys", centers.run_valid_center_keys, centers.VALID_CENTER_KEYS_SQL),
    ("head_fraction_centers", centers.run_head_fraction_centers, centers.HEAD_FRACTION_CENTERS_SQL),
    ("lookup_last_wins", centers.run_lookup_last_wins, centers.LOOKUP_LAST_WINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, scale, name, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck(d).execute(sql).df())


def test_parent_sampling_is_uniform(spark):
    k = 7
    parents = spark.createDataFrame([(f"P{i}", i + 1) for i in range(k)], "dc_id string, rank long")
    n = 100 * k * 10
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    got = synthesis.sample_foreign_keys(rows, parents, "dc_id", k, seed=5)
    counts = collections.Counter(r.dc_id for r in got.collect())
    assert set(counts) == {f"P{i}" for i in range(k)}
    sd = (n * (1 / k) * (1 - 1 / k)) ** 0.5
    assert all(abs(c - n / k) < 4 * sd for c in counts.values())
