"""Outlet segments: exact measures, close groups and odd tables."""

from __future__ import annotations

import numpy as np
import pytest

from bodega.operators.segments import add_segments
from bodega.plans import outlets
from bodega.sources.tables import read_table
from compare import assert_same_rows, duck, scale_dir

MEASURES_SQL = """
WITH p AS (SELECT DISTINCT * FROM pos_activity)
SELECT pos_id, date_diff('day', max(activity_date), (SELECT max(activity_date) FROM p)) AS recency_days,
       count(DISTINCT activity_date) AS purchase_days,
       CAST(sum(CAST(ticket_value_cop AS DECIMAL(38,4))) AS DOUBLE) AS ticket_cop
FROM p GROUP BY pos_id
"""


@pytest.mark.parametrize("scale,k", [("sf0.01", 4), ("odd", 4), ("sf0.01", 7)])
def test_outlets_are_in_the_nearest_segment(spark, scale, k):
    got = outlets.run_outlet_segments(spark, scale_dir(scale), k)
    assert_same_rows(got.drop("segment"), duck(scale_dir(scale)).execute(MEASURES_SQL).df())
    rows = got.toPandas()
    assert sorted(rows.segment.unique()) == list(range(k))
    values = rows[outlets.RECENCY_FREQUENCY_VALUE].to_numpy(float)
    values = (values - values.mean(0)) / np.where(values.std(0) > 0, values.std(0), 1)
    means = np.array([values[rows.segment == s].mean(0) for s in range(k)])
    nearest = ((values[:, None] - means) ** 2).sum(2).argmin(1)
    assert (nearest != rows.segment).mean() <= 0.01
    assert rows.groupby("segment").ticket_cop.mean().is_monotonic_decreasing
    assert rows.groupby(outlets.RECENCY_FREQUENCY_VALUE).segment.nunique().max() == 1


def test_few_different_rows_get_a_segment_each(spark):
    rows = spark.createDataFrame([(i, float(i % 3), 1.0) for i in range(30)], "id long, a double, b double")
    got = add_segments(rows, ["a", "b"], "id", 5).collect()
    assert len({r.segment for r in got}) == 3 and len({(r.a, r.segment) for r in got}) == 3
    assert add_segments(rows.limit(0), ["a", "b"], "id", 5).count() == 0


def test_measures_shuffle_purchases_once(spark):
    purchases = read_table(spark, scale_dir("odd"), "pos_activity")
    plan = outlets.outlet_measures(purchases)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
