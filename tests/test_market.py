"""Market and governance reports against DuckDB SQL and by their laws."""

from __future__ import annotations

import pytest

from bodega.plans import market
from bodega.sources.tables import read_table
from compare import  scale_dir


def test_purchases_are_not_multiplied_by_the_subsets_of_the_cube(spark):
    """Only rows that are already summed per combination may be copied for each subset."""
    plan = market.run_purchase_cube(spark, scale_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    copied = plan[plan.index("Expand"):].splitlines()[:3]
    assert "pos_id" not in copied[0] and any("Aggregate [region" in line for line in copied[1:]), plan
