"""Regional margin and center service level against DuckDB SQL."""

from __future__ import annotations

import pytest

from bodega.plans import performance
from compare import assert_same_rows, duck, scale_dir

CASES = [
    ("regional_gross_margin", performance.run_regional_gross_margin, performance.REGIONAL_GROSS_MARGIN_SQL),
    ("center_service_level", performance.run_center_service_level, performance.CENTER_SERVICE_LEVEL_SQL),
    ("center_capacity_use", performance.run_center_capacity_use, performance.CENTER_CAPACITY_USE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, scale, name, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck(d).execute(sql).df(), rel=1e-9)
