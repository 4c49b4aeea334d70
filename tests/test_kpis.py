"""Regional KPI jobs against DuckDB SQL at two scales."""

from __future__ import annotations

import pytest

from bodega.plans import kpis, outlets
from compare import assert_same_rows, duck, scale_dir

CASES = [
    ("regional_daily_kpis", kpis.run_regional_daily_kpis, kpis.REGIONAL_DAILY_KPIS_SQL),
    ("region_date_spine", kpis.run_region_date_spine, kpis.REGION_DATE_SPINE_SQL),
    ("centers_per_region", kpis.run_centers_per_region, kpis.CENTERS_PER_REGION_SQL),
    ("daily_sales_rollup", kpis.run_daily_sales_rollup, kpis.DAILY_SALES_ROLLUP_SQL),
    ("region_member_sales", kpis.run_region_member_sales, kpis.REGION_MEMBER_SALES_SQL),
    ("average_ticket", kpis.run_average_ticket, kpis.AVERAGE_TICKET_SQL),
    ("yoy_growth", kpis.run_yoy_growth, kpis.YOY_GROWTH_SQL),
    ("regional_fill_rate", kpis.run_regional_fill_rate, kpis.REGIONAL_FILL_RATE_SQL),
    ("regional_daily_kpis_computed", kpis.run_regional_daily_kpis_computed,
     kpis.REGIONAL_DAILY_KPIS_COMPUTED_SQL),
    ("outlet_activity", outlets.run_outlet_activity, outlets.OUTLET_ACTIVITY_SQL),
    ("outlet_churn", outlets.run_outlet_churn, outlets.OUTLET_CHURN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, scale, name, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck(d).execute(sql).df())


def test_approximate_outlets_within_five_percent(spark):
    from pyspark.sql import functions as F

    from bodega.operators import metrics
    from bodega.sources.tables import read_table
    pos = read_table(spark, scale_dir("sf0.1"), "pos_activity")
    exact = metrics.outlet_activity(pos).select("region", "activity_date", "active_pos")
    approx = metrics.approx_outlets(pos)
    j = exact.join(approx, ["region", "activity_date"])
    assert j.count() == exact.count() == approx.count()
    worst = j.select(F.max(F.abs(F.col("approx_active_pos") - F.col("active_pos")) / F.col("active_pos"))).first()[0]
    assert worst <= 0.05


def test_approximate_ticket_quantiles_within_one_percent_of_rank(spark):
    import bisect

    from bodega.operators import metrics
    from bodega.sources.tables import read_table
    pos = read_table(spark, scale_dir("sf0.1"), "pos_activity")
    values = {}
    for r in pos.select("channel", "ticket_value_cop").collect():
        values.setdefault(r.channel, []).append(r.ticket_value_cop)
    for row in metrics.approx_quantiles(pos).collect():
        v = sorted(values[row.channel])
        n = len(v)
        assert row.pos_rows == n
        for q, got in ((0.5, row.p50_ticket_cop), (0.9, row.p90_ticket_cop)):
            lo, hi = bisect.bisect_left(v, got) + 1, bisect.bisect_right(v, got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
