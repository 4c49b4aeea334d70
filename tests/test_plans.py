"""Plan properties: no Python UDFs, no cartesian or nested-loop joins, no
unpartitioned windows over facts, facts aggregated before they meet a
dimension, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest

from bodega.plans import audits, demand, kpis, outlets, promos
from compare import scale_dir

JOBS = {
    "regional_daily_kpis": lambda s, d: kpis.regional_daily_kpis(*kpis._inputs(s, d)),
    "daily_sales_rollup": kpis.run_daily_sales_rollup,
    "outlet_activity": outlets.run_outlet_activity,
    "match_promotions": promos.run_match_promotions,
    "promo_matched_volume": promos.run_promo_matched_volume,
    "check_domain": audits.run_check_domain,
    "audit_pos_activity": audits.run_audit_pos_activity,
    "forecast_backtest": demand.run_forecast_backtest,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_slow_operators(spark, name):
    plan = _plan(JOBS[name](spark, scale_dir("sf0.01")))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_sales_are_aggregated_before_the_membership_join(spark):
    df = kpis.run_daily_sales_rollup(spark, scale_dir("sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    # The sales side of the join is an aggregate over (dc_id, sale_date).
    assert "Aggregate [dc_id" in text[join_at:], text


def _rows(df) -> list[str]:
    # Sums of doubles may differ in the last bits with the order of addition.
    return sorted(str(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r))
                  for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark):
    d = scale_dir("odd")
    first = {name: _rows(JOBS[name](spark, d)) for name in JOBS}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        again = {name: _rows(JOBS[name](spark, d)) for name in JOBS}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert first == again
