"""Hand-built edge cases for the regional KPI operators."""

from __future__ import annotations

import datetime as dt

from bodega.functions.exprs import average_ticket
from bodega.operators import regional
from bodega.plans import kpis

D = dt.date
SALES = ("sale_date date, dc_id string, orders_delivered bigint, orders_cancelled bigint, "
         "units_sold bigint, revenue_cop double, discount_cop double, cogs_cop double, "
         "fill_rate_pct double, returns_units bigint")
CENTERS = "dc_id string, region string"


def _sale(spark, rows):
    full = [(d, dc, o, 0, u, r, 0.0, 0.0, 0.9, 0) for d, dc, o, u, r in rows]
    return spark.createDataFrame(full, SALES)


def _kpis(spark, centers, sales, regions):
    c = spark.createDataFrame(centers, CENTERS)
    r = spark.createDataFrame([(x,) for x in regions], "region string")
    return {(row["region"], row["kpi_date"]): row
            for row in kpis.regional_daily_kpis(c, _sale(spark, sales), r).collect()}


def test_repeated_pair_counts_once_but_both_rows_count_as_centers(spark):
    got = _kpis(spark, [("A", "North"), ("A", "North")], [(D(2024, 1, 1), "A", 3, 30, 100.0)], ["North"])
    row = got[("North", D(2024, 1, 1))]
    assert (row.total_orders, row.total_dcs, row.is_filled) == (3, 2, False)


def test_center_in_two_regions_counts_in_both(spark):
    got = _kpis(spark, [("A", "North"), ("A", "South")], [(D(2024, 1, 1), "A", 3, 30, 100.0)],
                ["North", "South"])
    assert got[("North", D(2024, 1, 1))].total_orders == 3
    assert got[("South", D(2024, 1, 1))].total_orders == 3


def test_null_region_row_keeps_key_valid_and_null_date_counts_nowhere(spark):
    sales = [(D(2024, 1, 1), "A", 3, 30, 100.0), (None, "A", 5, 50, 500.0), (D(2024, 1, 2), "A", 1, 1, 1.0)]
    got = _kpis(spark, [("A", "North"), ("A", None)], sales, ["North"])
    assert got[("North", D(2024, 1, 1))].total_orders == 3
    assert sum(r.total_orders for r in got.values()) == 4


def test_zero_and_negative_revenue_are_summed_not_gaps(spark):
    sales = [(D(2024, 1, 1), "A", 1, 1, 0.0), (D(2024, 1, 1), "A", 1, 1, -1000.0)]
    row = _kpis(spark, [("A", "North")], sales, ["North"])[("North", D(2024, 1, 1))]
    assert (row.total_revenue_cop, row.is_filled) == (-1000.0, False)


def test_region_without_centers_is_filled_every_day(spark):
    sales = [(D(2024, 1, 1), "A", 1, 1, 10.0), (D(2024, 1, 3), "A", 1, 1, 10.0)]
    got = _kpis(spark, [("A", "North")], sales, ["North", "Empty"])
    empty = [r for (reg, _), r in got.items() if reg == "Empty"]
    assert len(empty) == 3 and all(r.is_filled and r.total_dcs == 0 and r.total_orders == 0 for r in empty)
    assert got[("North", D(2024, 1, 2))].is_filled


def test_average_ticket_rounds_half_to_even_and_guards_zero_orders(spark):
    df = spark.createDataFrame([(5.0, 2), (7.0, 2), (9.0, 0), (-5.0, 2)], "r double, o bigint")
    got = [r[0] for r in df.select(average_ticket("r", "o")).collect()]
    assert got == [2.0, 4.0, 9.0, -2.0]


def test_spine_is_inclusive_over_leap_day_and_empty_when_inverted(spark):
    keys = spark.createDataFrame([("North",)], "region string")
    assert regional.date_spine(keys, D(2024, 2, 28), D(2024, 3, 1)).count() == 3
    assert regional.date_spine(keys, D(2024, 3, 1), D(2024, 2, 28)).count() == 0


def test_synthetic_fill_draws_stay_in_bounds_and_depend_only_on_key(spark):
    spine = regional.date_spine(spark.createDataFrame([("R%d" % i,) for i in range(20)], "region string"),
                                D(2024, 1, 1), D(2024, 3, 31), "kpi_date")
    empty = spark.createDataFrame([], "region string, kpi_date date, total_orders bigint, "
                                      "total_units bigint, total_revenue_cop double")
    filled = regional.fill_gaps(spine, empty, ["region", "kpi_date"], "synthetic", seed=7)
    rows = filled.collect()
    assert len(rows) == 20 * 91
    orders = [r.total_orders for r in rows]
    assert all(200 <= o <= 899 for o in orders)
    assert all(r.total_orders * 60 <= r.total_units < r.total_orders * 140 for r in rows)
    assert all(r.total_units * 1800 - 1 <= r.total_revenue_cop <= r.total_units * 2600 + 1 for r in rows)
    mean = sum(orders) / len(orders)
    se = (700 ** 2 / 12) ** 0.5 / len(orders) ** 0.5
    assert abs(mean - 549.5) < 3 * se
    again = regional.fill_gaps(spine.repartition(7), empty, ["region", "kpi_date"], "synthetic", seed=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_synthetic_kpis_draw_stand_ins_within_bounds(spark):
    import math

    from compare import scale_dir
    d = scale_dir("sf0.1")
    rows = kpis.run_regional_daily_kpis_synthetic(spark, d).collect()
    assert len(rows) >= 1000
    first_year = min(r.kpi_date for r in rows).year
    assert all(0.70 <= r.fill_rate_pct <= 1.0 and 0.65 <= r.osa_pct <= 1.0 for r in rows)
    assert all(3000 <= r.active_pos <= 44999 and 20 <= r.new_pos <= 499 for r in rows)
    assert all((r.yoy_revenue_growth is None) == (r.kpi_date.year == first_year) for r in rows)
    mean_active = sum(r.active_pos for r in rows) / len(rows)
    se = math.sqrt((42000 ** 2) / 12 / len(rows))
    assert abs(mean_active - 23999.5) < 3 * se
    growth = [r.yoy_revenue_growth for r in rows if r.yoy_revenue_growth is not None]
    assert abs(sum(growth) / len(growth) - 0.05) < 3 * 0.06 / math.sqrt(len(growth))
    filled = [r for r in rows if r.is_filled]
    assert all(200 <= r.total_orders <= 899 for r in filled)
    again = {(r.region, r.kpi_date): r for r in kpis.run_regional_daily_kpis_synthetic(spark, d).collect()}
    assert all(again[(r.region, r.kpi_date)] == r for r in rows)
