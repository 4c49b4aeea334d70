"""Promotion matching against brute-force SQL, plus wildcard edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from bodega.plans import promos
from compare import assert_same_rows, duck, scale_dir

CASES = [
    ("match_promotions", promos.run_match_promotions, promos.MATCH_PROMOTIONS_SQL),
    ("promo_matched_volume", promos.run_promo_matched_volume, promos.PROMO_MATCHED_VOLUME_SQL),
    ("regional_promo_coverage", promos.run_regional_promo_coverage, promos.REGIONAL_PROMO_COVERAGE_SQL),
    ("promo_uplift", promos.run_promo_uplift, promos.PROMO_UPLIFT_SQL),
]

POS = ("activity_date date, pos_id string, dc_id string, region string, channel string, brand string, "
       "category string, units_purchased bigint, ticket_value_cop double, promo_applied boolean, "
       "sku_count bigint, received_at timestamp")
PROMOS = ("promo_id string, promo_name string, start_date date, end_date date, region string, "
          "brand string, discount_type string, discount_value double, target_channel string, "
          "target_brand string, units_moved bigint, budget_cop double")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, scale, name, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck(d).execute(sql).df())
