"""Quality checks, audits, quarantine and deduplication against DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bodega.plans import audits
from compare import assert_same_rows, duck, scale_dir

CASES = [
    ("check_not_null", audits.run_check_not_null, audits.CHECK_NOT_NULL_SQL),
    ("check_range", audits.run_check_range, audits.CHECK_RANGE_SQL),
    ("check_unique", audits.run_check_unique, audits.CHECK_UNIQUE_SQL),
    ("check_domain", audits.run_check_domain, audits.CHECK_DOMAIN_SQL),
    ("check_foreign_key", audits.run_check_foreign_key, audits.CHECK_FOREIGN_KEY_SQL),
    ("check_row_rule", audits.run_check_row_rule, audits.CHECK_ROW_RULE_SQL),
    ("dq_report", audits.run_dq_report, audits.DQ_REPORT_SQL),
    ("audit_centers", audits.run_audit_centers, audits.AUDIT_CENTERS_SQL),
    ("audit_daily_sales", audits.run_audit_daily_sales, audits.AUDIT_DAILY_SALES_SQL),
    ("audit_pos_activity", audits.run_audit_pos_activity, audits.AUDIT_POS_ACTIVITY_SQL),
    ("audit_trade_promos", audits.run_audit_trade_promos, audits.AUDIT_TRADE_PROMOS_SQL),
    ("quarantine_pos_activity", audits.run_quarantine_pos_activity,
     audits.QUARANTINE_POS_ACTIVITY_SQL),
    ("dedupe_pos_activity", audits.run_dedupe_pos_activity, audits.DEDUPE_POS_ACTIVITY_SQL),
    ("dedupe_daily_sales", audits.run_dedupe_daily_sales, audits.DEDUPE_DAILY_SALES_SQL),
    ("brand_category_mismatch", audits.run_brand_category_mismatch,
     audits.BRAND_CATEGORY_MISMATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, scale, name, job, sql):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), duck(d).execute(sql).df())


def test_quarantine_splits_every_row_once(spark):
    d = scale_dir("odd")
    quarantined = audits.run_quarantine_pos_activity(spark, d, namespace="split_check")
    clean = spark.table("split_check.pos_activity_clean")
    total = spark.read.parquet(f"{d}/pos_activity.parquet").count()
    assert clean.count() + quarantined.count() == total
    assert quarantined.where(F.size("reasons") == 0).count() == 0
