"""Streaming jobs over purchase files landing in several steps, with stops
and restarts, compared with the batch results."""

from __future__ import annotations

import datetime
import glob
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bodega.plans import audits
from bodega.sources.tables import SCHEMAS, read_table, table_path
from bodega.streaming import outlet_sessions, pos_streams
from compare import assert_same_rows, duck, scale_dir

CHUNKS = 4


@pytest.fixture(scope="module")
def landing_chunks(spark):
    """The purchase table cut into arrival-ordered chunks of files."""
    stage = os.path.join(tempfile.mkdtemp(prefix="bodega-stage-"), "chunks")
    pos = read_table(spark, scale_dir("sf0.01"), "pos_activity")
    ordered = pos.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("received_at")))
    ordered.write.partitionBy("_chunk").parquet(stage)
    return [sorted(glob.glob(f"{stage}/_chunk={i}/*.parquet")) for i in range(1, CHUNKS + 1)]


def _land(files, landing):
    for f in files:
        shutil.copy(f, os.path.join(landing, f"{time.time_ns()}-{os.path.basename(f)}"))
        time.sleep(0.01)


def _run_in_two_steps(spark, landing_chunks, run):
    landing = tempfile.mkdtemp(prefix="bodega-landing-")
    out = tempfile.mkdtemp(prefix="bodega-stream-")
    sink, ckpt = f"{out}/sink", f"{out}/checkpoint"
    for chunk in landing_chunks[:2]:
        _land(chunk, landing)
    run(landing, sink, ckpt)
    for chunk in landing_chunks[2:]:
        _land(chunk, landing)
    run(landing, sink, ckpt)
    return run(landing, sink, ckpt)


def test_ingestion_resumes_without_loss_or_repeats(spark, landing_chunks):
    got = _run_in_two_steps(spark, landing_chunks, lambda src, s, c: pos_streams.ingest(spark, src, s, c, max_files_per_trigger=1))
    source = read_table(spark, scale_dir("sf0.01"), "pos_activity")
    assert got.count() == source.count()
    assert got.exceptAll(source).count() == 0 and source.exceptAll(got).count() == 0


def test_regional_totals_equal_batch_totals(spark, landing_chunks):
    got = _run_in_two_steps(spark, landing_chunks,
                            lambda src, s, c: pos_streams.regional_daily(spark, src, s, c,
                                                                         max_files_per_trigger=1))
    d = scale_dir("sf0.01")
    assert_same_rows(got, duck(d).execute(pos_streams.STREAM_POS_REGIONAL_DAILY_SQL).df())


def test_first_seen_outlets_are_corrected_by_late_rows(spark, landing_chunks):
    got = _run_in_two_steps(spark, landing_chunks, lambda src, s, c: pos_streams.new_outlets(
        spark, src, s, c, max_files_per_trigger=1))
    d = scale_dir("sf0.01")
    assert_same_rows(got, duck(d).execute(pos_streams.STREAM_NEW_OUTLETS_SQL).df())


def test_stream_quarantine_equals_batch_quarantine(spark, landing_chunks):
    d = scale_dir("sf0.01")
    centers = read_table(spark, d, "dist_centers")
    brands = read_table(spark, d, "brand_catalog")
    regions = read_table(spark, d, "sales_regions")
    got = _run_in_two_steps(spark, landing_chunks, lambda src, s, c: pos_streams.quarantine(
        spark, src, s, c, centers, brands, regions, max_files_per_trigger=1))
    assert_same_rows(got, duck(d).execute(audits.QUARANTINE_POS_ACTIVITY_SQL).df())


@pytest.mark.parametrize("partitions", [[], ["region"], ["_month"]])
def test_jobs_read_a_table_stored_as_a_folder(spark, tmp_path, partitions):
    single = scale_dir("sf0.001")
    for name in ("dist_centers", "brand_catalog", "sales_regions"):
        os.symlink(table_path(single, name), table_path(str(tmp_path), name))
    rows = read_table(spark, single, "pos_activity")
    stored = spark.read.parquet(table_path(single, "pos_activity")).withColumn("_month", F.trunc("activity_date", "month"))
    stored.repartition(3).write.partitionBy(*partitions).parquet(table_path(str(tmp_path), "pos_activity"))
    jobs = pos_streams
    assert jobs.run_stream_ingest_pos_activity(spark, str(tmp_path)).count() == rows.count()
    for job in (jobs.run_stream_pos_regional_daily, jobs.run_stream_new_outlets, jobs.run_stream_pos_quarantine):
        whole, parts = job(spark, single), job(spark, str(tmp_path))
        assert whole.count() > 0
        assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_outlet_sessions_equal_batch_spells_after_restarts(spark, landing_chunks):
    got = _run_in_two_steps(spark, landing_chunks, lambda src, s, c: outlet_sessions.outlet_sessions(
        spark, src, s, c, max_files_per_trigger=2))
    assert_same_rows(got, duck(scale_dir("sf0.01")).execute(outlet_sessions.OUTLET_SESSIONS_SQL).df())


def test_late_purchase_joins_two_spells(spark):
    """Rows made up for the test: a late one closes the gap, a copy is sent twice, an old spell is final."""
    landing, out = tempfile.mkdtemp(prefix="bodega-landing-"), tempfile.mkdtemp(prefix="bodega-stream-")
    schema = SCHEMAS["pos_activity"]

    def spells(*purchases):
        rows = [tuple({"pos_id": p, "activity_date": datetime.date.fromisoformat(d), "ticket_value_cop": t}.get(c)
                      for c in schema.names) for p, d, t in purchases]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        got = outlet_sessions.outlet_sessions(spark, landing, f"{out}/sink", f"{out}/checkpoint")
        return sorted((r.pos_id, str(r.first_day)[5:], str(r.last_day)[5:], r.purchase_days, r.ticket_cop)
                      for r in got.collect())

    first = [("a", "2024-01-01", 1.5), ("a", "2024-02-20", 2.0), ("b", "2024-01-01", 4.0), (None, "2024-01-01", 1.0)]
    assert spells(*first) == [("a", "01-01", "01-01", 1, 1.5), ("a", "02-20", "02-20", 1, 2.0),
                              ("b", "01-01", "01-01", 1, 4.0)]
    assert spells(("a", "2024-01-27", 1.0), ("a", "2024-02-20", 2.0)) == [
        ("a", "01-01", "02-20", 3, 4.5), ("b", "01-01", "01-01", 1, 4.0)]
    spells(("c", "2024-06-01", 1.0))
    assert spells(("b", "2024-06-02", 1.0), ("a", "2024-06-02", 1.0)) == [
        ("a", "01-01", "02-20", 3, 4.5), ("a", "06-02", "06-02", 1, 1.0), ("b", "01-01", "01-01", 1, 4.0),
        ("b", "06-02", "06-02", 1, 1.0), ("c", "06-01", "06-01", 1, 1.0)]


def test_spells_need_one_shuffle_and_no_python(spark):
    """Purchases made up for the test; the pause of 28 days belongs to a spell, that of 29 parts two."""
    rows = spark.createDataFrame([("a", 10, 1, 5), ("a", 10, 1, 5), ("a", 10, 2, 5), ("a", 38, 3, 1), ("a", 67, 4, 1)],
                                 "pos_id string, day int, row long, units long")
    got = outlet_sessions.spells_of(rows, 28, 67)
    assert sorted((r.purchase_days, r.ticket_units, r.final, len(r.held or [])) for r in got.collect()) == [
        (1, 1, False, 1), (2, 11, True, 0)]
    plan = got._jdf.queryExecution().sparkPlan().toString()
    shuffled = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Python" not in plan and "Pandas" not in plan and shuffled.count("Exchange hashpartitioning") == 1
