"""Structured Streaming jobs over arriving purchase files.

All four read purchase files as they land in a folder, with the declared
schema (never inferred), oldest file first, and record progress in a
checkpoint folder on shared storage, so a stopped or failed run resumes where
it stopped:

* ingestion appends rows to a Parquet file sink, whose commit log makes each
  file count exactly once;
* regional daily totals keep running sums per (region, activity date) in the
  state store, with a watermark on the activity date so state for days past
  the allowed lateness is dropped;
* first-seen outlets keep the earliest activity date per (region, outlet) in
  the state store and correct it when a late row shows an earlier day;
* quarantine splits each micro-batch into clean and rejected rows with the
  same rules as the batch job.

Stateful jobs emit updated rows per micro-batch through ``foreachBatch`` into
a folder per batch id; a replayed batch overwrites its own folder, so no
update is ever written twice.  Readers take the latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from bodega.functions.exprs import MONEY_SUM
from bodega.plans.audits import quarantine_pos
from bodega.session import stream_location
from bodega.sources.tables import SCHEMAS, conform_schema, read_table, table_path


def purchase_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int = 1000) -> DataFrame:
    """Streaming purchases from Parquet files landing in ``source_dir``."""
    raw = (spark.readStream.schema(SCHEMAS["pos_activity"])
                .option("pathGlobFilter", file_glob)
                .option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(source_dir))
    return conform_schema(raw, SCHEMAS["pos_activity"])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def _read_versions(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Every emitted version with its ``batch_id``; empty before the first batch."""
    try:
        return spark.read.option("basePath", sink).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch_id int")


# --- ingestion --------------------------------------------------------------------------------

def ingest(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
           file_glob: str = "*.parquet", max_files_per_trigger: int = 1000) -> DataFrame:
    """Append every arriving purchase row to a Parquet sink; returns the sink."""
    q = (purchase_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream.format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(SCHEMAS["pos_activity"]).parquet(sink)


# --- regional daily totals with late rows -----------------------------------------------------

REGIONAL_SCHEMA = "region string, activity_date date, pos_rows bigint, units bigint, ticket_cop double"


def regional_daily(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                   allowed_lateness: str = "31 days", file_glob: str = "*.parquet",
                   max_files_per_trigger: int = 1000) -> DataFrame:
    """Running purchase totals per region and activity date; returns the
    latest totals per key.

    Event time is the start of the activity date, so ``allowed_lateness`` is
    one day longer than the 30 days a row may arrive after that date ends."""
    s = purchase_stream(spark, source_dir, file_glob, max_files_per_trigger).withColumn(
        "event_time", F.col("activity_date").cast("timestamp"))
    totals = (s.withWatermark("event_time", allowed_lateness)
               .groupBy("region", "event_time")
               .agg(F.count(F.lit(1)).alias("pos_rows"),
                    F.sum("units_purchased").alias("units"),
                    F.sum(F.col("ticket_value_cop").cast(MONEY_SUM)).alias("ticket"))
               .select("region", F.to_date("event_time").alias("activity_date"),
                       F.col("pos_rows").cast("long"), F.col("units").cast("long"),
                       F.col("ticket").cast("double").alias("ticket_cop")))
    q = (totals.writeStream.outputMode("update").foreachBatch(_batch_writer(sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return latest_regional_daily(spark, sink)


def latest_regional_daily(spark: SparkSession, sink: str) -> DataFrame:
    v = _read_versions(spark, sink, REGIONAL_SCHEMA)
    newest = F.max_by(F.struct("pos_rows", "units", "ticket_cop"), "batch_id")
    return (v.groupBy("region", "activity_date").agg(newest.alias("_v"))
             .select("region", "activity_date", "_v.pos_rows", "_v.units", "_v.ticket_cop"))


# --- first-seen outlets -----------------------------------------------------------------------

FIRST_SEEN_SCHEMA = "region string, pos_id string, first_day date"


def new_outlets(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                file_glob: str = "*.parquet", max_files_per_trigger: int = 1000) -> DataFrame:
    """Earliest activity date per (region, outlet), corrected by late rows;
    returns outlets first seen per region and day."""
    s = purchase_stream(spark, source_dir, file_glob, max_files_per_trigger)
    first = (s.where(F.col("pos_id").isNotNull() & F.col("activity_date").isNotNull())
              .groupBy("region", "pos_id").agg(F.min("activity_date").alias("first_day")))
    q = (first.writeStream.outputMode("update").foreachBatch(_batch_writer(sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return first_seen_counts(spark, sink)


def first_seen_counts(spark: SparkSession, sink: str) -> DataFrame:
    v = _read_versions(spark, sink, FIRST_SEEN_SCHEMA)
    firsts = v.groupBy("region", "pos_id").agg(F.min("first_day").alias("activity_date"))
    return (firsts.groupBy("region", "activity_date").agg(F.count(F.lit(1)).cast("long").alias("new_pos"))
                  .where(F.col("new_pos") > 0))


# --- quarantine -------------------------------------------------------------------------------

def quarantine(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
               centers: DataFrame, brands: DataFrame, regions: DataFrame,
               file_glob: str = "*.parquet", max_files_per_trigger: int = 1000) -> DataFrame:
    """Validate arriving rows against the center, brand and region tables;
    clean rows go to ``sink/clean`` and rejected rows with their reasons to
    ``sink/quarantine``.  Returns the quarantined rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = quarantine_pos(batch, centers, brands, regions).persist()
        try:
            checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite") \
                   .parquet(f"{sink}/clean/batch_id={batch_id}")
            checked.where(F.size("reasons") > 0).write.mode("overwrite") \
                   .parquet(f"{sink}/quarantine/batch_id={batch_id}")
        finally:
            checked.unpersist()

    q = (purchase_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return quarantined_rows(spark, sink)


def quarantined_rows(spark: SparkSession, sink: str) -> DataFrame:
    cols = SCHEMAS["pos_activity"].names + ["reasons"]
    return spark.read.option("basePath", f"{sink}/quarantine").parquet(f"{sink}/quarantine").select(*cols)


def clean_rows(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.option("basePath", f"{sink}/clean").parquet(f"{sink}/clean") \
                .select(*SCHEMAS["pos_activity"].names)


# --- jobs over a folder of tables -------------------------------------------------------------

#: Bumped when a job's sink or state layout changes, so a new layout never
#: resumes from an old checkpoint.
LAYOUT_VERSION = "v2"


def _locations(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str, str]:
    """The purchase table, the job's sink and its checkpoint.

    A folder, partitioned or not, is named by its path.  A stream takes no
    single file, so one is named by a pattern that matches only it.
    """
    source = table_path(data_dir, "pos_activity")
    base = stream_location(spark, f"{job}-{LAYOUT_VERSION}", source)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        source = source.replace("pos_activity.parquet", "pos_activity.[p]arquet")
    return source, f"{base}/sink", f"{base}/checkpoint"


def run_stream_ingest_pos_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sink, ckpt = _locations(spark, "ingest_pos_activity", data_dir)
    return ingest(spark, source, sink, ckpt)


def run_stream_pos_regional_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sink, ckpt = _locations(spark, "pos_regional_daily", data_dir)
    return regional_daily(spark, source, sink, ckpt)


def run_stream_new_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sink, ckpt = _locations(spark, "new_outlets", data_dir)
    return new_outlets(spark, source, sink, ckpt)


def run_stream_pos_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sink, ckpt = _locations(spark, "pos_quarantine", data_dir)
    centers = read_table(spark, data_dir, "dist_centers")
    brands = read_table(spark, data_dir, "brand_catalog")
    regions = read_table(spark, data_dir, "sales_regions")
    return quarantine(spark, source, sink, ckpt, centers, brands, regions)


STREAM_POS_REGIONAL_DAILY_SQL = """
SELECT region, activity_date, CAST(count(*) AS BIGINT) AS pos_rows,
       CAST(sum(units_purchased) AS BIGINT) AS units,
       CAST(sum(CAST(ticket_value_cop AS DECIMAL(38,4))) AS DOUBLE) AS ticket_cop
FROM pos_activity GROUP BY ALL
"""

STREAM_NEW_OUTLETS_SQL = """
WITH f AS (SELECT region, pos_id, min(activity_date) AS activity_date FROM pos_activity
           WHERE pos_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY ALL)
SELECT region, activity_date, CAST(count(*) AS BIGINT) AS new_pos FROM f GROUP BY ALL
"""

STREAM_INGEST_POS_ACTIVITY_SQL = "SELECT * FROM pos_activity"
