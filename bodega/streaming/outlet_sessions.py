"""Buying spells of each outlet, kept up to date while purchases arrive.

A spell is a run of purchase dates of one outlet in which each date follows the
one before within ``MAX_PAUSE`` days.  Each micro-batch reads the spells that
the one before left open, adds the purchases that arrived and writes the spells
anew, so a late purchase can extend a spell or join two.  An open spell carries
its purchases, so copies sent again are known; once no admissible row can reach
it any more, it is written as final and not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.streaming.pos_streams import _locations, _read_versions, _run, purchase_stream

MAX_PAUSE = 28
#: ``held``: the purchases of an open spell, each with a hash of all its columns.
SPELLS = ("pos_id string, first_day date, last_day date, purchase_days bigint, ticket_units bigint, final boolean, "
          "held array<struct<day:int,row:bigint,units:bigint>>")


def spells_of(rows: DataFrame, max_pause: int, oldest: int) -> DataFrame:
    """Spells of ``rows`` (pos_id, day, row, units), where no row before day ``oldest`` will be added any more.

    Rows are dealt by outlet first, so that no later step needs another shuffle.
    """
    by_day = Window.partitionBy("pos_id").orderBy("day")
    pause = F.col("day") - F.lag("day").over(by_day)
    spells = (rows.repartition("pos_id").distinct().withColumn("pause", pause)
              .withColumn("spell", F.count_if(F.col("pause") > max_pause).over(by_day))
              .groupBy("pos_id", "spell")
              .agg(F.min("day").alias("first"), F.max("day").alias("last"),
                   F.count_if(F.coalesce("pause", F.lit(1)) > 0).alias("purchase_days"),
                   F.sum("units").alias("ticket_units"), F.collect_list(F.struct("day", "row", "units")).alias("held"))
              .withColumn("final", F.col("last") + max_pause < oldest))
    return spells.select("pos_id", F.date_from_unix_date("first").alias("first_day"),
                         F.date_from_unix_date("last").alias("last_day"), "purchase_days", "ticket_units", "final",
                         F.when(~F.col("final"), F.col("held")).alias("held"))


def outlet_sessions(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                    max_pause: int = MAX_PAUSE, lateness_days: int = 30, file_glob: str = "*.parquet",
                    max_files_per_trigger: int = 1000) -> DataFrame:
    """Spells of all purchases that have arrived: one row per outlet and spell.

    Rows equal in all columns count once, a missing ticket value counts as
    zero, and rows without outlet or date belong to no spell.  Rows may arrive
    up to ``lateness_days`` after the end of their date; later ones are dropped.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("day")).first()[0]
        if batch_id:
            held = (batch.sparkSession.read.schema(SPELLS).parquet(f"{sink}/batch_id={batch_id - 1}")
                    .where("not final").select("pos_id", F.inline("held")))
            before = held.agg(F.max("day")).first()[0]
            if before is not None:
                batch = batch.where(F.col("day") >= before - lateness_days)
                latest = before if latest is None else max(latest, before)
            batch = held.union(batch)
        spells_of(batch, max_pause, (latest or 0) - lateness_days).write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}")

    arriving = purchase_stream(spark, source_dir, file_glob, max_files_per_trigger)
    rows = (arriving.where("pos_id is not null and activity_date is not null")
            .select("pos_id", F.unix_date("activity_date").alias("day"), F.xxhash64(*arriving.columns).alias("row"),
                    F.coalesce(F.round(F.col("ticket_value_cop") * 10_000).cast("long"), F.lit(0)).alias("units")))
    _run(rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return current_sessions(spark, sink)


def current_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """Final spells, and those that the latest micro-batch left open."""
    versions = _read_versions(spark, sink, SPELLS)
    latest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("final") | (F.col("batch_id") == F.lit(latest))).select(
        "pos_id", "first_day", "last_day", "purchase_days",
        (F.col("ticket_units") / 10_000).cast("double").alias("ticket_cop"))


def run_stream_outlet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    source, sink, checkpoint = _locations(spark, "outlet_spells", data_dir)
    return outlet_sessions(spark, source, sink, checkpoint)


OUTLET_SESSIONS_SQL = """
WITH purchases AS (SELECT DISTINCT * FROM pos_activity WHERE pos_id IS NOT NULL AND activity_date IS NOT NULL),
days AS (SELECT pos_id, activity_date AS day, sum(CAST(ticket_value_cop AS DECIMAL(38,4))) AS ticket
         FROM purchases GROUP BY ALL),
marked AS (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY pos_id ORDER BY day) <= 28 THEN 0 ELSE 1 END AS starts
           FROM days),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY pos_id ORDER BY day) AS spell FROM marked)
SELECT pos_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS purchase_days,
       CAST(coalesce(sum(ticket), 0) AS DOUBLE) AS ticket_cop
FROM numbered GROUP BY pos_id, spell
"""
