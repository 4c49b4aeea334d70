"""Gapless numbers for sorted rows, without sending a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.llm.tables import settled


def numbered(spark: SparkSession, rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place, from 0, among the rows of the same ``group`` in ``order``.

    ``group`` must not be null and must rise with ``order``.  Rows are range
    partitioned on the whole order, so a large group spreads over many tasks;
    each task's part of a group then starts where the earlier parts end.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = settled(spark, ranged.withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    parts = placed.groupBy(group, task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = settled(spark, parts.select(group, "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                                                          - F.col("_first")).alias("_shift")))
    return (placed.withColumn("_task", task).join(shifts, [group, "_task"])
            .withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift"))
