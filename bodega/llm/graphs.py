"""Linked documents: components of a graph and texts for pairs of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.tables import settled


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b): the smallest node it reaches.

    Each step merges every node into its smallest neighbour and renames the
    ends of the remaining links.  A component at least halves its nodes or
    ends, so steps grow with the logarithm of the longest chain.  Links and
    names stay distributed; only the count of links reaches the driver.
    """
    links = settled(spark, links.select("a", "b").where("a <> b").distinct())
    names = None
    while links.count():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low"))
        nearest = settled(spark, nearest.select(F.col("a").alias("node"),
                                                F.least("a", "low").alias("component")))
        if names is None:
            names = nearest
        else:
            onward = nearest.select(F.col("node").alias("component"), F.col("component").alias("next"))
            names = settled(spark, names.join(onward, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")))
        left = nearest.select(F.col("node").alias("a"), F.col("component").alias("a2"))
        right = nearest.select(F.col("node").alias("b"), F.col("component").alias("b2"))
        links = settled(spark, links.join(left, "a").join(right, "b").where("a2 <> b2")
                        .select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct())
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b, ...) with the texts of both as ``text_a`` and ``text_b``.

    ``texts`` has one row for each id.  Both joins are plain shuffles, so a
    document paired with very many others is split over tasks.
    """
    ours = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    theirs = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(ours, "a").join(theirs, "b")
