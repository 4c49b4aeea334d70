"""Approximate matches between text labels, found through an index of their parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(text: Column, length: Column, part: Column, parts: int, shift: Column | int = 0) -> Column:
    """Part number ``part`` of a label of ``length`` characters cut evenly, read ``shift`` characters further on."""
    start, end = F.floor(part * length / parts), F.floor((part + 1) * length / parts)
    return F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))


def similar_labels(labels: DataFrame, targets: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs (``label``, ``target``, ``edits``) of different texts at most ``edits`` apart.

    Both inputs have distinct texts in their first column.  A target is cut
    into one more part than there may be edits, so at least one part survives
    in every label near enough, at most ``edits`` characters from its place.
    Equal parts are found by a plain join, and only those pairs are compared.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(edits)))
    known = (targets.select(F.col(targets.columns[0]).alias("target")).withColumn("_length", F.length("target"))
             .select("*", part.alias("_part"))
             .withColumn("_text", _part(F.col("target"), F.col("_length"), F.col("_part"), edits + 1)))
    near = F.explode(F.sequence(F.lit(-edits), F.lit(edits)))
    asked = (labels.select(F.col(labels.columns[0]).alias("label"))
             .select("label", F.explode(F.sequence(F.length("label") - edits, F.length("label") + edits)).alias("_length"))
             .where("_length >= 0")
             .select("*", part.alias("_part")).select("*", near.alias("_shift"))
             .where(F.floor(F.col("_part") * F.col("_length") / (edits + 1)) + F.col("_shift") >= 0)
             .withColumn("_text", _part(F.col("label"), F.col("_length"), F.col("_part"), edits + 1, F.col("_shift")))
             .drop("_shift").distinct())
    pairs = asked.join(known, ["_length", "_part", "_text"]).where("label <> target").select("label", "target").distinct()
    return pairs.withColumn("edits", F.levenshtein("label", "target", edits)).where("edits >= 0")


def suggest_labels(values: DataFrame, edits: int = 2, ratio: int = 10) -> DataFrame:
    """Labels that look like a misspelling of a far more frequent one, with the suggested spelling.

    ``values`` has one text column; case and outer spaces do not matter and
    NULL is no label.  The suggestion has at least ``ratio`` times the rows of
    the label and differs by at most ``edits`` characters: fewest edits first,
    then most rows, then the smaller text.
    """
    text = F.lower(F.trim(F.col(values.columns[0])))
    counts = values.select(text.alias("label")).where("label is not null").groupBy("label").agg(
        F.count("*").alias("label_rows"))
    frequent = counts.where(F.col("label_rows") >= ratio)
    sized = frequent.select(F.col("label").alias("target"), F.col("label_rows").alias("target_rows"))
    best = F.min(F.struct("edits", -F.col("target_rows"), "target"))
    return (similar_labels(counts, frequent, edits).join(counts, "label").join(sized, "target")
            .where(F.col("target_rows") >= ratio * F.col("label_rows"))
            .groupBy("label", "label_rows").agg(best.alias("_best"))
            .select("label", "label_rows", F.col("_best.target").alias("suggestion"), "_best.edits"))
