"""From raw documents to training pieces, in five stages.

Each stage takes the documents that the one before kept, drops or shortens
some, and returns the same columns; the last one returns encoded texts.
``run`` writes each stage's result to the shared checkpoint folder and reads
it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.decontamination import find_items
from bodega.llm.near_duplicates import link_near_duplicates
from bodega.llm.passages import cut_passages
from bodega.llm.quality_net import score_quality
from bodega.llm.subwords import default_model, encode_texts
from bodega.llm.tables import read_table
from bodega.session import checkpoint_root

MIN_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    scored = score_quality(spark, docs, read_table(spark, sf_dir, "labels"))
    return scored.where(F.col("quality_score") >= MIN_QUALITY).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    linked = link_near_duplicates(spark, docs).where("not kept").select("doc_id").distinct()
    return docs.join(linked, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages found in an earlier document; drop what has no word left."""
    cut = cut_passages(spark, docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.col("cut_words") > 0, F.length("text").cast(kind))
                             .otherwise(F.col("n_chars")))
    return cut.where((F.col("cut_words") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("benchmark_items") == 0).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left as sampled subword pieces."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
