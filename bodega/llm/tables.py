"""Shared helpers of the text jobs: reading tables and cutting lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bodega.session import checkpoint_root

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD_SPACE = " \t\n\x0b\x0c\r"
WORD_SPLIT = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settled(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet to the shared checkpoint folder and read it from there.

    Later steps neither recompute it nor depend on one executor's disk, read
    only the columns they need, and plan with its true size.  The files stay
    until the checkpoint folder is cleaned.
    """
    place = f"{checkpoint_root(spark)}/settled-{uuid.uuid4().hex}"
    frame.write.parquet(place)
    return spark.read.schema(frame.schema).parquet(place)


def with_made_columns(frame: DataFrame, made: str, work: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                      unread: tuple[str, ...] = ()) -> DataFrame:
    """``frame`` with the columns ``made`` (name type, ...), which ``work`` computes batch by batch.

    A made column of the same name is replaced where it stands, columns in
    ``unread`` end here, and all others pass through untouched: no value
    changes its type on the way.
    """
    new = {f.name: f for f in StructType.fromDDL(made)}
    kept = [f for f in frame.schema if f.name not in unread]
    names = [f.name for f in kept] + [n for n in new if n not in frame.columns]
    schema = StructType([new.get(f.name, f) for f in kept] + [f for n, f in new.items() if n not in frame.columns])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = work(batch)
            yield pa.RecordBatch.from_arrays(
                [done[n] if n in done else batch.column(n) for n in names], names=names)

    return frame.mapInArrow(rows, schema)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model may learn."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, target: str, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` labelled, not held-out rows as (doc_id, text, label).

    The sample is a threshold on a hash of the id, so it is the same on every
    run and needs no sort.  Null labels are no labels; repeated label rows
    count once.
    """
    known = (labels.where(F.col(target).isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(target).cast("double").alias("label")))
    total = known.count()
    share = min(1.0, max_rows / max(total, 1))
    bucket = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000))
    known = known.where(bucket < int(share * 1_000_000))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id")
