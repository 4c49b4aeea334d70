"""Near-duplicate documents: MinHash in one permutation, then exact comparison.

A document is the set of its distinct five-word shingles.  One hash of each
shingle fills 128 bins with their smallest values; empty bins borrow from
others by a fixed random order (optimal densification).  Documents that agree
on four neighbouring bins share a bucket.  Inside a bucket each document is
compared with a few hubs first.  Documents that these leave in different
components are compared only if they also share one of their rarest shingles,
which any two sets similar enough do.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.llm.graphs import components, with_texts
from bodega.llm.tables import read_table, settled
from bodega.llm.words import mix, shingle_set

BINS, ROWS = 128, 4
_BIN = np.arange(BINS, dtype=np.uint64)
#: For each bin, the bins it borrows from, in order, when it is empty.
_DONORS = np.random.default_rng(5).integers(0, BINS, (512, BINS))


def signature(found: np.ndarray) -> np.ndarray:
    """The densified one-permutation MinHash of a sorted set of at least one hash."""
    first = np.searchsorted(found, _BIN << np.uint64(57))
    low = found[np.minimum(first, len(found) - 1)]
    full = (first < len(found)) & (low >> np.uint64(57) == _BIN)
    source = np.arange(BINS)
    empty = ~full
    for donors in _DONORS:
        if not empty.any():
            break
        source = np.where(empty, donors, source)
        empty &= ~full[source]
    return low[np.where(empty, np.flatnonzero(full)[0], source)]


def bucket_keys(bins: np.ndarray) -> np.ndarray:
    """One key for each band of ``ROWS`` bins."""
    key = np.arange(BINS // ROWS, dtype=np.uint64)
    for column in bins.reshape(-1, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, size of the shingle set, a 128-bit hash of it, bucket keys and one byte of each bin."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingle_set(text)
                place = np.arange(1, len(found) + 1, dtype=np.uint64)
                bins = signature(found) if len(found) else None
                made.append((doc_id, len(found), int(mix(found).sum().astype(np.int64)),
                             int(mix(found ^ np.uint64(77)).sum().astype(np.int64) ^ len(place)),
                             bucket_keys(bins).astype(np.int64) if len(found) else None,
                             mix(bins).astype(np.uint8).tobytes() if len(found) else None))
            yield pd.DataFrame(made, columns=["doc_id", "n_shingles", "set_a", "set_b", "buckets", "sketch"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {kind}, n_shingles long, set_a long, set_b long, buckets array<long>, sketch binary")


def bucket_members(classes: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, band, bucket): buckets parted by set size.

    A link needs sets of nearly equal size.  Two overlapping rows of size
    classes put any two sets that can be linked into one class together.
    """
    level = F.log("n_shingles") / F.log(F.lit(100 / (percent - 0.1)))
    sizes = F.array(F.floor(level / 2) * 2, F.floor((level + 1) / 2) * 2 + 1)
    return (classes.select("doc_id", "n_shingles", F.posexplode("buckets").alias("band", "bucket"))
            .withColumn("size", F.explode(sizes))
            .select("doc_id", "n_shingles", "band", F.xxhash64("bucket", "size").alias("bucket")))


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Star-shaped candidates (a, b): each document with hubs, the smallest ids of its buckets.

    A document meets the hub with the smallest id and the two that share most
    buckets with it, so pairs never outgrow three for each document.
    ``rare_pairs`` finds the links that these leave out.
    """
    hubs = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = (members.join(hubs, "bucket").where("doc_id <> hub").groupBy("doc_id", "hub").agg(F.count("*").alias("n"))
           .groupBy("doc_id").agg(F.min("hub").alias("low"), F.array_sort(F.collect_list(F.struct("n", "hub")))
                                .alias("hubs")))
    most = [F.try_element_at("hubs", F.lit(-i)).hub for i in (1, 2)]
    return (met.select(F.col("doc_id").alias("a"), F.explode(F.array_distinct(F.array_compact(
        F.array("low", *most)))).alias("b")))


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose signatures rule out a link.

    A pair at the limit agrees on ``percent`` of all bins, give or take 4.  Only
    one that misses 25 is dropped, and only if both sets fill most bins.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ours, theirs = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, BINS) for c in ("s_a", "s_b"))
            near = (ours == theirs).sum(1) * 100 >= BINS * (percent - 25)
            yield batch.loc[near | (batch["n"].to_numpy() < 200), ["a", "b"]]

    ours, theirs = (classes.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"s_{side}"),
                                   F.col("n_shingles").alias(f"n_{side}")) for side in ("a", "b"))
    kind = dict(pairs.dtypes)["a"]
    both = pairs.join(ours, "a").join(theirs, "b")
    close = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return (both.where(close).select("a", "b", "s_a", "s_b", F.least("n_a", "n_b").alias("n"))
            .mapInPandas(rows, f"a {kind}, b {kind}"))


def rare_pairs(spark: SparkSession, members: DataFrame, found: DataFrame, texts: DataFrame,
               percent: int) -> DataFrame:
    """Pairs (a, b) of different components in ``found`` that share a bucket and a rare shingle.

    With the shingles of every set in one order, from rare to common, two sets
    that can be linked share one of the first ``n - ceil(percent of n) + 1`` of
    each, and the sets still have enough shingles from there on.  So documents
    that have little more than a passage in common form no pair.
    """
    placed = (members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("doc_id", "bucket", F.coalesce("component", "doc_id").alias("component")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("bucket"))
    open_ids = placed.join(mixed, "bucket").select("doc_id", "component").distinct()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                sets = [shingle_set(text).view(np.int64) for text in part["text"]]
                sizes = [len(found) for found in sets]
                repeated = part.drop(columns="text").loc[part.index.repeat(sizes)]
                yield repeated.assign(n=np.repeat(sizes, sizes), shingle=np.concatenate(sets))

    kind = dict(texts.dtypes)["doc_id"]
    held = settled(spark, texts.join(open_ids, "doc_id").select(
        "doc_id", "component", F.xxhash64("text").alias("version"), "text").mapInPandas(
        rows, f"doc_id {kind}, component {kind}, version long, n int, shingle long"))
    spread = (held.groupBy("shingle").agg(F.count("*").alias("times"), F.min("component").alias("low"),
                                          F.max("component").alias("high")).where("times > 1"))
    shared = held.join(spread.select("shingle", "times", (F.col("low") != F.col("high")).alias("crosses")), "shingle")
    one_set = Window.partitionBy("doc_id", "version")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    alone = F.col("n") - F.count("*").over(one_set)
    kept = settled(spark, shared.withColumn("place", F.row_number().over(one_set.orderBy("times", "shingle")) + alone)
                   .where(F.col("crosses") & (F.col("place") <= first))
                   .select("shingle", "doc_id", "component", "n", "place"))
    ours, theirs = (kept.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in kept.columns[1:]])
                    for side in ("a", "b"))
    left = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return (ours.join(theirs, "shingle").where("component_a <> component_b and doc_id_a > doc_id_b")
            .where((100 + percent) * left >= percent * (F.col("n_a") + F.col("n_b")))
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())


def confirmed(pairs: DataFrame, percent: int = 75) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` of their union or more."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, theirs = None, None
        for batch in batches:
            kept = []
            for a, b, text_a, text_b in batch[["a", "b", "text_a", "text_b"]].itertuples(index=False):
                if b != last:
                    last, theirs = b, shingle_set(text_b)
                ours = shingle_set(text_a)
                same = len(np.intersect1d(ours, theirs, assume_unique=True))
                if same and 100 * same >= percent * (len(ours) + len(theirs) - same):
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["a", "b"])

    kind = dict(pairs.dtypes)["a"]
    return pairs.mapInPandas(rows, f"a {kind}, b {kind}")


def link_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept, one row for each row of ``docs``.

    Documents with equal sets are linked without comparison and stand for each
    other afterwards.  Texts without words form no links.  Rows that repeat an
    id are versions of one document: they share its component, and each shows
    its own set size.  Rows without an id are left out.
    """
    docs = docs.where("doc_id is not null")
    prints = settled(spark, fingerprints(docs))
    filled = prints.where("n_shingles > 0")
    classes = settled(spark, filled.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("class_id"), F.any_value("buckets").alias("buckets"),
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch")))
    alike = classes.withColumnRenamed("class_id", "doc_id")
    members = bucket_members(alike, percent)
    texts = docs.select("doc_id", "text")

    def linked(pairs: DataFrame) -> DataFrame:
        return settled(spark, confirmed(with_texts(settled(spark, likely(pairs, alike, percent)), texts), percent))

    same = (filled.join(classes.select("set_a", "set_b", "class_id"), ["set_a", "set_b"])
            .select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")).where("a <> b"))
    found = components(spark, linked(candidate_pairs(members)).union(same))
    more = linked(rare_pairs(spark, members, found, texts, percent))
    if not more.isEmpty():
        found = components(spark, found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    return (prints.select("doc_id", "n_shingles")
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_near_duplicates(spark, read_table(spark, data_dir, "documents"))
