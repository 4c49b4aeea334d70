"""Remove every byte that lies in a 200-byte string found anywhere else.

Each 200-byte window is filed under its smallest 32-byte gram, so equal
windows always meet, and neighbouring windows with the same gram travel as one
run.  Most runs are settled as a whole: a gram seen once has no repeated
window, and a run whose complete bytes recur is repeated throughout.  Only
where equal grams have different surroundings are smaller blocks compared, by
the bytes that all windows of a block share, and then single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.llm.tables import read_table, settled
from bodega.llm.words import Bytes, merged, runs, sliding_min

LENGTH, GRAM, BLOCK = 200, 32, 16
PLACE = np.uint64((1 << 28) - 1)


def window_runs(data: Bytes) -> tuple[np.ndarray, ...]:
    """First and last window start of each run, its gram's place and hash, the hash of all its bytes.

    Windows of a run share the place of their smallest gram (the leftmost of
    equal ones), so a run spans fewer than 200 starts and equal windows at
    different places are in different runs.
    """
    at = np.arange(max(len(data.raw) - GRAM + 1, 0))
    grams = data.hashes(at, at + GRAM)
    low = sliding_min((grams & ~PLACE) | at.astype(np.uint64), LENGTH - GRAM + 1)
    first, last = runs(low)
    place = (low[first] & PLACE).astype(np.int64)
    return first, last, place, grams[place] if len(place) else grams[:0], data.hashes(first, last + LENGTH)


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _joined(parts: list[tuple], owners: np.ndarray, names: list[str]) -> pd.DataFrame:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    return pd.DataFrame({"doc_id": owners[columns[0]], **dict(zip(names, columns[1:], strict=True))})


def document_runs(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, made = batch.iloc[at:at + 500], []
                for row, text in enumerate(part["text"]):
                    first, last, place, gram, whole = window_runs(Bytes(as_bytes(text)))
                    if len(first):
                        made.append((np.full(len(first), row), first, last, place, gram.view(np.int64),
                                     whole.view(np.int64)))
                if made:
                    yield _joined(made, part["doc_id"].to_numpy(), ["first", "last", "place", "gram", "whole"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInPandas(rows, f"doc_id {kind}, first int, last int, place int, gram long, whole long")


def window_blocks(texts_with_runs: DataFrame) -> DataFrame:
    """Short blocks of the listed runs with a hash of the bytes common to their windows.

    Blocks are laid out from the run's gram, so equal windows lie in blocks
    with equal common bytes; a block whose common bytes occur once holds no
    repeated window.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for row, (text, found) in enumerate(zip(batch["text"], batch["runs"], strict=True)):
                first, last, place = np.array([(r["first"], r["last"], r["place"]) for r in found]).T
                low = (first - place) // BLOCK
                count = (last - place) // BLOCK - low + 1
                run = np.repeat(np.arange(len(first)), count)
                step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                start = place[run] + BLOCK * (low[run] + step)
                common = Bytes(as_bytes(text)).hashes(start + BLOCK - 1, start + LENGTH)
                made.append((np.full(len(run), row), np.maximum(start, first[run]),
                             np.minimum(start + BLOCK - 1, last[run]), common.view(np.int64)))
            if made:
                yield _joined(made, batch["doc_id"].to_numpy(), ["first", "last", "common"])

    kind = dict(texts_with_runs.dtypes)["doc_id"]
    return texts_with_runs.mapInPandas(rows, f"doc_id {kind}, first int, last int, common long")


def single_windows(texts_with_runs: DataFrame) -> DataFrame:
    """A row for every window of the listed runs, with the hash of its 200 bytes."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part, made = batch.iloc[at:at + 100], []
                for row, (text, found) in enumerate(zip(part["text"], part["runs"], strict=True)):
                    starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in found])
                    made.append((np.full(len(starts), row), starts,
                                 Bytes(as_bytes(text)).hashes(starts, starts + LENGTH).view(np.int64)))
                yield _joined(made, part["doc_id"].to_numpy(), ["start", "bytes"])

    kind = dict(texts_with_runs.dtypes)["doc_id"]
    return texts_with_runs.mapInPandas(rows, f"doc_id {kind}, start int, bytes long")


def found_twice(rows: DataFrame, hashed: str) -> DataFrame:
    """``rows`` whose hash another row has too; they are made and shuffled once."""
    return rows.withColumn("_n", F.count("*").over(Window.partitionBy(hashed))).where("_n > 1").drop("_n")


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, spans): half-open byte spans covered by repeated strings."""
    found = document_runs(docs)
    grams = (found.groupBy("gram").agg(F.count("*").alias("n"), F.min("whole").alias("low"),
                                       F.max("whole").alias("high")).where("n > 1"))
    shared = settled(spark, found.join(grams.select("gram", (F.col("low") != F.col("high")).alias("mixed")), "gram"))
    kinds = (shared.where("mixed").groupBy("gram", "whole")
             .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last", "place")).alias("one")))
    kinds = settled(spark, kinds)
    again = shared.where("not mixed").select("doc_id", "first", "last").union(
        shared.where("mixed").join(kinds.where("n > 1").select("gram", "whole"), ["gram", "whole"])
        .select("doc_id", "first", "last"))
    listed = kinds.groupBy("one.doc_id").agg(
        F.collect_list(F.struct("one.first", "one.last", "one.place")).alias("runs"))
    blocks = window_blocks(docs.join(listed, "doc_id").select("doc_id", "text", "runs"))
    listed = found_twice(blocks, "common").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    windows = single_windows(docs.join(listed, "doc_id").select("doc_id", "text", "runs"))
    alone = found_twice(windows, "bytes").select("doc_id", F.col("start").alias("first"),
                                                 F.col("start").alias("last"))
    return again.union(alone).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def strip_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the hash of what is left.

    Strings are judged on the input as it stands: every copy goes, also inside
    one text.  Null texts count as empty; texts under 200 bytes stay whole.
    Ids must be unique; rows without one are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    spans = repeated_spans(spark, docs)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
                raw, at, kept = as_bytes(text), 0, hashlib.sha256()
                cut = merged([(s["first"], s["last"] + LENGTH) for s in found]) if found is not None else []
                for start, end in cut:
                    kept.update(raw[at:start])
                    at = end
                kept.update(raw[at:])
                made.append((doc_id, len(raw), sum(e - s for s, e in cut), len(cut), kept.hexdigest()))
            yield pd.DataFrame(made, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.join(spans, "doc_id", "left").mapInPandas(
        rows, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def run_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return strip_repeats(spark, read_table(spark, data_dir, "documents"))
