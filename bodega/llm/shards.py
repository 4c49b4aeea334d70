"""Put documents into shards of nearly equal size by histogram sort.

Rows are ordered by a hash of their text, so equal texts stand together.  The
splitters between shards are found before anything moves: each round counts
the exact bytes below a set of candidate keys in one distributed aggregate and
narrows the gap that holds each splitter, until a candidate is close enough to
the wanted size.  Then all rows are exchanged once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.ordering import numbered
from bodega.llm.tables import read_table, settled

#: The order of rows: hash of the text, hash of the id, then place in the input.
KEYS = ["_text_key", "_id_key", "_row_key"]
TOP = 1 << 62
PROBES = 256


class Gap(NamedTuple):
    """Keys that start with ``prefix`` and go on from ``low`` to below ``high``."""

    prefix: tuple[int, ...]
    low: int
    high: int
    below: int


def _hash_key(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 2)


def _counts(rows: DataFrame, gaps: list[Gap], size: str) -> dict[Gap, list[tuple[int, int, int]]]:
    """(smallest key, largest key, bytes) of each filled bin of each gap, in order."""
    gap_no, bin_no, key = F.lit(None).cast("int"), F.lit(None).cast("long"), F.lit(None).cast("long")
    for i, gap in enumerate(gaps):
        k = F.col(KEYS[len(gap.prefix)])
        inside = (k >= gap.low) & (k < gap.high)
        for name, value in zip(KEYS, gap.prefix, strict=False):
            inside &= F.col(name) == value
        step = -(-(gap.high - gap.low) // PROBES)
        gap_no = F.when(inside, i).otherwise(gap_no)
        bin_no = F.when(inside, F.floor(F.expr(f"(`{KEYS[len(gap.prefix)]}` - {gap.low}) div {step}"))).otherwise(bin_no)
        key = F.when(inside, k).otherwise(key)
    counted = (rows.select(gap_no.alias("gap"), bin_no.alias("bin"), key.alias("key"), F.col(size).alias("size"))
               .where("gap is not null").groupBy("gap", "bin")
               .agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("size").alias("bytes")))
    found: dict[Gap, list[tuple[int, int, int]]] = {gap: [] for gap in gaps}
    for r in sorted(counted.collect(), key=lambda r: (r.gap, r.bin)):
        found[gaps[r.gap]].append((r["first"], r["last"], r["bytes"]))
    return found


def find_splitters(rows: DataFrame, size: str, shards: int, tolerance: float) -> list[tuple[int, int, int]]:
    """The first key of each shard but the first.

    A splitter may miss its exact place by ``tolerance`` of a shard.  Within
    that margin it never parts equal texts; a larger group of equal texts is
    parted between its documents.  Only the counts of at most ``PROBES`` bins
    for each open gap reach the driver in a round.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    margin = tolerance * total / shards
    wanted = {k: total * k / shards for k in range(1, shards)}
    gaps = {k: Gap((), 0, TOP, 0) for k in wanted} if total else {}
    found = dict.fromkeys(wanted, (0, 0, 0))
    while gaps:
        counts = _counts(rows, sorted(set(gaps.values())), size)
        for k, gap in list(gaps.items()):
            below, edges = gap.below, []
            for first, last, held in counts[gap]:
                edges.append((abs(below - wanted[k]), first))
                if below <= wanted[k] <= below + held:
                    inner = Gap(gap.prefix, first, last + 1, below)
                below += held
            edges.append((abs(below - wanted[k]), counts[gap][-1][1] + 1))
            miss, edge = min(edges)
            single = inner.high - inner.low == 1
            if miss <= margin or single and len(gap.prefix) == len(KEYS) - 1:
                found[k] = (*gap.prefix, edge, 0, 0)[:len(KEYS)]
                del gaps[k]
            else:
                gaps[k] = Gap((*gap.prefix, inner.low), 0, TOP, inner.below) if single else inner
    return [found[k] for k in sorted(found)]


def shard_rows(spark: SparkSession, docs: DataFrame, text_key: Column, size: Column, shards: int = 8,
               tolerance: float = 0.002) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``docs`` needs ``doc_id``; columns named ``size``, ``shard`` or ``slot``
    are replaced.  Shards differ by about ``tolerance`` of their size, or by the
    largest document where that is more.  Null ids and texts, repeated ids and
    repeated rows are rows like any other; an empty table gives no rows.
    """
    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    keyed = settled(spark, docs.select(*[F.col(f"`{c}`") for c in kept], size.cast("long").alias("size"),
                                       _hash_key(text_key).alias(KEYS[0]), _hash_key(F.col("doc_id")).alias(KEYS[1]),
                                       F.monotonically_increasing_id().alias(KEYS[2])))
    shard = F.lit(0)
    for splitter in find_splitters(keyed, "size", shards, tolerance):
        bound = F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(KEYS, splitter, strict=True)])
        shard += (F.struct(*KEYS) >= bound).cast("int")
    return numbered(spark, keyed.withColumn("shard", shard), "shard", KEYS, "slot").drop(*KEYS)


def text_bytes(text: Column) -> Column:
    """Bytes that a text takes in a shard file: its UTF-8 bytes and one separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(spark: SparkSession, docs: DataFrame, folder: str, shards: int = 8) -> DataFrame:
    """Write whole ``docs`` rows to ``folder/shard=N``, each shard in slot order; returns the rows read back."""
    placed = shard_rows(spark, docs, F.col("text"), text_bytes(F.col("text")), shards)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return spark.read.parquet(folder)


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.crc32(text).alias("text_crc32"))
    placed = shard_rows(spark, docs.select("doc_id", "text_crc32", text_bytes(F.col("text")).alias("bytes"),
                                           F.xxhash64("text").alias("text_hash")),
                        F.col("text_hash"), F.col("bytes"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
