"""Merkle manifest of a dataset: one root hash that any row can be checked against.

Each row is a leaf.  The leaves of a source form a tree, and the roots of all
sources form the tree above.  A block of 256 neighbouring nodes keeps each
level as one string of hex digests, so parents are hashes of fixed-width
substrings, and the siblings of a node are the substrings on both sides of it.
Block roots are the leaves of the next round, until one node remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.ordering import numbered
from bodega.llm.tables import read_table, settled

FANOUT, DIGEST = 16, 64
BLOCK = FANOUT * FANOUT
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _digest(value: Column) -> Column:
    """Lowercase hex SHA-256 as bytes, which Spark cuts without counting characters."""
    return F.sha2(value, 256).cast("binary")


def leaf_hash(columns: dict[str, Column]) -> Column:
    """Hash of a row's fields, each ``-`` if null, else its length in bytes, a colon and its value."""
    spelled = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                          F.lit("-")) for c in (columns[name] for name in FIELDS)]
    return _digest(F.concat(*spelled))


def _parents(level: Column) -> Column:
    """The level above: one digest for each run of 16 digests."""
    width = FANOUT * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)),
                        "").cast("binary")


def _siblings(level: Column, place: Column) -> Column:
    """Digests left and right of the one at ``place`` within its run."""
    inside = place % FANOUT
    return F.struct(F.substring(level, (place - inside) * DIGEST + 1, inside * DIGEST).alias("left"),
                    F.substring(level, (place + 1) * DIGEST + 1, (FANOUT - 1 - inside) * DIGEST).alias("right"))


def fold(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (tree, place, total, node, ...) with their levels and their top."""
    items = F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in (
        "tree", "place", "total")])))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.max("total").alias("_total"), items.alias("_items"))
    blocks = blocks.withColumn("_level0", F.array_join(F.transform("_items", lambda x: x.node.cast("string")), "")
                               .cast("binary"))
    blocks = blocks.withColumn("_level1", F.when(F.col("_total") > 1, _parents(F.col("_level0"))))
    two = F.when(F.col("_total") > FANOUT, _parents(F.col("_level1")))
    return settled(spark, blocks.withColumn("_top", F.coalesce(two, "_level1", "_level0")))


def unfold(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of ``blocks`` with their way up, given that of the blocks (tree, place, path, ...)."""
    upper = above.drop("node", "total").withColumnsRenamed({"place": "block", "path": "_above"})
    rows = blocks.join(upper, ["tree", "block"])
    rows = rows.select("*", F.inline("_items"))
    at = (F.col("place") % BLOCK).cast("int")
    own = F.filter(F.array(
        F.when(F.col("_total") > 1, _siblings(F.col("_level0"), at)),
        F.when(F.col("_total") > FANOUT, _siblings(F.col("_level1"), F.floor(at / FANOUT).cast("int")))),
        lambda x: x.isNotNull())
    return rows.withColumn("path", F.concat(own, "_above")).drop(
        "block", "_above", "_total", "_items", "_level0", "_level1", "_top")


def climb(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``path``, their siblings level by level, and ``top``, the root of their tree."""
    if nodes.where("total > 1").isEmpty():
        empty = F.array().cast("array<struct<left:binary,right:binary>>")
        return nodes.withColumns({"path": empty, "top": F.col("node")})
    blocks = fold(spark, nodes)
    return unfold(blocks, climb(spark, _tops(blocks)))


def _tops(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("_total") / BLOCK).alias("total"),
                         F.col("_top").alias("node"))


def build_manifest(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, doc_id, leaf, ...) with ``subroot``, ``root`` and ``path``.

    Leaves stand in the order of ``doc_id`` within their source, null first,
    and equal ids in the order of their hash.  Null is a source of its own.
    ``path`` lists the digests left and right of the row's node from the leaf up
    to the root.  An empty table gives no rows.
    """
    kept = [c for c in leaves.columns if c not in ("tree", "place", "total", "node", "path", "subroot", "root")]
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("leaf").alias("node"), *kept)
    rows = numbered(spark, rows.withColumn("_row", F.monotonically_increasing_id()), "tree",
                    ["tree", "doc_id", "node", "_row"], "place").drop("_row")
    sizes = settled(spark, rows.groupBy("tree").agg(F.count("*").alias("total")))
    blocks = fold(spark, rows.join(sizes, "tree"))
    above = settled(spark, climb(spark, _tops(blocks)).withColumnRenamed("top", "subroot"))
    trees = above.where("place = 0").select(F.col("tree").alias("name"), F.col("subroot").alias("node"))
    trees = numbered(spark, trees.withColumn("tree", F.lit("")), "tree", ["tree", "name"], "place")
    roots = climb(spark, trees.withColumn("total", F.lit(sizes.count()))).select(
        F.col("name").alias("tree"), F.col("path").alias("_upper"), F.col("top").alias("root"))
    above = above.join(settled(spark, roots), "tree").withColumn("path", F.concat("path", "_upper")).drop("_upper")
    return unfold(blocks, above).select(*kept, "subroot", "root", "path")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, run: _digest(F.concat(run.left, node, run.right)))


def run_dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether a tampered copy of each fifth document is caught."""
    docs = read_table(spark, data_dir, "documents")
    original = {name: F.col(name) for name in FIELDS}
    tampered = original | {"text": F.translate("text", UPPER, LOWER)}
    leaves = docs.select("doc_id", "source", leaf_hash(original).alias("leaf"),
                         F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf_hash(tampered)).alias("altered"))
    rows = build_manifest(spark, settled(spark, leaves))
    siblings = F.flatten(F.transform("path", lambda run: F.array(run.left.cast("string"), run.right.cast("string"))))
    folded = fold_path(F.coalesce("altered", "leaf"), F.col("path"))
    rows = rows.select("doc_id", F.col("leaf").cast("string"), F.col("subroot").cast("string"),
                       F.col("root").cast("string"), F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                       folded.cast("string").alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
