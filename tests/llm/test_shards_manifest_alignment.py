"""Shards, the dataset manifest and token alignment, compared with plain loops.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bodega.llm import alignment, manifest, shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "ko", "Ri", "tu", "sol", "ven"], k=rng.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 5 + i % 60), "en", f"s{i % 7}") for i in range(300)]
    rows += [(1000 + i, "A copied text, held by a third of all rows.", "en", "hot") for i in range(200)]
    rows += [(5, None, None, None), (6, "", "es", None), (7, "é" * 3000, "fr", "ß"), (8, "<s> <|endoftext|> ▁", "en", "é"),
             (None, "no id", "en", "s1"), (9, prose(9, 14), "en", "s2"), (9, prose(9, 14), "en", "s2")]
    return spark.createDataFrame([(i, t, g, s, None if t is None else len(t), "own") for i, t, g, s in rows],
                                 SCHEMA).repartition(5)


def assigned(spark, docs, **options):
    return shards.shard_rows(spark, docs, F.coalesce("text", F.lit("")), shards.text_bytes(F.col("text")), **options)


def test_shards_hold_every_row_once_and_have_nearly_equal_bytes(spark, docs):
    rows = assigned(spark, docs).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(r["size"] == len((r.text or "").encode()) + 1 for r in rows)
    held = [[r for r in rows if r.shard == s] for s in range(8)]
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in held)
    sizes = [sum(r["size"] for r in part) for part in held]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_equal_texts_share_a_shard_when_the_margin_allows(spark):
    rows = [(i, f"text number {i // 4}") for i in range(4000)]
    got = assigned(spark, spark.createDataFrame(rows, "doc_id long, text string"), tolerance=0.02).collect()
    homes = {}
    for r in got:
        homes.setdefault(r.text, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_shards_of_few_or_no_rows(spark, docs):
    assert assigned(spark, docs.limit(0)).count() == 0
    one = assigned(spark, docs.where("source = 'ß'")).collect()
    assert [r.slot for r in one] == [0]


def test_written_shards_give_back_every_row(spark, docs, tmp_path):
    got = shards.write_shards(spark, docs.drop("shard"), str(tmp_path / "out"), shards=3)
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert {r.shard for r in got.collect()} == {0, 1, 2}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for leaf in under[j]:
                    paths[leaf].append(("".join(nodes[run.start:j]), "".join(nodes[j + 1:run.stop])))
        under = [[leaf for j in run for leaf in under[j]] for run in runs]
        nodes = [sha("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("copies", [1, 9])
def test_manifest_equals_a_tree_built_in_a_loop(spark, docs, copies):
    """Nine times the hot source needs a third level of blocks."""
    more = docs.where("source = 'hot'").crossJoin(spark.range(copies - 1).withColumnRenamed("id", "k"))
    docs = docs.unionByName(more.withColumn("doc_id", F.col("doc_id") + 1000 * (F.col("k") + 1)).drop("k"))
    leaf = manifest.leaf_hash({c: F.col(c) for c in manifest.FIELDS})
    got = manifest.build_manifest(spark, docs.withColumn("leaf", leaf)).collect()
    by_source = {}
    for r in docs.collect():
        hashed = sha("".join("-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in manifest.FIELDS))
        by_source.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id, hashed))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([x[2] for x in sorted(by_source[s])]) for s in sources]
    root, upper = plain_tree([t[0] for t in trees])
    expected = Counter()
    for s, (subroot, paths), above in zip(sources, trees, upper, strict=True):
        for (_, doc_id, hashed), path in zip(sorted(by_source[s]), paths, strict=True):
            expected[doc_id, hashed, subroot, root, str(path + above)] += 1
    assert Counter((r.doc_id, r.leaf.decode(), r.subroot.decode(), r.root.decode(),
                    str([(p.left.decode(), p.right.decode()) for p in r.path])) for r in got) == expected
    assert {r.shard for r in got} == {"own"}


def test_manifest_of_one_row_and_of_none(spark, docs):
    leaves = docs.withColumn("leaf", manifest.leaf_hash({c: F.col(c) for c in manifest.FIELDS}))
    one = manifest.build_manifest(spark, leaves.where("source = 'ß'")).withColumn(
        "folded", manifest.fold_path(F.col("leaf"), F.col("path"))).collect()
    assert [(r.root, r.path, r.folded) for r in one] == [(one[0].leaf, [], one[0].leaf)]
    assert manifest.build_manifest(spark, leaves.limit(0)).count() == 0


def plain_groups(text: str, a: alignment.Side, b: alignment.Side) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    cuts = []
    for side in (a, b):
        ids, ends, at = side.encode([text])[0], {}, 0
        if b"".join(side.spelled[i] for i in ids) != f" {text}".encode():
            return []
        for i in ids:
            at += len(side.spelled[i])
            ends[at] = i
        cuts.append(ends)
    shared = [0, *sorted(cuts[0].keys() & cuts[1].keys())]
    return [tuple([i for end, i in side.items() if low < end <= high] for side in cuts)
            for low, high in zip(shared, shared[1:], strict=False)]


def test_alignment_equals_counting_every_pair(spark, docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = alignment.byte_side(files[0]), alignment.piece_side(files[1])
    texts = [(r.doc_id, plain_groups(r.text, a, b)) for r in docs.collect()]
    links = [[(x, y) for left, right in groups for x in left for y in right] for _, groups in texts]
    held, total = Counter(p for one in links for p in set(one)), Counter(p for one in links for p in one)
    top = {}
    for (x, _), n in held.items():
        top[x] = max(top.get(x, 0), n)
    expected = Counter()
    for (doc_id, groups), one in zip(texts, links, strict=True):
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected[doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(one),
                 sum(held[p] == top[p[0]] for p in one), sum(held[p] for p in one), sha(spelled) if groups else ""] += 1
    rows, pairs = alignment.align_tokens(spark, docs, *files)
    assert Counter(map(tuple, rows.collect())) == expected
    assert {(r.a, r.b): (r.documents, r.links) for r in pairs.collect()} == {p: (held[p], total[p]) for p in held}
    assert alignment.align_tokens(spark, docs.limit(0), *files)[0].count() == 0


def test_special_tokens_are_plain_text_and_lost_bytes_leave_no_tokens():
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = alignment.byte_side(files[0]), alignment.piece_side(files[1])
    assert len(a.encode(["<|endoftext|>"])[0]) > 1
    made = alignment.Aligned(a, b, ["<s> plain", "a ▁ becomes a space", ""])
    assert [n > 0 for n in made.counts()["n_a"]] == [True, False, False]


def test_bitmaps_of_common_pairs_stay_small():
    for places in (np.array([1, 5]), np.arange(0, 4000, 3), np.arange(4096)):
        ones = np.ones(len(places), np.int64)
        packed = alignment.postings([(7 * ones, 3 * ones, places, 1 + places % 4)])
        assert packed["plane"] == ([0, 1] if len(places) == 2 else [0, 1, 2])
        assert max(map(len, packed["bits"])) <= alignment.PLAIN
