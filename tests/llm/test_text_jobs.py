"""The text jobs on small tables that the tests build, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bodega.llm import (decontamination, licenses, near_duplicates, pages, quality_net,
                        quality_rules, repeated_bytes, subwords, toxicity)
from bodega.llm.tables import settled
from bodega.llm.words import merged, sliding_min

SYLLABLES = ["ba", "ko", "ri", "tu", "me", "sol", "ven", "dar", "li", "po"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = prose(1, 300), prose(2, 80)
    near = base.split()
    near[150] = "changed"
    rows = [(1, base), (2, base), (3, " ".join(near)), (4, prose(3, 100) + " " + shared + " " + prose(4, 90)),
            (5, prose(5, 120) + " " + shared), (6, None), (7, ""), (8, "Four words are here"),
            (9, "four WORDS are here"), (10, "word " * 400), (11, prose(6, 20_000)), (12, " \t\n "), (13, "é" * 500)]
    return spark.createDataFrame([(i, t, "en", "own") for i, t in rows],
                                 "doc_id long, text string, lang string, spans string").repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (4, 1, 0), (10, 0, 1), (None, 1, 1), (5, None, None)],
                                 "doc_id long, quality int, toxic int")


def test_near_duplicates_form_components(spark, docs):
    got = {r.doc_id: r for r in near_duplicates.link_near_duplicates(spark, docs).collect()}
    assert len(got) == docs.count()
    assert [got[i].component_id for i in (1, 2, 3, 9)] == [1, 1, 1, 8]
    assert all(got[i].kept for i in (1, 4, 5, 6, 7, 8, 10, 11, 12, 13))
    assert [got[i].n_shingles for i in (6, 7, 12, 8, 10)] == [0, 0, 0, 1, 1]


def test_two_near_duplicates_among_many_longer_texts_are_linked(spark):
    shared, few = prose(40, 300), (150, 151)
    rows = [(i, f"{shared} {prose(4000 + i, 30 if i in few else 130)}") for i in range(300)]
    got = near_duplicates.link_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {151}


def test_repeated_bytes_equal_brute_force(spark, docs):
    got = {r.doc_id: r for r in repeated_bytes.strip_repeats(spark, docs).collect()}
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(raw[k:k + 200] for raw in texts.values() for k in range(len(raw) - 199))
    for doc_id, raw in texts.items():
        spans = merged([(k, k + 200) for k in range(len(raw) - 199) if seen[raw[k:k + 200]] > 1])
        left, at = b"", 0
        for a, b in spans:
            left, at = left + raw[at:a], b
        left += raw[at:]
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), len(raw) - len(left), len(spans))
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_blocks_and_windows_of_repeated_bytes_are_made_once(spark, docs):
    found = repeated_bytes.repeated_spans(spark, settled(spark, docs.select("doc_id", "text")))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 2


def test_sliding_min():
    values = np.random.default_rng(1).integers(0, 99, 50).astype(np.uint64)
    for width in (1, 2, 7, 46, 50):
        assert sliding_min(values, width).tolist() == [min(values[i:i + width]) for i in range(51 - width)]
    assert not len(sliding_min(values, 51))


def test_rule_counts_and_verdicts(spark, docs, labels):
    got = {r.doc_id: r for r in quality_rules.filter_by_rules(spark, docs, labels).collect()}
    for row in docs.collect():
        words = (row.text or "").split()
        places = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        hit = {j for i in range(len(words) - 7) if places[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        one = got[row.doc_id]
        assert (one.n_words, one.n_repeat_words, one.word_chars) == (len(words), len(hit), sum(map(len, words)))
        assert one.base_failed == (len(words) < 20 or 100 * len(hit) > 30 * len(words))
        assert one.kept == (not one.base_failed)  # too few labels for any cutoff


def test_few_hundred_labels_are_enough_for_cutoffs(spark):
    rows = [(1000 * k + i, prose(i, 40), lang) for k, lang in enumerate("abcd") for i in range(230)]
    rows += [(9000 + k, prose(k, 40).replace(" ", " # "), lang) for k, lang in enumerate("abcd")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = table.select("doc_id", (F.col("doc_id") < 9000).cast("int").alias("quality"))
    got = quality_rules.filter_by_rules(spark, table, marks).where("not kept").collect()
    assert {r.doc_id for r in got} == {9000, 9001, 9002, 9003}


def test_binomial_tail(spark):
    from math import comb, exp
    row = spark.range(1).select(quality_rules.log_binomial_cdf(
        F.lit(3).cast("long"), F.lit(50).cast("long"), 0.1).alias("p")).first()
    assert exp(row.p) == pytest.approx(sum(comb(50, i) * 0.1**i * 0.9**(50 - i) for i in range(4)))


def test_quality_net_learns_and_takes_any_text(spark, docs, labels):
    rng = np.random.default_rng(3)
    good = [prose(int(s), 60) for s in rng.integers(0, 10**6, 120)]
    bad = [prose(int(s), 60).upper().replace(" ", "!! ") for s in rng.integers(0, 10**6, 60)]
    marks = np.array([1.0] * 80 + [0.0] * 40, np.float32)
    net = quality_net.train(good[:80] + bad[:40], marks, steps=120)
    assert ((net.score(good[80:]) > 0.5).mean() + (net.score(bad[40:]) < 0.5).mean()) / 2 > 0.95
    scored = quality_net.score_quality(spark, docs, labels.limit(0)).collect()
    assert len(scored) == docs.count() and all(r.quality_score == 1 for r in scored)
    assert np.isfinite(net.score([None, "", "x" * 5000])).all()


def test_toxicity_scores(spark):
    rows = [(i, prose(i, 40) + (" you stupid clown " if i % 3 == 0 else " ") + prose(i + 999, 20)) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark, table, marks).collect()}
    assert len(got) == 302 and np.mean([(got[i] >= 0.5) == (i % 3 == 0) for i in range(300)]) > 0.97
    assert got[900] == got[901] < 0.5
    assert {r.score for r in toxicity.score_toxicity(spark, table, marks.limit(0)).collect()} == {0.0}


def test_license_notices(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "Licensed under CC BY-NC 4.0."),
            (3, "A driving license is needed here."), (4, None), (5, ""),
            (6, "This work is licensed under the GNU General Public License, version 3."),
            (7, "The code in this repository is released under the MIT License."),
            (8, "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of "
             "the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of "
             "the License, or\n * (at your option) any later version. */"),
            (9, "#!/bin/sh\n# SPDX-License-Identifier: MIT\n"), (10, f"{' ' * 30}Apache License\n{' ' * 25}"
             "Version 2.0, January 2004\n"), (11, "This library is under the GNU Lesser General Public License v3.0."),
            (12, "word " * 30_000 + "Released under the MIT License. " + "word " * 99 + "Licensed under CC BY 4.0.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = licenses.scan_licenses(table.withColumn("license", F.lit("clash"))).collect()
    assert {(r.doc_id, r.license) for r in got} == {
        (1, "MIT"), (2, "CC-BY-NC-4.0"), (6, "GPL-3.0"), (7, "MIT"), (8, "GPL-3.0"), (9, "MIT"),
        (10, "Apache-2.0"), (11, "LGPL-3.0"), (12, "MIT"), (12, "CC-BY-4.0")}
    texts = dict(rows)
    assert all(r.notice == texts[r.doc_id][r.start:r.start + r.n_chars] for r in got)
    assert licenses.scan_licenses(table.limit(0)).count() == 0


def test_page_text(spark):
    menu = "<div><p>Home page</p><p>All offers</p></div>"
    page = "<html><body>{m}<h1>T{i}</h1><p>Only here &amp; {i}<br>now</p><div class='comments'>me too</div>{m}"
    rows = [(i, f"http://a.example/x/{i}", page.format(m=menu, i=i)) for i in range(3)]
    rows += [(7, None, None), (8, "http://b.example/", "<article><p>One <b>bold</p><form>x</form></article><p>no")]
    got = {r.page_id: r.text for r in pages.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == "T1\n\nOnly here & 1 now"
    assert got[7] == "" and got[8] == "One bold"


@pytest.mark.parametrize(("html", "text"), [
    ("<div class='layout has-sidebar'><article><p>Main text</article><div class=sidebar>x</div></div>", "Main text"),
    ("<div class='sidebar-layout'><nav>x</nav><main><p>Main text</main></div>", "Main text"),
    ("<article><p class='notice'>Note<p>Real one<p>Real two</article>", "Real one\n\nReal two"),
    ("<article><ul><li class=ad>Buy<li>One<li>Two</ul><table><tr><td class=promo>x<td>a<tr><td>b</table></article>",
     "One\n\nTwo\n\na\n\nb"),
    ("<article><p>Main text</article><div class=comments><article>Me too</article></div>", "Main text"),
    ("<article><p>a<div>b</div>c</p>d</article><p>e", "a\n\nb\n\nc\n\nd"),
    ("<script>if (a<b) {}</script>&lt;p&gt; <b>x</b>\n\t y", "<p> x y"),
])
def test_ordinary_markup(html, text):
    assert pages.article_text(pages.page_lines(html), []) == text


def test_shared_lines_go_without_article_elements(spark):
    menu = "".join(f"<div>Menu entry number {k}</div>" for k in range(20))
    body = {i: f"Only page {i} says this one sentence about {prose(i, 8)}." for i in range(8)}
    rows = [(i, f"http://c.example/{i}", f"{menu}<div>{t}</div>{menu}") for i, t in body.items()]
    rows += [(20, "http://c.example/3?print=1", rows[3][2]), (30, "http://d.example/1", rows[0][2])]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_pages(table.withColumn("text", F.lit("clash")).coalesce(1)).collect()}
    assert {i: got[i] for i in body} == body and got[20] == body[3]
    assert body[0] in got[30]  # the only page of its site has nothing to compare
    assert pages.extract_pages(table.limit(0)).count() == 0


def test_pieces_round_trip(spark, docs):
    more = spark.createDataFrame([(50, "  two ▁ spaces\t\n\n😀 end "), (51, "\x00x"), (52, " ")],
                                 "doc_id long, text string")
    encode = lambda d: {r.doc_id: r for r in subwords.encode_texts(d, subwords.default_model()).collect()}
    table = docs.select("doc_id", "text").union(more)
    got = encode(table)
    assert len(got) == 16 and all(r.lossless for r in got.values())
    assert got[6].piece_ids == [] and got[52].n_pieces > 0
    assert encode(table.repartition(7)) == got


def test_decontamination(spark):
    items = [(i, prose(100 + i, 35)) for i in range(12)]
    edited = items[3][1].replace("ko", "k0", 2)
    rows = [(1, prose(7, 200) + " " + items[2][1].upper() + ".\n" + prose(8, 50)), (2, edited), (3, prose(9, 500)),
            (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (99, None), (98, ""), items[0]], "item_id long, text string")
    for block in (5000, 5):
        got = {r.doc_id: r.benchmark_items for r in decontamination.find_items(table, bench, block_items=block).collect()}
        assert got == {1: [2], 2: [3], 3: [], 4: [], 5: []}
    assert decontamination.find_items(table, bench.limit(0)).where("size(benchmark_items) > 0").count() == 0


def test_items_with_replaced_words_and_without_spaces_are_found():
    rng = random.Random(12)
    items = [(i, prose(300 + i, rng.randint(14, 50))) for i in range(100)]
    han = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600))
    index = decontamination.ItemIndex([*items, (500, han[300:340]), (501, "Is it so?"), (502, "是不是")])
    texts, wanted = [], []
    for i, item in items:
        words, left = item.split(), int(0.15 * len(item))
        for at in rng.sample(range(len(words)), len(words)):
            if len(words[at]) <= left:
                left -= len(words[at])
                words[at] = "x" * len(words[at])
        texts.append(f"{prose(600 + i, 90)} \"{' '.join(words)}\" {prose(800 + i, 90)}")
        wanted.append(i)
    got = index.search(texts)
    assert np.mean([g == [i] for i, g in zip(wanted, got, strict=True)]) >= 0.9
    assert index.search([prose(999, 3000), "This is it so? no", "his it so", "x" + han[:500], "他" + "是不是" + "我", None]) == [
        [], [501], [], [500], [502], []]


def test_search_equals_edit_distance_at_every_position():
    rng = random.Random(4)
    items = [(i, prose(20 + i % 7, 30)) for i in range(12)]
    index, limit = decontamination.ItemIndex(items), 0.15
    for _ in range(12):
        item = items[rng.randrange(12)][1]
        text = f"{prose(rng.randrange(999), 20)} {item.replace(rng.choice(SYLLABLES), 'zu', rng.randint(0, 9))} end"
        wanted = []
        for i, one in items:  # the plain table of edit distances, free to start anywhere
            row = list(range(len(one) + 1))
            best = row[-1]
            for ch in text:
                new = [0]
                for j, own in enumerate(one):
                    new.append(min(row[j] + (own != ch), row[j + 1] + 1, new[j] + 1))
                row, best = new, min(best, new[-1])
            if best <= int(limit * len(one)):
                wanted.append(i)
        assert index.search([text]) == [wanted]


def test_links_equal_comparing_all_pairs(spark):
    """Groups of near copies, documents around one common passage, and texts of a few words."""
    rng, passage, rows = random.Random(8), prose(60, 120), []
    for i in range(120):
        words = prose(61 + i % 6, 90).split()
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"own{i}"
        rows.append((i, " ".join(words)))
    rows += [(200 + i, f"{passage} {prose(900 + i, rng.randint(5, 60))}") for i in range(60)]
    rows += [(300 + i, prose(70 + i % 5, 3 + i % 5)) for i in range(30)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} for i, t in rows for w in [t.split()]}
    home = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and home[a] != home[b]:
                low, high = sorted((home[a], home[b]))
                home = {i: low if h == high else h for i, h in home.items()}
    got = near_duplicates.link_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == home
