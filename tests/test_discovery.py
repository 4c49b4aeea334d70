"""Misspelt labels, dependencies between columns and level shifts, against exhaustive search."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np

from bodega.operators import labels, shifts
from bodega.sources.tables import read_table
from compare import scale_dir


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_all_labels(spark):
    streets = read_table(spark, scale_dir("sf0.01"), "outlet_register").select("street")
    count = Counter(r.street.strip(" ").lower() for r in streets.collect() if r.street is not None)
    expected = {}
    for label, rows in count.items():
        options = [(edit_distance(label, other), -n, other) for other, n in count.items()
                   if n >= 10 * rows and abs(len(other) - len(label)) <= 2]
        near = [o for o in options if o[0] <= 2]
        if near:
            expected[label] = (rows, min(near)[2], min(near)[0])
    got = {r.label: (r.label_rows, r.suggestion, r.edits) for r in labels.suggest_labels(streets).collect()}
    assert expected and got == expected


def test_similar_labels_lose_no_pair(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abñ", k=rng.randint(0, 7))) for _ in range(250)})
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    got = {(r.label, r.target, r.edits) for r in labels.similar_labels(frame, frame).collect()}
    assert got == {(a, b, edit_distance(a, b)) for a in words for b in words if a != b and edit_distance(a, b) <= 2}


def test_cuts_equal_trying_all_of_them():
    rng = np.random.default_rng(1)
    for _ in range(40):
        series = np.repeat(rng.choice([0.5, 1.0, 2.0], 4), rng.integers(2, 5, 4))
        series = series + rng.normal(0, 0.05, len(series))

        def cost(cuts):
            edges = [0, *cuts, len(series)]
            parts = [series[s:e] for s, e in zip(edges, edges[1:], strict=False)]
            if min(map(len, parts)) < 2:
                return np.inf
            return sum(((p - p.mean()) ** 2).sum() for p in parts) + 0.3 * len(cuts)

        options = [c for k in range(5) for c in itertools.combinations(range(1, len(series)), k)]
        assert shifts.best_cuts(series, 0.3, 2) == list(min(options, key=cost))
    assert shifts.best_cuts(np.ones(5), 2.0, 28) == []


def test_a_planted_shift_is_found_on_its_day(spark):
    sales = spark.sql("""
        SELECT dc_id, day AS sale_date, CAST(CASE WHEN dc_id = 'up' AND day >= '2024-07-01' THEN 260 ELSE 130 END AS LONG)
               AS orders_delivered
        FROM (SELECT explode(sequence(DATE'2023-07-01', DATE'2025-06-30')) AS day), VALUES ('up'), ('flat') AS t(dc_id)
        UNION ALL SELECT 'none', DATE'2024-01-01', 0L""")
    days = sorted(str(r.shift_date) for r in shifts.demand_level_shifts(sales).where("dc_id <> 'up'").collect())
    assert days == []
    found = [r for r in shifts.demand_level_shifts(sales).where("dc_id = 'up'").collect()]
    assert "2024-07-01" in {str(r.shift_date) for r in found}
    assert all(r.level_after != r.level_before for r in found)
