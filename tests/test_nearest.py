"""Nearest places, compared with a search through all of them."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from bodega.operators import nearest
from bodega.operators.nearest import nearest_places
from bodega.plans import outlets
from compare import assert_same_rows, duck, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_centers_match_sql(spark, scale):
    d = scale_dir(scale)
    assert_same_rows(outlets.run_nearest_centers(spark, d), duck(d).execute(outlets.NEAREST_CENTERS_SQL).df())


@pytest.mark.parametrize("spread", [1, 90])
def test_all_over_the_globe(spark, spread):
    rng = random.Random(spread)
    spot = lambda near: (rng.uniform(-near, near), rng.uniform(-2 * near, 2 * near))
    places = [(f"p{k:03d}", *spot(spread)) for k in range(60)] + [("a", 0.0, 0.0), ("b", None, 5.0)]
    places += [("p900", *places[3][1:]), ("pole", 89.9, 10.0), ("east", 5.0, 179.9)]
    rows = [(k, *spot(90)) for k in range(150)]
    rows += [(900, *places[3][1:]), (901, 89.9, -170.0), (902, 5.0, -179.9), (903, None, 1.0), (904, 0.0, 0.0)]

    def km(a, b):
        (lat1, lon1), (lat2, lon2) = (map(math.radians, x) for x in (a, b))
        part = math.sin((lat2 - lat1) / 2)**2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2)**2
        return 2 * 6371 * math.asin(min(1, math.sqrt(part)))

    got = {r.key: (r.place, r.distance_km) for r in nearest_places(
        spark.createDataFrame(rows, "key int, latitude double, longitude double"), "key",
        spark.createDataFrame(places, "place string, latitude double, longitude double"), "place").collect()}
    assert len(got) == len(rows) and got[903] == got[904] == (None, None) and got[900][0] == "p003"
    for key, *at in rows[:-2]:
        best = min(km(at, p[1:]) for p in places if p[0] not in "ab")
        assert got[key][1] == pytest.approx(best, abs=1e-4)


def test_dense_places_are_searched_in_smaller_cubes(spark):
    """Ever more places in one region must not mean ever more places for each row to meet."""
    def edge(n):
        spots = spark.range(n).select(
            F.col("id").cast("string").alias("place"), (F.rand(1) * 4 + 3).alias("latitude"),
            (F.rand(2) * 4 - 75).alias("longitude"))
        return nearest._search_edges(spots)[0]

    assert edge(6400) <= edge(400) / 2
