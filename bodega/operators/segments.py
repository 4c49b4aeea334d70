"""Distributed k-means over a few numeric measures.

Rows stay on the executors.  Each step is one aggregate that returns a sum for
each segment, so only the segment means pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.functions import draws
from bodega.functions.exprs import ensure_checkpoint_dir

Mean = tuple[float, ...]


def standardized(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``df`` with ``_z``: the measures scaled to mean 0 and deviation 1, or 0 where one never varies."""
    stats = df.agg(*[f(m) for m in measures for f in (F.avg, F.stddev_pop)]).first()
    scaled = [(F.col(m) - mean) / dev if dev else F.lit(0.0)
              for m, mean, dev in zip(measures, stats[::2], stats[1::2], strict=True)]
    return df.withColumn("_z", F.array(*scaled))


def _distance(mean: Mean) -> Column:
    return sum(((F.col("_z")[i] - v) * (F.col("_z")[i] - v) for i, v in enumerate(mean)), F.lit(0.0))


def _nearest(means: list[Mean]) -> Column:
    """Struct of the squared distance to the nearest mean and that mean's number."""
    return F.least(*[F.struct(_distance(m).alias("d"), F.lit(i).alias("s")) for i, m in enumerate(means)],
                   F.struct(F.lit(float("inf")).alias("d"), F.lit(-1).alias("s")))


def _spread_means(df: DataFrame, k: int, key: str, seed: int) -> list[Mean]:
    """Up to ``k`` different rows, each drawn in proportion to its squared distance from those before."""
    means: list[Mean] = []
    while len(means) < k:
        weight = _nearest(means).d if means else F.lit(1.0)
        draw = F.log(draws.uniform_real(seed, f"segment_{len(means)}", [key], 0, 1)) / F.col("_w")
        found = df.withColumn("_w", weight).where("_w > 0").agg(F.max_by("_z", F.struct(draw, F.col(key)))).first()[0]
        if found is None:
            break
        means.append(tuple(found))
    return means


def add_segments(df: DataFrame, measures: Sequence[str], key: str, k: int, seed: int = 42,
                 tolerance: float = 0.002, max_steps: int = 200) -> DataFrame:
    """``df`` with ``segment``, numbered from 0 in no special order.

    Rows with equal measures share a segment.  No segment is empty: one that
    loses its last row starts again at the row farthest from its mean.  Fewer
    than ``k`` different rows give a segment each.  Steps end once at most
    ``tolerance`` of all rows lie nearer to another segment's mean than to
    that of their own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = standardized(df, measures).checkpoint()
    means, before, total = _spread_means(rows, k, key, seed), None, rows.count()
    if not means:
        return df.withColumn("segment", F.lit(None).cast("int"))
    for _ in range(max_steps):
        moved = _nearest(before).s != F.col("_near.s") if before else F.lit(True)
        found = {r.s: r for r in rows.withColumn("_near", _nearest(means)).groupBy(F.col("_near.s").alias("s")).agg(
            F.count_if(moved).alias("moved"), F.array(*[F.avg(F.col("_z")[i]) for i in range(len(measures))])
            .alias("mean"), F.max_by("_z", F.col("_near.d")).alias("far"), F.max("_near.d").alias("d")).collect()}
        if before and len(found) == len(means) and sum(r.moved for r in found.values()) <= tolerance * total:
            break
        farthest = iter(sorted(found.values(), key=lambda r: -r.d))
        whole = len(found) == len(means)
        before = means if whole else None
        means = [tuple(found[i].mean if i in found else next(farthest).far) for i in range(len(means))]
    return rows.withColumn("segment", _nearest(before or means).s).drop("_z")
