"""Keyed random draws as column expressions.

``rand(seed)`` changes with the partitioning of its input, so every draw here
is a pure function of ``(seed, stream, key columns)``: a 64-bit xxhash of
those values, turned into a uniform in (0, 1).  The same seed and key give the
same value on any number of tasks, after a lost executor is recomputed, and in
any run.  Use one stream name per column (and per defect) so draws are
independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)

KeyLike = str | Column


def _cols(keys: Sequence[KeyLike]) -> list[Column]:
    out: list[Column] = []
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        # A NULL is skipped by the hash, so add its null flag to keep
        # (NULL, 'a') and ('a', NULL) apart.
        out.extend([c, c.isNull()])
    return out


def key_hash(seed: int, stream: str, keys: Sequence[KeyLike]) -> Column:
    """Signed 64-bit hash of the seed, the stream name and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(stream), *_cols(keys))


def uniform(seed: int, stream: str, keys: Sequence[KeyLike]) -> Column:
    """Uniform draw in the open interval (0, 1), 53 bits of resolution."""
    h = F.shiftrightunsigned(key_hash(seed, stream, keys), 11)
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def uniform_real(seed: int, stream: str, keys: Sequence[KeyLike], lo: float, hi: float) -> Column:
    """Uniform real in [lo, hi)."""
    return F.lit(float(lo)) + uniform(seed, stream, keys) * F.lit(float(hi) - float(lo))


def uniform_int(seed: int, stream: str, keys: Sequence[KeyLike], lo: int, hi: int) -> Column:
    """Uniform integer in lo .. hi - 1 (``hi`` excluded, like ``randint``)."""
    return (F.lit(int(lo)) + F.floor(uniform(seed, stream, keys) * F.lit(int(hi) - int(lo)))
            ).cast("long")


def uniform_index(seed: int, stream: str, keys: Sequence[KeyLike], n: Column | int) -> Column:
    """Uniform integer in 0 .. n - 1 where ``n`` may be a column."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.least(F.floor(uniform(seed, stream, keys) * n_col).cast("long"),
                   n_col.cast("long") - F.lit(1))


def bernoulli(seed: int, stream: str, keys: Sequence[KeyLike], p: float) -> Column:
    """True with probability ``p``."""
    return uniform(seed, stream, keys) < F.lit(float(p))


def normal(seed: int, stream: str, keys: Sequence[KeyLike], mean: float = 0.0,
           sd: float = 1.0) -> Column:
    """Normal draw by the Box-Muller transform over two keyed uniforms."""
    u1 = uniform(seed, stream + "#1", keys)
    u2 = uniform(seed, stream + "#2", keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(float(mean)) + F.lit(float(sd)) * z


def clipped_normal(seed: int, stream: str, keys: Sequence[KeyLike], mean: float, sd: float,
                   lo: float, hi: float, places: int | None = None) -> Column:
    """Normal draw clipped to [lo, hi], optionally rounded half-even."""
    v = F.least(F.greatest(normal(seed, stream, keys, mean, sd), F.lit(float(lo))),
                F.lit(float(hi)))
    return F.bround(v, places) if places is not None else v


def weighted_choice(seed: int, stream: str, keys: Sequence[KeyLike],
                    values: Sequence[object], weights: Sequence[float] | None = None) -> Column:
    """One of ``values`` with the given (or equal) weights, as a CASE on a uniform."""
    if weights is None:
        weights = [1.0] * len(values)
    total = float(sum(weights))
    u = uniform(seed, stream, keys)
    acc = 0.0
    expr = None
    for value, weight in zip(values[:-1], weights[:-1]):
        acc += weight / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def choice_from_array(seed: int, stream: str, keys: Sequence[KeyLike], array: Column) -> Column:
    """Uniform element of an array column (NULL for an empty array)."""
    idx = uniform_index(seed, stream, keys, F.size(array))
    return F.when(F.size(array) > 0, F.element_at(array, (idx + F.lit(1)).cast("int")))
