"""Days on which a center's demand moves to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.operators.metrics import _index_at, _indices, _per_key_day

SAME = 1e-9


def best_cuts(series: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where to cut ``series`` so that squared differences from each stretch's mean, plus ``penalty`` a cut, are least.

    Exact search over all cuts that leave at least ``shortest`` values in each
    stretch; ties go to fewer, then to earlier cuts.
    """
    n = len(series)
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (series, series * series))
    cost, cuts, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -penalty
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        stretch = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        whole = cost[start] + stretch + penalty
        near = np.flatnonzero(whole <= whole.min() + SAME)
        last[end] = near[np.argmin(cuts[near])]
        cost[end], cuts[end] = whole[last[end]], cuts[last[end]] + (last[end] > 0)
    found, end = [], n if n >= shortest else 0
    while end and last[end]:
        end = last[end]
        found.append(int(end))
    return found[::-1]


def demand_level_shifts(sales: DataFrame, penalty: float = 2.0, shortest: int = 28, key: str = "dc_id",
                        date_col: str = "sale_date", value: str = "orders_delivered") -> DataFrame:
    """One row per shift of a center: its first day and the mean level on both sides, 1 being the center's mean.

    Works on one seasonally adjusted value per center and day, so a center
    with very many rows is no larger than others.
    """
    days = _per_key_day(sales, key, date_col, value)
    factor = _index_at("_wk", F.weekday(date_col)) * _index_at("_mm", F.month(date_col))
    series = days.join(_indices(days, key, date_col), key).select(
        key, date_col, F.coalesce(F.try_divide(F.col("_s") / F.col("_n"), factor), F.lit(0.0)).alias("level"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(date_col)
        level = rows["level"].to_numpy()
        mean = level.mean()
        edges = [0, *(best_cuts(level / mean, penalty, shortest) if mean else []), len(level)]
        means = [level[s:e].mean() / mean if mean else 0.0 for s, e in zip(edges, edges[1:], strict=False)]
        return pd.DataFrame({key: rows[key].iloc[0], "shift_date": rows[date_col].iloc[edges[1:-1]].to_numpy(),
                             "level_before": means[:-1], "level_after": means[1:]})

    return series.groupBy(key).applyInPandas(
        shifts, f"{key} string, shift_date date, level_before double, level_after double")
