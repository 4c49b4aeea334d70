"""Region-by-day operators: spines, membership, member counts, rollups and
gap filling.

Membership is a semi-join done once: distinct non-NULL ``(region, dc_id)``
pairs.  Facts are first summed per ``(dc_id, date)`` so that a hot center
reaches the membership join as a few hundred rows (one per day) rather than a
third of the table, then joined and summed again per region and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.functions import draws
from bodega.functions.exprs import MONEY_SUM, round_even


def date_bounds(df: DataFrame, col: str) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest non-NULL value of a date column (two scalars)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def date_spine(keys: DataFrame, start: dt.date | None, end: dt.date | None,
               day_col: str = "day") -> DataFrame:
    """One row per key row and day, both ends included; none when end < start."""
    if start is None or end is None or end < start:
        return keys.where(F.lit(False)).withColumn(day_col, F.lit(None).cast("date"))
    days = F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))
    return keys.select("*", F.explode(days).alias(day_col))


def group_members(dim: DataFrame, key: str = "dc_id", group: str = "region") -> DataFrame:
    """Distinct ``(group, key)`` pairs with both present."""
    return dim.where(F.col(key).isNotNull() & F.col(group).isNotNull()) \
              .select(group, key).distinct()


def member_rows(facts: DataFrame, dim: DataFrame, key: str = "dc_id", group: str = "region",
                date_col: str = "sale_date") -> DataFrame:
    """Each fact with a non-NULL date once per group its key belongs to."""
    counted = facts.where(F.col(date_col).isNotNull())
    return group_members(dim, key, group).join(counted, key, "inner")


def count_members(dim: DataFrame, groups: DataFrame, group: str = "region",
                  out_col: str = "total_dcs") -> DataFrame:
    """Dimension rows per group (repeats counted), 0 for a group with none."""
    counts = dim.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias(out_col))
    return (groups.select(group).join(counts, group, "left")
                  .withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)).cast("long")))


def rollup_daily(facts: DataFrame, dim: DataFrame, key: str = "dc_id", group: str = "region",
                 date_col: str = "sale_date", with_fill_rate: bool = False) -> DataFrame:
    """Orders, units and revenue per group and day over member facts.

    Revenue is added exactly and rounded half to even after summing.  Returns
    ``(group, date, total_orders, total_units, total_revenue_cop, sales_rows)``
    and, with ``with_fill_rate``, the order-weighted fill rate.
    """
    aggs = [F.sum("orders_delivered").alias("o"), F.sum("units_sold").alias("u"),
            F.sum(F.col("revenue_cop").cast(MONEY_SUM)).alias("r"),
            F.count(F.lit(1)).alias("n")]
    if with_fill_rate:
        aggs.append(F.sum(F.col("fill_rate_pct") * F.col("orders_delivered")).alias("fw"))
    per_key_day = facts.where(F.col(date_col).isNotNull()).groupBy(key, date_col).agg(*aggs)
    joined = group_members(dim, key, group).join(per_key_day, key, "inner")
    final = [F.sum("o").cast("long").alias("total_orders"),
             F.sum("u").cast("long").alias("total_units"),
             round_even(F.sum("r"), 0).alias("total_revenue_cop"),
             F.sum("n").cast("long").alias("sales_rows")]
    if with_fill_rate:
        final.append(F.try_divide(F.sum("fw"), F.sum("o").cast("double")).alias("fill_rate_pct"))
    return joined.groupBy(group, date_col).agg(*final)


def fill_gaps(spine: DataFrame, totals: DataFrame, keys: Sequence[str], mode: str = "zero",
              seed: int = 42, group: str = "region", date_col: str = "kpi_date") -> DataFrame:
    """Keep every spine row; rows without totals are filled and flagged.

    ``zero`` fills 0, 0 and 0.0.  ``synthetic`` draws totals the way the
    workshop tables do: orders uniform in 200..899, units ``trunc(orders * U(60,
    140))`` and revenue ``round(units * U(1800, 2600))``, keyed by
    ``(seed, group, date)``.
    """
    t = totals.select(*keys, "total_orders", "total_units", "total_revenue_cop",
                      F.lit(True).alias("_has"))
    j = spine.join(t, list(keys), "left")
    filled = F.col("_has").isNull()
    k = [group, date_col]
    if mode == "zero":
        o, u, r = F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0.0)
    elif mode == "synthetic":
        o = draws.uniform_int(seed, "kpi_fill_orders", k, 200, 900)
        u = (o * draws.uniform_real(seed, "kpi_fill_units", k, 60, 140)).cast("long")
        r = round_even(u * draws.uniform_real(seed, "kpi_fill_price", k, 1800, 2600), 0)
    else:
        raise ValueError(f"unknown fill mode {mode!r}")
    return (j.withColumn("is_filled", filled)
             .withColumn("total_orders", F.when(filled, o).otherwise(F.col("total_orders")))
             .withColumn("total_units", F.when(filled, u).otherwise(F.col("total_units")))
             .withColumn("total_revenue_cop",
                         F.when(filled, r).otherwise(F.col("total_revenue_cop")))
             .drop("_has"))


def regional_fill_rate(facts: DataFrame, dim: DataFrame, key: str = "dc_id", group: str = "region",
                       date_col: str = "sale_date") -> DataFrame:
    """Order-weighted mean fill rate per group and day over member facts:
    sum(rate x orders) / sum(orders), NULL when the order sum is 0."""
    return rollup_daily(facts, dim, key, group, date_col, with_fill_rate=True) \
        .select(group, date_col, "fill_rate_pct")
