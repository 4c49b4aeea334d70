"""Test-data synthesis operators: numbered entities, keyed random columns,
seasonal demand and the measures derived from it.

Every draw is keyed (see :mod:`bodega.functions.draws`), so a generated
table is the same on any number of tasks and after recomputation.  Nothing is
generated on the driver: rows come from ``spark.range`` or ``explode`` and
lookups are joins, or expressions built from lookup tables whose row count
is checked before they are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bodega.functions import draws
from bodega.functions.exprs import round_even, vocabulary

#: Demand factor per weekday, Monday to Sunday.
WEEKDAY_FACTORS = [1.05, 1.02, 1.00, 1.03, 1.12, 1.18, 0.80]
#: Demand factor per month, January to December.
MONTH_FACTORS = [1.15, 1.10, 1.08, 0.98, 0.95, 0.92, 0.94, 0.96, 0.97, 1.00, 1.05, 1.28]
#: Yearly linear demand growth.
GROWTH_PER_YEAR = 0.05


def weekday_factor(date: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_FACTORS]), F.weekday(date) + 1)


def month_factor(date: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in MONTH_FACTORS]), F.month(date))


def seasonal_baseline(df: DataFrame, date_col: str, base_col: str, origin: dt.date,
                      growth: float = GROWTH_PER_YEAR, out_col: str = "expected_orders") -> DataFrame:
    """Expected demand = base x weekday factor x month factor x (1 + growth x
    days since ``origin`` / 365); days are negative before the origin."""
    d = F.col(date_col)
    trend = F.lit(1.0) + F.lit(float(growth)) * F.datediff(d, F.lit(origin)).cast("double") / F.lit(365.0)
    return df.withColumn(out_col, F.col(base_col).cast("double") * weekday_factor(d)
                         * month_factor(d) * trend)


ROWS_PER_TASK = 1_000_000


def range_partitions(spark, rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Task count for generating ``rows`` rows: at least the cluster's
    parallelism, and about ``rows_per_task`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, -(-int(rows) // rows_per_task))


def segment_index(ids: Column, offsets: Sequence[int]) -> Column:
    """Index of the segment holding each id, for segments starting at the
    sorted ``offsets`` (the first is 0)."""
    expr = None
    for i, start in enumerate(offsets[1:]):
        cond = ids < F.lit(int(start))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(offsets) - 1)
    return last if expr is None else expr.otherwise(last)


def expand_entities(groups: DataFrame, count: Column | int, order_col: str = "table_order",
                    prefix_col: str = "prefix", places_col: str = "places",
                    rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Expand each group into ``count`` numbered rows.

    Numbers run 1, 2, ... across all groups in ``order_col`` order; the i-th
    row of a group (from 0) takes place ``i mod len(places)``.  Adds ``seq``,
    ``dc_id`` (``DC-<prefix>-<seq, at least 4 digits>``), ``dc_code``
    (``<prefix><seq, at least 3 digits>``), ``department`` and ``city``.

    Rows come from ``spark.range`` split over many tasks, so a large count is
    not generated by the one task that holds the small group table.  The
    group table is bounded (its row count is checked when its offsets are
    read) and is broadcast to the generated rows.
    """
    spark = groups.sparkSession
    cnt = count if isinstance(count, Column) else F.lit(int(count))
    g = groups.withColumn("_cnt", cnt.cast("long")).where(F.col("_cnt") > 0)
    before = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    g = (g.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("long"))
          .withColumn("_gidx", (F.row_number().over(Window.orderBy(order_col)) - 1).cast("int")))
    bounds = sorted(vocabulary(g, ["_offset", "_cnt"]))
    total = sum(c for _, c in bounds)
    ids = spark.range(0, max(total, 0), 1, range_partitions(spark, total, rows_per_task))
    rows = ids.withColumn("_gidx", segment_index(F.col("id"), [o for o, _ in bounds]) if bounds else F.lit(0))
    rows = rows.join(F.broadcast(g), "_gidx").withColumn("_i", F.col("id") - F.col("_offset"))
    n_places = F.size(places_col)
    place = F.when(n_places > 0, F.element_at(places_col, (F.pmod(F.col("_i"), n_places) + 1).cast("int")))
    seq = (F.col("id") + 1).cast("long")
    return rows.select(*groups.columns, seq.alias("seq"),
                       F.format_string("DC-%s-%04d", F.col(prefix_col), seq).alias("dc_id"),
                       F.format_string("%s%03d", F.col(prefix_col), seq).alias("dc_code"),
                       place["department"].alias("department"), place["city"].alias("city"))


@dataclass(frozen=True)
class Measure:
    """One keyed random column.

    ``kind`` is ``int`` (uniform lo .. hi - 1), ``real`` (uniform [lo, hi),
    optionally multiplied by ``scale_by`` and truncated with ``trunc``),
    ``flag`` (true with probability ``p``) or ``normal`` (mean, sd, clipped to
    [lo, hi] and rounded to ``places``).
    """
    name: str
    kind: str
    lo: float = 0.0
    hi: float = 1.0
    p: float = 0.5
    mean: float = 0.0
    sd: float = 1.0
    places: int | None = None
    scale_by: str | None = None
    trunc: bool = False


def measure_column(m: Measure, seed: int, keys: Sequence[str]) -> Column:
    stream = "measure_" + m.name
    if m.kind == "int":
        return draws.uniform_int(seed, stream, keys, int(m.lo), int(m.hi))
    if m.kind == "flag":
        return draws.bernoulli(seed, stream, keys, m.p)
    if m.kind == "normal":
        return draws.clipped_normal(seed, stream, keys, m.mean, m.sd, m.lo, m.hi, m.places)
    if m.kind == "real":
        v = draws.uniform_real(seed, stream, keys, m.lo, m.hi)
        if m.scale_by:
            v = F.col(m.scale_by).cast("double") * v
        if m.trunc:
            return v.cast("long")
        return F.bround(v, m.places) if m.places is not None else v
    raise ValueError(f"unknown measure kind {m.kind!r}")


def add_random_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure],
                        seed: int = 42) -> DataFrame:
    """Add one keyed random column per measure; each has its own stream."""
    return df.select("*", *[measure_column(m, seed, keys).alias(m.name) for m in measures])


def add_weighted_category(df: DataFrame, keys: Sequence[str], out_col: str, values: Sequence[object],
                          weights: Sequence[float] | None = None, seed: int = 42) -> DataFrame:
    """Add a categorical column drawn with the given (or equal) weights."""
    return df.withColumn(out_col, draws.weighted_choice(seed, "category_" + out_col, keys,
                                                        values, weights))


def add_conditional_draw(df: DataFrame, params: DataFrame, by: str, keys: Sequence[str],
                         draws_spec: Sequence[tuple[str, str, str, int | None]],
                         seed: int = 42) -> DataFrame:
    """Add uniform draws whose bounds come from a parameter table joined on
    ``by``: ``draws_spec`` lists ``(out_col, lo_col, hi_col, places)``.  Rows
    whose ``by`` value is NULL or absent from the table are dropped."""
    p = params.dropDuplicates([by])
    j = df.join(p, by, "inner")
    cols = []
    for out, lo, hi, places in draws_spec:
        v = F.col(lo) + draws.uniform(seed, "conditional_" + out, keys) * (F.col(hi) - F.col(lo))
        cols.append((F.bround(v, places) if places is not None else v).alias(out))
    return j.select(*df.columns, *[c for c in p.columns if c != by and c not in df.columns], *cols)


def add_noisy_mapping(df: DataFrame, keys: Sequence[str], source: str, p_keep: float,
                      fallback: Column | object, out_col: str, seed: int = 42) -> DataFrame:
    """Copy ``source`` with probability ``p_keep``, else take ``fallback``."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    keep = draws.bernoulli(seed, "noisy_" + out_col, keys, p_keep)
    return df.withColumn(out_col, F.when(keep, F.col(source)).otherwise(fb))


def add_random_dates(df: DataFrame, keys: Sequence[str], year: Column, span: int = 330,
                     duration: tuple[int, int] | None = (5, 40), start_col: str = "drawn_start",
                     end_col: str = "drawn_end", seed: int = 42) -> DataFrame:
    """A start date 1 January of ``year`` + uniform 0 .. span - 1 days and,
    optionally, an end date a uniform number of days later (lo .. hi - 1)."""
    jan1 = F.make_date(year.cast("int"), F.lit(1), F.lit(1))
    start = F.date_add(jan1, draws.uniform_int(seed, "date_" + start_col, keys, 0, span).cast("int"))
    out = df.withColumn(start_col, start)
    if duration is not None:
        days = draws.uniform_int(seed, "date_" + end_col, keys, duration[0], duration[1]).cast("int")
        out = out.withColumn(end_col, F.date_add(F.col(start_col), days))
    return out


def add_optional_measure(df: DataFrame, keys: Sequence[str], out_col: str, value: Column,
                         present: Column) -> DataFrame:
    """A measure that is NULL unless ``present`` holds (by chance or by rule)."""
    return df.withColumn(out_col, F.when(present, value))


def chance_present(seed: int, stream: str, keys: Sequence[str], p: float) -> Column:
    return draws.bernoulli(seed, "present_" + stream, keys, p)


def sample_foreign_keys(rows: DataFrame, parents: DataFrame, parent_key: str, k: int,
                        seed: int = 42, row_key: str = "row_id", rank_col: str = "rank",
                        stream: str = "parent") -> DataFrame:
    """Give each row a parent key, uniformly with replacement: parents are
    numbered 1 .. k in ``rank_col`` and each row joins the parent with number
    ``floor(u * k) + 1``."""
    pick = (draws.uniform_index(seed, stream, [row_key], k) + 1).alias("_prank")
    return rows.select("*", pick).join(
        parents.select(F.col(rank_col).alias("_prank"), *[c for c in parents.columns if c != rank_col]),
        "_prank").drop("_prank")


def derive_sales_measures(df: DataFrame, expected_col: str = "expected_orders", seed: int = 42,
                          key: Sequence[str] = ("dc_id", "sale_date"),
                          date_col: str = "sale_date", center_col: str = "dc_id") -> DataFrame:
    """Daily sales measures from an expected-demand baseline.

    orders = max(trunc(c x N(1, .10)), 1); cancellations = trunc(orders x
    U(0, .06)); units = orders x uniform 60..139; revenue = round(units x
    price x month factor x N(1, .08)) with a per-center price U(1800, 2600);
    discount = round(revenue x U(.02, .12)); cost = round(revenue x U(.55,
    .70)); fill rate N(.94, .04) clipped to [.70, 1] at 3 places; returns =
    trunc(units x U(0, .02)).  Rounding is half to even.
    """
    k = list(key)
    c = F.col(expected_col)
    orders = F.greatest((c * draws.normal(seed, "sales_orders", k, 1.0, 0.10)).cast("long"), F.lit(1))
    price = draws.uniform_real(seed, "sales_price", [center_col], 1800, 2600)
    out = df.withColumn("orders_delivered", orders)
    out = out.withColumn("orders_cancelled", (F.col("orders_delivered")
                                              * draws.uniform_real(seed, "sales_cancel", k, 0, 0.06)).cast("long"))
    out = out.withColumn("units_sold", F.col("orders_delivered")
                         * draws.uniform_int(seed, "sales_units", k, 60, 140))
    unit_price = price * month_factor(F.col(date_col)) * draws.normal(seed, "sales_price_noise", k, 1.0, 0.08)
    out = out.withColumn("revenue_cop", round_even(F.col("units_sold") * unit_price, 0))
    out = out.withColumn("discount_cop", round_even(
        F.col("revenue_cop") * draws.uniform_real(seed, "sales_discount", k, 0.02, 0.12), 0))
    out = out.withColumn("cogs_cop", round_even(
        F.col("revenue_cop") * draws.uniform_real(seed, "sales_cogs", k, 0.55, 0.70), 0))
    out = out.withColumn("fill_rate_pct", draws.clipped_normal(seed, "sales_fill", k, 0.94, 0.04,
                                                               0.70, 1.0, 3))
    out = out.withColumn("returns_units", (F.col("units_sold")
                                           * draws.uniform_real(seed, "sales_returns", k, 0, 0.02)).cast("long"))
    return out
