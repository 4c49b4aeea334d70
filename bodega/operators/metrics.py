"""Computed KPIs: year-over-year growth, outlet activity, fill rate,
seasonal indices, demand forecasts and approximate dashboard measures.

Facts are reduced to one row per ``(key, date)`` before any per-key work, so
a center or region holding a third of all rows reaches joins and windows as
at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKDAY_PERIODS = [("weekday", k) for k in range(7)]
MONTH_PERIODS = [("month", m) for m in range(1, 13)]


def yoy_growth(kpis: DataFrame, date_col: str = "kpi_date", group: str = "region",
               revenue: str = "total_revenue_cop",
               out_col: str = "yoy_revenue_growth") -> DataFrame:
    """Revenue over the same group's revenue on the same month and day a year
    earlier, minus one.  29 February compares with 28 February.  NULL when the
    earlier row is absent or its revenue is 0.  Not rounded."""
    prior = kpis.select(F.col(group).alias("_g"), F.col(date_col).alias("_pd"),
                        F.col(revenue).alias("_prior"))
    j = kpis.join(prior, (F.col(group) == F.col("_g"))
                  & (F.add_months(F.col(date_col), -12) == F.col("_pd")), "left")
    growth = F.when(F.col("_prior") != 0,
                    F.try_divide(F.col(revenue), F.col("_prior")) - F.lit(1.0))
    return j.withColumn(out_col, growth).drop("_g", "_pd", "_prior")


def outlet_activity(pos: DataFrame, group: str = "region", date_col: str = "activity_date",
                    outlet: str = "pos_id") -> DataFrame:
    """Per group and day: distinct active outlets, and outlets whose earliest
    day in that group is that day (``active_pos``, ``new_pos``)."""
    seen = (pos.where(F.col(outlet).isNotNull() & F.col(date_col).isNotNull())
               .select(group, date_col, outlet).distinct())
    first = F.min(date_col).over(Window.partitionBy(group, outlet))
    return (seen.withColumn("_first", first).groupBy(group, date_col)
                .agg(F.count(F.lit(1)).alias("active_pos"),
                     F.count_if(F.col("_first") == F.col(date_col)).alias("new_pos")))


def outlet_churn(pos: DataFrame, group: str = "region", date_col: str = "activity_date",
                 outlet: str = "pos_id") -> DataFrame:
    """Per group and month with activity: active outlets, outlets also active
    the month before (retained), outlets active the month before but not in
    this one (churned) and churned / active the month before.

    Works on distinct (group, month, outlet) triples, so its joins are bounded
    by outlets x months whatever the number of purchases."""
    seen = (pos.where(F.col(outlet).isNotNull() & F.col(date_col).isNotNull())
               .select(group, F.trunc(date_col, "month").alias("month"), outlet).distinct())
    cur = seen.select(F.col(group).alias("_g"), F.col("month").alias("_m"), F.col(outlet).alias("_o"))
    prev = seen.select(F.col(group).alias("_pg"), F.add_months("month", 1).alias("_pm"),
                       F.col(outlet).alias("_po"))
    cond = (F.col("_g").eqNullSafe(F.col("_pg")) & (F.col("_m") == F.col("_pm"))
            & (F.col("_o") == F.col("_po")))
    j = cur.join(prev, cond, "full_outer").select(
        F.when(F.col("_o").isNotNull(), F.col("_g")).otherwise(F.col("_pg")).alias(group),
        F.coalesce("_m", "_pm").alias("month"),
        F.col("_o").isNotNull().alias("_c"), F.col("_po").isNotNull().alias("_p"))
    agg = j.groupBy(group, "month").agg(
        F.count_if("_c").alias("active_outlets"),
        F.count_if(F.col("_c") & F.col("_p")).alias("retained_outlets"),
        F.count_if(~F.col("_c") & F.col("_p")).alias("churned_outlets"),
        F.count_if("_p").alias("_prev_active"))
    return agg.where(F.col("active_outlets") > 0).select(
        group, "month", F.col("active_outlets").cast("long"), F.col("retained_outlets").cast("long"),
        F.col("churned_outlets").cast("long"),
        F.try_divide(F.col("churned_outlets").cast("double"), F.col("_prev_active").cast("double"))
         .alias("churn_rate"))


def approx_outlets(pos: DataFrame, group: str = "region", date_col: str = "activity_date",
                   outlet: str = "pos_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct outlets per group and day."""
    return pos.groupBy(group, date_col).agg(
        F.approx_count_distinct(outlet, rsd).cast("double").alias("approx_active_pos"))


def approx_quantiles(pos: DataFrame, group: str = "channel", value: str = "ticket_value_cop",
                     accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate median and 90th percentile per group."""
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (pos.groupBy(group).agg(F.count(F.lit(1)).alias("pos_rows"), q.alias("_q"))
               .select(group, F.col("pos_rows").cast("long"),
                       F.col("_q")[0].cast("double").alias("p50_ticket_cop"),
                       F.col("_q")[1].cast("double").alias("p90_ticket_cop")))


# --- seasonality and forecasting --------------------------------------------------------------

def _per_key_day(sales: DataFrame, key: str, date_col: str, value: str) -> DataFrame:
    return (sales.where(F.col(date_col).isNotNull())
                 .groupBy(key, date_col)
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(value).cast("double")).alias("_s")))


def _indices(per_day: DataFrame, key: str, date_col: str) -> DataFrame:
    """Overall mean, first and last date, and weekday and month mean maps per
    key, from per-(key, date) sums in one aggregate (one shuffle)."""
    wd, mo = F.weekday(date_col), F.month(date_col)

    def mean_where(cond: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.when(cond, F.col("_s"))), F.sum(F.when(cond, F.col("_n"))))

    stats = per_day.groupBy(key).agg(
        (F.sum("_s") / F.sum("_n")).alias("_mean"),
        F.min(date_col).alias("_first"), F.max(date_col).alias("_last"),
        F.array(*[mean_where(wd == k) for k in range(7)]).alias("_wk_means"),
        F.array(*[mean_where(mo == m) for m in range(1, 13)]).alias("_mm_means"))
    return stats.select(
        key, "_mean", "_first", "_last",
        F.map_from_arrays(F.array(*[F.lit(k) for k in range(7)]), F.col("_wk_means")).alias("_wk"),
        F.map_from_arrays(F.array(*[F.lit(m) for m in range(1, 13)]), F.col("_mm_means")).alias("_mm"))


def _index_at(stats_col: str, period: F.Column) -> F.Column:
    """Index for one period: period mean / overall mean; 1 when the key has no
    rows in the period or its overall mean is 0."""
    m = F.element_at(F.col(stats_col), period)
    return F.when((F.col("_mean") == 0) | F.col("_mean").isNull() | m.isNull(), F.lit(1.0)) \
            .otherwise(m / F.col("_mean"))


def seasonal_indices(sales: DataFrame, key: str = "dc_id", date_col: str = "sale_date",
                     value: str = "orders_delivered") -> DataFrame:
    """Weekday (0 = Monday .. 6) and month (1 .. 12) indices per key: mean
    value in the period over the key's mean, 19 rows per key."""
    stats = _indices(_per_key_day(sales, key, date_col, value), key, date_col)
    periods = F.array(*[F.struct(F.lit(t).alias("period_type"), F.lit(p).alias("period"))
                        for t, p in WEEKDAY_PERIODS + MONTH_PERIODS])
    grid = stats.select("*", F.explode(periods).alias("_p"))
    idx = F.when(F.col("_p.period_type") == "weekday", _index_at("_wk", F.col("_p.period"))) \
           .otherwise(_index_at("_mm", F.col("_p.period")))
    return grid.select(key, F.col("_p.period_type").alias("period_type"),
                       F.col("_p.period").cast("int").alias("period"),
                       idx.alias("seasonal_index"))


def _fit(per_day: DataFrame, stats: DataFrame, key: str, date_col: str) -> DataFrame:
    """Least-squares line through the seasonally adjusted series, weighted by
    the number of rows on each day.  Returns per key ``_a``, ``_b``."""
    d = per_day.join(stats, key)
    factor = (_index_at("_wk", F.weekday(date_col)) * _index_at("_mm", F.month(date_col)))
    d = d.select(key, "_n", F.try_divide(F.col("_s"), factor).alias("_ys"),
                 F.datediff(F.col(date_col), F.col("_first")).cast("double").alias("_t")) \
         .where(F.col("_ys").isNotNull())
    sums = d.groupBy(key).agg(F.sum("_n").cast("double").alias("N"),
                              F.sum(F.col("_n") * F.col("_t")).alias("St"),
                              F.sum(F.col("_n") * F.col("_t") * F.col("_t")).alias("Stt"),
                              F.sum("_ys").alias("Sy"),
                              F.sum(F.col("_t") * F.col("_ys")).alias("Sty"))
    den = F.col("N") * F.col("Stt") - F.col("St") * F.col("St")
    b = F.when(F.abs(den) > F.lit(1e-9),
               (F.col("N") * F.col("Sty") - F.col("St") * F.col("Sy")) / den).otherwise(F.lit(0.0))
    return sums.select(key, b.alias("_b"), F.col("St"), F.col("Sy"), F.col("N")) \
               .select(key, "_b", ((F.col("Sy") - F.col("_b") * F.col("St")) / F.col("N")).alias("_a"))


def _expected(model: DataFrame, date_col: str) -> F.Column:
    t = F.datediff(F.col(date_col), F.col("_first")).cast("double")
    seasonal = _index_at("_wk", F.weekday(date_col)) * _index_at("_mm", F.month(date_col))
    return F.when(F.col("_mean") == 0, F.lit(0.0)) \
            .otherwise((F.col("_a") + F.col("_b") * t) * seasonal)


def forecast_demand(sales: DataFrame, horizon: int = 28, key: str = "dc_id",
                    date_col: str = "sale_date", value: str = "orders_delivered") -> DataFrame:
    """Per key, ``horizon`` days after its last date: fitted trend times the
    weekday and month indices of the day (``expected_orders``)."""
    per_day = _per_key_day(sales, key, date_col, value)
    stats = _indices(per_day, key, date_col)
    model = stats.join(_fit(per_day, stats, key, date_col), key)
    days = F.sequence(F.date_add("_last", 1), F.date_add("_last", int(horizon)))
    future = model.select("*", F.explode(days).alias("forecast_date"))
    return future.select(key, "forecast_date",
                         _expected(future, "forecast_date").alias("expected_orders"))


def forecast_backtest(sales: DataFrame, holdout_days: int = 28, key: str = "dc_id",
                      date_col: str = "sale_date", value: str = "orders_delivered") -> DataFrame:
    """Hold out each key's last ``holdout_days`` distinct dates, fit on the
    earlier ones and score the held-out rows by mean absolute percentage
    error (rows with a positive actual)."""
    per_day = _per_key_day(sales, key, date_col, value)
    newest = Window.partitionBy(key).orderBy(F.col(date_col).desc())
    marked = per_day.withColumn("_held", F.row_number().over(newest) <= holdout_days)
    train = marked.where(~F.col("_held")).drop("_held")
    held_days = marked.where(F.col("_held")).select(key, date_col)
    stats = _indices(train, key, date_col)
    model = stats.join(_fit(train, stats, key, date_col), key)
    scored_days = held_days.join(model, key).select(key, date_col,
                                                    _expected(model, date_col).alias("_exp"))
    rows = (sales.where(F.col(date_col).isNotNull())
                 .select(key, date_col, F.col(value).cast("double").alias("_act"))
                 .join(scored_days, [key, date_col]))
    err = F.when(F.col("_act") > 0, F.abs(F.col("_act") - F.col("_exp")) / F.col("_act"))
    scores = rows.groupBy(key).agg(F.count(err).alias("scored_days"), F.avg(err).alias("mape"))
    return (model.select(key).join(scores, key, "left")
                 .select(key, F.coalesce(F.col("scored_days"), F.lit(0)).cast("long").alias("scored_days"),
                         F.col("mape").cast("double")))


def demand_anomalies(sales: DataFrame, threshold: float = 0.3, key: str = "dc_id",
                     date_col: str = "sale_date", value: str = "orders_delivered") -> DataFrame:
    """Rows whose value departs from the fitted trend and season of their key
    by more than ``threshold`` of the expected value."""
    per_day = _per_key_day(sales, key, date_col, value)
    stats = _indices(per_day, key, date_col)
    model = stats.join(_fit(per_day, stats, key, date_col), key)
    rows = sales.where(F.col(date_col).isNotNull()).select(date_col, key, value).join(model, key)
    expected = rows.withColumn("expected_orders", _expected(rows, date_col)).where("expected_orders > 0")
    return (expected.withColumn("deviation", F.col(value) / F.col("expected_orders") - 1)
                    .where(F.abs("deviation") > threshold)
                    .select(date_col, key, value, "expected_orders", "deviation"))
