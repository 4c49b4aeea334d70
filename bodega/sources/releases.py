"""Publishing by month, and publishing several tables at one moment.

Both write new files first and then commit with a single catalog change, so a
stop at any point leaves readers with the complete earlier version.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.sources.tables import new_version, publish_table

NO_MONTH = "none"
RELEASE_TABLE = "current_release"


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{c}`" for c in df.columns)


def month_folders(spark: SparkSession, name: str, namespace: str) -> dict[str, str]:
    """Folder of each month (its first day, or ``none`` for rows without a date) of a published table."""
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{name}`").collect()
    return {r.key.removeprefix("month."): r.value for r in rows if r.key.startswith("month.")}


def publish_months(spark: SparkSession, df: DataFrame, name: str, date_col: str, namespace: str = "monthly",
                   months: Sequence[dt.date | None] | None = None) -> DataFrame:
    """Publish ``df`` as ``namespace.name`` with each month of ``date_col`` in a folder of its own.

    Rows and columns stay as they are; rows without a date form a month of
    their own.  With ``months`` (any day of each; None for rows without a date)
    only those are replaced, by the rows of ``df`` that fall into them, and all
    others keep their files.  The published name is a view that lists the
    current folder of each month; replacing that view is the commit, so a
    reader sees all replaced months old or all new.
    """
    month = F.coalesce(F.date_format(F.trunc(date_col, "month"), "yyyy-MM-dd"), F.lit(NO_MONTH))
    rows = df.withColumn("_month", month)
    current = {}
    if months is not None:
        chosen = {NO_MONTH if m is None else m.replace(day=1).isoformat() for m in months}
        rows = rows.where(F.col("_month").isin(*chosen)) if chosen else rows.limit(0)
        current = {m: f for m, f in month_folders(spark, name, namespace).items() if m not in chosen}
    location = new_version(spark, name, namespace)
    rows.hint("rebalance", "_month").write.partitionBy("_month").parquet(location)
    written = spark.read.schema(rows.schema).parquet(location).select("_month").distinct().collect()
    current |= {r["_month"]: f"{location}/_month={r['_month']}" for r in written}
    if current:
        base = location.rsplit("/", 1)[0]
        folders = ",".join(folder.removeprefix(f"{base}/") for _, folder in sorted(current.items()))
        query = f"SELECT {_columns(df)} FROM parquet.`{base}/{{{folders}}}`"
    else:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
        query = f"SELECT {nothing} WHERE false"
    known = ", ".join(["'layout' = 'monthly'", *(f"'month.{m}' = '{f}'" for m, f in current.items())])
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` TBLPROPERTIES ({known}) AS {query}")
    return spark.table(f"`{namespace}`.`{name}`")


def read_month(spark: SparkSession, name: str, month: dt.date | None, namespace: str = "monthly") -> DataFrame:
    """One month of a table published by month, from its own folder alone."""
    key = NO_MONTH if month is None else month.replace(day=1).isoformat()
    folder = month_folders(spark, name, namespace).get(key)
    return spark.read.parquet(folder) if folder else spark.table(f"`{namespace}`.`{name}`").limit(0)


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], namespace: str) -> dict[str, DataFrame]:
    """Publish several tables as one consistent version and return them read back.

    Every table's rows are written under a new release number.  The published
    names are views on the rows of the current release, and that number is the
    only thing that changes at the commit: all tables move on together, or none
    does.
    """
    release = time.time_ns()
    base = new_version(spark, "releases", namespace).rsplit("/", 1)[0]
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}/release={release}")
    publish_table(spark, spark.range(1).select(F.lit(release).alias("release")), RELEASE_TABLE, namespace)
    for name, df in tables.items():
        view = f"`{namespace}`.`{name}`"
        if not spark.catalog.tableExists(f"{namespace}.{name}") or spark.table(view).columns != df.columns:
            spark.sql(f"""CREATE OR REPLACE VIEW {view} AS SELECT {_columns(df)} FROM parquet.`{base}/{name}`
                          WHERE release = (SELECT release FROM `{namespace}`.`{RELEASE_TABLE}`)""")
    return {name: spark.table(f"`{namespace}`.`{name}`") for name in tables}
