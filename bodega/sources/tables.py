"""Declared schemas, typed loading, conforming and publishing of tables.

Every table is read with its declared column names, order and types; nothing
is inferred.  Double columns turn NaN into NULL so that range checks and sums
never see NaN.  Publishing replaces a catalog table atomically from the
reader's point of view and is safe to rerun.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, B, DT, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(),
                      T.DateType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLACE = T.StructType([T.StructField("department", S, True), T.StructField("city", S, True)])

SCHEMAS: dict[str, T.StructType] = {
    "sales_regions": _schema(
        ("region", S), ("prefix", S), ("base_orders", L), ("lat_min", D), ("lat_max", D),
        ("lon_min", D), ("lon_max", D), ("places", T.ArrayType(PLACE, True))),
    "brand_catalog": _schema(("brand", S), ("category", S), ("pos_weight", D)),
    "sales_channels": _schema(("channel", S), ("channel_code", S), ("pos_weight", D),
                              ("promo_weight", D)),
    "dist_centers": _schema(
        ("dc_id", S), ("dc_code", S), ("dc_name", S), ("dc_type", S), ("region", S),
        ("department", S), ("city", S), ("opened_date", DT), ("latitude", D), ("longitude", D),
        ("is_24h", B), ("dock_count", L), ("monthly_capacity_units", L), ("updated_at", TS)),
    "daily_sales": _schema(
        ("sale_date", DT), ("dc_id", S), ("orders_delivered", L), ("orders_cancelled", L),
        ("units_sold", L), ("revenue_cop", D), ("discount_cop", D), ("cogs_cop", D),
        ("fill_rate_pct", D), ("returns_units", L)),
    "pos_activity": _schema(
        ("activity_date", DT), ("pos_id", S), ("dc_id", S), ("region", S), ("channel", S),
        ("brand", S), ("category", S), ("units_purchased", L), ("ticket_value_cop", D),
        ("promo_applied", B), ("sku_count", L), ("received_at", TS)),
    "trade_promos": _schema(
        ("promo_id", S), ("promo_name", S), ("start_date", DT), ("end_date", DT), ("region", S),
        ("brand", S), ("discount_type", S), ("discount_value", D), ("target_channel", S),
        ("target_brand", S), ("units_moved", L), ("budget_cop", D)),
    "center_changes": _schema(
        ("change_id", S), ("changed_at", TS), ("dc_id", S), ("op", S), ("region", S), ("dc_type", S),
        ("dock_count", L), ("monthly_capacity_units", L)),
    "sales_changes": _schema(
        ("change_id", S), ("changed_at", TS), ("op", S), ("sale_date", DT), ("dc_id", S),
        ("orders_delivered", L), ("orders_cancelled", L), ("units_sold", L), ("revenue_cop", D),
        ("discount_cop", D), ("cogs_cop", D), ("fill_rate_pct", D), ("returns_units", L)),
    "outlet_register": _schema(
        ("record_id", S), ("pos_id", S), ("outlet_name", S), ("street", S), ("city", S), ("latitude", D),
        ("longitude", D), ("source", S), ("registered_at", TS)),
}

RAW_TABLES = ["sales_regions", "brand_catalog", "sales_channels", "dist_centers",
              "daily_sales", "pos_activity", "trade_promos"]

#: Name of the column that identifies a stored row when a table has no key:
#: the file it lives in and its position there, independent of how the scan
#: is split into tasks.
ROW_REF = "_row_ref"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DecimalType)
    if isinstance(target, (T.LongType, T.DoubleType)):
        return isinstance(source, numeric)
    if isinstance(target, T.TimestampType):
        return isinstance(source, (T.TimestampType, T.TimestampNTZType, T.DateType))
    if isinstance(target, T.DateType):
        return isinstance(source, (T.DateType, T.TimestampType, T.TimestampNTZType))
    if isinstance(target, T.StringType):
        return isinstance(source, T.StringType)
    if isinstance(target, T.BooleanType):
        return isinstance(source, T.BooleanType)
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        return _castable(source.elementType, target.elementType)
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        names = {f.name: f.dataType for f in source.fields}
        return all(f.name in names and _castable(names[f.name], f.dataType)
                   for f in target.fields)
    return False


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed table with the schema's column order; NaN in doubles becomes NULL.

    Raises ``ValueError`` when a declared column is missing or its type cannot
    be cast.  Columns not in the schema are dropped; strings are untouched.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    bad = [f.name for f in schema.fields if not _castable(have[f.name], f.dataType)]
    if bad:
        raise ValueError(f"columns whose type cannot be cast: {bad}")
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        if have[f.name] != f.dataType:
            c = c.cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, row_ref: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``row_ref`` the result also carries :data:`ROW_REF`,
    ``"<path from the table on>#<row index>"``: a stable identity for tables without a key, so
    exact copies stay distinct and picks do not depend on task splits.
    """
    raw = spark.read.parquet(table_path(data_dir, name))
    if not row_ref:
        return conform_schema(raw, SCHEMAS[name])
    ref = F.concat_ws("#", F.regexp_extract("_metadata.file_path", rf"({name}\.parquet(?:/.*)?)$", 1),
                      F.col("_metadata.row_index").cast("string"))
    with_ref = _schema(*[(f.name, f.dataType) for f in SCHEMAS[name].fields], (ROW_REF, S))
    return conform_schema(raw.select("*", ref.alias(ROW_REF)), with_ref)


def read_with_order(spark: SparkSession, data_dir: str, name: str,
                    order_col: str = "table_order") -> DataFrame:
    """Read a small lookup table keeping its stored row order as a column."""
    raw = spark.read.parquet(table_path(data_dir, name))
    typed = conform_schema(raw.select("*", F.col("_metadata.row_index").alias(order_col)),
                           _schema(*[(f.name, f.dataType) for f in SCHEMAS[name].fields],
                                   (order_col, L)))
    return typed


#: Version folders that this process has written, oldest first, by table.
_written: dict[str, list[str]] = {}


def new_version(spark: SparkSession, name: str, namespace: str) -> str:
    """Path for a new version of a table, under the namespace's location; creates the namespace if absent."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}`")
    base = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
    return f"{base}/_published/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def _forget_versions(spark: SparkSession, table: str, keep: int) -> None:
    """Remove this process's own older versions of ``table``; those of earlier runs stay."""
    for location in _written[table][:-keep]:
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _written[table].remove(location)


def publish_table(spark: SparkSession, df: DataFrame, name: str, namespace: str = "bodega",
                  keep_versions: int | None = None) -> DataFrame:
    """Publish ``df`` as table ``namespace.name`` and return the table read back.

    The namespace is created if absent.  Each publish writes a new version
    folder and then moves the table's location there in one catalog change, so
    readers find the earlier rows or the new ones at any moment, and an
    interrupted write leaves the earlier version in place.  Only a change of
    columns makes the table anew.

    With ``keep_versions`` (2 or more lets running readers finish) older
    versions are removed, as far as this process wrote them.
    """
    if keep_versions is not None and keep_versions < 1:
        raise ValueError("keep_versions must be at least 1")
    location = new_version(spark, name, namespace)
    df.write.mode("errorifexists").parquet(location)
    table, full = f"{namespace}.{name}", f"`{namespace}`.`{name}`"
    columns = [(f.name, f.dataType) for f in spark.read.parquet(location).schema]
    if spark.catalog.tableExists(table) and [(f.name, f.dataType) for f in spark.table(full).schema] == columns:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(table, path=location, source="parquet")
    _written.setdefault(table, []).append(location)
    if keep_versions is not None:
        _forget_versions(spark, table, keep_versions)
    return spark.table(full)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_raw_tables(spark: SparkSession, data_dir: str, namespace: str = "bodega") -> DataFrame:
    """Read the seven raw tables with declared schemas, publish each under its
    own name and report the published row counts."""
    published = {}
    for name in RAW_TABLES:
        published[name] = publish_table(spark, read_table(spark, data_dir, name), name, namespace)
    return table_row_counts(published)
