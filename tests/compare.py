"""Result comparison helpers: DuckDB views over a folder of tables and a
multiset comparison of a Spark result with an expected frame."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from bodega.sources.tables import SCHEMAS, table_path


def scale_dir(name: str) -> str:
    """Folder of the test tables at one scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return str(list(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    if getattr(v, "tzinfo", None) is not None:
        v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[10:].strip("0: ") == "" else str(v)
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Compare a Spark result with an expected frame as multisets of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))

    def key(row):
        return tuple((0, "") if x is None else (1, str(round(x, 6)) if isinstance(x, float) else str(x))
                     for x in row)

    g = sorted((tuple(_norm(x) for x in r) for r in got.itertuples(index=False)), key=key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected.itertuples(index=False)), key=key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
