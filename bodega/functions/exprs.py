"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.session import ensure_checkpoint_dir

#: Exact type used to add money before rounding: sums do not depend on the
#: order in which partitions are combined.
MONEY_SUM = "decimal(38,4)"


def money_sum(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_SUM))


def round_even(col: Column, places: int = 0) -> Column:
    """Half-to-even rounding returned as a double."""
    return F.bround(col, places).cast("double")


def average_ticket(revenue: str | Column, orders: str | Column) -> Column:
    """revenue / max(orders, 1), rounded half to even to whole pesos."""
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    o = F.col(orders) if isinstance(orders, str) else orders
    return round_even(r.cast("double") / F.greatest(o, F.lit(1)).cast("double"), 0)


def vocabulary(df: DataFrame, cols: Sequence[str], max_rows: int = 10_000) -> list[tuple]:
    """Collect a small lookup table (vocabulary, weights) to build expressions.

    The table's size is checked first: a table with more than ``max_rows`` rows
    raises instead of being pulled onto the driver.
    """
    rows = df.select(*cols).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table has more than {max_rows} rows")
    return [tuple(r) for r in rows]


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000,
                       materialize: bool = False) -> DataFrame:
    """Broadcast hint for a derived join side after checking its row count.

    With ``materialize`` the side is first written once with
    ``DataFrame.checkpoint`` (to the session's checkpoint folder), so the
    check and every later use read that small result instead of recomputing
    it; callers that join the side more than once want this.  Without it the
    check is a job of its own and nothing is kept, which suits a stream's
    micro-batches.  A side over ``max_rows`` gets no hint and the planner
    joins by shuffle, with adaptive skew splitting.  File-backed lookup
    tables need no call: the planner broadcasts them from their file size.
    """
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def digits_as_long(col: str | Column) -> Column:
    """The digits of a code such as ``ALT000012`` read as an integer (12)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^0-9]", "").try_cast("long")
