"""Size-checked broadcast of catalog-sized tables.

Only tables whose row count is bounded by a catalog (questions, lectures, or a
per-question aggregate) are broadcast, and only after the bound is measured.
Above the limit the table is joined with an ordinary shuffle join.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalog (in rows) whose derived tables are shipped to every task.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, bound: DataFrame | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when ``bound`` (default ``df``) has at most ``max_rows`` rows.

    ``bound`` is a stored table whose row count caps that of ``df``; counting a
    Parquet table reads only its footers.
    """
    measured = bound if bound is not None else df
    rows = _measured_rows.get(measured)
    if rows is None:
        rows = measured.count()
        _measured_rows[measured] = rows
    return F.broadcast(df) if rows <= max_rows else df


# Row counts already measured, per DataFrame object: a catalog used by several
# joins of one plan is counted once.
_measured_rows: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()
