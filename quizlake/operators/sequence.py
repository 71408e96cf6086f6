"""Global order statistics without funnelling rows through one task.

A window with no partition key (``row_number() OVER (ORDER BY ...)``) moves
every row into a single task.  Here rows are range-partitioned on the sort
key instead, so every partition holds a contiguous slice of the order (a hot
key value is split by the sampled range bounds like any other).  Each
partition numbers its own rows; a table with one row per partition (proven
small) turns those into global offsets that are broadcast back.

The numbered rows are written once to a table below the session's checkpoint
folder before they are used twice: range bounds are sampled per job, so the
partition totals and the rows must come from one materialised copy.  This
also cuts the lineage, so a lost executor does not replay the upstream plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlake.session import new_work_folder

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _as_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _numbered(df: DataFrame, order: list[str | Column], label: str) -> DataFrame:
    """Rows in range partitions of ``order``, with their partition and position in it, stored once."""
    cols = _as_columns(order)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    mid = F.col("_mid")
    numbered = ranged.select("*", F.monotonically_increasing_id().alias("_mid")).select(
        *df.columns,
        F.shiftright(mid, _PART_BITS).cast("int").alias("_pid"),
        (mid - F.shiftleft(F.shiftright(mid, _PART_BITS), _PART_BITS)).alias("_row"),
    )
    path = new_work_folder(df.sparkSession, label)
    numbered.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _partition_offsets(numbered: DataFrame, weight: Column) -> DataFrame:
    """Per partition: the weight of all earlier partitions and the total weight."""
    totals = numbered.groupBy("_pid").agg(F.sum(weight).alias("_part_total"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.broadcast(totals.select(
        "_pid",
        F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).cast("long").alias("_part_offset"),
        F.sum("_part_total").over(everything).cast("long").alias("_grand_total"),
    ))


def sequential_ids(df: DataFrame, order: list[str | Column], id_col: str, start: int | Column = 0) -> DataFrame:
    """Number rows ``start + 1 .. start + N`` in the given total order.

    ``order`` must be a total order (ties broken by a unique key) for the ids
    to be reproducible.  ``start`` may be a literal or a scalar-subquery column.
    """
    numbered = _numbered(df, order, "sequence")
    offsets = _partition_offsets(numbered, F.lit(1))
    start_col = F.lit(start) if not isinstance(start, Column) else start
    joined = numbered.join(offsets, "_pid", "inner")
    return joined.select(
        (start_col.cast("long") + F.col("_part_offset") + F.col("_row") + 1).alias(id_col), *df.columns)


def prefix_sums(df: DataFrame, order: list[str | Column], weight: str) -> DataFrame:
    """Add ``before`` (sum of ``weight`` over all rows strictly earlier in ``order``) and ``total``.

    Within a partition the running sum is a window over that partition's own
    rows (keyed by partition, so no partition is ever merged with another).
    """
    numbered = _numbered(df, order, "prefix")
    within = Window.partitionBy("_pid").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    running = numbered.withColumn("_before", F.coalesce(F.sum(weight).over(within), F.lit(0)).cast("long"))
    offsets = _partition_offsets(numbered, F.col(weight))
    joined = running.join(offsets, "_pid", "inner")
    return joined.select(*df.columns, (F.col("_part_offset") + F.col("_before")).alias("before"),
                         F.col("_grand_total").alias("total"))


def ranks_by_value(df: DataFrame, value: str) -> DataFrame:
    """Add, per row, how many rows have a higher and a lower ``value``, and the row total.

    Rows are first reduced to one per distinct value with its count, so ties
    and repeated values cost nothing in the ordered pass.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_w"))
    ordered = prefix_sums(counts, [F.col(value).desc()], "_w")
    per_value = ordered.select(value, F.col("before").alias("higher"),
                               (F.col("total") - F.col("before") - F.col("_w")).alias("lower"), "total")
    return df.join(per_value, value, "inner")
