"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.llm.tables import stored


def _between(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links ``a`` - ``b``.

    In each round every node joins the neighbour that comes first in a random
    but fixed order, unless it comes first itself.  Links are then drawn between
    the nodes so joined, and those within one of them disappear, so that each
    round leaves a fraction of the last one's links.  Links of a node to itself
    are ignored.
    """
    links = stored(links.where("a != b").select(*_between(F.col("a"), F.col("b"))).distinct(), "links")
    joined = links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    first_round = True
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        near = F.min(F.struct(F.xxhash64("near").alias("order"), F.col("near").alias("node")))
        step = stored(both.groupBy("node").agg(near.alias("first")).select("node", F.when(
            F.col("first") < F.struct(F.xxhash64("node").alias("order"), F.col("node")), F.col("first.node"))
            .otherwise(F.col("node")).alias("next")), "joined")
        if first_round:
            joined, first_round = step.withColumnRenamed("next", "root"), False
        else:
            further = step.withColumnRenamed("node", "root")
            joined = stored(joined.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "joined")
        ends = [step.select(F.col("node").alias(end), F.col("next").alias(f"{end}_next")) for end in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").where("a_next != b_next")
        links = stored(moved.select(*_between(F.col("a_next"), F.col("b_next"))).distinct(), "links")
    smallest = joined.groupBy("root").agg(F.min("node").alias("component"))
    return joined.join(smallest, "root").select("node", "component")
