"""A Merkle manifest of a dataset: one digest vouches for every row, and each row can be checked alone.

The rows of a group (a language) are the leaves of a binary hash tree in order of
their ids, and the groups' roots are the leaves of one more tree.  A digest is the
SHA-256 of its children's, written in hexadecimal.

The trees are stored as records from a digest to its descendants twelve levels
below.  A leaf's proof is found by descending from the root: its rank, written
in base 4096, says which descendant to follow in each record, and those left
aside on the way are the proof.  The stretches found so, root first, are joined
in reverse.  All leaves below a record descend together, so a step looks each
record up once however many leaves it leads to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.llm.tables import stored
from quizlake.operators.broadcast import bounded_broadcast
from quizlake.operators.sequence import sequential_ids

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels of the tree that one record spans, and its descendants.
RECORD_LEVELS = 12
RECORD_WIDTH = 2 ** RECORD_LEVELS

_PATH = "before array<string>, after array<string>"


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over the fields, each as its UTF-8 length, a colon and the value; a null is a dash."""
    written = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written]), 256)


def _levels(digests: list[str], levels: int) -> list[list[str]]:
    """The digests and the levels above them; a digest without a neighbour is hashed alone."""
    found = [digests]
    for _ in range(levels):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return found


def _proofs(levels: list[list[str]]) -> list[tuple[list[str], list[str]]]:
    """For every digest of the lowest level, what stands before and after it on the way up, '' for nothing."""
    found = []
    for place in range(len(levels[0])):
        before, after = [], []
        for level in levels[:-1]:
            before.append(level[place - 1] if place % 2 else "")
            after.append("" if place % 2 or place + 1 == len(level) else level[place + 1])
            place //= 2
        found.append((before, after))
    return found


def hash_trees(leaves: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """The records (``digest``, ``levels``, ``children``) of all trees, each digest once, and every tree's root.

    ``leaves`` has ``tree``, ``number`` (from 0 in each tree), ``size`` (the
    tree's leaves) and ``digest``; ``largest`` is the greatest size.
    """

    @F.pandas_udf("string")
    def top(children: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series([_levels(list(c), n)[-1][0] for c, n in zip(children, levels)])

    nodes, records, roots = leaves.select("tree", "number", "size", "digest"), [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        # a tree that fits one record ends there; in larger ones every record spans all levels
        needed = F.when(F.col("size") >= RECORD_WIDTH, RECORD_LEVELS).otherwise(F.length(F.bin(F.col("size") - 1))).cast("int")
        filled = (nodes.where("size > 1").groupBy("tree", "size", F.expr(f"number div {RECORD_WIDTH}").alias("number"))
                  .agg(F.sort_array(F.collect_list(F.struct("number", "digest"))).alias("found"))
                  .select("tree", "number", "size", needed.alias("levels"), F.col("found.digest").alias("children")))
        above = stored(filled.withColumn("digest", top("children", "levels")), "tree-records")
        records.append(above.select("digest", "levels", "children"))
        if largest <= 1:
            return reduce(DataFrame.union, records).dropDuplicates(["digest"]), reduce(DataFrame.union, roots)
        nodes = above.select("tree", "number", F.expr(f"(size + {RECORD_WIDTH - 1}) div {RECORD_WIDTH}").alias("size"), "digest")
        largest = -(-largest // RECORD_WIDTH)


def _descend(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """The children of all nodes, each with its number and the proof from there to the root."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.to_pylist():
                proofs = _proofs(_levels(node["children"], node["levels"]))
                rows = [{"tree": node["tree"], "number": node["number"] * RECORD_WIDTH + i, "steps": node["steps"] - 1, "digest": child,
                         "before": before + node["before"], "after": after + node["after"]}
                        for i, (child, (before, after)) in enumerate(zip(node["children"], proofs))]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("tree", pa.int64()), ("number", pa.int64()), ("steps", pa.int32()), ("digest", pa.string()),
                    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))]))

    return nodes.join(records, "digest").mapInArrow(follow, f"tree long, number long, steps int, digest string, {_PATH}")


def _steps(size: int) -> int:
    """Records between the root of a tree and its leaves."""
    steps = 0
    while size > 1:
        size, steps = -(-size // RECORD_WIDTH), steps + 1
    return steps


def _steps_of(size: str) -> Column:
    return sum((F.col(size) > RECORD_WIDTH ** k).cast("int") for k in range(5))


def with_proofs(leaves: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and the proof ``before`` and ``after`` to rows that carry their digest.

    Groups are ordered bytewise, null first, and the rows of one by ``order``.
    The two lists have one entry for each level from the leaf up: the digest
    left and right of the row's own branch, '' where there is none.  An empty
    table gives an empty result.
    """
    columns = leaves.columns
    ranked = sequential_ids(leaves, [group, *order], "_rank")
    trees = stored(ranked.groupBy(F.col(group).alias("_group")).agg((F.min("_rank") - 1).alias("tree"), F.count(F.lit(1)).alias("size")), "trees")
    ranked = ranked.join(bounded_broadcast(trees), F.col(group).eqNullSafe(F.col("_group"))).drop("_group").withColumn(
        "number", F.col("_rank") - 1 - F.col("tree"))
    groups, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()

    records, subroots = hash_trees(ranked.select("tree", "number", "size", F.col(digest).alias("digest")), largest)
    upper = sequential_ids(subroots.withColumnRenamed("digest", "subroot"), ["tree"], "_place").join(trees.select("tree", "size"), "tree")
    upper_leaves = upper.select(F.lit(-1).cast("long").alias("tree"), (F.col("_place") - 1).alias("number"),
                                F.lit(groups).cast("long").alias("size"), F.col("subroot").alias("digest"))
    upper_records, root = hash_trees(upper_leaves, groups)

    nothing = F.array().cast("array<string>")
    nodes = root.select("tree", F.lit(0).cast("long").alias("number"), F.lit(_steps(groups)).alias("steps"), "digest",
                        nothing.alias("before"), nothing.alias("after"))
    for _ in range(_steps(groups)):
        nodes = _descend(nodes, upper_records)
    starts = upper.join(nodes.select((F.col("number") + 1).alias("_place"), "before", "after"), "_place")
    nodes = starts.select("tree", F.lit(0).cast("long").alias("number"), _steps_of("size").alias("steps"), F.col("subroot").alias("digest"), "before", "after")
    for left in range(_steps(largest), 1, -1):
        nodes = nodes.where(F.col("steps") < left).union(_descend(nodes.where(F.col("steps") == left), records))
    last = nodes.join(records, "digest", "left").select(
        "tree", "number", F.coalesce("children", F.array("digest")).alias("children"), F.coalesce("levels", F.lit(0)).alias("levels"), "before", "after")

    def prove(rows: pa.Table, record: pa.Table) -> pa.Table:
        """The proofs of the leaves that one record leads to; its own stretch stands before that of the records above."""
        above = record.to_pylist()[0]
        proofs = _proofs(_levels(above["children"], above["levels"]))
        found = [proofs[number % RECORD_WIDTH] for number in rows["number"].to_pylist()]
        for side, name in enumerate(("before", "after")):
            rows = rows.append_column(name, pa.array([proof[side] + above[name] for proof in found], pa.list_(pa.string())))
        return rows.drop_columns(["number", "record"])

    asked = ranked.select(*columns, "tree", "number", F.expr(f"number div {RECORD_WIDTH}").alias("record"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.drop("number", "record").schema)
    proven = asked.groupBy("tree", "record").cogroup(last.groupBy("tree", "number")).applyInArrow(prove, f"{schema}, {_PATH}")
    return (proven.join(bounded_broadcast(subroots.withColumnRenamed("digest", "subroot"), trees), "tree").drop("tree")
            .withColumn("root", root.select("digest").scalar()))


def folded(leaf: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    steps = F.arrays_zip("before", "after")
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verified_documents(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Check every document, as received, against the manifest of the table.

    ``received`` names, for fields that may have changed on the way, the column
    with the value that arrived.  A document is ``verified`` if its received
    fields and its proof lead to the ``root``.
    """
    arrived = {field: (received or {}).get(field, field) for field in FIELDS}
    leaves = stored(docs.select(F.col("doc_id").alias("doc_id"), F.col("lang").alias("lang"), row_digest(*FIELDS).alias("leaf"),
                                row_digest(*arrived.values()).alias("received_leaf")), "leaves")
    proven = with_proofs(leaves, "lang", ["doc_id", "leaf", "received_leaf"])
    siblings = F.array_join(F.transform(F.arrays_zip("before", "after"), lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded("received_leaf").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
