"""Near-duplicate groups of documents from SetSketch registers, verified on full shingle sets.

A document is the set of its five-word shingles.  Each register of its sketch
holds the smallest of the set's exponential hash values, rounded down on a
logarithmic scale and truncated; registers merge by maximum and agree between
two sets about as often as the sets overlap.  Bands of registers give buckets:
with 48 bands of 5, two documents of similarity 0.75 miss each other with a
chance of two in a million.

Pairs are never listed.  Equal sets are first reduced to one document.  Then
documents are compared twice, each time in groups of bounded size:

1. Every document meets the first document of the bucket it shares most often,
   and others that meet the same one.  This connects large groups of copies at
   a cost in proportion to their size.
2. Buckets whose members are now all connected are done.  The others form
   clusters that hold every pair still possible.  Within a cluster the largest
   connected group is only compared with the rest, not with itself.

A comparison estimates all similarities of a group from the registers by
maximum likelihood, and compares full sets wherever the estimate allows a link
between documents that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.components import connected_components
from quizlake.llm.shingles import mixed, shingle_hashes, text_slices
from quizlake.llm.tables import ROW, read_corpus, stored, with_row, without_rows

BANDS, BAND_REGISTERS = 48, 5
REGISTERS = BANDS * BAND_REGISTERS
# Two sets are linked when 100 * intersection >= 75 * union.
SIMILARITY_PERCENT = 75
# Estimates this far below the threshold (five standard errors) rule a link out.
ESTIMATE_MARGIN = 5 * (0.75 * 0.25 / REGISTERS) ** 0.5
# Scale of the registers, rate of the exponential values and largest register.
BASE, RATE, LARGEST = 1.001, 20.0, 65_534
# Documents of one cluster that a task compares with each other at most.
BLOCK_DOCUMENTS = 800
# Rows of a table of groups (48 bytes each) up to which it is sent to every task, so that only the texts in it are shuffled.
MAX_BROADCAST_ROWS = 1_000_000

_FACTORS = np.random.default_rng(7_919).integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, one row per set; an empty set has zeros."""
    registers = np.zeros((len(sets), REGISTERS), dtype=np.uint16)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if not filled:
        return registers
    elements = (np.concatenate([sets[i] for i in filled]) >> np.uint64(32)).astype(np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(sets[i]) for i in filled])[:-1]])
    smallest = np.stack([np.minimum.reduceat(elements * factor, begins) for factor in _FACTORS], axis=1)
    exponential = -np.log1p(-(smallest + 0.5) / 2**32) / RATE
    registers[filled] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST)
    return registers


_SIMILARITIES = np.linspace(0.0, 1.0, 101)


def estimated_similarity(registers: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one set to each of the others, given the sets' sizes.

    For sizes in the proportion u : v, a register of the first set exceeds the
    other's with probability p(u - v J) and falls below it with p(v - u J),
    where p(x) = -log_b(1 - x (b - 1) / b); the similarity J is taken from a
    grid that ends at the smaller size over the larger.
    """
    above = (registers > others).sum(axis=1)
    below = (registers < others).sum(axis=1)
    u = size / (size + sizes)
    v = 1 - u
    grid = _SIMILARITIES[None, :] * np.minimum(u / v, v / u)[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    more, less = chance(u[:, None] - v[:, None] * grid), chance(v[:, None] - u[:, None] * grid)
    likelihood = (above[:, None] * np.log(more) + below[:, None] * np.log(less)
                  + (REGISTERS - above - below)[:, None] * np.log(np.clip(1 - more - less, 1e-12, 1)))
    return grid[np.arange(len(others)), likelihood.argmax(axis=1)]


def _sketch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    places = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for rows in text_slices(batch["text"].tolist()):
            part = batch.iloc[rows]
            sets = list(shingle_hashes(part["text"]))
            keyed = mixed(sketches(sets).astype(np.uint64) + places) * places
            bands = mixed(keyed.reshape(len(sets), BANDS, BAND_REGISTERS).sum(axis=2, dtype=np.uint64)).view(np.int64)
            yield pd.DataFrame({
                "row": part["row"].to_numpy(), "doc_id": part["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                "sum_hash": [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "xor_hash": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets],
                "bands": [b if len(s) else b[:0] for b, s in zip(bands, sets)]})


def _linked(first: list[int], second: list[int], sets: list[np.ndarray], registers: np.ndarray,
            labels: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect all similar documents between (or, given twice, within) two lists, without closing circles.

    Documents of equal label count as connected from the start.
    """
    root = dict(zip(range(len(labels)), labels))
    members: dict[int, list[int]] = {}
    for i in dict.fromkeys((*first, *second)):
        members.setdefault(root[i], []).append(i)
    sizes = np.array([len(s) for s in sets])
    second_array = np.array(second)
    groups = np.array([root[i] for i in second])  # root of each of the second documents
    place = {i: at for at, i in enumerate(second)}
    for i in first:
        ratio = np.minimum(sizes[second_array], sizes[i]) * 100 >= np.maximum(sizes[second_array], sizes[i]) * SIMILARITY_PERCENT
        open_ = np.flatnonzero(ratio & (groups != root[i]))
        if not len(open_):
            continue
        estimate = estimated_similarity(registers[i], sizes[i], registers[second_array[open_]], sizes[second_array[open_]])
        likely = estimate >= SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN
        for at in open_[likely][np.argsort(-estimate[likely], kind="stable")].tolist():
            j = second[at]
            if root[i] == root[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= SIMILARITY_PERCENT * (sizes[i] + sizes[j] - common):
                yield i, j
                kept, gone = sorted((root[i], root[j]), key=lambda r: -len(members[r]))
                for moved in members.pop(gone):
                    root[moved] = kept
                    members[kept].append(moved)
                    if moved in place:
                        groups[place[moved]] = kept


def _verify(rows: pd.DataFrame) -> pd.DataFrame:
    """Labels linked by verified pairs within each cluster of the rows, or between its two blocks."""
    rows = rows.sort_values(["cluster", "first_block", "second_block", "row"], ignore_index=True)
    found: list[tuple[int, int]] = []
    for (_, a, b), part in rows.groupby(["cluster", "first_block", "second_block"], sort=False):
        texts = part["text"].tolist()
        sets = [s for rows in text_slices(texts) for s in shingle_hashes(texts[rows])]
        registers = sketches(sets)
        labels, blocks = part["label"].tolist(), part["block"].tolist()
        first = [i for i, block in enumerate(blocks) if block == a]
        second = [i for i, block in enumerate(blocks) if block == b]
        found += [(labels[i], labels[j]) for i, j in _linked(first, second, sets, registers, labels)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _compared(numbered: DataFrame, groups: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all labels that comparing the groups connects.

    Each row of ``groups`` sends the text of ``row`` to the comparison of
    ``first_block`` with ``second_block`` of its ``cluster``.
    """
    groups = stored(groups, "groups")
    rows = groups.count()
    tasks = max(1, -(-rows // BLOCK_DOCUMENTS))
    with_text = numbered.select("row", "text").join(F.broadcast(groups) if rows <= MAX_BROADCAST_ROWS else groups, "row").withColumn(
        "task", F.pmod(F.xxhash64("cluster", "first_block", "second_block"), F.lit(tasks)))
    return connected_components(with_text.groupBy("task").applyInPandas(_verify, "a long, b long"))


def _around_first_documents(hits: DataFrame) -> DataFrame:
    """Groups of documents that share most of their buckets with the same first document, together with it."""
    shared = hits.where("a < b").groupBy("a", "b").count()
    stars = stored(shared.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")), "stars")
    large = stars.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks")).where("blocks > 1")
    leaves = stars.join(large, "a", "left").select(
        F.col("a").alias("cluster"), F.col("b").alias("row"),
        F.pmod(F.xxhash64("b"), F.coalesce("blocks", F.lit(1).cast("long"))).alias("block"))
    centres = leaves.select("cluster", F.col("cluster").alias("row"), "block").distinct()
    return leaves.union(centres).select("*", F.col("row").alias("label"), F.col("block").alias("first_block"),
                                        F.col("block").alias("second_block"))


def _still_open(hits: DataFrame, connected: DataFrame) -> DataFrame:
    """Groups that hold every pair of documents which share a bucket but are not connected."""
    labels = connected.select(F.col("node").alias("b"), F.col("component").alias("label"))
    members = stored(hits.select("bucket", "b").join(labels, "b", "left")
                     .select("bucket", "b", F.coalesce("label", "b").alias("label")), "members")
    unfinished = members.groupBy("bucket").agg(
        F.min("b").alias("a"), F.min("label").alias("lowest"), F.max("label").alias("highest")).where("lowest < highest")
    clusters = connected_components(members.join(unfinished, "bucket").where("a < b").select("a", "b").distinct())
    placed = stored(clusters.withColumnsRenamed({"node": "b", "component": "cluster"}).join(labels, "b", "left")
                    .select("cluster", F.col("b").alias("row"), F.coalesce("label", "b").alias("label")), "clusters")

    # one with more documents than a block is compared block by block, its largest connected group in blocks of its own
    large = placed.groupBy("cluster", "label").count().groupBy("cluster").agg(
        F.max_by("label", F.struct("count", "label")).alias("largest"), F.max("count").alias("n_largest"),
        F.sum("count").alias("n")).where(F.col("n") > BLOCK_DOCUMENTS).select(
        "cluster", "largest", F.ceil(F.col("n_largest") / BLOCK_DOCUMENTS).alias("own"),
        F.ceil((F.col("n") - F.col("n_largest")) / BLOCK_DOCUMENTS).alias("others"))
    in_largest = F.coalesce(F.col("label") == F.col("largest"), F.lit(False))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    blocks = placed.join(large, "cluster", "left").withColumns({"own": F.coalesce("own", none), "others": F.coalesce("others", one)})
    blocks = blocks.withColumn("block", F.when(in_largest, F.col("others") + F.pmod(F.xxhash64("row"), "own"))
                               .otherwise(F.pmod(F.xxhash64("row"), "others")))
    partners = F.col("others") + F.when(in_largest, none).otherwise(F.col("own"))
    return blocks.select("cluster", "row", "label", "block", F.explode(F.sequence(none, partners - 1)).alias("other")).select(
        "cluster", "row", "block", "label", F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block"))


def near_duplicate_rows(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles`` and ``component`` (a row number shared by all connected rows)."""
    numbered = with_row(docs).select(F.col(ROW).alias("row"), "doc_id", "text")
    sketched = stored(numbered.mapInPandas(
        _sketch_rows, "row long, doc_id long, n_shingles long, sum_hash long, xor_hash long, bands array<long>"), "sketches")

    same_set = ["n_shingles", "sum_hash", "xor_hash"]
    first_rows = sketched.where("n_shingles > 0").groupBy(same_set).agg(
        F.min("row").alias("first_row"), F.min_by("bands", "row").alias("bands"))
    distinct_sets = stored(first_rows, "sets")
    banded = distinct_sets.select(F.col("first_row").alias("b"), F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last")
    hits = stored(banded.join(shared.select("bucket", "a"), "bucket"), "buckets")

    connected = _compared(numbered, _around_first_documents(hits))
    further = _compared(numbered, _still_open(hits, connected))
    set_rows = (distinct_sets.select(*same_set, F.col("first_row").alias("node")).join(connected, "node", "left")
                .select(*same_set, F.coalesce("component", "node").alias("node")).join(further, "node", "left")
                .select(*same_set, F.coalesce("component", "node").alias("component")))
    return sketched.drop("bands").join(set_rows, same_set, "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("component", "row").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document row: ``n_shingles``, ``component_id`` (smallest connected ``doc_id``) and ``kept``.

    Documents without words have no shingles and stand alone, as do null texts.
    Rows repeating an id and its text share one component and verdict; a null
    id never represents a component that has another.  ``docs`` must give its
    rows in the same order each time, as a stored table does.
    """
    found = stored(near_duplicate_rows(docs), "near")
    groups = found.groupBy("component").agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    smallest = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return found.join(groups, "component", "left").select(
        "doc_id", "n_shingles", smallest.alias("component_id"), F.col("doc_id").eqNullSafe(smallest).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of every group of near-duplicates, the one with the smallest ``doc_id``; columns as given."""
    found = stored(near_duplicate_rows(docs), "near")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = found.groupBy("component").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return without_rows(docs, found.join(first, "component").where("row != first.row").select(F.col("row").alias(ROW)))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicates(read_corpus(spark, folder))
