"""Assigning documents to shards of equal size by balanced label propagation.

Documents that share a link (here: equal texts) should share a shard.  All
documents start evenly spread.  In each round a document looks at its
neighbours' shards, counted per link, and wants to move to the one most of them
are in; ties fall to the same shard for all.  Moves are granted in exchange only: against
documents that want the opposite way, or unlinked ones that do not mind.  So
shard sizes stay as even as they began, and each round cuts fewer links.

Neighbours are counted per link and shard, never listed in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quizlake.llm.tables import read_corpus, stored

SHARDS = 8
ROUNDS = 8
# Rows numbered by one task at a time.
NUMBERED_ROWS = 50_000


def with_position(df: DataFrame, groups: list[str], row: str, name: str, rows: int) -> DataFrame:
    """Add ``name``, the gapless place from 0 of each row within its group, for a table of ``rows`` rows.

    Rows are dealt into slots by a hash of the unique column ``row``; each slot
    is numbered on its own and starts where the slots before it end.
    """
    slots = max(1, -(-rows // NUMBERED_ROWS))
    dealt = df.withColumn("_slot", F.pmod(F.xxhash64(F.col(row)), F.lit(slots)))
    sizes = dealt.groupBy(*groups, "_slot").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(*groups, "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    within = Window.partitionBy(*groups, "_slot").orderBy(row)
    return (dealt.withColumn("_at", F.row_number().over(within) - 1).join(begins, [*groups, "_slot"])
            .withColumn(name, (F.col("_begin") + F.col("_at")).cast("long")).drop("_slot", "_n", "_at", "_begin"))


def _grants(wanted: dict[tuple[int, int], int], free: dict[int, int], shards: int) -> tuple[dict, dict]:
    """How many of the wanted moves (from, to) are granted, and how many unlinked documents go (from, to) for them."""
    granted, displaced, free = {}, {}, dict(free)
    for (source, target), n in sorted(wanted.items()):
        swapped = min(n, wanted.get((target, source), 0))
        moved = min(n - swapped, free.get(target, 0))
        free[target] = free.get(target, 0) - moved
        granted[source, target] = swapped + moved
        if moved:
            displaced[target, source] = moved
    return granted, displaced


def _looked_up(values: dict[tuple[int, int], int], source: Column, target: Column) -> Column:
    """The value for two shard numbers, 0 if there is none; the table has at most one entry per pair of shards."""
    found = F.lit(0)
    for (i, j), n in values.items():
        found = F.when((source == i) & (target == j), F.lit(n)).otherwise(found)
    return found


def propagate(nodes: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` to ``nodes`` with a unique ``row`` and a ``link`` (null if unlinked); counts differ by one at most.

    A link with more documents than a shard holds is cut into equal parts
    first, since it cannot stay whole.
    """
    rows = nodes.count()
    sizes = nodes.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(F.col("_n") * shards / F.lit(max(rows, 1)))
    linked = nodes.join(sizes, "link", "left").withColumn(
        "_part", F.when(F.col("_n") > 1, F.xxhash64("link", F.pmod(F.xxhash64("row"), parts)))).drop("_n")
    state = stored(with_position(linked, [], "row", "_position", rows)
                   .withColumn("shard", (F.col("_position") % shards).cast("int")).drop("_position"), "shards")
    for _ in range(rounds):
        counts = state.where("_part is not null").groupBy("_part", "shard").agg(F.count(F.lit(1)).alias("n"))
        homes = counts.groupBy("_part").agg(F.max_by("shard", F.struct("n", F.xxhash64("_part", "shard"))).alias("home"))
        linked = state.join(homes, "_part").withColumn("home", F.when(F.col("home") != F.col("shard"), F.col("home")))
        unlinked = state.where("_part is null").withColumn("home", F.lit(-1))  # they would all meet in one task of the join
        wishes = stored(linked.unionByName(unlinked), "wishes")
        # at most one row per pair of shards
        totals = {(r["shard"], r["home"]): r["n"] for r in
                  wishes.where("home is not null").groupBy("shard", "home").agg(F.count(F.lit(1)).alias("n")).collect()}
        granted, displaced = _grants({k: n for k, n in totals.items() if k[1] >= 0},
                                     {source: n for (source, home), n in totals.items() if home < 0}, shards)
        if not sum(granted.values()):
            break
        placed = with_position(wishes.where("home is not null"), ["shard", "home"], "row", "_place", rows)
        shard, home, place = F.col("shard"), F.col("home"), F.col("_place")
        moved = F.when((home >= 0) & (place < _looked_up(granted, shard, home)), home)
        begin: dict[int, int] = {}
        for (source, target), n in displaced.items():
            at = begin.get(source, 0)
            moved = moved.when((home < 0) & (shard == source) & (place >= at) & (place < at + n), F.lit(target))
            begin[source] = at + n
        settled = wishes.where("home is null").drop("home")
        state = stored(placed.withColumn("shard", F.coalesce(moved, shard).cast("int")).select(*settled.columns)
                       .union(settled), "shards")
    return state.drop("_part")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document row its size in bytes, text checksum, ``shard`` and gapless ``slot`` within the shard.

    Equal texts are linked, null ones with each other too.  Row counts of the
    shards differ by one at most (law ``rows``).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    nodes = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("link")), "documents")
    placed = propagate(nodes, shards)
    return with_position(placed, ["shard"], "row", "slot", nodes.count()).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard and place."""
    return shard_documents(read_corpus(spark, folder))
