"""Exact deduplication by merging sorted runs of text digests in a tree.

Each input split gives a run: its distinct digests in order, each with the
smallest document id and the number of copies.  Runs are merged in rounds,
eight neighbours into one.  A merge joins sorted runs in order, so equal digests
end up side by side; the smallest id stays, the counts add up, and a second,
independent digest keeps texts apart whose first digests agree by chance.

A run is kept in pieces, one per range of digests, and tasks exchange pieces of
the same range.  Every merge cuts its result into as many narrower ranges as it
merged runs, so pieces stay small however long the runs become.  Copies shrink
to one entry per run before anything is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.tables import ROW, read_corpus, stored, with_row, without_rows

# Neighbouring runs merged into one per round.
MERGED_RUNS = 8
# Distinct texts in a piece of the longest run, on average.
PIECE_TEXTS = 1_000


def normalised(text: Column | str = "text") -> Column:
    """The text with every run of white space replaced by one blank; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame, keep: Column) -> DataFrame:
    """``keep`` (what ranks the rows), two digests of the normalised text and the number of its input split."""
    return stored(docs.select(keep.alias("member"), normalised().alias("_text")).select(
        "member", F.unhex(F.sha2("_text", 256)).alias("digest"), F.xxhash64("_text").alias("check"),
        F.spark_partition_id().alias("run")), "digests")


def _piece(digest: Column, pieces: int) -> Column:
    """Number of the range that a digest lies in, of ``pieces`` equally wide ones in ascending order."""
    start = F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long")
    return F.shiftright(start * F.lit(pieces).cast("long"), 32)


def _same_text(a: Column, b: Column) -> Column:
    return (a["digest"] == b["digest"]) & (a["check"] == b["check"])


def _merge_neighbours(runs: DataFrame) -> DataFrame:
    """Every ``MERGED_RUNS`` neighbouring runs as one, each piece in order and without repeated texts."""
    # sorting rows that consist of a few sorted stretches merges these stretches
    merged = (runs.groupBy(F.floor(F.col("run") / MERGED_RUNS).cast("int").alias("run"), "piece")
              .agg(F.collect_list("texts").alias("stretches"))
              .select("run", "piece", F.sort_array(F.flatten("stretches")).alias("all")))

    def copies(text: Column, at: Column) -> Column:
        """Copies of a text in all merged runs; each run has it once at most, so they are the next few entries."""
        near = F.filter(F.slice("all", at + 1, F.lit(MERGED_RUNS)), lambda other: _same_text(text, other))
        return F.aggregate(near, F.lit(0).cast("long"), lambda total, other: total + other["group_size"])

    firsts = F.transform("all", lambda text, at: F.when(
        (at == 0) | ~_same_text(text, F.get("all", at - 1)),
        F.struct(text["digest"].alias("digest"), text["check"].alias("check"), text["first"].alias("first"),
                 copies(text, at).alias("group_size"))))
    return merged.select("run", "piece", F.filter(firsts, lambda text: text.isNotNull()).alias("texts"))


def merge_runs(members: DataFrame) -> DataFrame:
    """One row per distinct text: its digests, smallest member ``first`` and ``group_size``."""
    longest, last = members.groupBy("run").count().agg(F.max("count"), F.max("run")).first()
    pieces, runs_left = -(-(longest or 1) // PIECE_TEXTS), (last or 0) + 1
    distinct = members.groupBy("run", "digest", "check").agg(F.min("member").alias("first"), F.count(F.lit(1)).alias("group_size"))
    runs = (distinct.groupBy("run", _piece(F.col("digest"), pieces).alias("piece"))
            .agg(F.sort_array(F.collect_list(F.struct("digest", "check", "first", "group_size"))).alias("texts")))
    while runs_left > 1:
        runs = stored(_merge_neighbours(runs), "runs")
        runs_left = -(-runs_left // MERGED_RUNS)
        if runs_left > 1:
            pieces *= MERGED_RUNS
            narrower = F.explode(F.transform(F.sequence(F.lit(0), F.lit(MERGED_RUNS - 1)), lambda part: F.struct(
                (F.col("piece") * MERGED_RUNS + part).alias("piece"),
                F.filter("texts", lambda text: _piece(text["digest"], pieces) == F.col("piece") * MERGED_RUNS + part).alias("texts"))))
            runs = runs.select("run", narrower.alias("cut")).select("run", "cut.*").where(F.size("texts") > 0)
    return runs.select(F.inline("texts"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document row: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal normalised texts the row with the smallest ``doc_id`` stays; null
    ids rank last.  Null texts count as empty and form a group like any other.
    Rows that repeat an id and its text all count in ``group_size`` and share
    one verdict.
    """
    # the smallest of these is the smallest id, or null where every id is null
    members = digests(docs, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    return members.join(merge_runs(members), ["digest", "check"]).select(
        F.col("member.doc_id").alias("doc_id"), F.col("first.doc_id").alias("keep_id"), "group_size",
        F.col("member").eqNullSafe(F.col("first")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of every group of equal texts, the one with the smallest ``doc_id``; columns as given.

    ``docs`` must give its rows in the same order each time, as a stored table does.
    """
    members = digests(with_row(docs), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(ROW).alias("row")))
    copies = (members.join(merge_runs(members).where("group_size > 1"), ["digest", "check"])
              .where("member.row != first.row").select(F.col("member.row").alias(ROW)))
    return without_rows(docs, copies)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return duplicate_groups(read_corpus(spark, folder))
