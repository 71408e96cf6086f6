"""Chat training text from the view of every participant.

A dialogue with several speakers gives one rendering per speaker: that
speaker's turns appear as the assistant's and are the ones to learn from, the
others appear as named users, and system turns stay as they are.

Long dialogues come in blocks of consecutive turns, so no row grows without
bound; the blocks of one rendering joined in order are the whole dialogue.

Only this module writes marks such as ``<|assistant|>``: in texts and names a
backslash parts their signs, so that nobody can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.tables import read_corpus

SYSTEM = "system"
UNNAMED = "unknown"
TURNS_PER_BLOCK = 256


def _plain_text(text: Column) -> Column:
    """A text in which no mark can begin: ``<|`` becomes ``<\\|``."""
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _plain_name(name: Column) -> Column:
    """A name that can neither begin a mark nor end the one it stands in."""
    return F.regexp_replace(name, r"([<|>])", r"\\$1")


def _header(role: Column, speaker: Column) -> Column:
    return F.concat(F.lit("<|"), F.when(role == speaker, F.lit("assistant")).when(role == SYSTEM, F.lit(SYSTEM))
                    .otherwise(F.concat(F.lit("user name="), _plain_name(role))), F.lit("|>\n"))


def rotate_perspectives(turns: DataFrame, turns_per_block: int = TURNS_PER_BLOCK) -> DataFrame:
    """One row per ``conv_id``, ``speaker`` and ``block``: its ``text`` and the ``learned`` spans of characters.

    A span covers the words of one of the speaker's turns with the end mark
    after them.  Turns are ordered by ``turn``, then role and text, so repeated
    turn numbers have a fixed order; null roles speak as ``unknown``, null texts
    are empty turns, and turns without a number come first.  A conversation
    with system turns only has no speaker and gives no rows.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                          F.coalesce(F.floor(F.col("turn") / turns_per_block), F.lit(-1)).cast("long").alias("block"))
    speakers = filled.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    blocks = filled.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    seen = blocks.join(speakers, blocks["conv_id"].eqNullSafe(speakers["conv_id"])).drop(speakers["conv_id"])
    parts = F.transform("turns", lambda t: F.struct(
        _header(t["role"], F.col("speaker")).alias("header"), F.concat(_plain_text(t["text"]), F.lit("<|end|>\n")).alias("body"),
        (t["role"] == F.col("speaker")).alias("own")))
    rendered = seen.select("conv_id", "speaker", "block", parts.alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def extend(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["header"])
        end = begin + F.length(part["body"])
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(part["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return rendered.select(
        "conv_id", "speaker", "block",
        F.array_join(F.transform("parts", lambda p: F.concat(p["header"], p["body"])), "").alias("text"),
        F.aggregate("parts", start, extend, lambda s: s["spans"]).alias("learned"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered for each of its participants."""
    return rotate_perspectives(read_corpus(spark, folder, "conversations"))
