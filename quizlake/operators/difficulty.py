"""Questions ordered by difficulty: least correct first, then slowest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.operators.sequence import sequential_ids


def difficulty_order() -> list:
    """Least correct first, slowest first among equals (unknown time last), then by id."""
    return [
        F.col("average_correctness").asc(),
        F.col("average_time_taken").desc_nulls_last(),
        F.col("question_id").asc(),
    ]


def questions_by_difficulty(stats: DataFrame) -> DataFrame:
    """All attempted questions with their position 1..N in difficulty order.

    Positions come from range partitions of the order with per-partition
    offsets, so no single task numbers the whole table.
    """
    ordered = stats.select("question_id", "average_time_taken", "average_correctness")
    numbered = sequential_ids(ordered, difficulty_order(), "position", start=0)
    return numbered.select("position", "question_id", "average_time_taken", "average_correctness")


def hardest_questions(stats: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` questions of the difficulty order (a top-k: planned as TakeOrderedAndProject)."""
    top = stats.select("question_id", "average_time_taken", "average_correctness").orderBy(*difficulty_order()).limit(k)
    position = F.row_number().over(Window.orderBy(*difficulty_order())).cast("long")
    return top.select(position.alias("position"), "question_id", "average_time_taken", "average_correctness")
