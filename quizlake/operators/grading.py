"""Grading attempts against the question catalog and per-question statistics.

Question statistics are computed with an aggregate (map-side partial
aggregation) and joined back to attempts by broadcast, never with a window over
the log: a popular question holds a large share of all attempts, and a window
partitioned by question would put all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.expressions import is_correct, mean_seconds, percent
from quizlake.operators.broadcast import bounded_broadcast

GRADED_COLUMNS = ["interaction_id", "user_id", "question_id", "user_answer", "elapsed_time",
                  "correct_answer", "tags", "is_correct"]


def graded_attempts(interactions: DataFrame, questions: DataFrame, extra_question_columns: tuple[str, ...] = ()) -> DataFrame:
    """Attempts with their answer key and tags; attempts at unknown questions drop out.

    All attempt columns are kept; ``extra_question_columns`` adds catalog columns.

    Question ids match exactly (case and blanks matter).  ``is_correct`` is 1
    when the answer equals the key, both present, else 0.
    """
    catalog = questions.select("question_id", "correct_answer", "tags", *extra_question_columns)
    graded = interactions.join(bounded_broadcast(catalog, questions), "question_id", "inner")
    graded = graded.withColumn("is_correct", is_correct())
    passthrough = [c for c in interactions.columns if c not in GRADED_COLUMNS]
    return graded.select(*GRADED_COLUMNS, *passthrough, *extra_question_columns)


def question_stats(graded: DataFrame) -> DataFrame:
    """One row per attempted question: counts, millisecond sum and the two averages.

    ``average_time_taken`` is total_ms / timed_attempts / 1000 (NULL if no time
    is known); ``average_correctness`` is 100 x correct / attempts.  Unrounded.
    """
    stats = graded.groupBy("question_id").agg(
        F.first("tags").alias("tags"),
        F.count(F.lit(1)).alias("attempts"),
        F.sum("is_correct").cast("long").alias("correct_attempts"),
        F.count("elapsed_time").alias("timed_attempts"),
        F.sum(F.col("elapsed_time").cast("long")).alias("total_ms"),
    )
    return stats.select(
        "question_id", "tags", "attempts", "correct_attempts", "timed_attempts", "total_ms",
        mean_seconds("total_ms", "timed_attempts").alias("average_time_taken"),
        percent("correct_attempts", "attempts").alias("average_correctness"),
    )


def with_question_averages(graded: DataFrame, stats: DataFrame, questions: DataFrame) -> DataFrame:
    """Every graded attempt beside its question's mean seconds and percent correct."""
    averages = stats.select(
        "question_id",
        F.col("average_time_taken").alias("average_time_taken_on_this_q"),
        F.col("average_correctness").alias("average_correctness_of_this_q"),
    )
    joined = graded.join(bounded_broadcast(averages, questions), "question_id", "inner")
    return joined.select(
        "interaction_id", "user_id", "question_id", "user_answer", "correct_answer", "elapsed_time",
        "average_time_taken_on_this_q", "average_correctness_of_this_q",
    )
