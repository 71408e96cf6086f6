"""Signs of copying: two students giving the same wrong answer to the same question at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.expressions import is_wrong

WITHIN_MS = 300_000


def copied_answers(graded: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """Pairs of students with equal wrong answers within ``within_ms``: questions they share so, and when it began.

    Time is cut into stretches of that length.  One side of a pair is filed
    under its own stretch and both neighbours, so that a join on question,
    answer and stretch finds every match once, and a question answered by
    everyone is spread over all its stretches.
    """
    wrong = graded.where(is_wrong()).select("question_id", "user_answer", "user_id", "timestamp").distinct().withColumn(
        "stretch", F.floor(F.col("timestamp") / within_ms))
    first = wrong.select("question_id", "user_answer", "stretch", F.col("user_id").alias("student_a"), F.col("timestamp").alias("time_a"))
    second = wrong.select("question_id", "user_answer", F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)).alias("stretch"),
                          F.col("user_id").alias("student_b"), F.col("timestamp").alias("time_b"))
    matches = first.join(second, ["question_id", "user_answer", "stretch"]).where(
        (F.col("student_a") < F.col("student_b")) & (F.abs(F.col("time_a") - F.col("time_b")) <= within_ms))
    pair = ["student_a", "student_b"]
    return (matches.groupBy(*pair, "question_id").agg(F.min(F.least("time_a", "time_b")).alias("first_match_at"))
            .groupBy(*pair).agg(F.count(F.lit(1)).alias("shared_questions"), F.min("first_match_at").alias("first_match_at")))
