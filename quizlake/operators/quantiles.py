"""Answer-time medians and quantiles, distinct-student estimates.

Times are first counted per question and value, so that the exact median of a
popular question is taken over its few different times.  The approximate
versions use mergeable sketches with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APPROX_ACCURACY = 10_000  # relative rank error of percentile_approx is 1 / APPROX_ACCURACY
DISTINCT_RSD = 0.01


def question_time_median(graded: DataFrame) -> DataFrame:
    """Exact median answer time in seconds per question with a known time (mean of the middle two if even)."""
    times = graded.where(F.col("elapsed_time").isNotNull()).groupBy("question_id", "elapsed_time").agg(F.count(F.lit(1)).alias("n"))
    return times.groupBy("question_id").agg(F.sum("n").alias("timed_attempts"),
                                            (F.percentile("elapsed_time", 0.5, F.col("n")) / 1000).alias("median_seconds"))


def approx_question_time_quantiles(graded: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile answer time in seconds per question, with exact counts."""
    timed = graded.where(F.col("elapsed_time").isNotNull())
    seconds = F.col("elapsed_time") / F.lit(1000.0)
    per_question = timed.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("timed_attempts"),
        F.percentile_approx(seconds, [0.5, 0.9], accuracy).alias("_q"))
    return per_question.select("question_id", "timed_attempts",
                               F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"))


def approx_distinct_students_per_question(interactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per question id as written: exact attempts and a HyperLogLog++ estimate of distinct students."""
    return interactions.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.approx_count_distinct("user_id", rsd).alias("approx_students"))
