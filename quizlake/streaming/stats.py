"""Question statistics and student scores kept current while attempts arrive as a stream.

Attempts are graded with a stream-static join to the catalog (broadcast after
its size check) and summed per
question or per student in Spark's checkpointed state store.  Each
micro-batch emits the keys it changed (update mode); the sink keeps every
batch's changes, and the current table is the newest row per key.  Late rows
count like any other: these are running totals, not time windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizlake.functions.expressions import is_correct, mean_seconds, percent
from quizlake.operators.broadcast import bounded_broadcast
from quizlake.streaming.sinks import latest_per_key, write_totals


def _graded_stream(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    catalog = bounded_broadcast(questions.select("question_id", "correct_answer"), questions)
    return attempts.join(catalog, "question_id", "inner").withColumn("is_correct", is_correct())


def start_question_stats(attempts: DataFrame, questions: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the streaming per-question sums; ``questions`` is the static catalog (broadcast)."""
    sums = _graded_stream(attempts, questions).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("is_correct").cast("long").alias("correct_attempts"),
        F.count("elapsed_time").alias("timed_attempts"), F.sum(F.col("elapsed_time").cast("long")).alias("total_ms"))
    writer = (sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_totals(df, sink, batch_id, ["question_id"])))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_question_stats(spark: SparkSession, sink: str) -> DataFrame:
    """The statistics as of the last completed batch."""
    sums = latest_per_key(spark, sink, ["question_id"])
    return sums.select(
        "question_id", "attempts", "correct_attempts", "timed_attempts", "total_ms",
        mean_seconds("total_ms", "timed_attempts").alias("average_time_taken"),
        percent("correct_attempts", "attempts").alias("average_correctness"))


def start_student_scores(attempts: DataFrame, questions: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the streaming per-student attempt and correct counts."""
    sums = _graded_stream(attempts, questions).groupBy(F.col("user_id").alias("student_id")).agg(
        F.count(F.lit(1)).alias("total_questions_solved"), F.sum("is_correct").cast("long").alias("correct"))
    writer = (sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_totals(df, sink, batch_id, ["student_id"])))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_student_scores(spark: SparkSession, sink: str) -> DataFrame:
    """Every student's attempt count and percent correct as of the last completed batch."""
    sums = latest_per_key(spark, sink, ["student_id"])
    return sums.select("student_id", "total_questions_solved",
                       percent("correct", "total_questions_solved").alias("student_correctness"))
