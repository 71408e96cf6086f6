"""The two reports: per student and per lecture.

Each report is one lazy plan covering every student or lecture; a single id
is an optional filter applied after the population-wide statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.expressions import (half_up_div, hundredths_to_double, is_wrong, percent, ratio_or_zero,
                                            to_seconds)
from quizlake.functions.tags import tag_array
from quizlake.operators import grading, lectures
from quizlake.operators.broadcast import bounded_broadcast
from quizlake.sources.tables import Dataset

def student_report(data: Dataset, student_id: int | None = None) -> DataFrame:
    """Attempts, percent correct, gap to the population and the wrong answers of every student.

    ``wrong_answers`` is ordered by interaction_id and empty when the student
    made none.  Values are unrounded.

    The log is read twice: once for the per-question averages, and once for a
    single per-student aggregate that counts attempts and collects the wrong
    answers (beside the broadcast averages) together.  The population rate is
    a scalar subquery over the per-question table.
    """
    graded = grading.graded_attempts(data.interactions, data.questions)
    stats = grading.question_stats(graded)
    averages = bounded_broadcast(stats.select(
        "question_id",
        F.col("average_time_taken").alias("average_time_taken_on_this_q"),
        F.col("average_correctness").alias("average_correctness_of_this_q")), data.questions)
    annotated = graded.join(averages, "question_id", "inner")
    wrong_entry = F.when(is_wrong(), F.struct(
        "interaction_id", "question_id", to_seconds("elapsed_time").alias("elapsed_time"),
        "average_time_taken_on_this_q", "average_correctness_of_this_q",
        F.col("user_answer").alias("student_answer"), "correct_answer"))
    per_student = annotated.groupBy(F.col("user_id").alias("student_id")).agg(
        F.count(F.lit(1)).alias("total_questions_solved"),
        F.sum("is_correct").cast("long").alias("_correct"),
        F.array_sort(F.collect_list(wrong_entry)).alias("wrong_answers"))
    # every graded attempt belongs to exactly one question, so the population
    # rate follows from the small per-question table
    population = stats.agg(
        (F.lit(100.0) * ratio_or_zero(F.sum("correct_attempts"), F.sum("attempts")))).scalar()
    if student_id is not None:
        per_student = per_student.where(F.col("student_id") == F.lit(student_id))
    correctness = percent("_correct", "total_questions_solved")
    return per_student.select(
        "student_id", "total_questions_solved", correctness.alias("student_correctness"),
        (correctness - population).alias("correctness_comparison"), "wrong_answers")


def lecture_report(data: Dataset, lecture_id: str | None = None) -> DataFrame:
    """Every covered lecture: its summary and the per-question detail, listed by question id.

    One aggregate over the detail rows yields both the list and the summary
    sums, so the log is read once; lectures without attempted questions get an
    empty list and (0, NULL, NULL).
    """
    graded = grading.graded_attempts(data.interactions, data.questions)
    stats = grading.question_stats(graded)
    covered = lectures.covered_lectures(data.lectures, data.questions)
    if lecture_id is not None:
        covered = covered.where(F.col("lecture_id") == F.lit(lecture_id))
    tokens = lectures.rounded_question_stats(stats).select(
        "question_id", "time_h", "correct_h", F.explode(tag_array("tags")).alias("tag"))
    targets = covered.select("lecture_id", F.col("tags").alias("tag"))
    detail = tokens.join(bounded_broadcast(targets, data.lectures), "tag", "inner")
    per_lecture = detail.groupBy("lecture_id").agg(
        F.count(F.lit(1)).alias("total_associated_questions"),
        F.sum("time_h").alias("_ts"), F.count("time_h").alias("_tn"),
        F.sum("correct_h").alias("_cs"), F.count("correct_h").alias("_cn"),
        F.array_sort(F.collect_list(F.struct(
            "question_id",
            hundredths_to_double("time_h").alias("average_time_taken"),
            hundredths_to_double("correct_h").alias("average_correctness")))).alias("questions"))
    report = covered.select("lecture_id").join(bounded_broadcast(per_lecture, data.lectures), "lecture_id", "left")
    empty = F.array().cast(per_lecture.schema["questions"].dataType)
    return report.select(
        "lecture_id",
        F.coalesce(F.col("total_associated_questions"), F.lit(0).cast("long")).alias("total_associated_questions"),
        hundredths_to_double(half_up_div(F.col("_ts"), F.col("_tn"))).alias("overall_average_time"),
        hundredths_to_double(half_up_div(F.col("_cs"), F.col("_cn"))).alias("overall_average_correctness"),
        F.coalesce(F.col("questions"), empty).alias("questions"),
    )
