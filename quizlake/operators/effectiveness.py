"""Lecture effectiveness: do a student's answers on a lecture's topic improve once they have watched it?

Each student's first view of a lecture splits that student's attempts on the
lecture's topic into those before and those from then on.  Students who never
watched a lecture say nothing about it.  Views are reduced to one row per
student and lecture before they are joined with the student's attempts, so
neither repeated views nor a lecture watched by nearly everyone makes the join
larger or uneven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.functions.expressions import percent
from quizlake.functions.tags import distinct_topic_tags
from quizlake.operators.broadcast import bounded_broadcast

UNKNOWN_TAG = "-1"


def _plain_id(lecture_id: str) -> Column:
    """Lecture id without the blanks and capitals that some logged views add."""
    return F.lower(F.trim(lecture_id))


def first_views(views: DataFrame, lectures: DataFrame) -> DataFrame:
    """``user_id``, ``lecture_id``, ``tag`` and ``watched_at`` of each student's first view of a lecture with a known topic."""
    catalog = lectures.where(F.col("tags") != UNKNOWN_TAG).select(
        _plain_id("lecture_id").alias("_id"), "lecture_id", F.col("tags").alias("tag"))
    return (views.groupBy("user_id", _plain_id("lecture_id").alias("_id")).agg(F.min("watched_at").alias("watched_at"))
            .where(F.col("watched_at").isNotNull())
            .join(bounded_broadcast(catalog, lectures), "_id").drop("_id"))


def lecture_effectiveness(graded: DataFrame, questions: DataFrame, lectures: DataFrame, views: DataFrame) -> DataFrame:
    """Per watched lecture: its viewers' attempts and percent correct on its topic before and after their first view.

    ``improvement`` is the mean change in percent correct over the
    ``compared_students``, those with attempts both before and after, so that
    it never compares different students.
    """
    topics = questions.select("question_id", F.explode(distinct_topic_tags("tags")).alias("tag")).join(
        bounded_broadcast(lectures.select(F.col("tags").alias("tag")).distinct(), lectures), "tag", "left_semi")
    answers = (graded.select("user_id", "question_id", "timestamp", "is_correct")
               .join(bounded_broadcast(topics, questions), "question_id"))
    before, after = F.col("timestamp") < F.col("watched_at"), F.col("timestamp") >= F.col("watched_at")

    def total(when: Column, correct: bool) -> Column:
        return F.sum(F.when(when, F.col("is_correct") if correct else F.lit(1)).otherwise(0))

    per_student = (first_views(views, lectures).join(answers, ["user_id", "tag"], "left")
                   .groupBy("lecture_id", "tag", "user_id")
                   .agg(total(before, False).alias("n_before"), total(before, True).alias("k_before"),
                        total(after, False).alias("n_after"), total(after, True).alias("k_after")))
    change = percent("k_after", "n_after") - percent("k_before", "n_before")  # NULL without attempts on both sides
    return per_student.groupBy("lecture_id", "tag").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.sum("n_before").alias("attempts_before"),
        percent(F.sum("k_before"), F.sum("n_before")).alias("correctness_before"),
        F.sum("n_after").alias("attempts_after"),
        percent(F.sum("k_after"), F.sum("n_after")).alias("correctness_after"),
        F.count(change).alias("compared_students"),
        F.avg(change).alias("improvement"))
