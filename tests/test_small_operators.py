"""Conforming damaged log lines, erasing students, filters of the reports, and questions to practise."""

from __future__ import annotations

import re

from quizlake.operators import grading, lectures, topics
from quizlake.plans.erasure import erase_unregistered_students
from quizlake.sources.tables import read_dataset, read_table


def test_erasing_a_second_time_changes_nothing(spark, small, tmp_path):
    data, views = read_dataset(spark, small), read_table(spark, small, "lecture_views")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    removed = erase_unregistered_students(data.students, data.interactions, views, data.questions, first)
    left, left_views = spark.read.parquet(f"{first}/interactions"), spark.read.parquet(f"{first}/lecture_views")
    totals = removed.groupBy().sum("attempts_removed", "views_removed").first()
    assert (data.interactions.count() - left.count(), views.count() - left_views.count()) == tuple(totals) > (0, 0)
    assert left.exceptAll(data.interactions).isEmpty() and left.join(data.students, left.user_id == data.students.student_id, "left_anti").isEmpty()
    stats = grading.question_stats(grading.graded_attempts(left, data.questions))
    assert stats.exceptAll(spark.read.parquet(f"{first}/question_stats")).isEmpty()
    assert erase_unregistered_students(data.students, left, left_views, data.questions, second).isEmpty()
    assert spark.read.parquet(f"{second}/interactions").exceptAll(left).isEmpty() and spark.read.parquet(f"{second}/interactions").count() == left.count()


def test_questions_to_practise(spark):
    catalog = [("q1", "a", "1;2"), ("q2", "a", "1"), ("q2", "a", "1"), ("q3", "a", "1;1"), ("q4", "a", "1"), ("q5", None, "1"), ("q6", "a", "2"),
               ("q7", "a", None), (None, "a", "1")]
    questions = spark.createDataFrame(catalog, "question_id string, correct_answer string, tags string")
    answers = [(1, "q1", "b"), (1, "q1", "b"), (1, "q9", "b"), (2, "q3", "a"), (2, "q4", "b"), (2, "q4", "a"), (2, "q6", "b"), (2, "q6", "b"),
               (3, "q4", None), (None, "q4", "b"), (None, "q3", "a"), (4, "q7", "b")]
    attempts = spark.createDataFrame([(*answer, None) for answer in answers], "user_id long, question_id string, user_answer string, elapsed_time int")
    graded = grading.graded_attempts(attempts.withColumn("interaction_id", attempts.user_id), questions)
    found = topics.practice_recommendations(graded, grading.question_stats(graded), questions, length=3)
    # easiest first, then those nobody has tried; a missing student id is a student of its own
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 1, "1", "q3", 100.0), (1, 2, "1", "q4", 25.0), (1, 3, "1", "q2", None), (2, 1, "2", "q1", 0.0),
        (None, 1, "1", "q1", 0.0), (None, 2, "1", "q2", None), (None, 3, "1", "q5", None)]
    # the log is nowhere reduced to a row per student and question, which would hold nearly all of it in memory
    assert not re.search(r"keys=\[user_id#\d+L?, question_id#\d+\]", found._jdf.queryExecution().toString())
