"""Keeping the stored student and lecture reports up to date with deliveries of log files."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.operators import grading, students
from quizlake.plans import ingest, reports
from quizlake.sources.storage import stored_or_none
from quizlake.sources.tables import Dataset


def update_dashboards(data: Dataset, log_files: DataFrame, log_lines: DataFrame, store: str) -> DataFrame:
    """Merge a delivery, renew ``store/student_report`` and ``store/lecture_report``, and tell what changed.

    Attempts that the log or an earlier run in ``store`` holds are not added
    again, and lines that do not parse are quarantined in ``store/rejected_lines``.
    Returns one row per student with new graded attempts: their number and the
    student's correctness before and after.
    """
    spark = log_files.sparkSession
    before = data.interactions
    appended = stored_or_none(spark, os.path.join(store, "interactions"), before.schema)
    if appended is not None:
        before = before.unionByName(appended.select(*before.columns))
    merged = ingest.merge_new_attempts(log_files, log_lines, before, store)
    added = ingest.append_attempts(merged, store).select(*before.columns)
    renewed = replace(data, interactions=before.unionByName(added))
    for name, report in (("student_report", reports.student_report), ("lecture_report", reports.lecture_report)):
        report(renewed).write.mode("overwrite").parquet(os.path.join(store, name))

    new = grading.graded_attempts(added, data.questions).groupBy(F.col("user_id").alias("student_id")).agg(
        F.count(F.lit(1)).alias("new_attempts"))
    theirs = before.join(new.select(F.col("student_id").alias("user_id")), "user_id", "left_semi")
    previous = students.student_scores(grading.graded_attempts(theirs, data.questions)).select(
        "student_id", F.col("student_correctness").alias("previous_correctness"))
    report = spark.read.parquet(os.path.join(store, "student_report")).drop("wrong_answers")
    return new.join(previous, "student_id", "left").join(report, "student_id").select(
        "student_id", "new_attempts", "previous_correctness", "total_questions_solved", "student_correctness", "correctness_comparison")
