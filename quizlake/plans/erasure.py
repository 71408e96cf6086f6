"""Erasing what is kept about students who have left the registry."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.operators import grading
from quizlake.operators.broadcast import bounded_broadcast


def erase_unregistered_students(students: DataFrame, interactions: DataFrame, views: DataFrame, questions: DataFrame, target: str) -> DataFrame:
    """Store both logs without unregistered students, and the question statistics that follow; returns what was removed.

    Writes ``interactions``, ``lecture_views``, ``question_stats`` and the
    report ``erased_students`` to ``target``, which must not hold the tables
    that are read.  Students to erase are found from the distinct ids of the
    logs; as they are few, the logs themselves are filtered without a shuffle.
    """
    spark = students.sparkSession
    tables = {"interactions": interactions, "lecture_views": views}
    seen = [table.where("user_id is not null").groupBy(F.col("user_id").alias("student_id")).agg(
        *[F.count(F.lit(1)).alias(removed) if table is tables[name] else F.lit(0).cast("long").alias(removed)
          for name, removed in (("interactions", "attempts_removed"), ("lecture_views", "views_removed"))]) for table in tables.values()]
    report = (seen[0].union(seen[1]).groupBy("student_id").agg(F.sum("attempts_removed").alias("attempts_removed"), F.sum("views_removed").alias("views_removed"))
              .join(students.select("student_id").distinct(), "student_id", "left_anti"))
    path = os.path.join(target, "erased_students")
    report.write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    erased = bounded_broadcast(report.select(F.col("student_id").alias("user_id")))
    for name, table in tables.items():
        table.join(erased, "user_id", "left_anti").select(*table.columns).write.mode("overwrite").parquet(os.path.join(target, name))
    remaining = spark.read.schema(interactions.schema).parquet(os.path.join(target, "interactions"))
    grading.question_stats(grading.graded_attempts(remaining, questions)).write.mode("overwrite").parquet(os.path.join(target, "question_stats"))
    return report
