"""Stored monthly summaries of who attempted each question, from which any range of months can be answered.

A summary is a HyperLogLog sketch of a few kilobytes at most.  Sketches of
several months merge into that of the whole range, so a student active in many
of them counts once, and the attempts are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2 ** 13 registers: the usual error is about 1 %.
SKETCH_BITS = 13


def monthly_summaries(interactions: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per question id as written and month ('YYYY-MM', UTC): exact attempts and a sketch of the students."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("timestamp") / 86_400_000).cast("int"))
    return interactions.groupBy("question_id", F.date_format(day, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"), F.hll_sketch_agg("user_id", bits).alias("students"))


def question_reach(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per question and month: attempts and estimated students in that month and in the ``months`` ending with it."""
    numbered = summaries.withColumn("_number", F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int"))
    span = Window.partitionBy("question_id").orderBy("_number").rangeBetween(1 - months, Window.currentRow)
    return numbered.select("question_id", "month", "attempts", F.hll_sketch_estimate("students").alias("month_students"),
                           F.hll_sketch_estimate(F.hll_union_agg("students").over(span)).alias("year_students"))


def students_reached(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Per question: attempts and estimated students from one month to another, both included."""
    return summaries.where(F.col("month").between(first_month, last_month)).groupBy("question_id").agg(
        F.sum("attempts").alias("attempts"), F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students"))
