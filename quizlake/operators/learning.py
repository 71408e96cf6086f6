"""How students learn and tire: retention over days, accuracy within an hour of practice, profiles and weekly progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlake.functions.expressions import is_wrong, percent
from quizlake.functions.tags import distinct_topic_tags

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
PARTS = range(1, 8)


def forgetting_curve(graded: DataFrame) -> DataFrame:
    """Per number of days since a right answer: how often the same student answered the question right again.

    Rows equal in everything but their id are one attempt, the one with the
    smallest id.  Rows are dealt by student once; finding copies and ordering
    the attempts at a question both keep to that.
    """
    columns = ["user_id", "question_id", "timestamp", "solving_id", "user_answer", "elapsed_time", "is_correct"]
    attempts = graded.select("interaction_id", *columns).repartition("user_id").groupBy(*columns).agg(F.min("interaction_id").alias("interaction_id"))
    order = Window.partitionBy("user_id", "question_id").orderBy("timestamp", "interaction_id")
    repetitions = attempts.select("is_correct", F.lag("is_correct").over(order).alias("was_correct"),
                                  F.floor((F.col("timestamp") - F.lag("timestamp").over(order)) / DAY_MS).alias("days_since")).where("was_correct = 1")
    return repetitions.groupBy("days_since").agg(
        F.count(F.lit(1)).alias("repetitions"), F.sum("is_correct").alias("still_correct"),
        percent(F.sum("is_correct"), F.count(F.lit(1))).alias("retention"))


def fatigue_curve(graded: DataFrame, within_ms: int = HOUR_MS) -> DataFrame:
    """Percent correct by how many questions the student had answered in the hour before, by time and not by row count."""
    just_before = Window.partitionBy("user_id").orderBy("timestamp").rangeBetween(-within_ms, -1)
    counted = graded.select("is_correct", F.count(F.lit(1)).over(just_before).alias("answered_before"))
    return counted.groupBy("answered_before").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("is_correct").alias("correct_attempts"),
        percent(F.sum("is_correct"), F.count(F.lit(1))).alias("correctness"))


def student_part_profile(graded: DataFrame) -> DataFrame:
    """One row per student with the percent correct in each exam part as a column; ``graded`` has the question's ``part``."""
    parts = graded.groupBy(F.col("user_id").alias("student_id")).pivot("part", list(PARTS)).agg(
        percent(F.sum("is_correct"), F.count(F.lit(1))))
    return parts.select("student_id", *[F.col(f"`{part}`").alias(f"part_{part}") for part in PARTS])


def week_start(ms: str | Column) -> Column:
    """The Monday, in UTC, of an epoch millisecond."""
    day = F.floor((F.col(ms) if isinstance(ms, str) else ms) / DAY_MS)
    return F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_student_digest(graded: DataFrame, views: DataFrame) -> DataFrame:
    """Per student and week of practice: attempts, accuracy and its change, the weakest topic and the lectures watched.

    The weakest topic has the most wrong answers, the first as text among equals.
    """
    week = ["student_id", "week_start"]
    answers = graded.select(F.col("user_id").alias("student_id"), week_start("timestamp").alias("week_start"), "is_correct",
                            F.when(is_wrong(), distinct_topic_tags("tags")).alias("missed"))
    scores = answers.groupBy(*week).agg(F.count(F.lit(1)).alias("attempts"), percent(F.sum("is_correct"), F.count(F.lit(1))).alias("correctness"))
    tags = answers.select(*week, F.explode("missed").alias("tag")).groupBy(*week, "tag").agg(F.count(F.lit(1)).alias("n"))
    weakest = tags.groupBy(*week).agg(F.min(F.struct((-F.col("n")).alias("order"), "tag"))["tag"].alias("weakest_tag"))
    watched = (views.select(F.col("user_id").alias("student_id"), week_start("watched_at").alias("week_start"), "lecture_id").distinct()
               .groupBy(*week).agg(F.count("lecture_id").alias("lectures_watched")))
    earlier = Window.partitionBy("student_id").orderBy("week_start")
    return scores.join(weakest, week, "left").join(watched, week, "left").select(
        *week, "attempts", "correctness", (F.col("correctness") - F.lag("correctness").over(earlier)).alias("change"),
        "weakest_tag", F.coalesce("lectures_watched", F.lit(0)).cast("long").alias("lectures_watched"))
