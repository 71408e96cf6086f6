"""Lecture diagnosis by shared topic tag.

A lecture carries one tag string; it matches a question when that whole string
equals one of the question's ';' tokens exactly (nothing trimmed; '-1' matches
like any tag; a token repeated on one question matches twice).  Covered
lectures have a matching catalog question; diagnosis uses attempted questions.

All joins here are between catalogs and catalog-sized aggregates.  Statistics
are aggregated per tag first and then joined to lectures, so the tag fan-out
(lectures x matching questions) is only built where a report lists it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.functions.expressions import half_up_div, hundredths_to_double
from quizlake.functions.tags import tag_array
from quizlake.operators.broadcast import bounded_broadcast


def question_tags(questions: DataFrame) -> DataFrame:
    """One row per ';' token of each question's tag string, with its 1-based position."""
    return questions.select(
        "question_id",
        F.posexplode(tag_array("tags")).alias("position", "tag"),
    ).select("question_id", (F.col("position") + 1).cast("int").alias("position"), "tag")


def _catalog_tokens(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", F.explode(tag_array("tags")).alias("tag"))


def lecture_question_map(lectures: DataFrame, questions: DataFrame) -> DataFrame:
    """Every lecture paired with each matching question token; NULL question if none."""
    tokens = _catalog_tokens(questions)
    joined = lectures.join(bounded_broadcast(tokens, questions), lectures["tags"] == tokens["tag"], "left")
    return joined.select(lectures["lecture_id"], lectures["tags"], lectures["video_length"], tokens["question_id"])


def _distinct_catalog_tags(questions: DataFrame) -> DataFrame:
    return _catalog_tokens(questions).select("tag").distinct()


def covered_lectures(lectures: DataFrame, questions: DataFrame) -> DataFrame:
    """Lectures whose tag at least one catalog question carries (attempted or not)."""
    tags = _distinct_catalog_tags(questions)
    return lectures.join(bounded_broadcast(tags, questions), lectures["tags"] == tags["tag"], "left_semi")


def uncovered_lectures(lectures: DataFrame, questions: DataFrame) -> DataFrame:
    """Distinct (lecture_id, video_length) of lectures whose tag no catalog question carries."""
    tags = _distinct_catalog_tags(questions)
    return (lectures.join(bounded_broadcast(tags, questions), lectures["tags"] == tags["tag"], "left_anti")
            .select("lecture_id", "video_length").distinct())


def lecture_lookup(covered: DataFrame, lecture_id: str) -> DataFrame:
    """One covered lecture by id (empty if it is unknown or uncovered)."""
    return covered.where(F.col("lecture_id") == F.lit(lecture_id))


def lecture_index(covered: DataFrame) -> DataFrame:
    """Ids of the lectures offered for diagnosis."""
    return covered.select("lecture_id").distinct()


def rounded_question_stats(stats: DataFrame) -> DataFrame:
    """Per attempted question, its two averages in exact hundredths, rounded half-up.

    Time: total_ms / (10 x timed) hundredths of a second.  Correctness:
    10000 x correct / attempts hundredths of a percent.
    """
    return stats.select(
        "question_id", "tags",
        half_up_div(F.col("total_ms"), F.col("timed_attempts") * 10).alias("time_h"),
        half_up_div(F.col("correct_attempts") * 10000, F.col("attempts")).alias("correct_h"),
    )


def _stat_tokens(stats: DataFrame) -> DataFrame:
    rounded = rounded_question_stats(stats)
    return rounded.select("question_id", "time_h", "correct_h", F.explode(tag_array("tags")).alias("tag"))


def lecture_question_detail(covered: DataFrame, stats: DataFrame, questions: DataFrame,
                            lecture_id: str | None = None) -> DataFrame:
    """Per lecture, each attempted question token matching its tag, with rounded averages."""
    if lecture_id is not None:
        covered = covered.where(F.col("lecture_id") == F.lit(lecture_id))
    tokens = _stat_tokens(stats)
    lectures = covered.select("lecture_id", F.col("tags").alias("tag"))
    joined = tokens.join(bounded_broadcast(lectures, covered), "tag", "inner")
    return joined.select(
        "lecture_id", "question_id",
        hundredths_to_double("time_h").alias("average_time_taken"),
        hundredths_to_double("correct_h").alias("average_correctness"),
    )


def _tag_summary(stats: DataFrame) -> DataFrame:
    return _stat_tokens(stats).groupBy("tag").agg(
        F.count(F.lit(1)).alias("total_associated_questions"),
        F.sum("time_h").alias("time_sum"), F.count("time_h").alias("time_n"),
        F.sum("correct_h").alias("correct_sum"), F.count("correct_h").alias("correct_n"),
    )


def lecture_summary(covered: DataFrame, stats: DataFrame, questions: DataFrame,
                    lecture_id: str | None = None) -> DataFrame:
    """Per covered lecture: matching attempted question tokens and their rounded mean values.

    The means are unweighted means of the per-question values already rounded
    to two places, rounded half-up again; (0, NULL, NULL) for a lecture with
    no attempted question.  Asking for an unknown or uncovered lecture id
    gives that id with (0, NULL, NULL).
    """
    per_tag = _tag_summary(stats)
    lectures = covered.select("lecture_id", "tags")
    if lecture_id is not None:
        wanted = covered.sparkSession.range(1).select(F.lit(lecture_id).alias("lecture_id"))
        lectures = wanted.join(lectures, "lecture_id", "left")
    joined = lectures.join(bounded_broadcast(per_tag, questions), lectures["tags"] == per_tag["tag"], "left")
    return joined.select(
        "lecture_id",
        F.coalesce(F.col("total_associated_questions"), F.lit(0).cast("long")).alias("total_associated_questions"),
        hundredths_to_double(half_up_div(F.col("time_sum"), F.col("time_n"))).alias("overall_average_time"),
        hundredths_to_double(half_up_div(F.col("correct_sum"), F.col("correct_n"))).alias("overall_average_correctness"),
    )
