"""Lecture views beside attempts: what a student had just watched, and what they answered while watching.

Only views of catalog lectures count, by exact id, and a view sent twice is one
view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.functions.tags import tag_array
from quizlake.operators.broadcast import bounded_broadcast

# Views and attempts meet in stretches of this length, far longer than most videos.
BUCKET_MS = 3_600_000


def attempts_with_last_lecture(graded: DataFrame, lectures: DataFrame, views: DataFrame) -> DataFrame:
    """Each graded attempt with the lecture its student had watched last before it, and whether that taught its topic.

    A student's views and attempts are put in one time order, and the last view
    is carried forward to the attempts after it.  At the same millisecond
    attempts come first, so that a view never counts for them.
    """
    catalog = bounded_broadcast(lectures.select("lecture_id"), lectures)
    watched = views.join(catalog, "lecture_id", "left_semi").groupBy("user_id", "watched_at").agg(F.min("lecture_id").alias("lecture_id"))
    answered = graded.select("user_id", F.col("timestamp").alias("time"), "interaction_id", "question_id", "is_correct", "tags")
    events = answered.unionByName(watched.select("user_id", F.col("watched_at").alias("time"), F.struct("lecture_id", "watched_at").alias("view")),
                                  allowMissingColumns=True)
    before = Window.partitionBy("user_id").orderBy("time", F.col("view").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = events.withColumn("last", F.last("view", ignorenulls=True).over(before)).where("interaction_id is not null").select(
        "interaction_id", F.col("user_id").alias("student_id"), "question_id", "is_correct", "tags", "last.*")
    taught = bounded_broadcast(lectures.select("lecture_id", F.col("tags").alias("taught")), lectures)
    same_topic = F.coalesce(F.array_contains(tag_array("tags"), F.col("taught")), F.lit(False))
    return last.join(taught, "lecture_id", "left").select(
        "interaction_id", "student_id", "question_id", "is_correct", "lecture_id", "watched_at",
        F.when(F.col("lecture_id").isNotNull(), same_topic).alias("same_topic"))


def lecture_engagement(interactions: DataFrame, lectures: DataFrame, views: DataFrame) -> DataFrame:
    """Per lecture: views, viewers, those who came back, and attempts made while it was playing.

    A view plays for the length of the video.  It is filed under every stretch
    of time it touches and an attempt under its own, so that views and attempts
    are joined by student and stretch instead of all with all.
    """
    catalog = bounded_broadcast(lectures.select("lecture_id", "video_length"), lectures)
    distinct = views.select("user_id", "lecture_id", "watched_at").distinct().join(catalog, "lecture_id")
    watched = distinct.groupBy("lecture_id", "user_id").agg(F.count(F.lit(1)).alias("n")).groupBy("lecture_id").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("viewers"), F.count(F.when(F.col("n") > 1, 1)).alias("returning_viewers"))

    ends = F.col("watched_at") + F.col("video_length")
    playing = distinct.where("video_length > 0").select("lecture_id", "user_id", "watched_at", ends.alias("ends")).withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("watched_at") / BUCKET_MS), F.floor((F.col("ends") - 1) / BUCKET_MS))))
    attempts = interactions.select("interaction_id", "user_id", "timestamp", F.floor(F.col("timestamp") / BUCKET_MS).alias("bucket"))
    during = attempts.join(playing, ["user_id", "bucket"]).where("timestamp >= watched_at and timestamp < ends")
    practised = (during.select("lecture_id", "user_id", "interaction_id").distinct()  # two views may play at once
                 .groupBy("lecture_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("lecture_id").agg(F.sum("n").alias("attempts_while_playing"), F.count(F.lit(1)).alias("practising_viewers")))
    counts = ["views", "viewers", "returning_viewers", "attempts_while_playing", "practising_viewers"]
    return (lectures.select("lecture_id").join(bounded_broadcast(watched, lectures), "lecture_id", "left")
            .join(bounded_broadcast(practised, lectures), "lecture_id", "left")
            .select("lecture_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))
