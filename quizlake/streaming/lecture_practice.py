"""Lecture views matched live with answers on the lecture's topic in the hours after.

Matches can be kept in two ways.  If every event counts however late it
arrives, all events are stored as a table, and each micro-batch is matched with
those near it in time (:func:`start_complete_practice`).  If rows beyond some
lateness may be dropped, Spark's stream join holds the recent ones in its state
(:func:`lecture_practice` on streams with ``lateness``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizlake.functions.expressions import is_correct
from quizlake.functions.tags import tag_array
from quizlake.operators.broadcast import bounded_broadcast
from quizlake.streaming.sinks import write_batch

PRACTISED_WITHIN = "2 hours"
MATCHES = "interaction_id long, lecture_id string, watched_at long, student_id long, question_id string, is_correct int"


def _span(time: Column, within: str) -> Column:
    """The number of the stretch of time, as long as ``within``, that holds ``time``."""
    return F.call_function("div", F.unix_millis(time), F.expr(f"unix_millis(timestamp_millis(0) + interval {within})"))


def lecture_practice(views: DataFrame, attempts: DataFrame, lectures: DataFrame, questions: DataFrame,
                     within: str = PRACTISED_WITHIN, lateness: str | None = None) -> DataFrame:
    """One row per view and later attempt by the same student on its topic; views and attempts may be streams.

    Streams without ``lateness`` are kept in the join's state for good, and
    rows match however late they arrive.  With it, rows older than that by the
    latest event seen are dropped and the state stays bounded.

    A view meets only its student's attempts in the stretches of time it
    reaches into, so the work doesn't grow with the length of a student's history.
    """
    taught = bounded_broadcast(lectures.select("lecture_id", F.col("tags").alias("tag")), lectures)
    topics = bounded_broadcast(questions.select("question_id", "correct_answer", tag_array("tags").alias("topics")), questions)
    watched = views.select("user_id", "lecture_id", "watched_at", F.timestamp_millis("watched_at").alias("view_time"))
    answered = attempts.select(F.col("user_id").alias("student_id"), "interaction_id", "question_id", "user_answer",
                               F.timestamp_millis("timestamp").alias("answer_time"))
    if lateness:
        watched, answered = watched.withWatermark("view_time", lateness), answered.withWatermark("answer_time", lateness)
    until = F.col("view_time") + F.expr(f"interval {within}")
    watched = watched.dropDuplicates(["user_id", "lecture_id", "watched_at", "view_time"]).join(taught, "lecture_id").withColumn(
        "reached", F.explode(F.sequence(_span(F.col("view_time"), within), _span(until, within))))
    answered = answered.withColumn("span", _span(F.col("answer_time"), within))
    after = F.expr(f"answer_time > view_time and answer_time <= view_time + interval {within}")
    followed = watched.join(answered, (F.col("user_id") == F.col("student_id")) & (F.col("reached") == F.col("span")) & after)
    return followed.join(topics, "question_id").where(F.array_contains("topics", F.col("tag"))).select(
        "interaction_id", "lecture_id", "watched_at", "student_id", "question_id", is_correct().alias("is_correct"))


def start_lecture_practice(matches: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append matches to a Parquet folder; the file sink commits each batch exactly once."""
    writer = matches.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _views(events: DataFrame) -> DataFrame:
    return events.where("lecture_id is not null").select("user_id", "lecture_id", F.col("time").alias("watched_at"))


def _attempts(events: DataFrame) -> DataFrame:
    return events.where("lecture_id is null").select("user_id", "interaction_id", "question_id", "user_answer", F.col("time").alias("timestamp"))


def _new_matches(events: DataFrame, batch_id: int, lectures: DataFrame, questions: DataFrame, within: str) -> DataFrame:
    """Matches that a micro-batch of the stored events adds to those of the batches before it."""
    new = events.where(F.col("batch") == batch_id)
    if not batch_id:
        return lecture_practice(_views(new), _attempts(new), lectures, questions, within)
    first, last = (F.timestamp_millis(F.lit(time).cast("long")) for time in new.agg(F.min("time"), F.max("time")).first())
    reach = F.expr(f"interval {within}")
    near = events.where(F.col("time").between(F.unix_millis(first - reach), F.unix_millis(last + reach)))
    old = near.where(F.col("batch") < batch_id)
    unseen = _views(new).join(_views(old), ["user_id", "lecture_id", "watched_at"], "left_anti")
    return lecture_practice(unseen, _attempts(near.where(F.col("batch") <= batch_id)), lectures, questions, within).union(
        lecture_practice(_views(old), _attempts(new), lectures, questions, within))


def start_complete_practice(views: DataFrame, attempts: DataFrame, lectures: DataFrame, questions: DataFrame, store: str,
                            within: str = PRACTISED_WITHIN, available_now: bool = True) -> StreamingQuery:
    """Keep all matches of two streams below ``store``, however late their rows arrive.

    Arrived events are stored there too.  A micro-batch reads back only those
    near its own in time, and replaces what an earlier try of it has written.
    """
    events, sink = os.path.join(store, "events"), os.path.join(store, "sink")
    seen = views.where("lecture_id is not null").select("user_id", F.col("watched_at").alias("time"), "lecture_id")
    answered = attempts.select("user_id", F.col("timestamp").alias("time"), "interaction_id", "question_id", "user_answer")
    both = seen.unionByName(answered, allowMissingColumns=True)
    # an empty batch, so that the matches can be read before any event has arrived
    write_batch(lectures.sparkSession.createDataFrame([], MATCHES), sink, -1)

    def match(arrived: DataFrame, batch_id: int) -> None:
        write_batch(arrived, events, batch_id)
        stored = arrived.sparkSession.read.parquet(events)
        write_batch(_new_matches(stored, batch_id, lectures, questions, within), sink, batch_id)

    writer = both.writeStream.option("checkpointLocation", os.path.join(store, "checkpoint")).foreachBatch(match)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def complete_matches(spark: SparkSession, store: str) -> DataFrame:
    """The matches kept below ``store``."""
    return spark.read.schema(f"{MATCHES}, batch int").parquet(os.path.join(store, "sink")).drop("batch")
