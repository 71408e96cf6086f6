"""Study sessions and alerts for falling accuracy, kept per student over a stream.

Events may arrive in any order and as late as they like.  Each micro-batch
writes, for every student it touched, all of their current results; the newest
such set is the student's, which also withdraws results that a late event
undoes.  Later batches go on from these sets: counts per day are added up, and
sessions are joined where new events close the gap between them.  Events are
stored as well, to know those that are sent again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizlake.functions.expressions import is_correct, percent
from quizlake.operators.broadcast import bounded_broadcast
from quizlake.streaming.sinks import latest_sets, write_batch, write_sets

SESSION_GAP_MS = 1_800_000
DAY_MS = 86_400_000
# An alert needs this many attempts on the day and before it, and a fall by one in ALERT_SHARE.
ALERT_ATTEMPTS = 20
ALERT_SHARE = 5

_EVENT = ["student_id", "time", "content"]
# The time of events that have none: before all others, and part of the student's first session.
_NO_TIME = -(2 ** 63)


def study_sessions(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions made up of single events and of earlier sessions; a student's new one starts after more than ``gap_ms`` without any.

    Events of equal ``content`` at the same time are one; earlier sessions have none.
    All steps go through a student's rows in the same order, so they are sorted once.
    """
    in_order = Window.partitionBy("student_id").orderBy("start_ts", "content")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start, until = F.col("start_ts"), F.col("until")
    compared = spans.withColumns({
        "is_copy": (F.lag("start_ts").over(in_order) == start) & (F.lag("content").over(in_order) == F.col("content")),
        "until": F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))})
    is_start = until.isNull() | (until != _NO_TIME) & (start > until + gap_ms)
    counted = compared.withColumn("is_start", is_start).withColumns({
        "session_start": F.last(F.when(F.col("is_start"), start), ignorenulls=True).over(so_far),
        "session_end": F.max("end_ts").over(so_far),
        "is_last": F.lead("is_start", 1, True).over(in_order),
        **{c: F.sum(F.when(F.col("is_copy"), 0).otherwise(F.col(c))).over(so_far) for c in ("attempts", "views")}})
    ends = counted.where("is_last")
    return ends.select("student_id", F.col("session_start").alias("start_ts"), F.col("session_end").alias("end_ts"),
                       *[(F.col(c) - F.lag(c, 1, 0).over(in_order)).alias(c) for c in ("attempts", "views")])


def accuracy_alerts(days: DataFrame) -> DataFrame:
    """Each student's days beside all before them; ``is_alert`` if the share of right answers is at least a fifth of all below the earlier one."""
    before = Window.partitionBy("student_id").orderBy("day_number").rowsBetween(Window.unboundedPreceding, -1)
    attempts, correct, earlier, earlier_correct = map(F.col, ("attempts", "correct", "earlier_attempts", "earlier_correct"))
    fell = ALERT_SHARE * (earlier_correct * attempts - correct * earlier) >= attempts * earlier
    return days.select("student_id", "day_number", "attempts", "correct", F.sum("attempts").over(before).alias("earlier_attempts"),
                       F.sum("correct").over(before).alias("earlier_correct")).withColumn(
        "is_alert", fell & (attempts >= ALERT_ATTEMPTS) & (earlier >= ALERT_ATTEMPTS))


def _start(rows: DataFrame, renew: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(renew)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _new_events(events: DataFrame, batch_id: int) -> DataFrame:
    """The events of a micro-batch that no batch before it has brought."""
    new = events.where(F.col("batch") == batch_id).drop("batch")
    if not batch_id:
        # dealt out for the sessions before their wider columns are added; merging these parts would only make each task sort more
        return new.repartition(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), "student_id")
    first, last = new.agg(F.min("time"), F.max("time")).first()
    return new.join(events.where((F.col("batch") < batch_id) & F.col("time").between(first, last)), _EVENT, "left_anti")


def _renew_sessions(arrived: DataFrame, batch_id: int, store: str) -> None:
    """Store a micro-batch's events and write all sessions of the students with new ones."""
    events, sink = os.path.join(store, "events"), os.path.join(store, "sink")
    write_batch(arrived, events, batch_id)
    spark = arrived.sparkSession
    spans = _new_events(spark.read.parquet(events), batch_id).select(
        "student_id", F.col("time").alias("start_ts"), F.col("time").alias("end_ts"), "content",
        (~F.col("is_view")).cast("long").alias("attempts"), F.col("is_view").cast("long").alias("views"))
    if batch_id:
        known = latest_sets(spark, sink, "student_id", batch_id).join(spans.select("student_id"), "student_id", "left_semi")
        spans = spans.unionByName(known, allowMissingColumns=True)
    write_sets(study_sessions(spans), sink, batch_id, "student_id")


def start_study_sessions(attempts: DataFrame, views: DataFrame, store: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping sessions below ``store`` from the streams of attempts and of lecture views."""
    def events(stream: DataFrame, time: str, is_view: bool, *ignored: str) -> DataFrame:
        content = [part for c in stream.columns if c not in ("user_id", time, *ignored) for part in (F.col(c).isNull(), F.col(c))]
        return stream.where("user_id is not null").select(
            F.col("user_id").alias("student_id"), F.coalesce(time, F.lit(_NO_TIME)).alias("time"), F.lit(is_view).alias("is_view"), F.xxhash64(F.lit(is_view), *content).alias("content"))

    both = events(attempts, "timestamp", False, "interaction_id").union(events(views, "watched_at", True))
    return _start(both, lambda df, batch_id: _renew_sessions(df, batch_id, store), os.path.join(store, "checkpoint"), available_now)


def current_study_sessions(spark: SparkSession, store: str) -> DataFrame:
    return latest_sets(spark, os.path.join(store, "sink"), "student_id").select("student_id", "start_ts", "end_ts", "attempts", "views")


def _renew_alerts(graded: DataFrame, batch_id: int, sink: str) -> None:
    """Add a micro-batch to the days of its students and write all of these days anew."""
    days = graded.groupBy("student_id", "day_number").agg(F.count(F.lit(1)).alias("attempts"), F.sum("is_correct").alias("correct"))
    if batch_id:
        known = latest_sets(graded.sparkSession, sink, "student_id", batch_id).join(days.select("student_id"), "student_id", "left_semi")
        days = known.select(days.columns).union(days).groupBy("student_id", "day_number").agg(
            F.sum("attempts").alias("attempts"), F.sum("correct").alias("correct"))
    write_sets(accuracy_alerts(days), sink, batch_id, "student_id")


def start_accuracy_alerts(attempts: DataFrame, questions: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping alerts from the stream of attempts and the static question catalog."""
    catalog = bounded_broadcast(questions.select("question_id", "correct_answer"), questions)
    graded = attempts.where("user_id is not null").join(catalog, "question_id").select(
        F.col("user_id").alias("student_id"), F.floor(F.col("timestamp") / DAY_MS).alias("day_number"), is_correct().alias("is_correct"))
    return _start(graded, lambda df, batch_id: _renew_alerts(df, batch_id, sink), checkpoint, available_now)


def current_accuracy_alerts(spark: SparkSession, sink: str) -> DataFrame:
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_number").cast("int"))
    return latest_sets(spark, sink, "student_id").where("is_alert").select(
        "student_id", day.alias("day"), "attempts", percent("correct", "attempts").alias("correctness"),
        "earlier_attempts", percent("earlier_correct", "earlier_attempts").alias("earlier_correctness"))
