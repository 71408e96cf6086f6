"""Streaming jobs: stopped and restarted part way, they count every row once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from quizlake.schemas import INTERACTIONS
from quizlake.streaming import activity, distinct


def _split(df, parts: int, key: str, folder: str, name: str) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files, to be moved into the watched folder one by one."""
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f"staged-{name}-{i}")
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _deliver(staged_path: str, watched: str) -> None:
    os.makedirs(watched, exist_ok=True)
    for file in os.listdir(staged_path):
        if file.endswith(".parquet"):
            os.replace(os.path.join(staged_path, file), os.path.join(watched, f"{os.path.basename(staged_path)}.parquet"))


def test_hourly_activity_closes_hours_and_drops_too_late_rows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched = os.path.join(work, "incoming")
    hour = 3_600_000
    # made-up attempts: two in hour 0, one in hour 100, then one far too late for hour 0
    batches = [[(1, 1, 0, 1, "q1", "a", 1), (2, 2, 10, 1, "q1", "a", 1)],
               [(3, 1, 100 * hour, 1, "q1", "a", 1)],
               [(4, 3, 5, 1, "q1", "a", 1), (5, 3, 200 * hour, 1, "q1", "a", 1)]]
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "cp")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, INTERACTIONS).coalesce(1).write.parquet(os.path.join(watched, f"part{i}"))
        source = spark.readStream.schema(INTERACTIONS).parquet(os.path.join(watched, "*"))
        activity.start_hourly_activity(source, sink, checkpoint, lateness="1 hour").awaitTermination()
    hours = {r.hour_start.timestamp() * 1000 // hour: r.attempts for r in activity.closed_hours(spark, sink).collect()}
    assert hours[0] == 2
    assert hours[100] == 1


def test_attempts_delivered_again_after_a_restart_are_kept_once(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watched, sink, checkpoint = (os.path.join(work, name) for name in ("incoming", "sink", "cp"))
    # the second delivery repeats attempts under new ids and brings one made years before all others
    deliveries = [[(1, 7, 9_000_000_000_000, 1, "q1", "a", 5), (2, 7, 9_000_000_000_000, 1, "q1", "a", 5), (3, 8, 9_000_000_000_000, None, "q1", None, None)],
                  [(4, 7, 9_000_000_000_000, 1, "q1", "a", 5), (5, 8, 9_000_000_000_000, None, "q1", None, None), (6, 8, 1_000, 2, "q1", "b", 5)]]
    for number, rows in enumerate(deliveries):
        columns = "interaction_id long, user_id long, timestamp long, solving_id long, question_id string, user_answer string, elapsed_time long"
        staged = os.path.join(work, f"delivery-{number}")
        spark.createDataFrame(rows, columns).select(*[F.col(f.name).cast(f.dataType) for f in INTERACTIONS]).coalesce(1).write.parquet(staged)
        _deliver(staged, watched)
        distinct.start_distinct_attempts(spark.readStream.schema(INTERACTIONS).parquet(watched), sink, checkpoint).awaitTermination()
    got = sorted((r["user_id"], r["timestamp"], r["user_answer"]) for r in distinct.stored_attempts(spark, sink).collect())
    assert got == sorted([(7, 9_000_000_000_000, "a"), (8, 1_000, "b"), (8, 9_000_000_000_000, None)], key=lambda r: r[:2])
