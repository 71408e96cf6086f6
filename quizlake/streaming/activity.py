"""Attempts per hour of activity from a stream, with an allowed lateness.

Event time is the attempt's timestamp.  An hour is closed, and written once,
when the watermark (latest event time seen minus the allowed lateness) passes
its end; rows arriving for an hour that is already closed are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_LATENESS = "3 days"


def hourly_activity(attempts: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per closed hour: attempts and (approximate) distinct students."""
    timed = attempts.withColumn("event_time", F.timestamp_millis("timestamp"))
    hours = (timed.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", "1 hour").alias("hour"))
             .agg(F.count(F.lit(1)).alias("attempts"), F.approx_count_distinct("user_id").alias("students")))
    return hours.select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
                        "attempts", "students")


def start_hourly_activity(attempts: DataFrame, sink: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                          available_now: bool = True) -> StreamingQuery:
    """Append each closed hour to a Parquet folder (the file sink commits each batch exactly once)."""
    writer = (hourly_activity(attempts, lateness).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def closed_hours(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)
