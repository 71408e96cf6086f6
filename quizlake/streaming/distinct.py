"""Attempts from a stream, each once although senders repeat deliveries.

A row counts as repeated if all it says about the attempt is equal; ids are
given on delivery and differ between copies.  Rows are remembered by when they
arrived, not by when the attempt was made, so old attempts that arrive for the
first time are never taken for late ones, and memory holds the rows of the
last days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizlake.operators.quality import ATTEMPT_CONTENT

# Senders give up repeating a delivery after less than this.
REPEATED_WITHIN = "7 days"


def distinct_attempts(attempts: DataFrame, repeated_within: str = REPEATED_WITHIN) -> DataFrame:
    """The content of each attempt as it first arrives; equal rows within ``repeated_within`` of it are dropped."""
    arriving = attempts.select(*ATTEMPT_CONTENT, F.current_timestamp().alias("arrived_at"))
    return arriving.withWatermark("arrived_at", repeated_within).dropDuplicatesWithinWatermark(ATTEMPT_CONTENT).select(*ATTEMPT_CONTENT)


def start_distinct_attempts(attempts: DataFrame, sink: str, checkpoint: str, repeated_within: str = REPEATED_WITHIN,
                            available_now: bool = True) -> StreamingQuery:
    """Append each attempt to a Parquet folder (the file sink commits each batch exactly once)."""
    writer = (distinct_attempts(attempts, repeated_within).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stored_attempts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)
