"""Attempts delivered as JSON events, one object per line, in layouts that changed over the years.

Times were first whole milliseconds (``elapsed_time``), later exact seconds
(``elapsed_seconds``); question and choice first stood beside the other fields,
later in an object ``answer``.  Each event is read as one VARIANT value, so no
layout has to be declared, and every field is looked for where either puts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.schemas import INTERACTIONS


def read_json_attempts(spark: SparkSession, path: str) -> DataFrame:
    """The events below ``path`` in the stored attempt layout; an absent field is NULL."""
    events = spark.read.option("singleVariantColumn", "event").json(path)

    def field(name: str, type_: str) -> Column:
        return F.variant_get("event", f"$.{name}", type_)

    later = {"question_id": field("answer.question", "string"), "user_answer": field("answer.choice", "string"),
             "elapsed_time": (field("elapsed_seconds", "decimal(20,3)") * 1000).cast("int")}
    return events.select(*[F.coalesce(field(c.name, c.dataType.simpleString()), *([later[c.name]] if c.name in later else [])).alias(c.name)
                           for c in INTERACTIONS.fields])
