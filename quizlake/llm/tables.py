"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.session import checkpoint_root

# White space as the operators on words see it: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A stored corpus table; the path is only ever opened by Spark's readers."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder below ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of recomputing the rows, and a lost
    executor costs only its own running tasks.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Column that numbers the rows of a table while some are looked for; no input column should have this name.
ROW = "__row_number__"


_LEAST_SPLITS = "spark.sql.files.minPartitionNum"


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with its rows numbered; the same numbers each time if the rows come in the same order.

    Spark cuts files into splits by the number of cores it sees at that moment.
    The session's setting for it is fixed here unless it has one, so that rows
    keep their numbers when executors are lost or added between two scans.
    """
    conf = docs.sparkSession.conf
    if conf.get(_LEAST_SPLITS, None) is None:
        conf.set(_LEAST_SPLITS, docs.sparkSession.sparkContext.defaultParallelism)
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers are in ``rejected``; columns and names stay as they are."""
    return with_row(docs).join(rejected.select(ROW).distinct(), ROW, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn from: crc32 of the id's digits mod 4 is 2."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))
