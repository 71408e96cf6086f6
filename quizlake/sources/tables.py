"""Reading the stored tables.

Tables are columnar Parquet, one folder or file per table, read with their
declared schema so a scan never infers types and projections prune columns at
the reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quizlake.schemas import SCHEMAS


def open_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``, or ``<folder>/<name>`` if there is none, with ``schema`` or the stored one.

    Spark finds out which of them exists, so the folder may be on any storage that Spark reads.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(os.path.join(folder, f"{name}.parquet"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return reader.parquet(os.path.join(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return open_table(spark, folder, name, SCHEMAS[name])


@dataclass(frozen=True)
class Dataset:
    """The four analysed tables: the attempt log and its three dimensions."""

    interactions: DataFrame
    questions: DataFrame
    lectures: DataFrame
    students: DataFrame


def read_dataset(spark: SparkSession, folder: str) -> Dataset:
    return Dataset(
        interactions=read_table(spark, folder, "interactions"),
        questions=read_table(spark, folder, "questions"),
        lectures=read_table(spark, folder, "lectures"),
        students=read_table(spark, folder, "students"),
    )
