"""Per-student logs read straight out of zip archives on shared storage.

A zip cannot be split like a text file, and reading it whole through one
machine is what made unpacking a full delivery impractical.  Here every archive
is shared by as many tasks as its size asks for.  A task opens the archive
itself, reads its central directory (names, sizes and offsets only) and
decompresses just its own members.  Tasks emit numbered lines, so the result
feeds the same parser as a folder of files.
"""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARCHIVE_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


# Compressed bytes that one task reads of an archive, about.
BYTES_PER_TASK = 32_000_000


def _open(path: str):
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    storage, name = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    return storage.open_input_file(name)


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of every member whose number leaves ``task`` when divided by ``tasks``, for each given archive."""
    for path, task, tasks in (row for batch in batches for row in zip(batch["path"], batch["task"], batch["tasks"])):
        with _open(path) as handle, zipfile.ZipFile(handle) as zf:
            for info in [member for member in zf.infolist() if not member.is_dir()][task::tasks]:
                name = os.path.basename(info.filename)
                modified = pd.Timestamp(dt.datetime(*info.date_time), tz="UTC")
                text = zf.read(info).decode("utf-8", errors="replace")
                lines = text.removesuffix("\n").split("\n") if text else [None]
                yield pd.DataFrame({
                    "file_name": name, "byte_size": info.file_size, "modified_at": modified,
                    "line_no": pd.array(range(1, len(lines) + 1) if text else [None], dtype="Int32"), "line": lines})


def read_log_archive(spark: SparkSession, path: str, bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
    """Every member of an archive, or of all archives in a folder, as numbered lines with its size and date.

    An empty member gives one row with NULL ``line_no`` so the listing keeps it.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", F.ceil(F.col("length") / bytes_per_task).cast("int").alias("tasks"))
    shares = archives.select("path", "tasks", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    return shares.repartition(max(1, shares.count())).mapInPandas(_member_lines, ARCHIVE_ROWS)


def archive_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split archive rows into a file listing and a line table, as a folder read would give them."""
    log_files = rows.select("file_name", "byte_size", "modified_at").distinct()
    log_lines = rows.where(F.col("line_no").isNotNull()).select("file_name", "line_no", "line")
    return log_files, log_lines
