"""Ingestion, merge, export and storage jobs over a folder of stored tables.

Outputs go to a fresh folder below the session's checkpoint folder; each job
returns what it wrote, scanned back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quizlake.operators import quality
from quizlake.plans import dashboards, erasure, ingest, load
from quizlake.session import new_work_folder
from quizlake.sources import logs
from quizlake.sources.combined_log import read_combined_log, write_combined_log
from quizlake.sources.json_events import read_json_attempts
from quizlake.sources.tables import read_dataset, read_table


def _delivery(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "log_files"), read_table(spark, folder, "log_lines")


def with_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered CSV log file with the student id in its name (NULL if none)."""
    return logs.with_user_id(read_table(spark, folder, "log_files"))


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered '.csv' log files whose name carries no student id; they are reported, not loaded."""
    return logs.rejected_files(read_table(spark, folder, "log_files"))


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV log files that are empty or hold only a header."""
    return logs.skipped_files(*_delivery(spark, folder))


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report of unparsable delivered log lines."""
    return logs.rejected_log_lines(logs.parse_log_lines(*_delivery(spark, folder)))


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the CSV log files that gave at least one attempt, written as a text manifest."""
    manifest = logs.ingest_manifest(logs.parsed_attempts(logs.parse_log_lines(*_delivery(spark, folder))))
    out = new_work_folder(spark, "manifest")
    manifest.write.mode("overwrite").text(out)
    return spark.read.schema("file_name string").text(out)


def ingest_student_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered logs into one attempt table with dense ids, with all side outputs."""
    return ingest.ingest_student_logs(*_delivery(spark, folder), new_work_folder(spark, "ingest"))


def ingest_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of per-student CSV files into one attempt table, with the file each row came from."""
    return ingest.ingest_student_logs(*logs.read_student_logs(spark, folder), new_work_folder(spark, "ingest"), file_names=True)


def load_combined_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``combined_log``, ``questions.csv`` and ``lectures.csv`` of a folder into the four typed tables."""
    return load.load_combined_log(spark, *(os.path.join(folder, name) for name in ("combined_log", "questions.csv", "lectures.csv")),
                                  os.path.join(new_work_folder(spark, "load"), "tables"))


def resume_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the delivered files that earlier runs have not loaded, continuing the ids.

    ``store`` keeps what is loaded for later runs; without it a fresh folder is used.
    """
    log_files, log_lines = _delivery(spark, folder)
    return ingest.resume_ingest(log_files, log_lines, read_table(spark, folder, "loaded_files"),
                                read_table(spark, folder, "interactions"), store or new_work_folder(spark, "resume"))


def merge_new_attempts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Upsert delivered attempts the attempt table lacks; returns the appended rows.

    Rows an earlier run appended to ``store`` count as present.
    """
    log_files, log_lines = _delivery(spark, folder)
    store = store or new_work_folder(spark, "merge")
    interactions = ingest.with_appended(read_table(spark, folder, "interactions"), store)
    return ingest.append_attempts(ingest.merge_new_attempts(log_files, log_lines, interactions, store), store)


def update_dashboards(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Renew both reports with the delivered attempts; one row per student whose numbers they changed.

    ``store`` keeps the merged attempts and the reports for later runs.
    """
    return dashboards.update_dashboards(read_dataset(spark, folder), *_delivery(spark, folder),
                                        store or new_work_folder(spark, "dashboards"))


def refresh_question_stats(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Question statistics updated with newly delivered attempts.

    ``store`` keeps the sums and the attempts they count for later runs, so a
    delivery that grows is counted once.
    """
    data = read_dataset(spark, folder)
    log_files, log_lines = _delivery(spark, folder)
    store = store or new_work_folder(spark, "refresh")
    counted = os.path.join(store, "counted")
    new_rows = ingest.merge_new_attempts(log_files, log_lines, ingest.with_appended(data.interactions, counted), store)
    stats = ingest.refresh_question_stats(data.interactions, data.questions, new_rows, store)
    ingest.append_attempts(new_rows, counted)
    return stats


def merge_student_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The student registry upserted with the log's students, written back as the students table."""
    data = read_dataset(spark, folder)
    merged = ingest.merge_student_registry(data.students, data.interactions)
    out = new_work_folder(spark, "registry")
    merged.write.mode("overwrite").parquet(os.path.join(out, "registry"))
    merged = spark.read.parquet(os.path.join(out, "registry"))
    merged.select("student_id").write.mode("overwrite").parquet(os.path.join(out, "students"))
    return merged


def export_combined_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the attempt table as the combined CSV log and read it back."""
    out = new_work_folder(spark, "combined-log")
    write_combined_log(read_table(spark, folder, "interactions"), out)
    return read_combined_log(spark, out)


def deduplicated_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The attempt table without repeated log rows, written as a cleaned table."""
    cleaned = quality.deduplicated_interactions(read_table(spark, folder, "interactions"))
    out = new_work_folder(spark, "deduplicated")
    cleaned.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivery and store the four typed tables; rows and violations per table."""
    data = read_dataset(spark, folder)
    out = new_work_folder(spark, "load")
    return load.load_dataset(*_delivery(spark, folder), data.questions, data.lectures,
                             os.path.join(out, "staging"), os.path.join(out, "tables"))


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the four tables with declared types and check the scan-back."""
    data = read_dataset(spark, folder)
    tables = {"interactions": data.interactions, "students": data.students,
              "questions": data.questions, "lectures": data.lectures}
    return load.write_tables(tables, new_work_folder(spark, "tables"))


def conform_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered log lines in the stored layout, damaged ones with what is usable of them."""
    out = new_work_folder(spark, "conformed")
    logs.conform_log_lines(read_table(spark, folder, "log_lines")).write.parquet(out)
    return spark.read.parquet(out)


def load_json_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of JSON events into one typed attempt log."""
    out = new_work_folder(spark, "json-attempts")
    read_json_attempts(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def erase_unregistered_students(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Remove students who are not in the registry from the stored logs and statistics; what was removed of each."""
    data = read_dataset(spark, folder)
    return erasure.erase_unregistered_students(data.students, data.interactions, read_table(spark, folder, "lecture_views"), data.questions,
                                               store or new_work_folder(spark, "erasure"))
