"""Declared schemas, keys and column widths of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

INTERACTIONS = T.StructType([
    T.StructField("interaction_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("solving_id", T.IntegerType()),
    T.StructField("question_id", T.StringType()),
    T.StructField("user_answer", T.StringType()),
    T.StructField("elapsed_time", T.IntegerType()),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.StringType()),
    T.StructField("bundle_id", T.StringType()),
    T.StructField("explanation_id", T.StringType()),
    T.StructField("correct_answer", T.StringType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("tags", T.StringType()),
    T.StructField("deployed_at", T.LongType()),
])

LECTURES = T.StructType([
    T.StructField("lecture_id", T.StringType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("tags", T.StringType()),
    T.StructField("video_length", T.IntegerType()),
    T.StructField("deployed_at", T.LongType()),
])

STUDENTS = T.StructType([T.StructField("student_id", T.LongType())])

LOG_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LECTURE_VIEWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("lecture_id", T.StringType()),
    T.StructField("watched_at", T.LongType()),
])

LOADED_FILES = T.StructType([T.StructField("file_name", T.StringType())])

SCHEMAS = {
    "interactions": INTERACTIONS,
    "questions": QUESTIONS,
    "lectures": LECTURES,
    "students": STUDENTS,
    "log_files": LOG_FILES,
    "log_lines": LOG_LINES,
    "loaded_files": LOADED_FILES,
    "lecture_views": LECTURE_VIEWS,
}

# Primary key of each of the four stored tables.
PRIMARY_KEYS = {
    "interactions": "interaction_id",
    "students": "student_id",
    "questions": "question_id",
    "lectures": "lecture_id",
}

# Declared character widths: answers are CHAR(1), other strings VARCHAR(255).
ANSWER_WIDTH = 1
STRING_WIDTH = 255
COLUMN_WIDTHS = {
    "interactions": {"question_id": STRING_WIDTH, "user_answer": ANSWER_WIDTH},
    "questions": {"question_id": STRING_WIDTH, "bundle_id": STRING_WIDTH, "explanation_id": STRING_WIDTH,
                  "correct_answer": ANSWER_WIDTH, "tags": STRING_WIDTH},
    "lectures": {"lecture_id": STRING_WIDTH, "tags": STRING_WIDTH},
}

# Column names of a per-student log file, as its header names them.
LOG_COLUMNS = ("timestamp", "solving_id", "question_id", "user_answer", "elapsed_time")
