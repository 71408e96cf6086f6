"""A ten-attempt quiz log with hand-worked expected results.

The rows are made up for the tests: a retry, an unanswered attempt, a missing
time, a question tagged twice with the same tag, a sentinel tag, a question
missing from the catalog and lectures with and without matching questions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quizlake.schemas import INTERACTIONS, LECTURES, QUESTIONS, STUDENTS
from quizlake.sources.tables import Dataset

QUESTION_ROWS = [
    ("q1", "b1", None, "a", 1, "1;2", 0),
    ("q2", "b1", None, "b", 1, "2", 0),
    ("q3", "b2", None, "c", 2, "3;3", 0),
    ("q4", "b2", None, "d", 2, "4", 0),
    ("q5", "b3", None, "a", 3, "-1", 0),
]
LECTURE_ROWS = [
    ("l1", 1, "1", 100000, 0),
    ("l2", 1, "2", 200000, 0),
    ("l3", 2, "3", 300000, 0),
    ("l4", 2, "4", -1, 0),
    ("l5", 3, "9", 500000, 0),
    ("l6", -1, "-1", -1, -1),
    ("l7", 6, "2", 700000, 0),
]
ATTEMPT_ROWS = [
    (1, 1, 10, 1, "q1", "a", 10000),
    (2, 1, 20, 1, "q2", "c", 20000),
    (3, 1, 30, 1, "q2", "b", 15000),
    (4, 1, 40, 1, "q3", None, 30000),
    (5, 2, 10, 1, "q1", "b", 20012),
    (6, 2, 20, 1, "q2", "b", 26008),
    (7, 2, 30, 1, "q5", "a", 5000),
    (8, 3, 10, 1, "q1", "a", None),
    (9, 3, 20, 1, "q3", "c", 12000),
    (10, 4, 10, 1, "q9", "a", 1000),
]


def golden_dataset(spark: SparkSession) -> Dataset:
    return Dataset(
        interactions=spark.createDataFrame(ATTEMPT_ROWS, INTERACTIONS),
        questions=spark.createDataFrame(QUESTION_ROWS, QUESTIONS),
        lectures=spark.createDataFrame(LECTURE_ROWS, LECTURES),
        students=spark.createDataFrame([(1,), (2,), (3,), (4,)], STUDENTS),
    )
