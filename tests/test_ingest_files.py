"""Reading a delivery folder of awkward per-student log files."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest

from quizlake.jobs import loading
from quizlake.plans import reports
from quizlake.sources.tables import read_dataset, read_table

ATTEMPTS = ("interaction_id long, user_id long, timestamp long, solving_id int, question_id string, "
            "user_answer string, elapsed_time int")
HEADER = "timestamp,solving_id,question_id,user_answer,elapsed_time"

# Made-up delivery: every file exercises one rule of the parser.
FILES = {
    "u1.csv": f"{HEADER}\n1500000002000,2,q2,,20000\n1500000001000,1,q1,a,10000\n",
    "u007.csv": f"{HEADER}\r\n1500000003000,1,q3,b,5000\r\n",
    "u3.csv": f"{HEADER}\n",
    "u4.csv": "",
    "notes.txt": "not a log\n",
    "other.csv": f"{HEADER}\n1500000004000,1,q4,c,100\n",
    "u9.csv": "timestamp,solving_id,question_id,elapsed_time,user_answer\n1500000005000,1,q5,7000,d\n",
    "u10.csv": f"{HEADER}\n1500000006000,1,q6,a,19000.0\nNaN,1,q6,a,1\n1500000007000,1,q6,a\n",
    "u11.CSV": f"{HEADER}\n1500000008000,1,q7,a,1\n",
}


def test_dashboards_take_a_delivery_once(spark, smallest, tmp_path):
    store = str(tmp_path / "store")
    changed = loading.update_dashboards(spark, smallest, store).collect()
    data = read_dataset(spark, smallest)
    added = loading.merge_new_attempts(spark, smallest)
    after = replace(data, interactions=data.interactions.unionByName(added.select(*data.interactions.columns)))
    expected = {r["student_id"]: r for r in reports.student_report(after).collect()}
    graded = {r["user_id"]: r["count"] for r in added.join(data.questions, "question_id").groupBy("user_id").count().collect()}
    assert {r["student_id"]: r["new_attempts"] for r in changed} == graded and graded
    for row in changed:
        report = expected[row["student_id"]]
        assert row["total_questions_solved"] == report["total_questions_solved"]
        assert row["student_correctness"] == pytest.approx(report["student_correctness"])
        assert (row["previous_correctness"] is None) == (row["total_questions_solved"] == row["new_attempts"])
    assert loading.update_dashboards(spark, smallest, store).count() == 0
    assert spark.read.parquet(f"{store}/student_report").count() == len(expected)


def test_refreshed_statistics_count_a_growing_delivery_once(spark, smallest, tmp_path):
    half, store = str(tmp_path / "half"), str(tmp_path / "store")
    for name in ("interactions", "questions", "lectures", "students", "log_files", "log_lines"):
        table = read_table(spark, smallest, name)
        (table.where("crc32(file_name) % 2 = 0") if name.startswith("log_") else table).write.parquet(f"{half}/{name}")

    def total(stats):
        return sorted(map(tuple, stats.collect()))

    part = total(loading.refresh_question_stats(spark, half, store))
    assert total(loading.refresh_question_stats(spark, half, store)) == part
    whole = total(loading.refresh_question_stats(spark, smallest, store))
    assert whole == total(loading.refresh_question_stats(spark, smallest)) != part
