"""Physical plans of the reports: no Python, no window over the log, catalogs broadcast, filters pushed."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from quizlake.jobs import batch


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["student_report", "lecture_report", "question_stats", "wrong_answers",
                                  "lecture_summary", "student_vs_population", "with_question_averages"])
def test_report_plans(spark, smallest, name):
    plan = _plan(getattr(batch, name)(spark, smallest))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "ReadSchema: struct<user_id:bigint,timestamp" not in plan or name == "student_report"


def test_question_stats_reads_only_needed_columns(spark, smallest):
    plan = _plan(batch.question_stats(spark, smallest))
    assert "ReadSchema: struct<question_id:string,user_answer:string,elapsed_time:int>" in plan
    assert "PushedFilters: [IsNotNull(question_id)]" in plan


@pytest.mark.parametrize("name", ["student_topic_accuracy", "weak_topic_lectures"])
def test_topics_of_students_take_no_row_per_question_in_memory(spark, smallest, name):
    keys = re.findall(r"^Keys \[\d+\]: \[(.*)\]$", _plan(getattr(batch, name)(spark, smallest)), re.MULTILINE)
    assert any("tag#" in columns for columns in keys)
    assert not any("question_id#" in columns for columns in keys)
