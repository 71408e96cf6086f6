"""Hand-worked results of the reports on the ten-attempt log."""

from __future__ import annotations

import pytest

from quizlake.operators import difficulty, grading, lectures
from quizlake.plans import reports
from tests.golden import golden_dataset


@pytest.fixture(scope="module")
def data(spark):
    return golden_dataset(spark)


@pytest.fixture(scope="module")
def graded(data):
    return grading.graded_attempts(data.interactions, data.questions)


@pytest.fixture(scope="module")
def stats(graded):
    return grading.question_stats(graded)


def test_unknown_question_drops_out(graded):
    assert sorted(r.interaction_id for r in graded.collect()) == list(range(1, 10))


def test_question_stats_in_difficulty_order(stats):
    rows = difficulty.questions_by_difficulty(stats).orderBy("position").collect()
    assert [r.question_id for r in rows] == ["q3", "q2", "q1", "q5"]
    assert rows[0].average_time_taken == pytest.approx(21) and rows[0].average_correctness == pytest.approx(50)
    assert rows[1].average_time_taken == pytest.approx(20.336)
    assert rows[2].average_time_taken == pytest.approx(15.006)


def test_question_tags_keep_repeats(data):
    assert lectures.question_tags(data.questions).count() == 7


def test_lecture_coverage(data):
    covered = {r.lecture_id for r in lectures.covered_lectures(data.lectures, data.questions).collect()}
    uncovered = [tuple(r) for r in lectures.uncovered_lectures(data.lectures, data.questions).collect()]
    assert covered == {"l1", "l2", "l3", "l4", "l6", "l7"}
    assert uncovered == [("l5", 500000)]
    mapping = lectures.lecture_question_map(data.lectures, data.questions).collect()
    assert len(mapping) == 10
    assert [r.question_id for r in mapping if r.lecture_id == "l5"] == [None]


def test_lecture_summary_rounds_rounded_values(data, stats):
    covered = lectures.covered_lectures(data.lectures, data.questions)
    rows = {r.lecture_id: tuple(r)[1:] for r in lectures.lecture_summary(covered, stats, data.questions).collect()}
    assert rows["l1"] == (1, 15.01, 66.67)
    assert rows["l2"] == (2, 17.68, 66.67)
    assert rows["l3"] == (2, 21.0, 50.0)
    assert rows["l4"] == (0, None, None)
    assert rows["l6"] == (1, 5.0, 100.0)
    assert rows["l7"] == (2, 17.68, 66.67)
    unknown = lectures.lecture_summary(covered, stats, data.questions, "l5").collect()
    assert [tuple(r) for r in unknown] == [("l5", 0, None, None)]


def test_lecture_detail(data, stats):
    covered = lectures.covered_lectures(data.lectures, data.questions)
    rows = lectures.lecture_question_detail(covered, stats, data.questions).collect()
    assert len(rows) == 8
    assert sorted(tuple(r)[1:] for r in rows if r.lecture_id == "l2") == [("q1", 15.01, 66.67), ("q2", 20.34, 66.67)]


def test_student_report_matches_its_parts(data, graded, stats):
    report = {r.student_id: r for r in reports.student_report(data).collect()}
    assert set(report) == {1, 2, 3}
    assert [w.interaction_id for w in report[1].wrong_answers] == [2]
    assert report[3].wrong_answers == []
    single = reports.student_report(data, 2).collect()
    assert len(single) == 1 and single[0].correctness_comparison == pytest.approx(0)


def test_lecture_report_matches_summary(data):
    rows = {r.lecture_id: r for r in reports.lecture_report(data).collect()}
    assert rows["l2"].overall_average_time == 17.68
    assert [q.question_id for q in rows["l2"].questions] == ["q1", "q2"]
    assert rows["l4"].questions == [] and rows["l4"].total_associated_questions == 0


def test_display_rounding_is_half_even_on_exact_value(spark):
    from quizlake.functions.expressions import display_round
    values = [0.125, 0.375, 2.675, 1.005, -16.666666666666668, 33.33333333333333, 0.115]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(display_round("x")).collect()]
    assert got == [round(v, 2) for v in values]
