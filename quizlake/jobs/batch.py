"""Batch report jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.operators import (activity, copying, difficulty, grading, learning, lecture_views, lectures, quality, quantiles, reach,
                                students, topics)
from quizlake.plans import reports
from quizlake.session import new_work_folder
from quizlake.sources.tables import Dataset, open_table, read_dataset, read_table


def _graded(data: Dataset, *extra: str) -> DataFrame:
    return grading.graded_attempts(data.interactions, data.questions, tuple(extra))


def _stats(data: Dataset) -> DataFrame:
    return grading.question_stats(_graded(data))


def graded_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts with answer key, tags and is_correct; attempts at unknown questions dropped."""
    return _graded(read_dataset(spark, folder)).select(*grading.GRADED_COLUMNS)


def question_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempted question: tags, counts, millisecond sum, mean seconds and percent correct."""
    return _stats(read_dataset(spark, folder))


def with_question_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Every graded attempt beside its question's mean seconds and percent correct."""
    data = read_dataset(spark, folder)
    graded = _graded(data)
    return grading.with_question_averages(graded, grading.question_stats(graded), data.questions)


def student_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt count and percent correct of every student."""
    return students.student_scores(_graded(read_dataset(spark, folder)))


def population_correctness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all graded attempts that are correct."""
    return students.population_correctness(_graded(read_dataset(spark, folder)))


def student_vs_population(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's percent correct minus the attempt-weighted population percent."""
    return students.student_vs_population(_graded(read_dataset(spark, folder)))


def wrong_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every wrong answer beside the question's averages over all students."""
    data = read_dataset(spark, folder)
    graded = _graded(data)
    return students.wrong_answers(graded, grading.question_stats(graded), data.questions)


def student_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: attempts, percent correct, gap to the population and the wrong-answer list."""
    return reports.student_report(read_dataset(spark, folder))


def one_student_report(spark: SparkSession, folder: str, student_id: int | None = None) -> DataFrame:
    """The report of one student; without an id, of the smallest one with a graded attempt."""
    data = read_dataset(spark, folder)
    if student_id is None:
        student_id = _graded(data).agg(F.min("user_id")).first()[0]
    return reports.student_report(data, student_id) if student_id is not None else reports.student_report(data).limit(0)


def one_lecture_report(spark: SparkSession, folder: str, lecture_id: str | None = None) -> DataFrame:
    """The report of one lecture; without an id, of the first in the lecture index.

    An asked-for lecture that is unknown or has no questions gets a row with 0 questions.
    """
    data = read_dataset(spark, folder)
    if lecture_id is None:
        lecture_id = lecture_index(spark, folder).agg(F.min("lecture_id")).first()[0]
    report = reports.lecture_report(data, lecture_id)
    if lecture_id is None:
        return report.limit(0)
    asked = spark.range(1).select(F.lit(lecture_id).alias("lecture_id"))
    empty = F.array().cast(report.schema["questions"].dataType)
    return asked.join(report, "lecture_id", "left").select(
        "lecture_id", F.coalesce("total_associated_questions", F.lit(0).cast("long")).alias("total_associated_questions"),
        "overall_average_time", "overall_average_correctness", F.coalesce("questions", empty).alias("questions"))


def question_stats_by_part_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Percent correct per exam part and month, to see whether parts drift differently."""
    data = read_dataset(spark, folder)
    return activity.part_accuracy_by_month(_graded(data), data.questions)


def question_exposure_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per question and month: share of students meeting it for the first time, and their first-try accuracy."""
    return activity.question_exposure_drift(_graded(read_dataset(spark, folder)))


def student_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the students who began in a month, how many practised in each month after."""
    return activity.student_retention(read_table(spark, folder, "interactions"))


def answer_speed_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Students whose right answers come early among everyone's, a sign of leaked answers."""
    return activity.answer_speed_screen(_graded(read_dataset(spark, folder)))


def student_report_display(spark: SparkSession, folder: str) -> DataFrame:
    """Student headline numbers rounded to two decimals as displayed."""
    graded = _graded(read_dataset(spark, folder))
    return students.student_report_display(students.student_vs_population(graded))


def student_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The student table derived from the attempt log."""
    return students.student_dimension(read_table(spark, folder, "interactions"))


def question_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag token of each catalog question."""
    return lectures.question_tags(read_table(spark, folder, "questions"))


def lecture_question_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every lecture with each matching question token, or a NULL question."""
    data = read_dataset(spark, folder)
    return lectures.lecture_question_map(data.lectures, data.questions)


def uncovered_lectures(spark: SparkSession, folder: str) -> DataFrame:
    """Lectures whose tag no catalog question carries."""
    data = read_dataset(spark, folder)
    return lectures.uncovered_lectures(data.lectures, data.questions)


def covered_lectures(spark: SparkSession, folder: str) -> DataFrame:
    """Lectures whose tag some catalog question carries."""
    data = read_dataset(spark, folder)
    return lectures.covered_lectures(data.lectures, data.questions)


def lecture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the lectures offered for diagnosis."""
    data = read_dataset(spark, folder)
    return lectures.lecture_index(lectures.covered_lectures(data.lectures, data.questions))


def lecture_question_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Per lecture, each attempted question on its tag with rounded averages."""
    data = read_dataset(spark, folder)
    covered = lectures.covered_lectures(data.lectures, data.questions)
    return lectures.lecture_question_detail(covered, _stats(data), data.questions)


def lecture_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per covered lecture: matching attempted questions and their rounded mean time and correctness."""
    data = read_dataset(spark, folder)
    covered = lectures.covered_lectures(data.lectures, data.questions)
    return lectures.lecture_summary(covered, _stats(data), data.questions)


def lecture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per covered lecture: the summary and the per-question detail list."""
    return reports.lecture_report(read_dataset(spark, folder))


def questions_by_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """All attempted questions, hardest first, with their position."""
    return difficulty.questions_by_difficulty(_stats(read_dataset(spark, folder)))


def hardest_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty hardest attempted questions."""
    return difficulty.hardest_questions(_stats(read_dataset(spark, folder)), 20)


LOADED_TABLES = ["interactions", "students", "questions", "lectures", "log_files", "log_lines", "loaded_files"]
KEYED_TABLES = ["interactions", "students", "questions", "lectures"]


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of each loaded table."""
    return quality.table_shape({name: open_table(spark, folder, name) for name in LOADED_TABLES})


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five attempts by interaction id."""
    return quality.table_preview(read_table(spark, folder, "interactions"), 5)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated key values of the four stored tables."""
    return quality.primary_key_violations({name: read_table(spark, folder, name) for name in KEYED_TABLES})


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts naming an unknown student or question."""
    data = read_dataset(spark, folder)
    return quality.foreign_key_violations(data.interactions, data.students, data.questions)


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values wider than their declared column width."""
    return quality.width_violations({name: read_table(spark, folder, name)
                                     for name in ["interactions", "questions", "lectures"]})


def duplicate_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts logged more than once."""
    return quality.duplicate_attempts(read_table(spark, folder, "interactions"))


def late_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts earlier than the student's previous logged attempt."""
    return quality.late_attempts(read_table(spark, folder, "interactions"))


def attempt_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts with each kind of data problem."""
    data = read_dataset(spark, folder)
    return quality.attempt_quality_report(data.interactions, data.questions, data.students)


def catalog_tag_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Question tag strings that will not match lecture tags cleanly."""
    return quality.catalog_tag_issues(read_table(spark, folder, "questions"))


def unattempted_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog questions that no attempt names."""
    data = read_dataset(spark, folder)
    return quality.unattempted_questions(data.questions, data.interactions)


def first_attempt_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per question, percent correct on students' first tries."""
    return activity.first_attempt_accuracy(_graded(read_dataset(spark, folder)))


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per student and retried question, whether the first and last tries were right."""
    return activity.retry_outcomes(_graded(read_dataset(spark, folder)))


def retry_gain_by_question(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: how often retrying turned a wrong first try into a right last one, and the reverse."""
    return activity.retry_gain_by_question(_graded(read_dataset(spark, folder)))


def time_by_correctness(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: mean seconds of right and of wrong answers."""
    return activity.time_by_correctness(_graded(read_dataset(spark, folder)))


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Percent correct by attempt number band (1st, 2nd, ... 201st+ attempt of a student)."""
    return activity.learning_curve(_graded(read_dataset(spark, folder)))


def student_accuracy_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and percentile of every student by percent correct."""
    return activity.student_accuracy_rank(students.student_scores(_graded(read_dataset(spark, folder))))


def rolling_student_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's accuracy over their last twenty graded attempts, at every attempt."""
    return activity.rolling_student_accuracy(_graded(read_dataset(spark, folder)))


def student_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per student and UTC day: attempts, correct attempts and seconds spent."""
    return activity.student_daily_activity(_graded(read_dataset(spark, folder)))


def student_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Study sessions split at thirty minutes of inactivity."""
    return activity.student_sessions(read_table(spark, folder, "interactions"))


def solving_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged solving session: attempts, time span and correct answers."""
    data = read_dataset(spark, folder)
    return activity.solving_session_stats(data.interactions, data.questions)


def monthly_question_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Percent correct per question and calendar month."""
    return activity.monthly_question_accuracy(_graded(read_dataset(spark, folder)))


def accuracy_by_time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Percent correct by answer-time band."""
    return activity.accuracy_by_time_bucket(_graded(read_dataset(spark, folder)))


def question_time_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median answer time per attempted question."""
    data = read_dataset(spark, folder)
    return quantiles.question_time_median(_graded(data))


def approx_question_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile answer time per attempted question."""
    return quantiles.approx_question_time_quantiles(_graded(read_dataset(spark, folder)))


def approx_distinct_students_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct students per question id as written."""
    return quantiles.approx_distinct_students_per_question(read_table(spark, folder, "interactions"))


def student_topic_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per student and topic tag: attempts and percent correct."""
    data = read_dataset(spark, folder)
    return topics.student_topic_accuracy(_graded(data), data.questions)


def topic_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic tag: attempted questions, attempts, percent correct and mean seconds."""
    data = read_dataset(spark, folder)
    return topics.topic_difficulty(_stats(data), data.questions)


def weak_topic_lectures(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, the three topics with most wrong answers and the lectures teaching them."""
    data = read_dataset(spark, folder)
    return topics.weak_topic_lectures(_graded(data), data.questions, data.lectures)


def practice_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, the next ten questions to practise on their weakest topic, easiest first."""
    data = read_dataset(spark, folder)
    graded = _graded(data)
    return topics.practice_recommendations(graded, grading.question_stats(graded), data.questions)


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often two topic tags appear on the same catalog question."""
    return topics.tag_cooccurrence(read_table(spark, folder, "questions"))


def part_accuracy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and percent correct per exam part plus a total row."""
    return topics.part_accuracy_rollup(_graded(read_dataset(spark, folder), "part"))


def bundle_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per question bundle: attempted questions, attempts, percent correct and mean seconds."""
    data = read_dataset(spark, folder)
    return topics.bundle_stats(_stats(data), data.questions)


def answer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempted question, how many attempts chose each option."""
    return topics.answer_distribution(_graded(read_dataset(spark, folder)))


def question_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each question's correctness with the attempting students' accuracy."""
    return topics.question_discrimination(_graded(read_dataset(spark, folder)))


__all__ = [name for name, value in list(globals().items())
           if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__]


def attempts_with_last_lecture(spark: SparkSession, folder: str) -> DataFrame:
    """Each graded attempt beside the last lecture its student had watched before it."""
    data = read_dataset(spark, folder)
    return lecture_views.attempts_with_last_lecture(_graded(data), data.lectures, read_table(spark, folder, "lecture_views"))


def lecture_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per lecture: views, viewers, those who came back, and attempts made while it was playing."""
    data = read_dataset(spark, folder)
    return lecture_views.lecture_engagement(data.interactions, data.lectures, read_table(spark, folder, "lecture_views"))


def forgetting_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How often a question answered right is answered right again, by days since."""
    return learning.forgetting_curve(_graded(read_dataset(spark, folder)))


def fatigue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Percent correct by questions answered in the hour before."""
    return learning.fatigue_curve(_graded(read_dataset(spark, folder)))


def student_part_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's percent correct in the seven exam parts side by side."""
    return learning.student_part_profile(_graded(read_dataset(spark, folder), "part"))


def weekly_student_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's progress week by week."""
    return learning.weekly_student_digest(_graded(read_dataset(spark, folder)), read_table(spark, folder, "lecture_views"))


def copied_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of students who gave the same wrong answers within five minutes."""
    return copying.copied_answers(_graded(read_dataset(spark, folder)))


def question_reach_by_period(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Estimated students each question reached in a month and in the year up to it; ``store`` keeps the monthly summaries."""
    store = store or new_work_folder(spark, "question-reach")
    reach.monthly_summaries(read_table(spark, folder, "interactions")).write.mode("overwrite").parquet(store)
    return reach.question_reach(spark.read.parquet(store))
