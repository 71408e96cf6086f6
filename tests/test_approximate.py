"""Approximate quantiles and distinct counts stay within their stated error."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from quizlake.jobs import batch
from quizlake.operators import grading, reach
from quizlake.sources.tables import read_dataset, read_table
from tests.compare import duckdb_rows


def test_quantile_ranks_within_one_percent(spark, small):
    data = read_dataset(spark, small)
    graded = grading.graded_attempts(data.interactions, data.questions).where("elapsed_time IS NOT NULL")
    values = graded.groupBy("question_id").agg({"elapsed_time": "collect_list"}).toPandas()
    exact = {r.question_id: np.sort(np.array(r[1]) / 1000.0) for r in values.itertuples(index=False)}
    for row in batch.approx_question_time_quantiles(spark, small).collect():
        v = exact[row.question_id]
        n = len(v)
        assert row.timed_attempts == n
        slack = math.ceil(0.01 * n)
        for q, got in [(0.5, row.p50_seconds), (0.9, row.p90_seconds)]:
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(v, got, "left") + 1, np.searchsorted(v, got, "right")
            assert lo <= target + slack and hi >= target - slack, (row.question_id, q)


def test_distinct_students_within_five_percent(spark, small):
    data = read_dataset(spark, small)
    exact = {r.question_id: (r.n, r.s) for r in data.interactions.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("s")).collect()}
    for row in batch.approx_distinct_students_per_question(spark, small).collect():
        attempts, students = exact[row.question_id]
        assert row.attempts == attempts
        limit = 1 if students < 20 else 0.05 * students
        assert abs(row.approx_students - students) <= limit


def test_question_reach_is_close_for_months_and_years(spark, small):
    rows = batch.question_reach_by_period(spark, small).collect()
    exact = duckdb_rows(small, """
        WITH d AS (SELECT DISTINCT question_id, date_trunc('month', epoch_ms(timestamp)) AS m, user_id FROM interactions),
             k AS (SELECT DISTINCT question_id, m FROM d)
        SELECT k.question_id, strftime(k.m, '%Y-%m'), count(DISTINCT d.user_id) FILTER (WHERE d.m = k.m), count(DISTINCT d.user_id)
        FROM k JOIN d ON d.question_id = k.question_id AND d.m BETWEEN k.m - INTERVAL 11 MONTH AND k.m GROUP BY ALL""")[1]
    exact = {(question, month): counts for question, month, *counts in exact}
    assert len(rows) == len(exact)
    errors = []
    for row in rows:
        for estimate, count in zip((row.month_students, row.year_students), exact[row.question_id, row.month]):
            if count < 20:
                assert abs(estimate - count) <= 1
            else:
                errors.append(abs(estimate - count) / count)
    assert max(errors) < 0.1 and sum(e > 0.05 for e in errors) <= len(errors) / 100


def test_any_range_of_months_comes_from_the_summaries(spark, small):
    attempts = read_table(spark, small, "interactions")
    found = reach.students_reached(reach.monthly_summaries(attempts), "2017-01", "2019-12").where("question_id = 'q47'").first()
    hot = attempts.where("question_id = 'q47' and timestamp >= 1483228800000")
    assert found.attempts == hot.count()
    assert abs(found.students / hot.select("user_id").distinct().count() - 1) < 0.05
