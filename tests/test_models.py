"""Model jobs against brute-force fits and held-out accuracy."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from quizlake.jobs import models
from quizlake.operators import effectiveness, grading, irt, tracing
from quizlake.schemas import INTERACTIONS, LECTURE_VIEWS, LECTURES, QUESTIONS
from quizlake.sources.tables import read_dataset


def _brute_force_rasch(pairs):
    """Full Newton on the penalised log-likelihood with a dense Hessian."""
    students = sorted({p[0] for p in pairs})
    items = sorted({p[1] for p in pairs})
    si = {s: i for i, s in enumerate(students)}
    qi = {q: i for i, q in enumerate(items)}
    u = np.array([si[p[0]] for p in pairs])
    q = np.array([qi[p[1]] for p in pairs])
    n = np.array([p[2] for p in pairs], float)
    k = np.array([p[3] for p in pairs], float)
    ns, nq = len(students), len(items)
    x = np.zeros(ns + nq)
    for _ in range(100):
        theta, b = x[:ns], x[ns:]
        p = 1 / (1 + np.exp(b[q] - theta[u]))
        r, w = k - n * p, n * p * (1 - p)
        grad = np.concatenate([np.bincount(u, r, ns) - theta, -np.bincount(q, r, nq) - b])
        h = -np.eye(ns + nq)
        np.add.at(h, (u, u), -w)
        np.add.at(h, (ns + q, ns + q), -w)
        np.add.at(h, (u, ns + q), w)
        np.add.at(h, (ns + q, u), w)
        step = np.linalg.solve(h, -grad)
        x += step
        if np.abs(step).max() < 1e-12:
            break
    return dict(zip(items, x[ns:])), dict(zip(students, x[:ns]))


def test_rasch_matches_brute_force(spark, smallest):
    data = read_dataset(spark, smallest)
    graded = grading.graded_attempts(data.interactions, data.questions)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    difficulties, abilities = irt.fit_rasch(graded, data.questions, work)
    pairs = [tuple(r) for r in graded.groupBy("user_id", "question_id")
             .agg({"*": "count", "is_correct": "sum"}).collect()]
    want_b, want_theta = _brute_force_rasch(pairs)
    got_b = {r.question_id: r.difficulty for r in difficulties.collect()}
    got_theta = {r.student_id: r.ability for r in abilities.collect()}
    assert set(got_b) == set(want_b) and set(got_theta) == set(want_theta)
    assert max(abs(got_b[k] - want_b[k]) for k in want_b) < 1e-3
    assert max(abs(got_theta[k] - want_theta[k]) for k in want_theta) < 1e-3
    counts = {r.question_id: r.attempts for r in difficulties.collect()}
    assert sum(counts.values()) == graded.count()


def test_knowledge_tracing_beats_base_rate_on_held_out_students(spark, small):
    predictions = models.knowledge_tracing_model(spark, small)
    quality = models.tracing_quality(predictions).first()
    base = max(quality.base_rate, 1 - quality.base_rate)
    assert quality.attempts > 0
    assert quality.accuracy > base + 0.05
    held_out = {r.student_id for r in predictions.select("student_id").distinct().collect()}
    assert held_out and len(held_out) < read_dataset(spark, small).interactions.select("user_id").distinct().count()


def test_lecture_effectiveness_compares_viewers_before_and_after_their_first_view(spark):
    # made-up catalog, attempts and views; no deployment time is known
    questions = spark.createDataFrame([("q1", "b", None, "a", 1, "7", 0), ("q2", "b", None, "a", 1, "8;7", 0)], QUESTIONS)
    lectures = spark.createDataFrame([("l1", 1, "7", 1000, -1), ("l2", 1, "8", 1000, -1), ("l3", 1, "9", 1000, -1),
                                      ("l4", -1, "-1", -1, -1)], LECTURES)
    attempts = spark.createDataFrame([
        (1, 1, 10, 1, "q1", "b", 1), (2, 1, 20, 1, "q2", "a", 1), (3, 1, 40, 1, "q1", "a", 1), (4, 1, 60, 1, "q1", "a", 1),
        (5, 2, 50, 1, "q1", "b", 1),  # watched before any attempt
        (6, 3, 10, 1, "q1", "a", 1), (7, 3, 90, 1, "q1", "b", 1),  # never watched
    ], INTERACTIONS)
    views = spark.createDataFrame([(1, "l1", 50), (1, "L1 ", 30), (1, "l1", 50), (2, "l1", 5), (9, "l3", 1), (1, "l4", 1),
                                   (1, "l99", 1)], LECTURE_VIEWS)
    graded = grading.graded_attempts(attempts, questions)
    rows = {r.lecture_id: r for r in effectiveness.lecture_effectiveness(graded, questions, lectures, views).collect()}
    assert set(rows) == {"l1", "l3"}
    r = rows["l1"]
    assert (r.viewers, r.attempts_before, r.attempts_after, r.compared_students) == (2, 2, 3, 1)
    assert r.correctness_before == pytest.approx(50.0)
    assert r.correctness_after == pytest.approx(200 / 3)
    assert r.improvement == pytest.approx(50.0)
    assert (rows["l3"].viewers, rows["l3"].attempts_after, rows["l3"].improvement) == (1, 0, None)


def test_a_stopped_difficulty_fit_is_an_error(spark, smallest):
    data = read_dataset(spark, smallest)
    graded = grading.graded_attempts(data.interactions, data.questions)
    with pytest.raises(RuntimeError, match="converged"):
        irt.fit_rasch(graded, data.questions, tempfile.mkdtemp(prefix="run-", dir="/tmp"), max_iterations=1)


def test_topic_history_counts_every_tag(spark):
    questions = spark.createDataFrame([("q1", "b", None, "a", 1, "7;8", 0), ("q2", "b", None, "a", 1, "8", 0),
                                       ("q3", "b", None, "a", 1, "", 0)], QUESTIONS)
    attempts = spark.createDataFrame([(1, 1, 1, 1, "q2", "a", 1), (2, 1, 2, 1, "q1", "a", 1), (3, 1, 3, 1, "q3", "a", 1),
                                      (4, 1, 4, 1, "q1", "b", 1)], INTERACTIONS)
    rows = tracing.attempt_features(grading.graded_attempts(attempts, questions), questions).collect()
    found = {r.interaction_id: r.topic_prior_accuracy for r in rows}
    # attempt 4 was preceded by one right answer on topic 7 and two on topic 8
    assert found == {1: 0.5, 2: pytest.approx(1.5 / 2), 3: 0.5, 4: pytest.approx(3.5 / 4)}
