"""One-parameter logistic (Rasch) calibration of question difficulty and student ability.

Model: P(correct) = 1 / (1 + exp(-(theta_s - b_q))).  theta and b maximise the
log-likelihood of every graded attempt minus 0.5 x (sum theta^2 + sum b^2);
the penalty makes the objective strictly concave with one maximiser.

Fitting is block-coordinate Newton ascent done as Spark jobs.  Attempts are
first reduced to one row per (student, question) with attempt and correct
counts and stored partitioned by student.  Each half-iteration joins those
pairs with the current abilities (by student) and difficulties (one row per
catalog question, broadcast after a size check), sums gradient and curvature
per student (or per question) with partial aggregation, and writes the
updated table to the work folder.  Writing each iteration's parameters cuts
the lineage, so a lost executor only repeats the current step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.operators.broadcast import bounded_broadcast

MAX_ITERATIONS = 100
TOLERANCE = 1e-5


def _probability(theta, b):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(b - theta))


def _smoothed_logit(k, n):
    return F.log((k + 0.5) / (n - k + 0.5))


def fit_rasch(graded: DataFrame, questions: DataFrame, work: str, max_iterations: int = MAX_ITERATIONS,
              tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """Return ``(difficulties, abilities)``: (question_id, attempts, difficulty) and (student_id, attempts, ability).

    ``work`` is a folder on shared storage for the per-iteration tables.
    """
    spark = graded.sparkSession
    pairs_path = os.path.join(work, "pairs")
    (graded.groupBy("user_id", "question_id")
     .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("is_correct").cast("double").alias("k"))
     .repartition("user_id").write.mode("overwrite").parquet(pairs_path))
    pairs = spark.read.parquet(pairs_path)

    def store(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    # start from the smoothed log-odds of each student's and question's own accuracy
    abilities = store(pairs.groupBy("user_id").agg(F.sum("n").alias("attempts"), F.sum("k").alias("_k"))
                      .select("user_id", "attempts", _smoothed_logit(F.col("_k"), F.col("attempts")).alias("theta")),
                      "abilities-0")
    difficulties = store(pairs.groupBy("question_id").agg(F.sum("n").alias("attempts"), F.sum("k").alias("_k"))
                         .select("question_id", "attempts",
                                 (-_smoothed_logit(F.col("_k"), F.col("attempts"))).alias("b")),
                         "difficulties-0")
    for iteration in range(1, max_iterations + 1):
        b_table = bounded_broadcast(difficulties.select("question_id", "b"), questions)
        p = _probability(F.col("theta"), F.col("b"))
        per_student = (pairs.join(abilities.select("user_id", "theta"), "user_id").join(b_table, "question_id")
                       .groupBy("user_id").agg(F.sum(F.col("k") - F.col("n") * p).alias("g"),
                                               F.sum(F.col("n") * p * (1 - p)).alias("h")))
        step = (F.col("g") - F.col("theta")) / (F.col("h") + 1)
        abilities = store(abilities.join(per_student, "user_id", "left").select(
            "user_id", "attempts", (F.col("theta") + F.coalesce(step, F.lit(0.0))).alias("theta"),
            F.abs(F.coalesce(step, F.lit(0.0))).alias("_step")), f"abilities-{iteration}")
        per_question = (pairs.join(abilities.select("user_id", "theta"), "user_id").join(b_table, "question_id")
                        .groupBy("question_id").agg(F.sum(F.col("n") * p - F.col("k")).alias("g"),
                                                    F.sum(F.col("n") * p * (1 - p)).alias("h")))
        step = (F.col("g") - F.col("b")) / (F.col("h") + 1)
        difficulties = store(difficulties.join(per_question, "question_id", "left").select(
            "question_id", "attempts", (F.col("b") + F.coalesce(step, F.lit(0.0))).alias("b"),
            F.abs(F.coalesce(step, F.lit(0.0))).alias("_step")), f"difficulties-{iteration}")
        a_step, a_sum, a_n = abilities.agg(F.max("_step"), F.sum("theta"), F.count(F.lit(1))).first()
        b_step, b_sum, b_n = difficulties.agg(F.max("_step"), F.sum("b"), F.count(F.lit(1))).first()
        # Adding one constant to every ability and difficulty leaves the likelihood unchanged, so
        # along that direction only the penalty acts and the Newton steps above move slowly.  The
        # best constant has a closed form: minus the mean of all parameters.
        shift = -((a_sum or 0.0) + (b_sum or 0.0)) / max((a_n or 0) + (b_n or 0), 1)
        abilities = abilities.withColumn("theta", F.col("theta") + F.lit(shift))
        difficulties = difficulties.withColumn("b", F.col("b") + F.lit(shift))
        if max(a_step or 0.0, b_step or 0.0, abs(shift)) < tolerance:
            break
    else:
        raise RuntimeError(f"the difficulty fit has not converged after {max_iterations} iterations")
    return (difficulties.select("question_id", F.col("attempts").cast("long").alias("attempts"),
                                F.col("b").alias("difficulty")),
            abilities.select(F.col("user_id").alias("student_id"), F.col("attempts").cast("long").alias("attempts"),
                             F.col("theta").alias("ability")))
