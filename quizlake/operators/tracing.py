"""Knowledge tracing: predict whether a student answers the next question correctly from their history.

Every graded attempt becomes one example whose features use only what was
known before it: the student's earlier attempts and accuracy overall, over
their last ten attempts, on this question and on the question's topics, and
the question's accuracy among training students.  Students are split into
training and held-out groups by a hash of their id, so no student is in
both.  A logistic regression (Spark ML) is fitted on the training students
and scores every attempt of the held-out students.

History features are windows over each student's attempts in time order.  For
topics, an attempt counts once under every tag of its question, and its
history is the sum over those tags.  The question's accuracy is a catalog-sized
aggregate joined by broadcast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlake.functions.tags import distinct_topic_tags
from quizlake.operators.broadcast import bounded_broadcast

HOLDOUT_BUCKETS = 5  # one student in five is held out
RECENT_ATTEMPTS = 10
FEATURES = ["prior_attempts_log", "prior_accuracy", "recent_accuracy", "question_prior_attempts",
            "question_prior_accuracy", "topic_prior_accuracy", "question_accuracy", "has_history"]


def is_held_out(student: str = "user_id"):
    """Deterministic split: a student is held out when the hash of their id falls in bucket 0."""
    return F.pmod(F.xxhash64(F.col(student)), F.lit(HOLDOUT_BUCKETS)) == 0


def _smoothed(correct, attempts, prior: float = 0.5, weight: float = 1.0):
    return (correct + F.lit(prior * weight)) / (attempts + F.lit(weight))


def _history(name: str, *keys: str, last: int | None = None) -> list[Column]:
    """``<name>_n`` and ``<name>_sum``: earlier attempts of the student (and keys) and how many were correct."""
    earlier = Window.partitionBy("user_id", *keys).orderBy("timestamp", "interaction_id").rowsBetween(
        Window.unboundedPreceding if last is None else -last, -1)
    return [F.count(F.lit(1)).over(earlier).alias(f"{name}_n"),
            F.coalesce(F.sum("is_correct").over(earlier), F.lit(0)).alias(f"{name}_sum")]


def attempt_features(graded: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per graded attempt with history features, the label and the held-out flag."""
    held_out = is_held_out()
    train_accuracy = (graded.where(~held_out).groupBy("question_id")
                      .agg(_smoothed(F.sum("is_correct"), F.count(F.lit(1)), weight=5.0).alias("question_accuracy")))
    base = graded.select("interaction_id", "user_id", "question_id", "timestamp", "is_correct")
    rows = base.select("*", *_history("_all"), *_history("_recent", last=RECENT_ATTEMPTS), *_history("_question", "question_id"))
    topics = questions.select("question_id", F.explode(distinct_topic_tags("tags")).alias("topic"))
    by_topic = (base.join(bounded_broadcast(topics, questions), "question_id").select("interaction_id", *_history("_topic", "topic"))
                .groupBy("interaction_id").agg(F.sum("_topic_n").alias("_topic_n"), F.sum("_topic_sum").alias("_topic_sum")))
    rows = rows.join(by_topic, "interaction_id", "left").fillna(0, ["_topic_n", "_topic_sum"])
    rows = rows.join(bounded_broadcast(train_accuracy, questions), "question_id", "left")
    return rows.select(
        "interaction_id", "user_id", "question_id", held_out.alias("held_out"),
        F.col("is_correct").cast("double").alias("label"),
        F.log1p(F.col("_all_n")).alias("prior_attempts_log"),
        _smoothed(F.col("_all_sum"), F.col("_all_n")).alias("prior_accuracy"),
        _smoothed(F.col("_recent_sum"), F.col("_recent_n")).alias("recent_accuracy"),
        F.col("_question_n").cast("double").alias("question_prior_attempts"),
        _smoothed(F.col("_question_sum"), F.col("_question_n")).alias("question_prior_accuracy"),
        _smoothed(F.col("_topic_sum"), F.col("_topic_n")).alias("topic_prior_accuracy"),
        F.coalesce(F.col("question_accuracy"), F.lit(0.5)).alias("question_accuracy"),
        (F.col("_all_n") > 0).cast("double").alias("has_history"),
    )


def train_tracing_model(features: DataFrame) -> PipelineModel:
    """Fit the logistic regression on the training students' attempts."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
    ])
    return pipeline.fit(features.where(~F.col("held_out")))


def score_held_out(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted probability of a correct answer for every attempt of the held-out students."""
    scored = model.transform(features.where(F.col("held_out")))
    return scored.select(
        "interaction_id", F.col("user_id").alias("student_id"), "question_id",
        F.col("label").cast("int").alias("is_correct"),
        vector_to_array(F.col("probability"))[1].alias("p_correct"),
    )
