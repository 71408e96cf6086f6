"""Model jobs: difficulty calibration, knowledge tracing and lecture effectiveness."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.operators import effectiveness, grading, irt, tracing
from quizlake.session import new_work_folder
from quizlake.sources.tables import read_dataset, read_table


def irt_question_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Rasch difficulty of every attempted question; student abilities are stored as a side table."""
    data = read_dataset(spark, folder)
    work = new_work_folder(spark, "rasch")
    difficulties, abilities = irt.fit_rasch(grading.graded_attempts(data.interactions, data.questions),
                                            data.questions, os.path.join(work, "iterations"))
    abilities.write.mode("overwrite").parquet(os.path.join(work, "student_abilities"))
    difficulties.write.mode("overwrite").parquet(os.path.join(work, "question_difficulties"))
    return spark.read.parquet(os.path.join(work, "question_difficulties"))


def knowledge_tracing_model(spark: SparkSession, folder: str) -> DataFrame:
    """Next-answer predictions for held-out students from a model trained on the others.

    The fitted model is saved beside the predictions.
    """
    data = read_dataset(spark, folder)
    work = new_work_folder(spark, "tracing")
    features_path = os.path.join(work, "features")
    features = tracing.attempt_features(grading.graded_attempts(data.interactions, data.questions), data.questions)
    features.write.mode("overwrite").parquet(features_path)
    features = spark.read.parquet(features_path)
    model = tracing.train_tracing_model(features)
    model.write().overwrite().save(os.path.join(work, "model"))
    predictions = tracing.score_held_out(model, features)
    predictions.write.mode("overwrite").parquet(os.path.join(work, "predictions"))
    return spark.read.parquet(os.path.join(work, "predictions"))


def lecture_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched lecture: its viewers' percent correct on its topic before and after they first watched it."""
    data = read_dataset(spark, folder)
    graded = grading.graded_attempts(data.interactions, data.questions)
    return effectiveness.lecture_effectiveness(graded, data.questions, data.lectures,
                                               read_table(spark, folder, "lecture_views"))


def tracing_quality(predictions: DataFrame) -> DataFrame:
    """Held-out accuracy at 0.5 and log loss of knowledge-tracing predictions."""
    p = F.least(F.greatest(F.col("p_correct"), F.lit(1e-9)), F.lit(1 - 1e-9))
    return predictions.agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg(((p >= 0.5).cast("int") == F.col("is_correct")).cast("double")).alias("accuracy"),
        F.avg(-(F.col("is_correct") * F.log(p) + (1 - F.col("is_correct")) * F.log(1 - p))).alias("log_loss"),
        F.avg("is_correct").alias("base_rate"))
