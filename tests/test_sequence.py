"""Global ordering helpers and per-student sequences against plain pandas, with one hot student."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quizlake.operators import activity, sequence
from quizlake.schemas import INTERACTIONS


@pytest.fixture(scope="module")
def hot_log(spark):
    """Made-up log: student 1 holds most rows; timestamps jump back now and then and leave gaps."""
    rng = np.random.default_rng(7)
    users = np.concatenate([np.full(3000, 1), rng.integers(2, 40, 600)])
    rng.shuffle(users)
    ts = 1_500_000_000_000 + np.cumsum(rng.choice([1_000, 60_000, 2_000_000, -5_000], size=len(users),
                                                  p=[0.6, 0.3, 0.05, 0.05]))
    pdf = pd.DataFrame({"interaction_id": np.arange(1, len(users) + 1) * 3, "user_id": users, "timestamp": ts,
                        "solving_id": 1, "question_id": "q1", "user_answer": "a", "elapsed_time": 1000})
    pdf = pdf.astype({"solving_id": "int32", "elapsed_time": "int32"})
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    yield spark.createDataFrame(pdf, INTERACTIONS), pdf
    spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_sequential_ids_are_dense_in_order(hot_log):
    df, pdf = hot_log
    got = sequence.sequential_ids(df, ["user_id", "interaction_id"], "n", start=100).toPandas()
    want = pdf.sort_values(["user_id", "interaction_id"]).reset_index(drop=True)
    got = got.sort_values("n").reset_index(drop=True)
    assert got["n"].tolist() == list(range(101, 101 + len(pdf)))
    assert got["interaction_id"].tolist() == want["interaction_id"].tolist()


def test_sessions_match_pandas(hot_log):
    df, pdf = hot_log
    got = activity.student_sessions(df).toPandas().sort_values(["student_id", "session_no"]).reset_index(drop=True)
    p = pdf.sort_values(["user_id", "timestamp", "interaction_id"]).copy()
    gap = p.groupby("user_id")["timestamp"].diff()
    p["start"] = (~(gap <= 1_800_000)).astype(int)
    p["session_no"] = p.groupby("user_id")["start"].cumsum()
    want = (p.groupby(["user_id", "session_no"])
            .agg(start_ts=("timestamp", "min"), end_ts=("timestamp", "max"), attempts=("timestamp", "size"))
            .reset_index().rename(columns={"user_id": "student_id"}))
    assert got[["student_id", "session_no", "start_ts", "end_ts", "attempts"]].values.tolist() == \
        want[["student_id", "session_no", "start_ts", "end_ts", "attempts"]].values.tolist()


def test_ranks_by_value_match_pandas(hot_log):
    df, pdf = hot_log
    got = sequence.ranks_by_value(df.select("interaction_id", (df.timestamp % 97).alias("v")), "v").toPandas()
    values = (pdf["timestamp"] % 97).to_numpy()
    got = got.sort_values("interaction_id")
    want_higher = [(values > v).sum() for v in (pdf.sort_values("interaction_id")["timestamp"] % 97)]
    assert got["higher"].tolist() == want_higher
    assert (got["total"] == len(pdf)).all()


def test_rolling_accuracy_matches_pandas(spark, hot_log):
    df, pdf = hot_log
    from pyspark.sql import functions as F
    graded = df.withColumn("is_correct", (F.col("interaction_id") % 7 < 4).cast("int"))
    got = activity.rolling_student_accuracy(graded).toPandas().sort_values("interaction_id").reset_index(drop=True)
    p = pdf.copy()
    p["is_correct"] = (p["interaction_id"] % 7 < 4).astype(int)
    p = p.sort_values(["user_id", "timestamp", "interaction_id"])
    p["n"] = p.groupby("user_id")["is_correct"].transform(lambda s: s.rolling(20, min_periods=1).count())
    p["k"] = p.groupby("user_id")["is_correct"].transform(lambda s: s.rolling(20, min_periods=1).sum())
    p = p.sort_values("interaction_id").reset_index(drop=True)
    assert got["window_attempts"].tolist() == p["n"].astype(int).tolist()
    assert np.allclose(got["rolling_correctness"].to_numpy(), (100.0 * p["k"] / p["n"]).to_numpy())
