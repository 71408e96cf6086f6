"""Student activity over time: first tries, retries, ranks, rolling accuracy, days and sessions.

Per (student, question) results use grouped aggregates with ``min``/``max``
of an ordered struct instead of windows, so they get map-side partial
aggregation.  Order-dependent sequences (attempt numbers, rolling accuracy,
sessions) are windows per student; one student's log is small beside the
table, and a window spills to disk where it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from quizlake.functions.expressions import is_correct, is_wrong, percent
from quizlake.operators.broadcast import bounded_broadcast
from quizlake.operators.sequence import ranks_by_value

MS_PER_DAY = 86_400_000
SESSION_GAP_MS = 1_800_000
ROLLING_ATTEMPTS = 20


def _by_time() -> WindowSpec:
    """A student's rows in time order, ties by id."""
    return Window.partitionBy("user_id").orderBy("timestamp", "interaction_id")


def utc_day(ms: str | Column = "timestamp") -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session time zone."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def first_attempt_accuracy(graded: DataFrame) -> DataFrame:
    """Per question: students, correct first tries and their percentage.

    A first try is the student's graded attempt with the smallest timestamp,
    ties by smallest interaction_id.
    """
    firsts = graded.groupBy("user_id", "question_id").agg(
        F.min(F.struct("timestamp", "interaction_id", "is_correct")).alias("first"))
    per_question = firsts.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("first.is_correct").cast("long").alias("first_try_correct"))
    return per_question.select("question_id", "students", "first_try_correct",
                               percent("first_try_correct", "students").alias("first_try_correctness"))


def retry_outcomes(graded: DataFrame) -> DataFrame:
    """Per student and question tried at least twice: attempts and whether the first and last were right."""
    order = F.struct("timestamp", "interaction_id", "is_correct")
    pairs = graded.groupBy("user_id", "question_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min(order).alias("first"), F.max(order).alias("last"))
    return pairs.where(F.col("attempts") >= 2).select(
        F.col("user_id").alias("student_id"), "question_id", "attempts",
        (F.col("first.is_correct") == 1).alias("first_correct"),
        (F.col("last.is_correct") == 1).alias("last_correct"))


def retry_gain_by_question(graded: DataFrame) -> DataFrame:
    """Per question tried more than once by some student: how often retrying turned a wrong first try right.

    Built on :func:`retry_outcomes`: ``retried`` counts (student, question)
    pairs with two or more graded attempts, ``fixed`` those whose first try was
    wrong and last right, ``broken`` the reverse; ``net_gain`` is
    100 x (fixed - broken) / retried.
    """
    outcomes = retry_outcomes(graded)
    per_question = outcomes.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("retried"),
        F.count(F.when(~F.col("first_correct") & F.col("last_correct"), True)).alias("fixed"),
        F.count(F.when(F.col("first_correct") & ~F.col("last_correct"), True)).alias("broken"))
    return per_question.withColumn("net_gain", percent(F.col("fixed") - F.col("broken"), F.col("retried")))


def time_by_correctness(graded: DataFrame) -> DataFrame:
    """Per question: mean seconds of right and of wrong answers (known times only), a sign of guessing."""
    right = F.col("is_correct") == 1
    wrong = is_wrong()
    timed = F.col("elapsed_time").isNotNull()
    per_question = graded.groupBy("question_id").agg(
        F.count(F.when(right & timed, True)).alias("right_timed"),
        F.sum(F.when(right, F.col("elapsed_time").cast("long"))).alias("_right_ms"),
        F.count(F.when(wrong & timed, True)).alias("wrong_timed"),
        F.sum(F.when(wrong, F.col("elapsed_time").cast("long"))).alias("_wrong_ms"))
    return per_question.select(
        "question_id", "right_timed",
        F.when(F.col("right_timed") > 0, F.col("_right_ms") / F.col("right_timed") / F.lit(1000)).alias("right_seconds"),
        "wrong_timed",
        F.when(F.col("wrong_timed") > 0, F.col("_wrong_ms") / F.col("wrong_timed") / F.lit(1000)).alias("wrong_seconds"))


# Attempt-number bands of the learning curve: (first attempt number, label), in order.
LEARNING_BANDS = [(1, "1"), (2, "2"), (3, "3"), (4, "4"), (5, "5"), (6, "6-10"), (11, "11-20"), (21, "21-50"),
                  (51, "51-100"), (101, "101-200"), (201, "201+")]


def learning_curve(graded: DataFrame) -> DataFrame:
    """Percent correct by how many graded attempts the student had made before, over all students.

    A student's attempts are numbered 1, 2, ... by timestamp, then id, and the
    numbers are grouped into bands.
    """
    rows = graded.select("interaction_id", "user_id", "timestamp", "is_correct")
    numbered = rows.withColumn("_attempt_no", F.row_number().over(_by_time()))
    attempt_no = F.col("_attempt_no")
    band_start = F.lit(LEARNING_BANDS[-1][0])
    band = F.lit(LEARNING_BANDS[-1][1])
    for (start, label), (next_start, _) in reversed(list(zip(LEARNING_BANDS, LEARNING_BANDS[1:]))):
        band_start = F.when(attempt_no < next_start, F.lit(start)).otherwise(band_start)
        band = F.when(attempt_no < next_start, F.lit(label)).otherwise(band)
    per_band = numbered.groupBy(band_start.alias("band_start"), band.alias("attempt_band")).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("is_correct").cast("long").alias("correct_attempts"),
        F.countDistinct("user_id").alias("students"))
    return per_band.select(F.col("band_start").cast("int").alias("band_start"), "attempt_band", "students", "attempts",
                           "correct_attempts", percent("correct_attempts", "attempts").alias("correctness"))


def student_accuracy_rank(scores: DataFrame) -> DataFrame:
    """Competition rank of every student by percent correct, and their percentile.

    rank = 1 + students with higher correctness; percentile = students with
    lower correctness / (N - 1), 0.0 for a single student.
    """
    ranked = ranks_by_value(scores.select("student_id", "student_correctness"), "student_correctness")
    return ranked.select(
        "student_id", "student_correctness",
        (F.col("higher") + 1).alias("rank"),
        F.coalesce(F.try_divide(F.col("lower").cast("double"), F.col("total") - 1), F.lit(0.0)).alias("percentile"),
    )


def rolling_student_accuracy(graded: DataFrame, window_size: int = ROLLING_ATTEMPTS) -> DataFrame:
    """At every graded attempt, the student's accuracy over it and up to ``window_size - 1`` attempts before it."""
    recent = _by_time().rowsBetween(-(window_size - 1), Window.currentRow)
    rows = graded.select("interaction_id", "user_id", "timestamp", F.count(F.lit(1)).over(recent).alias("_attempts"),
                         F.sum("is_correct").over(recent).alias("_correct"))
    return rows.select("interaction_id", F.col("user_id").alias("student_id"), "timestamp",
                       F.col("_attempts").cast("int").alias("window_attempts"),
                       percent("_correct", "_attempts").alias("rolling_correctness"))


def student_daily_activity(graded: DataFrame) -> DataFrame:
    """Per student and UTC day: attempts, correct attempts and seconds spent (0.0 when no time is known)."""
    daily = graded.groupBy(F.col("user_id").alias("student_id"), utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("is_correct").cast("long").alias("correct_attempts"),
        F.sum(F.col("elapsed_time").cast("long")).alias("_ms"))
    return daily.select("student_id", "day", "attempts", "correct_attempts",
                        F.coalesce(F.col("_ms") / F.lit(1000), F.lit(0.0)).alias("seconds_spent"))


def student_sessions(interactions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Study sessions: a new one starts at a student's first row and after more than ``gap_ms`` idle."""
    previous = F.lag("timestamp").over(_by_time())
    starts = interactions.select("interaction_id", "user_id", "timestamp",
                                 F.when(F.col("timestamp") - previous <= gap_ms, 0).otherwise(1).alias("_start"))
    so_far = _by_time().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = starts.withColumn("session_no", F.sum("_start").over(so_far).cast("int"))
    return numbered.groupBy(F.col("user_id").alias("student_id"), "session_no").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("attempts"))


def solving_session_stats(interactions: DataFrame, questions: DataFrame) -> DataFrame:
    """Per logged (student, solving_id): attempts, first and last time, correct answers.

    Attempts at unknown questions count as attempts but never as correct.
    """
    keys = questions.select("question_id", "correct_answer")
    joined = interactions.join(bounded_broadcast(keys, questions), "question_id", "left")
    return joined.groupBy(F.col("user_id").alias("student_id"), "solving_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.sum(is_correct()).cast("long").alias("correct_attempts"))


def monthly_question_accuracy(graded: DataFrame) -> DataFrame:
    """Percent correct per question and UTC calendar month ('YYYY-MM')."""
    month = F.date_format(utc_day("timestamp"), "yyyy-MM")
    monthly = graded.groupBy("question_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("is_correct").cast("long").alias("correct_attempts"))
    return monthly.withColumn("correctness", percent("correct_attempts", "attempts"))


def time_bucket(ms: str | Column = "elapsed_time") -> Column:
    """Answer-time band: unknown, negative, then 0-5, 5-10, 10-20, 20-40, 40-80 and 80+ seconds."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return (F.when(ms.isNull(), "unknown").when(ms < 0, "negative")
            .when(ms < 5000, "0-5").when(ms < 10000, "5-10").when(ms < 20000, "10-20")
            .when(ms < 40000, "20-40").when(ms < 80000, "40-80").otherwise("80+"))


def accuracy_by_time_bucket(graded: DataFrame) -> DataFrame:
    """Percent correct by answer-time band over all graded attempts."""
    buckets = graded.groupBy(time_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("is_correct").cast("long").alias("correct_attempts"))
    return buckets.withColumn("correctness", percent("correct_attempts", "attempts"))


def utc_month(ms: str | Column = "timestamp") -> Column:
    """UTC calendar month of an epoch-millisecond time as 'YYYY-MM'."""
    return F.date_format(utc_day(ms), "yyyy-MM")


def part_accuracy_by_month(graded: DataFrame, questions: DataFrame) -> DataFrame:
    """Percent correct per exam part and UTC month; attempts are summed per question before parts are looked up."""
    monthly = graded.groupBy("question_id", utc_month().alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("is_correct").alias("correct_attempts"))
    parts = questions.select("question_id", "part")
    return monthly.join(bounded_broadcast(parts, questions), "question_id").groupBy("part", "month").agg(
        F.sum("attempts").alias("attempts"), F.sum("correct_attempts").cast("long").alias("correct_attempts")
    ).withColumn("correctness", percent("correct_attempts", "attempts"))


def question_exposure_drift(graded: DataFrame) -> DataFrame:
    """Per question and UTC month: its students, those new to it, and how often their first try was right.

    A first try is the student's graded attempt with the smallest timestamp,
    ties by smallest id.  One row per student, question and month is kept, so
    repeated attempts are reduced before students are compared.
    """
    attempt = F.struct("timestamp", "interaction_id", "is_correct")
    monthly = graded.groupBy("question_id", "user_id", utc_month().alias("month")).agg(F.min(attempt).alias("first"))
    start = Window.partitionBy("question_id", "user_id")
    tried = monthly.withColumn("is_new", F.col("first") == F.min("first").over(start))
    per_month = tried.groupBy("question_id", "month").agg(
        F.count(F.lit(1)).alias("students"), F.count_if("is_new").alias("first_time_students"),
        F.count_if(F.col("is_new") & (F.col("first.is_correct") == 1)).alias("first_try_correct"))
    return per_month.select(
        "question_id", "month", "students", "first_time_students",
        (F.col("first_time_students") / F.col("students")).alias("first_time_share"), "first_try_correct",
        F.try_divide(F.col("first_try_correct") * F.lit(100.0), F.col("first_time_students")).alias("first_try_correctness"))


def student_retention(interactions: DataFrame) -> DataFrame:
    """Per starting month and months since: how many of the students who began then had a row in that month."""
    day = utc_day()
    months = interactions.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    began = months.withColumn("began", F.min("month").over(Window.partitionBy("user_id")))
    active = began.groupBy("began", (F.col("month") - F.col("began")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_students"))
    # everyone is active in their first month, so its count is the cohort's size
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_students"))).over(Window.partitionBy("began"))
    year, month = F.floor(F.col("began") / 12), F.col("began") % 12 + 1
    return active.select(
        F.format_string("%04d-%02d", year.cast("int"), month.cast("int")).alias("cohort_month"), "months_since",
        size.alias("cohort_size"), "active_students", percent("active_students", size).alias("retention"))


def answer_speed_screen(graded: DataFrame) -> DataFrame:
    """Per student: how early their right answers come among everyone's right answers to the same questions.

    An answer's position is the share of right answers to its question that
    took at most as long.  Answers are counted per question and time first, so
    positions are summed over distinct times, not over answers.
    """
    timed = graded.where((F.col("is_correct") == 1) & F.col("elapsed_time").isNotNull())
    times = timed.groupBy("question_id", "elapsed_time").agg(F.count(F.lit(1)).alias("_n"))
    by_question = Window.partitionBy("question_id")
    so_far = by_question.orderBy("elapsed_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positions = times.select("question_id", "elapsed_time", (F.sum("_n").over(so_far) / F.sum("_n").over(by_question)).alias("_position"))
    return timed.join(positions, ["question_id", "elapsed_time"]).groupBy(F.col("user_id").alias("student_id")).agg(
        F.count(F.lit(1)).alias("correct_timed_attempts"), F.avg("_position").alias("mean_speed_position"))
