"""Topic, part, bundle and answer-option breakdowns.

Figures per question are fanned out to its tags after the attempts are
aggregated.  Figures per student are counted by tag straight from the log:
students rarely repeat a question, so a row per student and question would hold
nearly the whole log in memory, and there are far fewer tags than questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.functions.expressions import is_wrong, mean_seconds, percent
from quizlake.functions.tags import distinct_topic_tags
from quizlake.operators.broadcast import bounded_broadcast


def _question_topics(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", distinct_topic_tags("tags").alias("topics"))


def _attempted_topics(graded: DataFrame, questions: DataFrame, *columns: str) -> DataFrame:
    """A row per graded attempt and tag of its question, with ``columns`` of the attempt."""
    topics = bounded_broadcast(_question_topics(questions), questions)
    return graded.select("user_id", "question_id", *columns).join(topics, "question_id").select(
        "user_id", "question_id", *columns, F.explode("topics").alias("tag"))


def student_topic_accuracy(graded: DataFrame, questions: DataFrame) -> DataFrame:
    """Per student and topic tag: attempts, correct attempts and percent correct."""
    per_tag = _attempted_topics(graded, questions, "is_correct").groupBy(F.col("user_id").alias("student_id"), "tag").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("is_correct").cast("long").alias("correct_attempts"))
    return per_tag.withColumn("correctness", percent("correct_attempts", "attempts"))


def topic_difficulty(stats: DataFrame, questions: DataFrame) -> DataFrame:
    """Per topic tag: attempted questions, attempts, percent correct and mean seconds."""
    topics = bounded_broadcast(_question_topics(questions), questions)
    fanned = stats.join(topics, "question_id").select(
        "question_id", "attempts", "correct_attempts", "timed_attempts", "total_ms", F.explode("topics").alias("tag"))
    per_tag = fanned.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.sum("attempts").alias("attempts"),
        F.sum("correct_attempts").alias("correct_attempts"),
        F.sum("timed_attempts").alias("_timed"),
        F.sum("total_ms").alias("_ms"))
    return per_tag.select(
        "tag", "questions", "attempts", "correct_attempts",
        percent("correct_attempts", "attempts").alias("correctness"),
        F.when(F.col("_timed") > 0, F.col("_ms") / (F.col("_timed") * 1000)).alias("average_time_taken"))


def weak_topic_lectures(graded: DataFrame, questions: DataFrame, lectures: DataFrame, top: int = 3) -> DataFrame:
    """Per student, the ``top`` tags with most wrong answers and the lectures teaching each.

    Ranking happens per student over that student's tags; the tag vocabulary
    comes from the catalog, so each ranked group is catalog-bounded.
    """
    per_tag = _attempted_topics(graded.where(is_wrong()), questions).groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("wrong_attempts"))
    order = Window.partitionBy("user_id").orderBy(F.col("wrong_attempts").desc(), F.col("tag").asc())
    ranked = per_tag.withColumn("tag_rank", F.row_number().over(order).cast("int")).where(F.col("tag_rank") <= top)
    teaching = lectures.groupBy(F.col("tags").alias("tag")).agg(F.sort_array(F.collect_list("lecture_id")).alias("lecture_ids"))
    joined = ranked.join(bounded_broadcast(teaching, lectures), "tag", "left")
    return joined.select(
        F.col("user_id").alias("student_id"), "tag_rank", "tag", "wrong_attempts",
        F.coalesce(F.col("lecture_ids"), F.array().cast("array<string>")).alias("lecture_ids"))


def practice_recommendations(graded: DataFrame, stats: DataFrame, questions: DataFrame, length: int = 10) -> DataFrame:
    """Per student, up to ``length`` questions not tried yet on the tag they got wrong most often, easiest first.

    Questions that nobody has attempted come last.  Each student's tag is found
    first, so that only the questions tried on it are gathered.  The lists
    compared per student, these and the tag's questions in order, are bounded
    by the catalog.
    """
    wrong = _attempted_topics(graded.where(is_wrong()), questions).groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("wrong"))
    weakest = wrong.groupBy("user_id").agg(F.min_by("tag", F.struct(-F.col("wrong"), "tag")).alias("tag"))
    on_tag = _question_topics(questions).select("question_id", F.explode("topics").alias("tag"))
    # one row per student is held in memory, and the log streams past unsorted
    attempts = graded.select(F.col("user_id").alias("student_id"), "question_id")
    tried = (attempts.join(weakest.hint("shuffle_hash"), F.col("student_id").eqNullSafe(F.col("user_id")))
             .join(bounded_broadcast(on_tag, questions), ["question_id", "tag"], "left_semi")
             .groupBy("student_id", "tag").agg(F.collect_set("question_id").alias("tried")))
    correctness = stats.select("question_id", "average_correctness")
    by_ease = F.struct(F.col("average_correctness").isNull(), -F.col("average_correctness"), "question_id")
    per_tag = on_tag.where("question_id is not null").join(correctness, "question_id", "left").groupBy("tag").agg(
        F.sort_array(F.collect_set(by_ease)).getField("question_id").alias("questions"))
    untried = F.array_except("questions", "tried")  # keeps the order
    chosen = tried.join(bounded_broadcast(per_tag, questions), "tag").select(
        "student_id", "tag", F.posexplode(F.slice(untried, 1, length)).alias("at", "question_id"))
    return chosen.join(bounded_broadcast(correctness, questions), "question_id", "left").select(
        "student_id", (F.col("at") + 1).cast("int").alias("position"), "tag", "question_id", "average_correctness")


def tag_cooccurrence(questions: DataFrame) -> DataFrame:
    """Pairs of different tags (tag_a < tag_b) carried together by catalog questions, with the count.

    Pairs are formed within one question's own short tag list.
    """
    topics = _question_topics(questions)
    pairs = topics.select("question_id", F.explode("topics").alias("tag_a"), "topics").select(
        "question_id", "tag_a", F.explode("topics").alias("tag_b")).where(F.col("tag_a") < F.col("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions"))


def part_accuracy_rollup(graded_with_part: DataFrame) -> DataFrame:
    """Attempts and percent correct per exam part, plus an 'all' row (a ROLLUP over part)."""
    rolled = graded_with_part.rollup("part").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("is_correct").cast("long").alias("correct_attempts"),
        F.grouping_id().alias("_level"))
    return rolled.select(
        F.when(F.col("_level") == 1, "all").otherwise("part").alias("level"), "part", "attempts", "correct_attempts",
        percent("correct_attempts", "attempts").alias("correctness"))


def bundle_stats(stats: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question bundle: attempted questions, attempts, percent correct and mean seconds."""
    bundles = questions.select("question_id", "bundle_id")
    per_bundle = stats.join(bounded_broadcast(bundles, questions), "question_id").groupBy("bundle_id").agg(
        F.count(F.lit(1)).alias("questions"), F.sum("attempts").alias("attempts"),
        F.sum("correct_attempts").alias("correct_attempts"),
        F.sum("timed_attempts").alias("_timed"), F.sum("total_ms").alias("_ms"))
    return per_bundle.select(
        "bundle_id", "questions", "attempts", "correct_attempts",
        percent("correct_attempts", "attempts").alias("correctness"),
        F.when(F.col("_timed") > 0, F.col("_ms") / (F.col("_timed") * 1000)).alias("average_time_taken"))


def answer_distribution(graded: DataFrame) -> DataFrame:
    """Per attempted question: how often each option (exact lower case), other answers and none were chosen."""
    answer = F.col("user_answer")

    def n(cond):
        return F.count(F.when(cond, True))

    return graded.groupBy("question_id").agg(
        F.first("correct_answer").alias("correct_answer"),
        n(answer == "a").alias("count_a"), n(answer == "b").alias("count_b"),
        n(answer == "c").alias("count_c"), n(answer == "d").alias("count_d"),
        n(answer.isNotNull() & ~answer.isin("a", "b", "c", "d")).alias("count_other"),
        n(answer.isNull()).alias("count_none"))


def question_discrimination(graded: DataFrame) -> DataFrame:
    """Per question: Pearson correlation of correctness with the attempting student's accuracy.

    NULL when either side has no variance.  Student accuracy is an aggregate
    joined back by student id (a shuffle join, split by adaptive execution if
    one student is hot).
    """
    accuracy = graded.groupBy("user_id").agg(F.avg("is_correct").alias("_accuracy"))
    joined = graded.select("user_id", "question_id", "is_correct").join(accuracy, "user_id")
    x = F.col("is_correct").cast("double")
    per_question = joined.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.covar_pop(x, F.col("_accuracy")).alias("_cov"),
        F.stddev_pop(x).alias("_sx"), F.stddev_pop("_accuracy").alias("_sy"))
    valid = (F.col("_sx") > 0) & (F.col("_sy") > 0)
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return per_question.select("question_id", "attempts", F.when(valid, r).alias("discrimination"))
