"""Quality filter for documents: fixed rules on words, then robust multivariate outliers.

Each text gives a vector of transformed statistics.  Per language and source,
the minimum covariance determinant estimate finds the centre and spread of the
half of the documents that lie closest together, so junk cannot shift them.
Documents at a large Mahalanobis distance from that centre are rejected.

Everything is built from column expressions and aggregates: concentration
steps are grouped sums over a small table of vectors, and the covariance
matrices are factorised by expressions on one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.tables import ROW, WHITE_SPACE, read_corpus, stored, with_row, without_rows

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CONCENTRATION_STEPS = 4
# Documents with which the estimate of a language and source counts as much as that of its language, which in turn is
# weighed against that of all documents in the same way.
EVEN_GROUP = 200
# Squared distance above which a document is an outlier, where half of the documents lie within 5.35
# (the median of a chi-squared variable with six degrees of freedom).
CUTOFF = 125.0
_MEDIAN_DISTANCE = 5.35
# Groups up to which their estimates (a few hundred bytes each) are sent to every task.
MAX_BROADCAST_GROUPS = 50_000


def _features() -> list[Column]:
    """The vector of a text, each entry divided by a spread that is harmless in clean text."""
    letters, words, lines = (F.col(c) + 1 for c in ("word_chars", "n_words", "n_lines"))
    return [F.log1p(100 * F.col("n_symbols") / letters) / 0.5, F.log(letters / words) / 0.05, F.col("n_dup_lines") / lines / 0.1,
            F.col("n_repeat_words") / words / 0.1, F.log1p(100 * F.col("n_capitals") / letters) / 0.3, F.log(words / lines) / 0.5]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word statistics of every whole text, beside its ``row`` number, ``doc_id``, ``lang`` and ``source``.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once in the text, the first occurrence included.  A null text has
    no words and zeros throughout.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    plain = with_row(docs).select(F.col(ROW).alias("row"), "doc_id", "lang", "source", text.alias("text"), words.alias("words"))
    windows = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = plain.withColumn("windows", windows)
    # most texts repeat nothing; only the others are sorted to bring equal windows together
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.transform("ordered", lambda w, at: F.when(
        (w["h"] == F.get("ordered", at + 1)["h"]) | (at > 0) & (w["h"] == F.get("ordered", at - 1)["h"]), w["i"]))
    # each repeated window adds the words that the one before it does not cover
    covered = F.aggregate(F.sort_array(F.filter(repeated, lambda i: i.isNotNull())),
                          F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    filled_lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    lined = ordered.withColumn("lines", filled_lines)

    def occurrences(characters: str) -> Column:
        return F.length("text") - F.length(F.translate("text", characters, ""))

    return lined.select(
        "row", "doc_id", "lang", "source", *[value.cast("long").alias(name) for name, value in {
            "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": occurrences(SYMBOLS),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": F.coalesce(covered, F.lit(0)),
            "n_capitals": occurrences("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "n_lines": F.size("lines")}.items()])


def _estimate(vectors: DataFrame, n: int) -> DataFrame:
    """Per ``group``: its centre ``m0..`` and the inverse ``w`` of its covariance's Cholesky factor.

    The identity is added to the covariance, so a statistic that never varies
    does no harm.
    """
    x = [F.col("x")[i] for i in range(n)]
    fit = vectors.groupBy("group").agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in range(n)],
        *[F.avg(x[i] * x[j]).alias(f"s{i}{j}") for i in range(n) for j in range(i + 1)])
    fit = fit.select("group", *[f"m{i}" for i in range(n)], *[
        (F.col(f"s{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") + (1.0 if i == j else 0.0)).alias(f"s{i}{j}")
        for i in range(n) for j in range(i + 1)])
    zero = F.lit(0.0)
    for j in range(n):  # column j of the factor, from the columns before it
        pivot = F.sqrt(F.col(f"s{j}{j}") - sum((F.col(f"l{j}{k}") ** 2 for k in range(j)), zero))
        fit = fit.withColumn(f"l{j}{j}", pivot)
        fit = fit.withColumns({f"l{i}{j}": (F.col(f"s{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), zero))
                               / F.col(f"l{j}{j}") for i in range(j + 1, n)})
    for i in range(n):  # row i of the inverse, from the rows before it
        fit = fit.withColumns({f"w{i}{j}": F.when(F.lit(i == j), 1 / F.col(f"l{i}{i}")).otherwise(
            -sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), zero) / F.col(f"l{i}{i}")) for j in range(i + 1)})
    return fit.select("group", *[f"m{i}" for i in range(n)], *[f"w{i}{j}" for i in range(n) for j in range(i + 1)])


def _distance(n: int) -> Column:
    """Squared Mahalanobis distance of ``x`` under the estimate joined to it."""
    return sum((sum((F.col(f"w{i}{j}") * (F.col("x")[j] - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)) ** 2 for i in range(n)), F.lit(0.0))


def outlier_distances(vectors: DataFrame, n: int) -> DataFrame:
    """``distance`` of every row of ``group``, ``level``, ``row``, ``x``, scaled so that half of each group lies within 5.35.

    The first half of a group is the one closest to its medians; each
    concentration step then re-estimates centre and covariance from the half
    that is closest under the last estimate.
    """
    x = [F.col("x")[i] for i in range(n)]
    few = vectors.select("group").distinct().count() <= MAX_BROADCAST_GROUPS

    def per_group(estimates: DataFrame) -> DataFrame:
        return F.broadcast(estimates) if few else estimates

    medians = vectors.groupBy("group").agg(*[F.percentile_approx(x[i], 0.5, 1_000).alias(f"m{i}") for i in range(n)])
    measured = vectors.join(per_group(medians), "group").withColumn(
        "distance", sum(((x[i] - F.col(f"m{i}")) ** 2 for i in range(n)), F.lit(0.0)))
    for step in range(CONCENTRATION_STEPS + 1):
        half = measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1_000).alias("half"))
        if step == CONCENTRATION_STEPS:
            scale = F.lit(_MEDIAN_DISTANCE) / F.greatest("half", F.lit(1.0))
            return measured.join(per_group(half), "group").select("group", "row", "level", (F.col("distance") * scale).alias("distance"))
        closest = measured.join(per_group(half), "group").where("distance <= half").select("group", "x")
        estimate = stored(_estimate(closest, n), "estimate")
        measured = vectors.join(per_group(estimate), "group").select("group", "row", "level", "x", _distance(n).alias("distance"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Word statistics of every document row with ``base_failed``, ``kept`` and, where measured, ``distance``.

    A document fails the base rules with fewer than 50 words or when over half
    of its words lie in repeated three-word windows; null and empty texts
    therefore fail.  The others are kept unless they are outliers: their distances
    among their language and source, their language and all documents are
    averaged, and the more documents a group has, the more its own counts.  Null
    languages and sources form groups of their own.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    statistics = stored(text_statistics(docs).withColumn("base_failed", failed), "statistics")
    features = _features()
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.xxhash64(
        F.lit(level), *[part for key in keys for part in (F.col(key).isNull(), F.col(key))]).alias("group"))
        for level, keys in enumerate((("lang", "source"), ("lang",), ()))])
    vectors = stored(statistics.where("not base_failed").select("row", F.array(*features).alias("x"), F.explode(levels).alias("of"))
                     .select("row", "x", "of.level", "of.group"), "vectors")
    sizes = vectors.groupBy("group").count()
    sizes = F.broadcast(sizes) if sizes.count() <= MAX_BROADCAST_GROUPS else sizes
    measured = outlier_distances(vectors, len(features)).join(sizes, "group")
    per_level = measured.groupBy("row").agg(*[F.max(F.when(F.col("level") == level, F.col(value))).alias(f"{value}{level}")
                                              for level in range(3) for value in ("distance", "count")])
    distance = F.col("distance2")
    for level in (1, 0):
        share = F.col(f"count{level}") / (F.col(f"count{level}") + EVEN_GROUP)
        distance = share * F.col(f"distance{level}") + (1 - share) * distance
    weighed = per_level.select("row", distance.alias("distance"))
    return statistics.join(weighed, "row", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    return quality_verdicts(read_corpus(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def without_junk(docs: DataFrame) -> DataFrame:
    """The documents that pass, columns as given; ``docs`` must give its rows in the same order each time."""
    return without_rows(docs, quality_verdicts(docs).where("not kept").select(F.col("row").alias(ROW)))
