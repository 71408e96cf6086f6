"""Column helpers against plain Python: half-up ratios, percentages and tag tokens."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from quizlake.functions.expressions import half_up_div, percent, ratio_or_zero, round_ratio
from quizlake.functions.tags import distinct_topic_tags, tag_array

PAIRS = [(0, 1), (1, 2), (3, 2), (5, 2), (-1, 2), (-3, 2), (-5, 4), (7, 3), (-7, 3), (2, 4), (1, 3), (10**12 + 1, 2),
         (5, 0), (None, 3), (4, None), (9 * 10**16 + 7, 14), (2**60 + 1, 2), (9 * 10**16 + 1, 10**7 - 1)]


def test_half_up_div_matches_decimal(spark):
    df = spark.createDataFrame(PAIRS, "num long, den long")
    got = [r[0] for r in df.select(half_up_div("num", "den")).collect()]
    want = [None if n is None or d is None or d == 0
            else int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for n, d in PAIRS]
    assert got == want


def test_round_ratio_gives_two_decimals(spark):
    rows = [(1767, 100), (17675, 1000), (-17675, 1000), (2, 3)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r[0] for r in df.select(round_ratio(F.col("num") * 100, F.col("den"))).collect()]
    assert got == [17.67, 17.68, -17.68, 0.67]


def test_percent_and_ratio_guard_zero(spark):
    df = spark.createDataFrame([(1, 4), (0, 0)], "part long, total long")
    rows = df.select(percent("part", "total").alias("p"), ratio_or_zero("part", "total").alias("r")).collect()
    assert (rows[0].p, rows[0].r) == (25.0, 0.25)
    assert (rows[1].p, rows[1].r) == (None, 0.0)


def test_tag_tokens_keep_everything_as_written(spark):
    tags = ["1;2", "3;3", "1; 2", "5;", "", "-1", None]
    df = spark.createDataFrame([(t,) for t in tags], "tags string")
    got = [(r[0], r[1]) for r in df.select(tag_array("tags"), distinct_topic_tags("tags")).collect()]
    assert got == [(["1", "2"], ["1", "2"]), (["3", "3"], ["3"]), (["1", " 2"], ["1", " 2"]), (["5", ""], ["5"]),
                   ([""], []), (["-1"], ["-1"]), (None, None)]
