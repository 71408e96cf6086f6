"""Column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_correct(answer: str | Column = "user_answer", key: str | Column = "correct_answer") -> Column:
    """1 when the answer equals the key exactly (case-sensitive), else 0; never NULL.

    A NULL answer or key scores 0.
    """
    answer = F.col(answer) if isinstance(answer, str) else answer
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce((answer == key).cast("int"), F.lit(0))


def is_wrong(answer: str | Column = "user_answer", key: str | Column = "correct_answer") -> Column:
    """True when both answers are present and differ; NULL answers are never wrong."""
    answer = F.col(answer) if isinstance(answer, str) else answer
    key = F.col(key) if isinstance(key, str) else key
    return answer.isNotNull() & key.isNotNull() & (answer != key)


def to_seconds(ms: str | Column) -> Column:
    """Milliseconds to fractional seconds."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return ms / F.lit(1000)


def percent(part: str | Column, total: str | Column) -> Column:
    """100 x part / total as a double; NULL when the total is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(part * F.lit(100.0), total)


def ratio_or_zero(part: str | Column, total: str | Column) -> Column:
    """part / total as a fraction, 0.0 when the total is 0."""
    part = F.col(part) if isinstance(part, str) else part
    total = F.col(total) if isinstance(total, str) else total
    return F.coalesce(F.try_divide(part.cast("double"), total), F.lit(0.0))


def mean_seconds(total_ms: str | Column, timed: str | Column) -> Column:
    """Mean time in seconds from a millisecond sum and the count of known times; NULL if none."""
    total_ms = F.col(total_ms) if isinstance(total_ms, str) else total_ms
    timed = F.col(timed) if isinstance(timed, str) else timed
    return F.when(timed > 0, total_ms / timed / F.lit(1000))


def half_up_div(num: str | Column, den: str | Column) -> Column:
    """Integer ``num / den`` rounded half away from zero, exactly; NULL when den is 0.

    For a >= 0 and b > 0, half-up a / b is (2a + b) DIV 2b; a negative numerator
    is rounded by magnitude and its sign restored.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    twice_den = den.cast("long") * 2
    magnitude = F.abs(num).cast("long") * 2 + den
    rounded = F.call_function("div", magnitude, F.nullif(twice_den, F.lit(0).cast("long")))
    return F.when(den > 0, F.when(num < 0, -rounded).otherwise(rounded))


def hundredths_to_double(hundredths: str | Column) -> Column:
    """An integer count of hundredths as the nearest double with two decimals."""
    hundredths = F.col(hundredths) if isinstance(hundredths, str) else hundredths
    return hundredths / F.lit(100.0)


def round_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half-up to two decimals, computed on exact integers."""
    return hundredths_to_double(half_up_div(num, den))


def display_round(x: str | Column) -> Column:
    """Two-decimal rounding as shown to a student.

    Rounds the exact binary value of the double to the nearest two-decimal
    number, ties to the even digit (the rule of Python's ``round(x, 2)``).
    ``format_number`` formats the exact value with half-even rounding.
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.call_function("format_number", x, F.lit("0.00")).cast("double")
