"""Grouping the spelling variants of words: each rare word beside the frequent word one letter away.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such words agree outside a short stretch that holds the
difference, so each word is filed under its letters before and after a stretch,
once for its first and once for its second half.  A file that is still large is
divided by halving its stretch; one letter is the shortest, and then a file
holds no more words than there are pairs of letters.

Within a file a bit-sliced index has, for every position and letter, the set of
words with that letter there, as the bits of one integer.  Reading a word letter
by letter, a few operations on those integers keep the sets of all words that
agree with it so far and of those that differ by one letter, the latter
compared at shifted positions after an inserted or deleted letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.tables import stored
from quizlake.operators.broadcast import bounded_broadcast

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 7
LEAST_COUNT = 2
# A word's form is used at least this many times as often.
FORM_FACTOR = 10
# Words compared at once; files with more are divided.
WORDS_PER_FILE = 1024
# Different words a task counts before it hands them on.
COUNTED_WORDS = 100_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FILE = ["short", "begin", "end", "before", "after"]


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` for every word of the whole texts that is long and frequent enough.

    Words are runs of Latin letters with A to Z in lower case; a null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:  # one text at a time becomes a Python string
                plain = (text.as_py() or "").encode("utf-8", "replace").translate(_LOWER).decode()
                counts.update([w for w in WORD.findall(plain) if len(w) >= least_letters])
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def near_words(words: Sequence[str], counts_as_short: Sequence[bool], last: bool) -> list[int]:
    """For each word, the set of words near it, as an integer with bit i for the i-th word.

    The words are stretches of one file: short ones of equal length and long
    ones with a letter more.  Pairs of two long words belong to another file, as
    do pairs that first differ behind the stretch, unless it is the ``last``.
    """
    with_letter: dict[tuple[int, str], int] = defaultdict(int)
    short = 0
    for i, word in enumerate(words):
        short |= counts_as_short[i] << i
        for place, letter in enumerate(word):
            with_letter[place, letter] |= 1 << i
    everything = (1 << len(words)) - 1
    found = []
    for word, is_short in zip(words, counts_as_short):
        equal, replaced, inserted, deleted = everything, 0, 0, 0
        for place, letter in enumerate(word):
            here = with_letter.get((place, letter), 0)
            differing = equal & ~here
            equal &= here
            if is_short:
                replaced = replaced & here | differing
                inserted = (inserted | differing) & with_letter.get((place + 1, letter), 0)
            else:
                deleted &= with_letter.get((place - 1, letter), 0)
                if last or place + 1 < len(word):
                    deleted |= differing
        if is_short:
            found.append(replaced & short | (inserted | (equal if last else 0)) & ~short)
        else:
            found.append(deleted & short)
    return found


def _filed(words: DataFrame, least_letters: int, per_file: int) -> DataFrame:
    """Every word once for each file it belongs to.

    ``short`` is the length of the file's shorter words, ``begin`` and ``end``
    bound the stretch in them, ``before`` and ``after`` are the letters around it.
    """
    def stretches(rows: DataFrame, middle: str) -> DataFrame:
        halves = F.array(F.struct(F.col("begin"), F.expr(middle).alias("end")), F.struct(F.expr(middle).alias("begin"), F.col("end")))
        cut = rows.select("word", "n", "short", F.explode(halves).alias("half")).select("word", "n", "short", "half.*")
        return cut.select("*", F.expr("left(word, begin)").alias("before"), F.expr("right(word, short - end)").alias("after"))

    lengths = F.filter(F.array(F.length("word") - 1, F.length("word")), lambda length: length >= least_letters)
    rows = stretches(words.select("word", "n", F.explode(lengths).alias("short")).withColumns({"begin": F.lit(0), "end": F.col("short")}),
                     "short div 2")
    settled = []
    while True:
        large = stored(rows.where("end - begin > 1").groupBy(*_FILE).count().where(F.col("count") > per_file).drop("count"), "large-files")
        if large.isEmpty():
            return reduce(DataFrame.union, [*settled, rows])
        few = bounded_broadcast(large)
        settled.append(rows.join(few, _FILE, "left_anti").select(*rows.columns))
        rows = stretches(rows.join(few, _FILE, "left_semi").drop("before", "after"), "(begin + end) div 2")


def near_word_summary(words: DataFrame, least_letters: int = LEAST_LETTERS, per_file: int = WORDS_PER_FILE) -> DataFrame:
    """Of each word with near words: their number ``n_near`` and the most frequent, ``form`` with its ``form_n``.

    Among equally frequent ones the first in code-point order counts.  ``words``
    has each ``word`` once, of at least ``least_letters`` letters, with its count ``n``.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for short, begin, end, members in zip(batch["short"], batch["begin"], batch["end"], batch["members"]):
                # the most frequent word gets the lowest bit
                ranked = sorted((-m["n"], m["word"]) for m in members)
                inner = [w[begin:len(w) - short + end] for _, w in ranked]
                is_short = [len(w) == short for _, w in ranked]
                for (_, word), near in zip(ranked, near_words(inner, is_short, end == short)):
                    if near:
                        count, form = ranked[(near & -near).bit_length() - 1]
                        rows.append((word, near.bit_count(), -count, form))
            yield pd.DataFrame(rows, columns=["word", "n_near", "form_n", "form"])

    files = (_filed(words, least_letters, per_file).groupBy(*_FILE)
             .agg(F.collect_list(F.struct("word", "n")).alias("members")).where(F.size("members") > 1))
    near = files.select("short", "begin", "end", "members").mapInPandas(compare, "word string, n_near long, form_n long, form string")
    first = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form")))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.form").alias("form"), (-F.col("first.order")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "roots")
    while not steps.where("open").isEmpty():
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "roots")
    return steps.drop("open")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      factor: int = FORM_FACTOR, per_file: int = WORDS_PER_FILE) -> DataFrame:
    """Every word of the texts with its ``form``, the ``root`` its forms lead to, and its near words.

    ``form`` is the most frequent near word if it is used at least ``factor``
    times as often, else null; a word without a form is its own ``root``.
    ``n_near`` counts the near words.  Null and empty texts add no words, and
    an empty table has none.
    """
    words = stored(word_counts(docs, least_letters, least_count), "words")
    is_form = F.col("form_n") >= factor * F.col("n")
    found = stored(words.join(near_word_summary(words, least_letters, per_file), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
