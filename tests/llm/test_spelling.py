"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quizlake.llm.spelling import spelling_variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_comparison(texts: list[str | None], least_letters: int) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= 2}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def check(spark, texts: list[str | None], least_letters: int, per_file: int) -> set[tuple]:
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    result = spelling_variants(docs, least_letters, per_file=per_file)
    assert result.columns == COLUMNS
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == variants_by_comparison(texts, least_letters)
    return set(rows)


@pytest.mark.parametrize("per_file", [2, 1024])  # files of two words are divided down to single letters
def test_short_words_of_few_letters_are_all_compared(spark, per_file):
    draw = random.Random(5)
    words = ["".join(draw.choices("abÉé", k=draw.randint(3, 7))) for _ in range(160)]
    check(spark, [" ".join(words * 2), None, "", "12 !?"], 3, per_file)


def test_forms_lead_to_the_root(spark):
    # made-up misspellings: each rarer word has one letter more changed
    words = {"believing": 1000, "beleiving": 2, "believin": 90, "believn": 8, "unrelated": 5, "believign": 3, "Believing": 1}
    rows = check(spark, [" ".join([w] * n) for w, n in words.items()], 7, 1024)
    assert ("believn", "believin", "believing", 8, 1, 90) in rows


def test_odd_documents_and_none(spark, odd_documents, no_documents):
    texts = [r.text for r in odd_documents.collect()]
    assert {tuple(r) for r in spelling_variants(odd_documents, 4).collect()} == variants_by_comparison(texts, 4)
    assert spelling_variants(no_documents).collect() == []
