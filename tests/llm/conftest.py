"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed: int, words: int, vocabulary: int = 400) -> str:
    """Repeatable prose of invented words."""
    draw = random.Random(seed)
    parts = ["ba", "ke", "li", "mo", "nu", "ra", "si", "to", "vé", "zo"]
    known = ["".join(random.Random(i).choices(parts, k=random.Random(i).randint(1, 4))) for i in range(vocabulary)]
    return " ".join(draw.choice(known) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with null, empty, blank, very long, equal and repeated rows, and columns named like internal ones."""
    long_text = made_up_text(1, 30_000)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, long_text), (5, made_up_text(2, 80)), (6, made_up_text(2, 80)),
            (6, made_up_text(2, 80)), (7, "one two three"), (8, "one  two\tthree"), (None, "one two three"), (9, "1234 !!")]
    return spark.createDataFrame([(i, t, None if i == 5 else "en", "s", len(t or ""), 0, "x", 1) for i, t in rows],
                                 DOCUMENTS + ", row long, component string, `first` int")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture()
def stored_table(spark, tmp_path):
    """Write a table so that its rows come in the same order each time."""
    def write(df, name="table"):
        path = str(tmp_path / name)
        df.write.parquet(path)
        return spark.read.parquet(path)
    return write
