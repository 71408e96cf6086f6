"""Exact and near duplicates against brute force over plain Python sets."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from quizlake.llm import exact_dedup, near_dedup
from quizlake.llm.components import connected_components
from tests.llm.conftest import made_up_text

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def test_exact_copies(spark, odd_documents, no_documents, stored_table):
    docs = stored_table(odd_documents.repartition(5))
    groups: dict[str, list] = {}
    for row in docs.collect():
        groups.setdefault(SPACE.sub(" ", row["text"] or ""), []).append(row["doc_id"])
    expected = sorted(((i, min(x for x in ids if x is not None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                       for text, ids in groups.items() for i in ids), key=repr)
    found = exact_dedup.duplicate_groups(docs).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=repr) == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.duplicate_groups(no_documents).count() == 0


def test_runs_merge_over_several_rounds(spark, stored_table, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MERGED_RUNS", 2)
    monkeypatch.setattr(exact_dedup, "PIECE_TEXTS", 3)
    draw = random.Random(5)
    rows = [(i, f"text {min(draw.randrange(90), draw.randrange(90))}") for i in range(700)]
    docs = stored_table(spark.createDataFrame(rows, "doc_id long, text string").repartition(11))
    monkeypatch.setattr(exact_dedup, "digests", lambda docs, keep, original=exact_dedup.digests: original(docs, keep).withColumn(
        "run", F.col("member.doc_id").cast("int") % 11))  # small files share a split, so the runs are dealt by hand
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    found = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert found == {(i, min(ids), len(ids)) for ids in groups.values() for i in ids}


def _shingles(text):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def _expected(rows):
    sets = [_shingles(r["text"]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    smallest = {r: min((rows[k]["doc_id"] for k, q in enumerate(root) if q == r and rows[k]["doc_id"] is not None), default=None)
                for r in set(root)}
    return sorted(((row["doc_id"], len(s), smallest[r]) for row, s, r in zip(rows, sets, root)), key=repr)


def _edited(text, changes, seed):
    words, draw = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


def test_near_copies(spark, odd_documents, no_documents, stored_table, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 20)  # large groups are compared block by block
    rows = [(1_000 * g + k, _edited(made_up_text(g, 120 + g), k % 9, k)) for g in range(1, 8) for k in range(4 * g)]
    rows += [(90_000 + k, _edited(made_up_text(99, 300), k % 12, k)) for k in range(70)]
    docs = stored_table(spark.createDataFrame(rows, "doc_id long, text string").union(odd_documents.select("doc_id", "text")))
    found = near_dedup.near_duplicates(docs)
    expected = _expected(docs.collect())
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()), key=repr) == expected
    assert near_dedup.near_duplicates(no_documents).count() == 0
    odd = stored_table(odd_documents, "odd")
    left = near_dedup.without_near_copies(odd)
    assert left.columns == odd.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 3, 4, 5, 7, 9]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
