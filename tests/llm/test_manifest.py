"""The Merkle manifest against trees built node by node."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quizlake.llm import manifest
from quizlake.llm.manifest import FIELDS, row_digest, verified_documents, with_proofs


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_and_siblings(leaves: list[str]) -> tuple[str, list[str]]:
    """The root and, for every leaf, its siblings' digests from the leaf up."""
    siblings, places = [""] * len(leaves), list(range(len(leaves)))
    while len(leaves) > 1:
        siblings = [s + (leaves[p ^ 1] if p ^ 1 < len(leaves) else "") for s, p in zip(siblings, places)]
        places = [p // 2 for p in places]
        leaves = [digest(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], siblings


def expected(rows) -> list[tuple]:
    """(doc_id, leaf, subroot, root, digest of the proof) of every document."""
    groups = defaultdict(list)
    for row in rows:
        groups[row.lang].append((row.doc_id is not None, row.doc_id or 0,
                                 digest(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS]), row.doc_id))
    ordered = [sorted(groups[lang], key=lambda g: g[:3]) for lang in sorted(groups, key=lambda x: (x is not None, (x or "").encode()))]
    trees = [root_and_siblings([leaf for *_, leaf, _ in group]) for group in ordered]
    root, above = root_and_siblings([subroot for subroot, _ in trees])
    return [(doc_id, leaf, subroot, root, digest(below, upper)) for group, (subroot, siblings), upper in zip(ordered, trees, above)
            for (*_, leaf, doc_id), below in zip(group, siblings)]


@pytest.mark.parametrize("levels", [1, 2, 12])  # low records make trees of many records from few rows
def test_trees_of_every_size(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "RECORD_LEVELS", levels)
    monkeypatch.setattr(manifest, "RECORD_WIDTH", 2 ** levels)
    sizes = {None: 1, "de": 2, "en": 21, "es": 5, "é": 3}
    docs = spark.createDataFrame([(100 * k + i, f"text {i}", lang, None if i == 1 else "s", i) for k, (lang, n) in enumerate(sizes.items())
                                  for i in range(n)], "doc_id long, text string, lang string, source string, n_chars long")
    result = verified_documents(docs).collect()
    assert sorted(tuple(r)[:5] for r in result) == sorted(expected(docs.collect()))
    assert all(r.verified and r.folded_root == r.root for r in result)


def test_odd_documents(odd_documents):
    result = verified_documents(odd_documents)
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(repr, (tuple(r)[:5] for r in result.collect()))) == sorted(map(repr, expected(odd_documents.collect())))


def test_only_changed_rows_fail(odd_documents):
    changed = odd_documents.withColumn("arrived", F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text")))
    result = verified_documents(changed, {"text": "arrived"}).collect()
    assert [r.doc_id for r in result if not r.verified] == [7]


def test_rows_of_any_table_can_be_proven(spark):
    rows = spark.createDataFrame([(i, "all") for i in range(6)], "id long, kind string").withColumn("leaf", row_digest("id"))
    proven = with_proofs(rows, "kind", ["id"])
    assert proven.where(manifest.folded("leaf") == F.col("root")).count() == 6


def test_no_documents(no_documents):
    assert verified_documents(no_documents).collect() == []
