"""Packing: every piece placed once, sequences gapless, bounds valid."""

from __future__ import annotations

import itertools

import numpy as np
from tokenizers import Tokenizer

from quizlake.llm import bpe, packing


def _placed(packed, capacity):
    rows = packed.orderBy("sequence_id", "offset").collect()
    for _, group in itertools.groupby(rows, key=lambda r: r["sequence_id"]):
        end = 0
        for row in group:
            assert row["offset"] == end
            end += row["length"]
        assert end <= capacity
    return rows


def test_whole_documents_are_packed(odd_documents, no_documents):
    rows = _placed(packing.pack(packing.token_pieces(odd_documents)), packing.SEQUENCE_TOKENS)
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    for doc in odd_documents.where("doc_id in (1, 4, 5)").collect():
        length = len(tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids) + 1
        pieces = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == doc["doc_id"])
        assert pieces == [(at, min(4096, length - at)) for at in range(0, length, 4096)]
    assert len([r for r in rows if r["doc_id"] == 6]) == 2  # the repeated row is packed too
    assert packing.pack(packing.token_pieces(no_documents)).count() == 0


def test_partitions_exchange_until_few_sequences_are_left(spark):
    lengths = np.random.default_rng(3).integers(1, 60, 4_000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id long, length long")
    rows = _placed(packing.pack(pieces, capacity=100, per_partition=300), 100)
    assert sorted(r["id"] for r in rows) == list(range(4_000))
    used = len({r["sequence_id"] for r in rows})
    assert packing.sequences_needed(lengths, 100) <= used <= 1.02 * packing.sequences_needed(lengths, 100)


def test_bound_never_exceeds_the_best_packing():
    draw = np.random.default_rng(5)
    for _ in range(300):
        lengths = draw.integers(1, 13, draw.integers(1, 7))
        best = min(len({*groups}) for groups in itertools.product(range(len(lengths)), repeat=len(lengths))
                   if all(sum(n for n, g in zip(lengths, groups) if g == k) <= 12 for k in set(groups)))
        assert packing.sequences_needed(lengths, 12) <= best <= len(packing.best_fit_decreasing(lengths, 12)[2])
