"""The backtracking encoder against the tokenizers library."""

from __future__ import annotations

import hashlib

import pytest
from tokenizers import Tokenizer

from quizlake.llm import bpe
from quizlake.llm.tables import read_corpus

TEXTS = ["", " ", "it's they'll 1234 ...!!", "a<|startoftext|>B c<|endoftext|>", "ΑΣ ΟΔΥΣΣΕΥΣ", "x\x1cy \x1d z\x85w\xa0v",
         "İstanbul étude", "日本語 テスト 😀👍🏽", "a\x00b", "aaaaaaaaaaaaaaaaaaaa bbbbbbb", "<|endoftext|", "'s't", "K Å ſ"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def test_ids_and_decoding_equal_the_library(spark, small, library):
    texts = TEXTS + [r["text"] for r in read_corpus(spark, small).where("doc_id % 3 = 0").select("text").collect()]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(docs)).orderBy("doc_id").collect()
    for row, expected in zip(rows, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert row["ids"] == expected.ids, row["text"][:80]
        assert row["decoded"] == library.decode(expected.ids, skip_special_tokens=False)


def test_every_token_encodes_to_itself_or_as_the_library_does(library):
    vocabulary = bpe.Vocabulary(bpe.read_definition())
    words = [w for w in (library.decode([i]).removesuffix(bpe.WORD_END) for i in range(512, 49_000, 7)) if w.isascii() and w]
    for word, expected in zip(words, library.encode_batch(words, add_special_tokens=False), strict=True):
        assert list(vocabulary.encode_chunk(word)) == expected.ids


def test_digests_of_odd_rows(odd_documents, no_documents, library):
    rows = {(r["doc_id"], r["n_tokens"]): r for r in bpe.round_trip_digests(odd_documents).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    for i in (1, 2, 3):
        assert rows[i, 0]["ids_sha256"] == rows[i, 0]["decoded_sha256"] == empty
    ids = library.encode("one two three", add_special_tokens=False).ids
    assert rows[None, len(ids)]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert bpe.round_trip_digests(no_documents).count() == 0
