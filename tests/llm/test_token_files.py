"""Token files: exact round trips of documents and of single tokens."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quizlake.llm.bpe import default_tokenizer_path
from quizlake.llm.token_files import TokenFile, file_content, read_index, read_token_files, write_token_files

COLUMNS = ["doc_id", "start", "n_tokens", "ids_crc32"]


@pytest.mark.parametrize("most", [1, 256, 70_000, 2**32])
def test_every_token_can_be_read_alone(most):
    ids = np.random.default_rng(3).integers(0, most, 3000).astype("<u4")
    file = TokenFile(pa.BufferReader(file_content([None, 5, 9], [700, 0, 2300], ids)))
    assert [file.token(i) for i in range(len(ids))] == ids.tolist()
    assert all(np.array_equal(file.tokens(a, b), ids[a:b]) for a, b in [(0, 0), (0, 3000), (511, 513), (1023, 2999), (3000, 3000)])
    assert [(i, at, found.tolist()) for i, at, found in file.documents()] == [
        (None, 0, ids[:700].tolist()), (5, 700, []), (9, 700, ids[700:].tolist())]


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(b"PAR1" * 10))


def expected(docs) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.no_truncation()
    rows, start = [], 0
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        rows.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return rows


@pytest.mark.parametrize("per_file", [50, 10_000_000])
def test_odd_documents_come_back_in_order(spark, odd_documents, tmp_path, per_file):
    index = write_token_files(odd_documents, str(tmp_path / "files"), per_file=per_file)
    assert index.agg({"documents": "sum"}).first()[0] == odd_documents.count()
    result = read_token_files(spark, str(tmp_path / "files"))
    assert result.columns == COLUMNS
    assert sorted(map(tuple, result.collect()), key=lambda r: r[1]) == expected(odd_documents)


def test_files_outside_the_index_do_not_count(spark, odd_documents, tmp_path):
    folder = str(tmp_path / "files")
    write_token_files(odd_documents, folder)
    (tmp_path / "files" / "left-behind.tokens").write_bytes(b"unfinished")
    assert read_token_files(spark, f"file://{folder}").count() == odd_documents.count()


def test_no_documents(spark, no_documents, tmp_path):
    write_token_files(no_documents, str(tmp_path / "files"))
    assert read_index(spark, str(tmp_path / "files")).count() == 0
    assert read_token_files(spark, str(tmp_path / "files")).collect() == []
