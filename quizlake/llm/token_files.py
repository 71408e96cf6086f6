"""Binary token files in which every token can be read without decoding its neighbours.

Ids are stored as directly addressable codes.  The first level has the lowest
eight bits of every id and, in a bitmap, whether the id has more; the next level
has the next eight bits of just those ids, and so on.  A directory counts the
set bits before every 512th, so the place of an id on the next level takes one
entry of it and at most 64 bytes of the bitmap.

A file holds whole documents in order: their ids, where each begins, and the
levels.  Tasks write files under names of their own, and only files named in the
index count, so what a lost or repeated task leaves behind does no harm.
Folders may be anywhere pyarrow can write: local or mounted paths, object stores
and, with the Hadoop client installed on the workers, HDFS.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizlake.llm.bpe import chunks, packed_ids, read_definition
from quizlake.llm.packing import END_OF_DOCUMENT
from quizlake.llm.tables import read_corpus
from quizlake.session import new_work_folder

# A file is closed once it has this many tokens; it takes two to three bytes for each.
TOKENS_PER_FILE = 8_000_000
_FORMAT = b"TOKENS01"
_DIRECTORY_BITS = 512
_INDEX = "part int, number int, file string, documents long, tokens long"


def _bits_set(data: np.ndarray) -> int:
    return int(np.bitwise_count(data).sum())


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The levels of unsigned 32-bit ids: chunks, bitmap of ids that go on, and set bits before every 512th."""
    levels = []
    while len(ids) or not levels:
        goes_on = ids > 0xFF
        bitmap = np.packbits(goes_on, bitorder="little")
        padded = np.zeros(-(-len(ids) // _DIRECTORY_BITS) * _DIRECTORY_BITS // 8, dtype=np.uint8)
        padded[:len(bitmap)] = bitmap
        per_entry = np.bitwise_count(padded.reshape(-1, _DIRECTORY_BITS // 8)).sum(axis=1, dtype=np.int64)
        levels.append((ids.astype(np.uint8), bitmap, np.concatenate([[0], np.cumsum(per_entry)]).astype("<i8")))
        ids = ids[goes_on] >> 8
    return levels


def file_content(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A whole file: format, sizes, document ids (nulls come first), their beginnings, then the levels."""
    nulls = sum(i is None for i in doc_ids)
    levels = encode_levels(ids)
    head = [len(doc_ids), nulls, len(levels), *(len(level[0]) for level in levels)]
    parts = [_FORMAT, np.array(head, dtype="<i8"), np.array([i or 0 for i in doc_ids], dtype="<i8"),
             np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype("<i8"), *(array for level in levels for array in level)]
    return b"".join(part if isinstance(part, bytes) else part.tobytes() for part in parts)


class TokenFile:
    """One token file, opened through anything with ``read_at(size, offset)``; it reads only what is asked for."""

    def __init__(self, source):
        self.source = source
        if source.read_at(8, 0) != _FORMAT:
            raise ValueError("not a token file")
        documents, self.nulls, levels = self._numbers(8, 3).tolist()
        sizes = self._numbers(32, levels).tolist()
        at = 32 + 8 * levels
        self.doc_ids = self._numbers(at, documents)
        self.starts = self._numbers(at + 8 * documents, documents + 1)
        at += 8 * (2 * documents + 1)
        self.levels = []
        for size in sizes:
            bitmap, directory = at + size, at + size + -(-size // 8)
            self.levels.append((at, bitmap, directory))
            at = directory + 8 * (1 + -(-size // _DIRECTORY_BITS))

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self.source.read_at(8 * count, at), dtype="<i8")

    def _before(self, level: int, place: int) -> int:
        """How many ids before ``place`` go on to the next level."""
        _, bitmap, directory = self.levels[level]
        entry, rest = divmod(place, _DIRECTORY_BITS)
        count = int(self._numbers(directory + 8 * entry, 1)[0])
        if rest:
            bits = np.frombuffer(self.source.read_at(-(-rest // 8), bitmap + entry * _DIRECTORY_BITS // 8), dtype=np.uint8)
            count += _bits_set(bits) - (int(bits[-1]) >> (rest - 1) % 8 + 1).bit_count()
        return count

    def token(self, place: int) -> int:
        """The id at a place of the file."""
        value = 0
        for level, (chunk, bitmap, _) in enumerate(self.levels):
            value |= self.source.read_at(1, chunk + place)[0] << 8 * level
            if not self.source.read_at(1, bitmap + place // 8)[0] >> place % 8 & 1:
                break
            place = self._before(level, place)
        return value

    def tokens(self, begin: int, end: int, level: int = 0) -> np.ndarray:
        """The ids from ``begin`` up to ``end``, which are neighbours on every level."""
        chunk, bitmap, _ = self.levels[level]
        ids = np.frombuffer(self.source.read_at(end - begin, chunk + begin), dtype=np.uint8).astype("<u4")
        if end > begin and level + 1 < len(self.levels):
            first = begin // 8
            bits = np.frombuffer(self.source.read_at(-(-end // 8) - first, bitmap + first), dtype=np.uint8)
            goes_on = np.unpackbits(bits, bitorder="little")[begin - 8 * first:end - 8 * first].astype(bool)
            count = int(goes_on.sum())
            if count:
                there = self._before(level, begin)
                ids[goes_on] |= self.tokens(there, there + count, level + 1) << np.uint32(8)
        return ids

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, its place in the file and its tokens."""
        bounds = self.starts.tolist()
        for i, doc_id in enumerate(self.doc_ids.tolist()):
            yield None if i < self.nulls else doc_id, bounds[i], self.tokens(bounds[i], bounds[i + 1])


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, per_file: int = TOKENS_PER_FILE) -> DataFrame:
    """Write the ids of all whole texts to files in ``folder``, ordered by ``doc_id``, and return the index stored beside them.

    Every document ends with one end-of-document id, so null and empty texts
    have one token.  Null ids come first; rows that share an id are ordered by a
    hash of their text.  The index has a row per file, with the place of its
    first token among all; an empty table gives an empty index.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    system, path = _file_system(folder)
    system.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = packed_ids(definition.value)
        system, path = _file_system(folder)
        part, number, tokens = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, parts = [], [], []

        def close() -> pa.RecordBatch:
            nonlocal number, tokens
            name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{path}/{name}") as file:
                file.write(file_content(doc_ids, lengths, np.frombuffer(b"".join(parts), dtype="<u4")))
            row = {"part": part, "number": number, "file": name, "documents": len(doc_ids), "tokens": tokens}
            for kept in (doc_ids, lengths, parts):
                kept.clear()
            number, tokens = number + 1, 0
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()),
                                                                ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = b"".join(map(ids_of.__getitem__, chunks(text.as_py()))) + end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                tokens += lengths[-1]
                if tokens >= per_file:
                    yield close()
        if doc_ids:
            yield close()

    order = ["doc_id", "_tie"]
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_tie"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    ordered.mapInArrow(write, _INDEX).write.mode("overwrite").parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``documents``, ``tokens`` and ``first_token`` of every token file, which are few beside the documents."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(_INDEX).parquet(f"{folder}/index").select(
        "file", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).cast("long").alias("first_token"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` among all tokens, ``n_tokens`` and the checksum of its ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _file_system(folder)
        for batch in batches:
            for name, first in zip(batch["file"], batch["first_token"]):
                with system.open_input_file(f"{path}/{name}") as file:
                    content = TokenFile(pa.BufferReader(file.read()))
                rows = [(doc_id, first + start, len(ids), zlib.crc32(ids)) for doc_id, start, ids in content.documents()]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    index = read_index(spark, folder).select("file", "first_token")
    return index.repartition(max(1, index.count())).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read them back: place, length and checksum of each."""
    files = new_work_folder(spark, "token-files")
    write_token_files(read_corpus(spark, folder), files)
    return read_token_files(spark, files)
