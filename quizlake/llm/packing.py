"""Packing documents into training sequences of fixed length by best-fit decreasing with certified bin counts.

Documents become token pieces of at most one sequence; only longer documents
are cut.  Pieces are dealt over partitions, and each partition packs its own by
best-fit decreasing.  Dual feasible functions give a lower bound on the number
of sequences those pieces need: a partition that meets its bound is certified
and final.  The others give up their emptiest sequences; the documents freed
that way are exchanged, dealt over fewer partitions and packed again, until
every partition is certified or one is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.bpe import chunks, packed_ids, read_definition
from quizlake.llm.tables import read_corpus, stored

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Pieces one task packs at a time, and the share of its sequences an uncertified partition gives up.
PIECES_PER_PARTITION = 16_384
EXCHANGED_SHARE = 0.125

_PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document: its place in the document, length and checksum of its ids.

    Every document ends with one end-of-document id, so null and empty texts
    are one piece of length 1.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = packed_ids(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids = b"".join(map(ids_of.__getitem__, chunks(text))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(measure, _PIECE_COLUMNS)


def sequences_needed(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    Each dual feasible function maps lengths so that pieces which fit one
    sequence still do; the mapped total over the capacity is then a bound.  The
    first family rounds pieces over ``capacity - a`` up to a full sequence and
    drops those under ``a``; the second rounds lengths down to multiples of
    ``capacity / k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1].astype(np.int64)
    sizes = np.arange(capacity + 1, dtype=np.int64)
    below = np.concatenate([[0], np.cumsum(counts)])  # below[s]: pieces shorter than s
    tokens_below = np.concatenate([[0], np.cumsum(counts * sizes)])
    a = np.arange(0, capacity // 2 + 1)
    large = below[-1] - below[capacity - a + 1]
    middle = tokens_below[capacity - a + 1] - tokens_below[a]
    best = int(-(-(large * capacity + middle).max() // capacity))
    for k in range(2, 21):
        exact = sizes * (k + 1) % capacity == 0
        mapped = np.where(exact, sizes * k, sizes * (k + 1) // capacity * capacity)  # in units of 1 / k
        best = max(best, int(-(-(mapped * counts).sum() // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence number and offset of each piece, and the free space left in each sequence."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free: list[int] = []
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while some sequence has exactly s tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = open_at[space].pop()
            if not open_at[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = chosen, capacity - space
        free[chosen] = left = space - length
        if left:
            open_at[left].append(chosen)
            spaces |= 1 << left
    return sequence, offset, free


def _partition_packer(turn: int, last: bool, capacity: int):
    """The function that packs one partition's pieces; unless ``last``, an uncertified one gives up sequences."""

    def pack_partition(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        certified = len(free) <= sequences_needed(lengths, capacity)
        given_up = np.zeros(len(free), dtype=bool)
        if not certified and not last:
            given_up[np.argsort(-np.array(free), kind="stable")[:max(1, int(len(free) * EXCHANGED_SHARE))]] = True
        return rows.drop(columns="part").assign(
            sequence_id=(turn << 56) + (int(key[0]) << 28) + sequence, offset=offset,
            certified=certified, exchanged=given_up[sequence])

    return pack_partition


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``certified`` to pieces with a ``length`` of 1 to ``capacity``.

    ``certified`` says that the piece's partition used no more sequences than
    the lower bound of its lengths.  Ties between equal lengths fall to the
    stored order; an empty table gives an empty result.
    """
    columns = pieces.columns
    pool = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    schema = pool.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"),
                               "certified": F.lit(True), "exchanged": F.lit(True)}).schema
    settled = []
    turn, count = 0, pool.count()
    while True:
        parts = max(1, -(-count // per_partition))
        last = parts == 1

        dealt = pool.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
        packed = stored(dealt.groupBy("part").applyInPandas(_partition_packer(turn, last, capacity), schema), "packed")
        settled.append(packed.where("not exchanged"))
        pool = packed.where("exchanged").select(*columns, "row")
        count = 0 if last else pool.count()
        turn += 1
        if not count:
            return reduce(DataFrame.union, settled).select(*columns, "sequence_id", "offset", "certified")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with the training sequence and offset they were packed at."""
    return pack(token_pieces(read_corpus(spark, folder)))
