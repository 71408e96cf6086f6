"""Exact byte-pair encoding and decoding of whole texts by backtracking over longest matches.

The encoder never replays merges.  An Aho-Corasick automaton finds the longest
vocabulary token starting at every position of a word; tokens are taken
greedily, each checked against its left neighbour: two tokens are compatible
when no merge across their border would have come before the merges that made
them.  An incompatible token is shortened to its longest proper prefix token,
and a position without any continuation is marked and never entered again, so
the work per word stays linear.  The result equals that of replaying merges by
rank.  Decoding slices token strings out of one buffer by an offset table.

Words repeat, so each worker process keeps the encodings of the words it met
first (a bounded number; the rest are encoded each time).
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.tables import read_corpus

WORD_END = "</w>"
# Stands for WORD_END inside a word; words are matched as Latin-1 views of their UTF-8 bytes, which never hold it.
_END = "Ā"
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPACES = regex.compile(r"\p{White_Space}+")
# str.split() also cuts at these four, which are not white space for the tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

# Entries kept per cache and worker process; a few hundred bytes each.
CACHE_ENTRIES = 400_000


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _latin(piece: str) -> str:
    """The UTF-8 bytes of a piece, each as the character of that number."""
    return piece if piece.isascii() else piece.encode("utf-8", "replace").decode("latin-1")


class Memo(dict):
    """``memo[key]`` is ``make(key)``; the first ``limit`` results are kept."""

    def __init__(self, make, limit: int = CACHE_ENTRIES):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class Vocabulary:
    """Tokens, merges and special tokens of a word-end BPE file, with the tables for encoding and decoding."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        tokens = {token: i for token, i in spec["model"]["vocab"].items()}
        byte_of = _byte_characters()

        def matched_form(token: str) -> str:
            ended = token.endswith(WORD_END) and token != WORD_END
            body = token[:-len(WORD_END)] if ended else token
            return "".join(chr(byte_of[c]) for c in body) + (_END if ended else "")

        size = 1 + max([*tokens.values(), *(t["id"] for t in spec["added_tokens"])])
        self.lengths = [0] * size
        self.rank = [-1] * size
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.merged: dict[tuple[int, int], int] = {}
        forms = {i: matched_form(token) for token, i in tokens.items()}
        by_form = {form: i for i, form in forms.items()}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = tokens[left + right]
            self.merged[tokens[left], tokens[right]] = rank
            self.parts[whole], self.rank[whole] = (tokens[left], tokens[right]), rank
        self.matcher = ahocorasick.Automaton()
        self.shorter = [-1] * size
        for i, form in forms.items():
            self.lengths[i] = len(form)
            self.matcher.add_word(form, (i, len(form) - 1))
            self.shorter[i] = next((by_form[form[:n]] for n in range(len(form) - 1, 0, -1) if form[:n] in by_form), -1)
        self.matcher.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._compatible: dict[tuple[int, int], bool] = {}
        self.pieces = Memo(self.encode_piece)
        self.beginnings = Memo(lambda piece: self._encode(_latin(piece)))

        strings = {i: token for token, i in tokens.items()} | {i: token for token, i in self.special.items()}
        self.offsets = array("I", [0])
        for i in range(size):
            self.offsets.append(self.offsets[-1] + len(strings.get(i, "")))
        self.buffer = "".join(strings.get(i, "") for i in range(size))

    def token(self, i: int) -> str:
        return self.buffer[self.offsets[i]:self.offsets[i + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` directly before ``right`` survives encoding, from a table filled as pairs are met."""
        known = self._compatible.get((left, right))
        if known is None:
            known = self._border_survives(left, right)
            if len(self._compatible) < CACHE_ENTRIES:
                self._compatible[left, right] = known
        return known

    def _border_survives(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first; no pair seen at the border may have merged by then.

        ``before`` is the rank at which the current border pair was taken
        apart by a merge within one token.  Equal merges run from the left, so
        a merge across the border beats an equal one inside the right token
        but not one inside the left token.
        """
        before = float("inf")
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < before:
                return False
            if self.rank[left] > self.rank[right]:
                before = self.rank[left]
                left = self.parts[left][1]
            elif self.parts[right] is not None:
                before = self.rank[right] + 0.5
                right = self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one normalised word (letters, one digit, or a run of symbols).

        A token sequence is right exactly when all its neighbours are
        compatible.  So a long word may be put together from the ids of its
        beginning and those of a known word it ends in, if the two fit.
        """
        middle = len(piece) // 2
        if middle > 2:
            for cut in (middle, middle + 1, middle - 1, middle + 2):
                tail = self.pieces.get(piece[cut:])
                if tail:
                    head = self.beginnings[piece[:cut]]
                    if self.compatible(head[-1], tail[0]):
                        return head + tail
        return self._encode(_latin(piece) + _END)

    def _encode(self, text: str) -> tuple[int, ...]:
        """Ids of a byte string by longest matches, shortened or taken back where neighbours do not fit."""
        size = len(text)
        lengths, shorter, known = self.lengths, self.shorter, self._compatible
        longest = [-1] * size
        for end, (token, back) in self.matcher.iter(text):
            longest[end - back] = token  # ends rise, so the last one stored is the longest
        token = longest[0]
        ids: list[int] = []
        dead: set[int] = set()
        at, last = 0, -1
        while True:
            if token < 0:  # nothing fits here: take the last token back and shorten it
                dead.add(at)
                token = ids.pop()
                last = ids[-1] if ids else -1
                at -= lengths[token]
                token = shorter[token]
                continue
            end = at + lengths[token]
            if end not in dead:
                fits = last < 0 or known.get((last, token))
                if fits or fits is None and self.compatible(last, token):
                    ids.append(token)
                    if end == size:
                        return tuple(ids)
                    at, last, token = end, token, longest[end]
                    continue
            token = shorter[token]

    def encode_chunk(self, chunk: str) -> Sequence[int]:
        """Token ids of a run of characters without white space, as it stands in the raw text."""
        if chunk.isascii():  # most are a word with at most one sign after it
            plain = chunk.lower()
            if plain.isalpha():
                return self.pieces[plain]
            if plain[-1] in ".,!?;:" and plain[:-1].isalpha():
                return self.pieces[plain[:-1]] + self.pieces[plain[-1]]
        ids: list[int] = []
        parts = self.special_pattern.split(chunk) if self.special_pattern and "<" in chunk else [chunk]
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # one character at a time, as the tokenizer lowers them: no special form of a final sigma
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in [plain] if plain.isalpha() else _PIECES.findall(plain):
                ids += self.pieces[piece]
        return ids


def chunks(text: str | None) -> list[str]:
    """The runs between white space; a null text has none."""
    if not text:
        return []
    return [c for c in _SPACES.split(text) if c] if any(s in text for s in _SEPARATORS) else text.split()


@lru_cache(maxsize=1)
def vocabulary(definition: str) -> Vocabulary:
    """The tables of a vocabulary file's text, built once per process."""
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def packed_ids(definition: str) -> Memo:
    """For each chunk of text, its ids as little-endian unsigned 32-bit integers."""
    encode = vocabulary(definition).encode_chunk
    return Memo(lambda chunk: array("I", encode(chunk)).tobytes())


@lru_cache(maxsize=1)
def _written_ids(definition: str) -> tuple[Memo, Memo]:
    """For each chunk its ids in decimal, and for each such string the decoded tokens."""
    known = vocabulary(definition)
    return (Memo(lambda chunk: " ".join(map(str, known.encode_chunk(chunk)))),
            Memo(lambda ids: " ".join(known.token(int(i)) for i in ids.split(" "))))


def read_definition(tokenizer_path: str | None = None) -> str:
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, text: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of every whole text; a null or blank text has an empty list."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        memo = packed_ids(definition.value)
        return texts.map(lambda t: array("I", b"".join(map(memo.__getitem__, chunks(t)))).tolist())

    return docs.withColumn("ids", encode(text))


def decode_ids(encoded: DataFrame, ids: str = "ids", tokenizer_path: str | None = None) -> DataFrame:
    """Add ``decoded``: the token strings of an id list joined by blanks; null ids give an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        token = vocabulary(definition.value).token
        return lists.map(lambda row: "" if row is None else " ".join(map(token, row)))

    return encoded.withColumn("decoded", decode(ids))


def round_trip_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per document: token count and SHA-256 of its ids (decimal, joined by blanks) and of the text they decode to.

    Ids and decoded texts stay inside the task; only digests leave it.  Null
    and blank texts have no tokens and decode to an empty text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids, to_tokens = _written_ids(definition.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                written = list(map(to_ids.__getitem__, chunks(text)))
                ids = " ".join(written)
                decoded = " ".join(map(to_tokens.__getitem__, written))
                rows.append((ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return round_trip_digests(read_corpus(spark, folder))
