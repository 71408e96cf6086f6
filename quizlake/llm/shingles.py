"""Hashes of words and of five-word shingles for a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from quizlake.llm.tables import WHITE_SPACE

SHINGLE_WORDS = 5

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_VALUES[32] = 0  # blanks add nothing to the word before them
_POWER_BASE = np.uint64(int(_random.integers(1, 2**63)) | 1)
_PLACES = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_AS_WORDS = bytes(32 if chr(b) in WHITE_SPACE else b + 32 if 65 <= b <= 90 else b for b in range(256))
_AS_WORDS_CASED = bytes(32 if chr(b) in WHITE_SPACE else b for b in range(256))


# Bytes of text whose hashes are computed together; the arrays take some fifty times as much memory.
SLICE_BYTES = 2_000_000


def text_slices(texts: Sequence[str | None]) -> Iterator[slice]:
    """Consecutive slices of about SLICE_BYTES characters of text, each with one text at least."""
    begin = total = 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if total and total + length > SLICE_BYTES:
            yield slice(begin, i)
            begin, total = i, 0
        total += length
    if begin < len(texts):
        yield slice(begin, len(texts))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: Iterable[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin (one entry more than texts).

    Words are runs without white space; ``lower`` lower-cases A to Z first.  A
    null text has no words.
    """
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(encoded).translate(_AS_WORDS if lower else _AS_WORDS_CASED) + b" ", dtype=np.uint8)
    filled = data != 32
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    begins = np.flatnonzero(first)
    text_begins = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])])
    bounds = np.searchsorted(begins, text_begins)
    if not len(begins):
        return np.zeros(0, dtype=np.uint64), bounds
    at = np.arange(begins[0], len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    powers = np.full(int(at.max()) + 1, _POWER_BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    values = _BYTE_VALUES[data[begins[0]:]] * powers[at]
    return mixed(np.add.reduceat(values, begins - begins[0])), bounds


def shingle_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its five-word shingles.

    A text with fewer words has one shingle of all of them; one without words
    has none.
    """
    words, bounds = word_hashes(texts)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    joined = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(_PLACES):
        joined += words[place:place + count] * factor
    joined = mixed(joined)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(joined[begin:end - SHINGLE_WORDS + 1])
        elif end > begin:
            few = words[begin:end] * _PLACES[:end - begin]
            yield mixed(np.array([few.sum(dtype=np.uint64) + np.uint64(end - begin)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
