"""Toxicity scores from a learned lexicon matched with spelling errors, weighed by context.

The lexicon is learned from labelled documents: words and word beginnings that
mark toxic documents and hardly occur in others.  How many documents that takes
follows from a test of significance, not from a share of all toxic documents, so
abuse in a rare language is learned too.  Its entries form a trie, and
a Levenshtein automaton runs over the whole trie at once, so one pass over a
word finds every entry within the allowed edits.  The product of both automata
is made deterministic while it is used; most words leave it after a few letters.

How much a match counts is learned too: for each entry and edit distance, how
much more often it matches labelled toxic documents than others.  The evidence
of a document's different words adds up.  A match between quotation marks
reports someone's words and counts less, one far from any other a little less.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.bpe import Memo
from quizlake.llm.shingles import shingle_hashes
from quizlake.llm.tables import ROW, held_out, read_corpus, stored, with_row, without_rows

# Labelled documents per class that the lexicon is learned from, chosen by a hash of their id.
SAMPLE_PER_CLASS = 6_000
# Entries that may get into the lexicon by chance alone, on average.
CHANCE_ENTRIES = 1
# Log likelihood ratio below which an entry says too little to count.
MIN_EVIDENCE = 1.4
# Odds that a document is toxic before anything is found in it.  The threshold then asks for evidence above 4.2; of 2,661
# clean documents that a lexicon was learned from, one had as much.
PRIOR_ODDS = 1 / 150
QUOTED_FACTOR, ISOLATED_FACTOR = 0.25, 0.95
THRESHOLD = 0.3

_WORD = re.compile(r"[\w@$*]+")
_STEM_LENGTHS = (4, 5, 6, 7)
_STEM = "-"  # a lexicon entry ending so matches every word that begins with it
_QUOTES = re.compile("[\"“”„«»]")
# Single marks are apostrophes too, so the side on which a word touches them matters.
_OPENING_MARK, _CLOSING_MARK = re.compile(r"(?<!\w)['‘‚]"), re.compile(r"(?<!\s)['’‘](?!\w)")
_CONTEXT_CHARACTERS = 120


def _edits_allowed(entry: str) -> int:
    letters = len(entry.rstrip(_STEM))
    return 0 if letters < 5 else 1 if letters < 9 else 2


class SpellingMatcher:
    """Finds the lexicon entry a word spells, allowing for edits (none below 5 letters, 2 from 9 on)."""

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.whole: list[str | None] = [None]
        self.stem: list[str | None] = [None]
        self.most_edits = [0]
        for entry in entries:
            node, letters = 0, entry.rstrip(_STEM)
            self.most_edits[0] = max(self.most_edits[0], _edits_allowed(entry))
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.whole.append(None)
                    self.stem.append(None)
                    self.most_edits.append(0)
                node = self.children[node][letter]
                self.most_edits[node] = max(self.most_edits[node], _edits_allowed(entry))
            (self.stem if entry.endswith(_STEM) else self.whole)[node] = entry
        self._states: dict[tuple, int] = {}
        self._positions: list[tuple] = []
        self._next: list[dict[str, int]] = []
        self._found: list[tuple[tuple[int, str] | None, tuple[int, str] | None]] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """Number of the state that holds these trie nodes with the fewest edits to each; -1 if none is left."""
        waiting = list(reached.items())
        while waiting:  # a letter missing from the text moves down the trie for one edit
            node, edits = waiting.pop()
            if reached.get(node) != edits:
                continue
            for child in self.children[node].values():
                if edits < self.most_edits[child] and edits + 1 < reached.get(child, 99):
                    reached[child] = edits + 1
                    waiting.append((child, edits + 1))
        key = tuple(sorted(reached.items()))
        if not key:
            return -1
        if key not in self._states:
            self._states[key] = len(self._next)
            self._positions.append(key)
            self._next.append({})
            self._found.append((self._best(key, self.whole), self._best(key, self.stem)))
        return self._states[key]

    @staticmethod
    def _best(positions: tuple, entries: list[str | None]) -> tuple[int, str] | None:
        fitting = [(edits, entries[node]) for node, edits in positions
                   if entries[node] and edits <= _edits_allowed(entries[node])]
        return min(fitting, key=lambda found: (found[0], -len(found[1]), found[1]), default=None)

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.most_edits[node] and edits < reached.get(node, 99):
                reached[node] = edits

        for node, edits in self._positions[state]:
            reach(node, edits + 1)  # an extra letter in the text
            for expected, child in self.children[node].items():
                reach(child, edits + (expected != letter))
        following = self._next[state][letter] = self._state(reached)
        return following

    def match(self, word: str) -> tuple[int, str] | None:
        """(edits, entry) of the closest entry the word spells, or None."""
        state, best = self.start, None
        for letter in word:
            following = self._next[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return best
            stem = self._found[state][1]
            if stem and (best is None or (stem[0], -len(stem[1])) < (best[0], -len(best[1]))):
                best = stem
        whole = self._found[state][0]
        return whole if whole and (best is None or whole[0] <= best[0]) else best


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``text`` and ``toxic`` of up to ``per_class`` labelled documents of each class, none of them held out."""
    usable = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out())
    chosen = None
    for kind in (0, 1):
        part = usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")


def _distinct_texts(sample: DataFrame) -> DataFrame:
    """One of each group of equal or nearly equal texts, whose words would otherwise seem to occur independently.

    Texts are taken for copies if their five-word shingles have the same smallest or the same largest hash.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = [(int(found[0]), int(found[-1])) if len(found) else (0, 0) for found in shingle_hashes(batch["text"])]
            yield batch.assign(smallest=[str(low) for low, _ in ends], largest=[str(high) for _, high in ends])

    rows = sample.select("text", "toxic").mapInPandas(sketch, "text string, toxic int, smallest string, largest string")
    for end in ("smallest", "largest"):
        rows = rows.groupBy("toxic", end).agg(F.min(F.struct("text", "smallest", "largest")).alias("kept")).select("toxic", "kept.*")
    return rows.select("text", "toxic")


def _least_surprise(documents: dict[int, int], toxic_share: float) -> float:
    """Negative log probability that an entry's toxic documents must reach to be no chance find.

    ``documents`` tells how many entries occur in each number of documents.
    Only entries in enough documents to reach the limit at all count as tries.
    """
    tries, limit = 0, 0.0
    for found_in in sorted(documents, reverse=True):
        tries += documents[found_in]
        if -found_in * math.log(toxic_share) < math.log(tries / CHANCE_ENTRIES):
            break
        limit = math.log(tries / CHANCE_ENTRIES)
    else:
        return limit
    return max(limit, -found_in * math.log(toxic_share))


def learn_lexicon(sample: DataFrame) -> dict[tuple[str, int], float]:
    """Evidence of a match (log likelihood ratio) by (entry, edits), from documents with a ``toxic`` mark of 0 or 1.

    Copies and near copies of a text count once.  A sample without toxic documents gives an empty lexicon.
    """
    sample = stored(_distinct_texts(sample), "distinct")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_docs:
        return {}

    def count_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(words_of(text))
                counts[toxic].update(words)
                counts[toxic].update({w[:n] + _STEM for w in words for n in _STEM_LENGTHS if len(w) > n})
        for toxic, found in counts.items():
            rows = list(found.items())
            for at in range(0, len(rows), 50_000):
                yield pd.DataFrame(rows[at:at + 50_000], columns=["entry", "n"]).assign(toxic=toxic)[["entry", "toxic", "n"]]

    in_toxic, in_clean = (F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0)) for kind in (1, 0))
    # a small count may be chance: one standard deviation less is taken for sure
    sure = F.col("in_toxic") - F.sqrt("in_toxic")
    evidence = F.log((sure / toxic_docs) / ((F.col("in_clean") + 1) / (clean_docs + 1)))
    counted = stored(sample.mapInPandas(count_entries, "entry string, toxic int, n long")
                     .groupBy("entry").agg(in_toxic.alias("in_toxic"), in_clean.alias("in_clean")), "entries")
    found_in = F.col("in_toxic") + F.col("in_clean")
    documents = {row["n"]: row["count"] for row in counted.groupBy(found_in.alias("n")).count().collect()}
    # Chernoff's bound on the chance that so many of the documents with an entry are toxic if it tells nothing
    toxic_share = (toxic_docs + 1) / (toxic_docs + clean_docs + 2)
    surprise = (F.col("in_toxic") * F.log(F.col("in_toxic") / found_in / toxic_share)
                + F.when(F.col("in_clean") > 0, F.col("in_clean") * F.log(F.col("in_clean") / found_in / (1 - toxic_share))).otherwise(0))
    entries = (counted.where((F.col("in_toxic") > 1) & (evidence > MIN_EVIDENCE) & (surprise >= _least_surprise(documents, toxic_share)))
               .select("entry", (F.col("in_toxic") * evidence).alias("gain")).collect())
    matcher_entries = _without_variants([(row["entry"], row["gain"]) for row in entries])

    def count_matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spelled = Memo(SpellingMatcher(matcher_entries).match)
        counts = defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for found in {spelled[w] for w in set(words_of(text))} - {None}:
                    counts[found][toxic] += 1
        yield pd.DataFrame([(entry, edits, clean, toxic) for (edits, entry), (clean, toxic) in counts.items()],
                           columns=["entry", "edits", "clean", "toxic"])

    matched = (sample.mapInPandas(count_matches, "entry string, edits int, clean long, toxic long")
               .groupBy("entry", "edits").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).collect())
    # at most three rows per entry
    weights = {(row["entry"], row["edits"]):
               math.log(max(row["toxic"] - math.sqrt(row["toxic"]), 0.1) / toxic_docs * (clean_docs + 1) / (row["clean"] + 1))
               for row in matched}
    return {found: weight for found, weight in weights.items() if weight > MIN_EVIDENCE}


def _without_variants(entries: list[tuple[str, float]]) -> list[str]:
    """Of entries where one begins the other, the one that tells more, or else the longer one."""
    marks: dict[str, str] = {}
    beginnings: set[str] = set()
    for entry, _ in sorted(entries, key=lambda e: (-e[1], -len(e[0].rstrip(_STEM)), e[0])):
        letters = entry.rstrip(_STEM)
        if letters in beginnings or any(letters[:n] in marks for n in range(4, len(letters))):
            continue
        marks[letters] = entry
        beginnings.update(letters[:n] for n in range(4, len(letters) + 1))
    return list(marks.values())


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether the passage stands between quotation marks that open and close near it."""
    first = max(text.rfind("\n", 0, start) + 1, start - _CONTEXT_CHARACTERS)
    if len(_QUOTES.findall(text, first, start)) % 2 == 1 and _QUOTES.search(text, end, end + _CONTEXT_CHARACTERS):
        return True
    opened = [mark.end() for mark in _OPENING_MARK.finditer(text, first, start)]
    return (bool(opened) and not _CLOSING_MARK.search(text, opened[-1], start)
            and _CLOSING_MARK.search(text, end, end + _CONTEXT_CHARACTERS) is not None)


def toxicity_scores(docs: DataFrame, weights: dict[tuple[str, int], float]) -> DataFrame:
    """``doc_id`` and a ``score`` from 0 to 1 for every whole text; null and empty texts score 0.

    Each different word counts once, at its most telling place.
    """
    entries = sorted({entry for entry, _ in weights})

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spell = SpellingMatcher(entries).match

        def weight_of(word: str) -> float:
            found = spell(word)
            return weights.get((found[1], found[0]), 0.0) if found else 0.0

        memo = Memo(weight_of)

        def score(text: str | None) -> float:
            if not any(map(memo.__getitem__, set(words_of(text)))):
                return 0.0
            lowered = text.lower()
            hits = [m for m in _WORD.finditer(lowered) if memo[m.group()]]
            told: dict[str, float] = {}
            for i, hit in enumerate(hits):
                near = (i > 0 and hit.start() - hits[i - 1].end() < _CONTEXT_CHARACTERS
                        or i + 1 < len(hits) and hits[i + 1].start() - hit.end() < _CONTEXT_CHARACTERS)
                factor = QUOTED_FACTOR if _quoted(lowered, *hit.span()) else 1.0 if near else ISOLATED_FACTOR
                told[hit.group()] = max(told.get(hit.group(), 0.0), factor * memo[hit.group()])
            return 1 / (1 + math.exp(-min(sum(told.values()), 50.0)) / PRIOR_ODDS)

        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": batch["text"].map(score).astype("float64")})

    return docs.select("doc_id", "text").mapInPandas(score_batches, "doc_id long, score double")


def learned_weights(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> dict[tuple[str, int], float]:
    """The lexicon learned from a folder's labelled documents (of ``docs`` if given)."""
    docs = read_corpus(spark, folder) if docs is None else docs
    return learn_lexicon(labelled_sample(docs, read_corpus(spark, folder, "labels")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the mark at the threshold; a quarter is held out from learning."""
    scores = toxicity_scores(read_corpus(spark, folder), learned_weights(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those at or over the toxicity threshold; the lexicon comes from the folder's labels.

    Rows are scored where they stand, so repeated or null ids do no harm.
    """
    weights = learned_weights(spark, folder)
    scores = toxicity_scores(with_row(docs).select(F.col(ROW).alias("doc_id"), "text"), weights)
    return without_rows(docs, scores.where(F.col("score") >= THRESHOLD).select(F.col("doc_id").alias(ROW)))
