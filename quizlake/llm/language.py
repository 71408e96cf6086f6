"""Language identification by compression: the language whose words help most to shorten a text.

For each language a zstandard dictionary holds words of documents in that
language, in random order, so that a text matches words and word parts rather
than a passage it happens to share.  A text gets the language of the dictionary
that compresses it best; when the runner-up is almost as good, the result is
marked as uncertain.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.tables import held_out, read_corpus

UNKNOWN = "und"
# Bytes of words per language, documents they are taken from, and words drawn from each such document's whole text.
DICTIONARY_BYTES = 100_000
SAMPLE_DOCUMENTS = 300
SAMPLE_WORDS = 500
COMPRESSION_LEVEL = 6
# Relative gain over the runner-up below which a prediction is uncertain.
NARROW_MARGIN = 0.01

_WORD = regex.compile(r"\p{L}+")


def _drawn_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words from all over each text, drawn the same way each time."""
    for batch in batches:
        found = [_WORD.findall(text.lower()) for text in batch["text"]]
        drawn = [words if len(words) <= SAMPLE_WORDS else random.Random(len(words)).sample(words, SAMPLE_WORDS) for words in found]
        yield batch[["doc_id", "lang"]].astype({"doc_id": "Int64"}).assign(words=[" ".join(words) for words in drawn])


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Words of each ``lang`` in ``docs``, most frequent language first.

    About SAMPLE_DOCUMENTS per language are chosen by a hash of their id, and a
    bounded number of their words is brought to the driver.
    """
    usable = docs.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda lang: (-counts[lang], lang))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for lang in languages:
        chosen = chosen | (F.col("lang") == lang) & (chance < SAMPLE_DOCUMENTS / counts[lang])
    words: dict[str, list[str]] = {lang: [] for lang in languages}
    sample = usable.where(chosen).select("doc_id", "lang", "text").mapInPandas(_drawn_words, "doc_id long, lang string, words string")
    for row in sorted(sample.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["words"])):
        words[row["lang"]] += row["words"].split()
    for found in words.values():
        random.Random(1).shuffle(found)
    return {lang: " ".join(found).encode()[:DICTIONARY_BYTES] for lang, found in words.items() if found}


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``uncertain`` for every whole text.

    ``score`` is the share by which the best dictionary beats the second best.
    Equal sizes fall to the more frequent language.  Texts that are null or
    have no letter, and all texts when no language was learned, are unknown.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for lang, words in dictionaries.items():
            known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=COMPRESSION_LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=known, write_content_size=False,
                                                         write_checksum=False, write_dict_id=False)

        def best(text: str | None) -> tuple[str, float, bool]:
            if not text or not compressors or not _WORD.search(text):
                return UNKNOWN, 0.0, True
            data = " ".join(text.lower().split()).encode("utf-8", "replace")
            sizes = {lang: len(compressor.compress(data)) for lang, compressor in compressors.items()}
            ranked = sorted(sizes, key=sizes.__getitem__)  # stable: the more frequent language stays first
            margin = 1 - sizes[ranked[0]] / sizes[ranked[1]] if len(ranked) > 1 else 1.0
            return ranked[0], margin, margin < NARROW_MARGIN

        for batch in batches:
            out = pd.DataFrame([best(text) for text in batch["text"]], columns=["lang_pred", "score", "uncertain"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, uncertain boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from learning."""
    docs = read_corpus(spark, folder)
    predicted = predict_languages(docs, learn_dictionaries(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "uncertain")
