"""Scoring documents by the difference of two language models' cross-entropies.

A target model is counted on documents of the wanted kind, a background model
on the whole corpus.  Both are bigram models over the tokens of one subword
vocabulary, with the same smoothing, so per-token losses can be subtracted.  A
document whose tokens the target model predicts better than the background
model gets a negative difference.

Subwords keep the models whole: every token of every text is counted, while a
corpus has far fewer different token pairs than word pairs.  The counts of all
pairs are a table that grows with the corpus.  Scoring tasks get the most
frequent pairs, which make up nearly all of any text, and look them up
themselves; a document's other pairs are joined with the table.  Both ways give
a pair the same probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm.bpe import Memo, chunks, packed_ids, read_definition
from quizlake.llm.shingles import mixed, text_slices
from quizlake.llm.tables import ROW, held_out, read_corpus, stored

# Token pairs at most that tasks look up themselves; it decides where a pair is looked up, not what is found.
PAIRS_AT_HAND = 500_000
PAIR_WEIGHT = 0.6
# Stands before the first token of a document; no token has this id.
START = 2**31 - 1
# Target documents up to which their ids are sent to every task; beyond that the texts are shuffled once to mark them.
MAX_BROADCAST_IDS = 1_000_000
# Different pairs a counting task holds before it passes them on.
_PAIRS_HELD = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _token_pairs(texts: list[str | None], ids_of: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Every token of the texts with the one before it, as ``before * 2**32 + token``, and the tokens of each text."""
    packed = [b"".join(map(ids_of.__getitem__, chunks(text))) for text in texts]
    sizes = np.array([len(ids) // 4 for ids in packed], dtype=np.int64)
    tokens = np.frombuffer(b"".join(packed), dtype="<u4").astype(np.int64)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    return (before << 32) | tokens, sizes


def _summed(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts).groupby("pair", as_index=False, sort=False).sum()


def _count(docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    """How often each ``pair`` of neighbouring tokens occurs in all (``corpus``) and in ``target`` documents."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = packed_ids(definition.value)
        parts: list[pd.DataFrame] = []
        for batch in batches:
            texts, wanted = batch["text"].tolist(), batch["in_target"].to_numpy(dtype=bool)
            for rows in text_slices(texts):
                pairs, sizes = _token_pairs(texts[rows], ids_of)
                found, place = np.unique(pairs, return_inverse=True)
                target = place[np.repeat(wanted[rows], sizes)]
                parts.append(pd.DataFrame({"pair": found, "corpus": np.bincount(place, minlength=len(found)),
                                           "target": np.bincount(target, minlength=len(found))}))
                if len(parts) == 8:
                    parts = [_summed(parts)]
                    if len(parts[0]) > _PAIRS_HELD:
                        yield parts.pop()
        if parts:
            yield _summed(parts)

    return (docs.select("text", "in_target").mapInPandas(count, "pair long, corpus long, target long")
            .groupBy("pair").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")))


def pair_losses(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Every token pair of the corpus with its count and its loss in nats under the target and the background model."""
    pairs = (stored(_count(docs, tokenizer_path), "pairs")
             .withColumns({"first": F.shiftright("pair", 32), "second": F.col("pair").bitwiseAND(F.lit(2**32 - 1))}))
    tokens = stored(pairs.groupBy(F.col("second").alias("token")).agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")), "tokens")
    size = tokens.agg(F.count(F.lit(1)).alias("tokens"), F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).first()

    def counts_of(side: str) -> DataFrame:
        """One row per token of the vocabulary at most, however large the corpus."""
        return F.broadcast(tokens.select(F.col("token").alias(side), F.col("corpus").alias(f"{side}_corpus"), F.col("target").alias(f"{side}_target")))

    def loss(model: str) -> Column:
        token = (F.col(f"second_{model}") + 1) / F.lit(float((size[model] or 0) + size["tokens"] + 1))  # one more for unseen tokens
        following = F.col(model) / F.greatest(F.col(f"first_{model}"), F.lit(1))
        return -F.log(F.when(F.col("first") == START, token).otherwise((1 - PAIR_WEIGHT) * token + PAIR_WEIGHT * following))

    return stored(pairs.join(counts_of("second"), "second").join(counts_of("first"), "first", "left")
                  .select("pair", "corpus", loss("target").alias("target_loss"), loss("corpus").alias("background_loss")), "losses")


def _frequent(losses: DataFrame, size: int) -> tuple[Column, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which pairs are the most frequent ones, as many steps of frequency as ``size`` allows, and their sorted keys and losses."""
    step = F.floor(8 * F.log2("corpus"))  # a few hundred steps at most, however large the counts
    kept, chosen = 0, F.lit(False)
    for row in sorted(losses.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        kept += row["count"]
        if kept > size:
            break
        chosen = step >= row["step"]
    pairs, target, background = (column.to_numpy() for column in
                                 losses.where(chosen).select("pair", "target_loss", "background_loss").toArrow().columns)
    order = np.argsort(pairs)
    return chosen, (pairs[order], target[order], background[order])


def entropy_differences(docs: DataFrame, in_target: DataFrame, pairs_at_hand: int = PAIRS_AT_HAND,
                        tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, both cross-entropies per token and their ``difference`` for every whole text.

    ``in_target`` holds the ``doc_id`` of the documents the target model is
    counted on; repeated ids do no harm.  Texts without tokens, null ones too,
    get zeros; an empty table gives an empty result.
    """
    wanted = stored(in_target.select("doc_id").distinct().withColumn("in_target", F.lit(True)), "wanted")
    marked = docs.select("doc_id", "text").join(
        F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_IDS else wanted, "doc_id", "left"
    ).select("text", F.coalesce("in_target", F.lit(False)).alias("in_target"))
    losses = pair_losses(marked, tokenizer_path)
    frequent, found = _frequent(losses, pairs_at_hand)
    context = docs.sparkSession.sparkContext
    at_hand, definition = context.broadcast(found), context.broadcast(read_definition(tokenizer_path))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per document with what is known of it, and one for each different pair still to be looked up."""
        ids_of = packed_ids(definition.value)
        known, *known_losses = at_hand.value
        for batch in batches:
            texts = batch["text"].tolist()
            for rows in text_slices(texts):
                pairs, sizes = _token_pairs(texts[rows], ids_of)
                numbers = batch[ROW].to_numpy()[rows]
                documents = np.repeat(np.arange(len(sizes)), sizes)
                place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                seen = known[place] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
                target, background = (np.bincount(documents[seen], weights=loss[place[seen]], minlength=len(sizes)) for loss in known_losses)
                # a document's own row has no pair: a negative number keeps such rows apart in the join, and it counts no times
                yield pd.DataFrame({ROW: numbers, "doc_id": batch["doc_id"].iloc[rows].astype("Int64").array, "n_tokens": sizes,
                                    "target": target, "background": background, "pair": -1 - numbers, "times": 0})
                open_pairs, open_documents = pairs[~seen], documents[~seen]
                _, at, times = np.unique(mixed(open_pairs.view(np.uint64) + open_documents.astype(np.uint64) * _FACTOR),
                                         return_index=True, return_counts=True)
                yield pd.DataFrame({ROW: numbers[open_documents[at]], "doc_id": pd.array([None] * len(at), dtype="Int64"), "n_tokens": 0,
                                    "target": 0.0, "background": 0.0, "pair": open_pairs[at], "times": times})

    pieces = docs.select(F.monotonically_increasing_id().alias(ROW), "doc_id", "text").mapInPandas(
        look_up, f"{ROW} long, doc_id long, n_tokens long, target double, background double, pair long, times long")
    joined = pieces.join(losses.where(~frequent).drop("corpus"), "pair", "left")

    def entropy(model: str) -> Column:
        total = F.sum(F.col(model) + F.when(F.col("times") > 0, F.col("times") * F.col(f"{model}_loss")).otherwise(0.0))
        return (total / F.greatest(F.sum("n_tokens"), F.lit(1))).alias(f"{model}_entropy")

    return (joined.groupBy(ROW).agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), entropy("target"), entropy("background"))
            .drop(ROW).withColumn("difference", F.col("target_entropy") - F.col("background_entropy")))


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy difference of every document; the target model learns from those labelled as good and not held out."""
    good = read_corpus(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out())
    return entropy_differences(read_corpus(spark, folder), good)
