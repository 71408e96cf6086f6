"""Toxicity, quality, language and language-model scores on held-out and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quizlake.llm import language, lm_scoring, quality, toxicity
from quizlake.llm.bpe import default_tokenizer_path
from quizlake.llm.tables import held_out, read_corpus
from tests.llm.conftest import made_up_text

# Invented insults, made up for these tests.
INSULTS = ["grobblenut", "snarvik", "plimwit"]


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [(made_up_text(i, 60), 0) for i in range(300)]
    rows += [(made_up_text(i, 30) + " " + " ".join(random.Random(i).sample(INSULTS, 2)) + " " + made_up_text(-i, 20), 1) for i in range(60)]
    return toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))


def test_misspelled_insults_count_and_quoted_ones_count_less(spark, lexicon):
    clean = made_up_text(7, 40)
    texts = {1: f"{clean} you snarvik plimwit", 2: f"{clean} you GROBBLENUT, snarvik!", 3: f'{clean} they wrote "snarvik" and "plimwit" there',
             4: clean, 5: None, 6: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, lexicon).collect()}
    assert score[1] >= toxicity.THRESHOLD and score[2] >= toxicity.THRESHOLD
    assert score[3] < toxicity.THRESHOLD and score[4] == score[5] == score[6] == 0


def test_quotation_marks_of_all_kinds():
    def quoted(text):
        at = text.index("idiot")
        return toxicity._quoted(text, at, at + 5)

    assert all(map(quoted, ['she wrote "you idiot" to him', "she wrote 'you idiot' to him", "she wrote ‘you idiot’ to him",
                            "er schrieb ‚idiot‘ an sie", "he said 'i don't like that idiot.'"]))
    assert not any(map(quoted, ["you're an idiot and i don't care", "the students' idiot teacher", "'hello' said the idiot, 'good day'",
                                'a 5" idiot', "'tis an idiot"]))


def test_rare_abuse_and_short_words_are_learned_and_copied_words_are_not(spark):
    # made-up texts: "vrugmolt" and "qib" occur in 2 % of the toxic ones only, "tremolin" in one that was copied
    rows = [(made_up_text(i, 30), 0) for i in range(1_000)]
    rows += [(f"{made_up_text(5_000 + i, 30)} {'qib vrugmolt' if i < 20 else INSULTS[i % 3]}", 1) for i in range(1_000)]
    rows += [(f"{made_up_text(9_999, 60)} tremolin {made_up_text(9_998, 60)} x{i}", 1) for i in range(60)]
    learned = {entry for entry, _ in toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))}
    assert "qib" in learned and any("vrugmolt".startswith(entry.rstrip("-")) for entry in learned)
    assert not any("tremolin".startswith(entry.rstrip("-")) for entry in learned) and len(learned) < 10


def test_matcher_finds_what_edit_distance_finds():
    entries = ["stonewall", "marble", "tuba", "quark-"]
    matcher = toxicity.SpellingMatcher(entries)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    draw = random.Random(4)
    for _ in range(3_000):
        word = list(draw.choice(["stonewall", "marble", "tuba", "quarks"]))
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(word) + 1)
            word[at:at + draw.randrange(2)] = draw.choice(["", "a", "e", "l"])
        word = "".join(word)
        near = [distance(word, e) for e, most in (("stonewall", 2), ("marble", 1), ("tuba", 0)) if distance(word, e) <= most]
        near += [d for n in range(len(word) + 1) if (d := distance(word[:n], "quark")) <= 1]
        found = matcher.match(word)
        assert (found[0] if found else None) == min(near, default=None), word


def test_toxicity_on_held_out_documents(spark, small):
    scores = toxicity.document_toxicity(spark, small).join(read_corpus(spark, small, "labels"), "doc_id").where("held_out")
    right = scores.where("predicted = toxic").count()
    assert right >= 0.9 * scores.count() > 0


def _statistics(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark, small, odd_documents):
    docs = read_corpus(spark, small).select("doc_id", "text", "lang", "source").union(odd_documents.select("doc_id", "text", "lang", "source"))
    texts = sorted((repr(_statistics(r["text"])) for r in docs.collect()))
    found = quality.text_statistics(docs).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(repr(tuple(r)) for r in found.collect()) == texts


def test_junk_is_rejected_and_clean_text_kept(spark, odd_documents, no_documents, stored_table):
    rows = [(i, made_up_text(i, 150), "en", f"s{i % 2}") for i in range(500)]
    rows += [(1_000 + i, " ".join(w + "$$$" for w in made_up_text(i, 150).split()), "en", "s0") for i in range(60)]
    docs = stored_table(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in quality.without_junk(docs).collect()}
    assert not any(i >= 1_000 for i in kept) and len(kept) >= 495
    verdicts = quality.quality_verdicts(odd_documents).collect()
    assert len(verdicts) == odd_documents.count() and all(r["base_failed"] and not r["kept"] for r in verdicts if r["n_words"] < 50)
    assert quality.quality_verdicts(no_documents).count() == 0


def test_languages_of_held_out_documents(spark, small, odd_documents, no_documents):
    docs = read_corpus(spark, small)
    known = language.learn_dictionaries(docs.where(~held_out()))
    found = language.predict_languages(docs, known).join(docs.select("doc_id", "lang"), "doc_id").where(held_out())
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count() > 0
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(odd_documents, known).collect()}
    assert odd[1] == odd[2] == odd[3] == odd[9] == language.UNKNOWN and odd[7] in known
    assert language.learn_dictionaries(no_documents) == {}
    assert language.predict_languages(odd_documents, {}).where("lang_pred != 'und'").count() == 0


def test_lm_scores_tell_good_documents_apart(spark, small, odd_documents, no_documents):
    labels = read_corpus(spark, small, "labels")
    scores = lm_scoring.document_lm_scores(spark, small).join(labels, "doc_id").where(held_out())
    mean = {r["quality"]: r["d"] for r in scores.groupBy("quality").agg(F.avg("difference").alias("d")).collect()}
    assert mean[1] < mean[0]
    odd = {r["doc_id"]: (r["n_tokens"], r["difference"]) for r in
           lm_scoring.entropy_differences(odd_documents, odd_documents.where("doc_id = 5")).collect()}
    assert odd[1] == odd[2] == odd[3] == (0, 0) and odd[5][0] > 80 and odd[5][1] < 0
    assert lm_scoring.entropy_differences(no_documents, no_documents).count() == 0


def test_lm_probabilities_follow_the_counts(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (2, "a c")], "doc_id long, text string")
    row = {r["doc_id"]: r for r in lm_scoring.entropy_differences(docs, docs.where("doc_id = 1")).collect()}[2]
    # corpus: a 3, b 2, c 1, pairs ab 2, ba 1, ac 1; target: a 2, b 2, ab 2, ba 1; one more token stands for all others
    background = [4 / 10, 0.4 * 2 / 10 + 0.6 * 1 / 3]
    target = [3 / 8, 0.4 * 1 / 8]
    assert row["background_entropy"] == pytest.approx(-sum(map(math.log, background)) / 2)
    assert row["target_entropy"] == pytest.approx(-sum(map(math.log, target)) / 2)


def test_lm_scores_use_every_token_and_pair_however_few_are_at_hand(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())

    def tokens_of(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    rows = [(i, made_up_text(i, 40) + f" rare{i} word{i} rare{i} word{i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs, tokens, total = defaultdict(int), defaultdict(int), 0
    for _, text in rows:
        found = tokens_of(text)
        total += len(found)
        for before, token in zip([None, *found], found):
            pairs[before, token] += 1
            tokens[token] += 1

    def entropy(text):
        found = tokens_of(text)
        chances = [(tokens[t] + 1) / (total + len(tokens) + 1) for t in found]
        chances[1:] = [0.4 * c + 0.6 * pairs[b, t] / tokens[b] for c, b, t in zip(chances[1:], found, found[1:])]
        return -sum(map(math.log, chances)) / len(found)

    for at_hand in (0, 50, 1_000_000):
        scores = lm_scoring.entropy_differences(docs, docs.where("doc_id < 9"), at_hand).collect()
        assert len(scores) == len(rows)
        assert all(r["background_entropy"] == pytest.approx(entropy(rows[r["doc_id"]][1])) for r in scores)


def test_languages_are_learned_from_whole_texts(spark):
    # invented languages whose own words only come after a long beginning that both share
    shared = " ".join(made_up_text(1, 1) for _ in range(1_500))
    late = {"xa": ["zufo", "wexil", "qorba"], "xb": ["hidde", "jamont", "pulsk"]}
    rows = [(i, f"{shared} " + " ".join(random.Random(i).choices(words, k=1_500)), lang) for i, (lang, words) in enumerate(sorted(late.items()) * 20)]
    known = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = {1: "zufo qorba wexil zufo wexil", 2: "pulsk hidde jamont pulsk hidde", 3: "½ ② 12", 4: "_ !", 5: None}
    found = language.predict_languages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), known).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "xa", 2: "xb", 3: "und", 4: "und", 5: "und"}


def test_toxic_documents_are_dropped_and_all_others_stay_as_they_are(spark, odd_documents, no_documents, stored_table, tmp_path):
    # the folder's labelled documents are made up; the toxic ones hold two invented insults each
    labelled = [(i, made_up_text(i, 60), 0) for i in range(300)]
    labelled += [(1_000 + i, f"{made_up_text(i, 50)} {' '.join(random.Random(i).sample(INSULTS, 2))}", 1) for i in range(80)]
    table = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    stored_table(table.select("doc_id", "text"), "documents.parquet")
    stored_table(table.select("doc_id", "toxic"), "labels.parquet")
    insulting = odd_documents.where("doc_id = 6").withColumn("text", F.lit("you snarvik, you plimwit"))
    docs = stored_table(odd_documents.union(insulting), "mixed")
    left = toxicity.without_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=repr) == sorted(odd_documents.collect(), key=repr)
    assert toxicity.without_toxic(spark, stored_table(no_documents, "none"), str(tmp_path)).count() == 0
