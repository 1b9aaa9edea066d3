"""The trained models: exact counts, proper probabilities and held-out accuracy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationwx.llm import ngram_lm, quality, toxicity
from stationwx.llm.queries import document_quality, language_model_scores, toxic_documents
from stationwx.sources.tables import read_table
from tests.llm.conftest import ODD_TEXTS, sentence


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_base_scores_and_counts_match_brute_force(documents):
    rng = random.Random(8)
    vocabulary = sentence(rng, 80).split()
    texts = ODD_TEXTS + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(200)]
    docs = documents(list(enumerate(texts))).select("doc_id", "text")
    found = ngram_lm.score_texts(docs, training=docs.where("doc_id % 3 <> 0")).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in tokens(t))
    total, types = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for r in found:
        words = tokens(texts[r["doc_id"]])
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(base, abs=1e-6)
        assert r["score"] < 0


def test_automaton_gives_probabilities_that_sum_to_one():
    counts = {1: 40, 2: 30, 3: 20, 4: 10}
    bits = ngram_lm._ID_BITS
    pairs = {1 << bits | 2: 12, 2 << bits | 3: 9, 4 << bits | 1: 5}
    triples = {1 << 2 * bits | 2 << bits | 3: 6}
    words = np.sort(np.array([11, 12, 13, ngram_lm.END], np.uint64))
    root = np.log10(np.array([40, 30, 20, 10]) / 100)
    model = ngram_lm.compile_automaton(words, root, counts, [pairs, triples])
    for lead in ([], [1], [1, 2], [2, 3], [4, 1, 2]):
        before = model.score(lead)
        assert sum(10 ** (model.score([*lead, w]) - before) for w in counts) == pytest.approx(1)


def test_model_scores_match_brute_force(documents):
    rng = random.Random(21)
    vocabulary = sentence(rng, 25).split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(150)]
    docs = documents(list(enumerate([*texts, "unknown " + texts[0], None])))
    found = {r["doc_id"]: r["score"] for r in ngram_lm.score_texts(docs, docs.where("doc_id < 100")).collect()}
    counts = Counter()
    for text in texts[:100]:
        words = [None, *tokens(text)]
        counts.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(n == 1, len(words) - n + 1))
    single = {g: n for g, n in counts.items() if len(g) == 1}
    total, types = sum(single.values()), len(single)
    once, twice = (sum(n == k for n in single.values()) for k in (1, 2))
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    held = Counter()
    for gram, n in counts.items():
        if len(gram) > 1 and n > 1:
            held[gram[:-1]] += n - ngram_lm.DISCOUNT

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] - discount if gram in counts else discount * types) / total
        below, context = probability(gram[1:]), gram[:-1]
        if not held[context]:
            return below
        own = counts[gram] - ngram_lm.DISCOUNT if counts[gram] > 1 else 0
        return (own + (counts[context] - held[context]) * below) / counts[context]

    for i, text in enumerate([*texts, "unknown " + texts[0], None]):
        words = [None, *tokens(text)]
        score = sum(math.log10(probability(tuple(words[max(0, k - 2) : k + 1]))) for k in range(1, len(words)))
        assert found[i] == pytest.approx(score, abs=1e-6)


def test_rare_pairs_stay_in_the_model_of_a_large_corpus(documents):
    rng = random.Random(20)
    filler = sentence(rng, 3000).split()
    texts = [" ".join(rng.choices(filler, k=1000)) for _ in range(400)] + ["rare pair"] * 3 + ["rare"] * 3 + ["pair"] * 3
    training = documents(list(enumerate(texts)))
    found = ngram_lm.score_texts(documents([(1, "rare pair"), (2, "pair rare")]), training).collect()
    scores = {r["doc_id"]: r["score"] for r in found}
    assert scores[1] > scores[2] + 2


def test_word_sequences_are_sent_in_a_few_bytes_a_word(documents):
    rng = random.Random(31)
    vocabulary = sentence(rng, 2000).split()
    docs = documents([(i, " ".join(rng.choices(vocabulary, k=500))) for i in range(400)])
    texts = docs.selectExpr("doc_id", "text", "true AS counted", "true AS scored").coalesce(1)
    common = np.array([ngram_lm.END, ngram_lm.NOTHING], np.uint64)
    sent = ngram_lm._sent(ngram_lm._text_blocks(texts, common), common, parts=8)
    size = sum(len(value) for row in sent.collect() for value in row if isinstance(value, (bytes, bytearray)))
    assert 400 * 501 < size < 8 * 400 * 501


def test_training_texts_may_be_chosen_by_a_condition(documents):
    texts = ["to be or not to be", "to be is to do", "or not", None]
    docs = documents(list(enumerate(texts * 3)))
    chosen = ngram_lm.score_texts(docs, F.col("doc_id") % 5 != 1)
    apart = ngram_lm.score_texts(docs, docs.where("doc_id % 5 <> 1"))
    assert sorted(chosen.collect()) == sorted(apart.collect())


def test_without_training_texts_every_word_is_unknown(documents):
    docs = documents([(1, "a b"), (2, None)]).select("doc_id", "text")
    found = {r["doc_id"]: r for r in ngram_lm.score_texts(docs, docs.where("false")).collect()}
    assert [found[1]["n_tokens"], found[1]["n_known"], found[2]["n_tokens"]] == [3, 0, 1]
    assert ngram_lm.score_texts(docs.where("false"), docs).count() == 0


def test_model_beats_single_words_on_held_out_texts(spark, small):
    held = language_model_scores(spark, small).where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert held["sum(score)"] > held["sum(base_score)"]


def accuracy(spark, folder, scored, label):
    """Area under the curve, precision and recall at the threshold, on held-out labelled rows."""
    labels = read_table(spark, folder, "labels").select("doc_id", label)
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", label).collect()
    good = [r[0] for r in rows if r[2] == 1]
    bad = [r[0] for r in rows if r[2] == 0]
    area = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    hits = sum(r[1] == 1 and r[2] == 1 for r in rows)
    return area, hits / max(1, sum(r[1] for r in rows)), hits / len(good)


def test_toxicity_on_held_out_labels(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.1")
    area, precision, recall = accuracy(spark, folder, toxic_documents(spark, folder), "toxic")
    assert area > 0.9 and precision > 0.9 and recall > 0.8, (area, precision, recall)


def test_quality_on_held_out_labels(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.1")
    area, precision, recall = accuracy(spark, folder, document_quality(spark, folder), "quality")
    assert area > 0.85 and precision > 0.9 and recall > 0.8, (area, precision, recall)


@pytest.mark.parametrize("scorer, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_classifiers_take_odd_rows(spark, documents, scorer, label):
    docs = documents([*enumerate(ODD_TEXTS), (0, "again"), (None, "no id"), (99, "long " * 100_000)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)] + [(None, 1), (3, None)], f"doc_id bigint, {label} int")
    for known in (labels, labels.where(f"{label} = 1"), labels.where("false")):
        found = scorer(docs, docs, known).collect()
        assert len(found) == docs.count()
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)
    assert scorer(docs.where("false"), docs, labels).count() == 0


def test_copies_of_a_toxic_text_do_not_hide_the_others(spark, documents):
    rng = random.Random(17)
    plain, telling = sentence(rng, 400).split(), [f"slur{i}" for i in range(30)]  # made-up words

    def toxic_text():
        words = rng.choices(plain, k=30) + rng.sample(telling, 4)
        return " ".join(rng.sample(words, len(words)))

    texts = [toxic_text() for _ in range(60)] + ["copied " + sentence(rng, 30)] * 3000
    texts += [" ".join(rng.choices(plain, k=40)) for _ in range(300)]
    labels = spark.createDataFrame([(i, int(i < 3060)) for i in range(len(texts))], "doc_id bigint, toxic int")
    fresh = [(i, toxic_text() if i % 2 else " ".join(rng.choices(plain, k=40))) for i in range(100)]
    found = toxicity.score_toxicity(documents(fresh), documents(list(enumerate(texts))), labels).collect()
    assert all(r["predicted"] == r["doc_id"] % 2 for r in found)


def test_toxic_filter_keeps_columns(spark, documents):
    docs = documents([(1, "fine"), (None, None)])
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 2
