"""The ranking tells unseen good texts from poor ones, and preferences are fitted as stated."""

import random

import numpy as np
import pytest

from strata.llm import quality
from strata.llm.quality import GOOD, fit_preferences, fit_quality, measures, preference_sums, score_quality

WORDS = "the quick river of stones and a small boat went along under old trees while rain fell".split()


def made_up(i):
    """Text i, made up: every fourth one is junk of some kind."""
    draw = random.Random(i)
    words = [draw.choice(WORDS) for _ in range(draw.randint(20, 200))]
    if i % 4:
        return " ".join(words).capitalize() + "."
    kind = i // 4 % 3
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words)
    return " ".join(words[:2] * 40) if kind == 1 else " | ".join(w + "%%" for w in words)


def test_held_out_accuracy(spark, documents):
    docs = documents([(i, made_up(i)) for i in range(600)] + [(None, "x"), (1, None)], extra=("score",))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 0), (5, None)],
                                   "doc_id bigint, quality int")
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.columns == [*[c for c in docs.columns if c != "score"], "score", "good"]
    rows = scored.collect()
    assert len(rows) == 602 and all(0 <= r["score"] <= 1 and r["good"] == (r["score"] >= GOOD) for r in rows)
    unseen = [r for r in rows if r["doc_id"] is not None and r["doc_id"] >= 400]
    assert sum(r["good"] == (r["doc_id"] % 4 > 0) for r in unseen) >= 0.97 * len(unseen)


def test_one_kind_of_label_or_none(spark, documents):
    docs = documents([(1, "a"), (2, None)])
    for rows in ([], [(1, 1)]):
        model = fit_quality(docs, spark.createDataFrame(rows, "doc_id bigint, quality int"))
        assert [r["score"] for r in score_quality(docs, model).collect()] == pytest.approx([GOOD, GOOD])
    assert score_quality(documents([]), model).collect() == []


def test_preferences_recover_known_scores():
    draw = np.random.default_rng(1)
    true, a, b = np.array([2.0, -1.0]), *draw.normal(size=(2, 20_000, 2))
    wins = draw.random(len(a)) < 1 / (1 + np.exp(-(a - b) @ true))
    found = fit_preferences(np.where(wins[:, None], a, b), np.where(wins[:, None], b, a))
    assert np.allclose(found, true, atol=0.1)


def test_every_labelled_document_counts(spark, documents, monkeypatch):
    monkeypatch.setattr(quality, "GROUP_DOCUMENTS", 100)
    rows = [(i, made_up(i)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows], "doc_id bigint, quality int")
    seen, summed = [], quality._summed

    def counted(groups, function):
        seen.append(summed(groups, lambda good, poor: np.array([1, len(good), len(poor), len(good) * len(poor) > 0])))
        return summed(groups, function)

    monkeypatch.setattr(quality, "_summed", counted)
    model = fit_quality(documents(rows), labels)
    assert all(s.tolist() == [9, 675, 225, 9] for s in seen)
    x = measures([t.encode() for _, t in rows])
    # The threshold is the score of the document at the rank that the share of poor ones gives.
    scores = np.sort((x - x.mean(axis=0)) @ model.weights)
    assert scores[223] < model.threshold + 1e-6 and model.threshold < scores[225] + 1e-6


def test_texts_do_not_influence_each_other():
    texts = [b"", b"a a b", "é! é".encode(), b"a"]
    assert np.allclose(measures(texts), np.concatenate([measures([t]) for t in texts]))


def test_sums_over_a_group_are_those_of_its_pairs():
    draw = np.random.default_rng(2)
    good, poor = draw.normal(size=(5, 3)), draw.normal(size=(4, 3))
    weights = np.array([0.5, -1.0, 0.2])
    pairs = [preference_sums(x[None], y[None], weights) for x in good for y in poor]
    assert np.allclose(preference_sums(good, poor, weights), np.sum(pairs, axis=0))
