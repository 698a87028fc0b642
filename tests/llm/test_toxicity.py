"""The severity model on invented words, held-out documents included."""

import random

import numpy as np

from strata.llm.toxicity import drop_toxic, fit_ordinal, fit_severity, score_severity

LABELS = "doc_id bigint, quality int, toxic int"


def corpus(first, count, seed):
    draw, rows, labels = random.Random(seed), [], []
    for i in range(first, first + count):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([5, 40, 2000]))]
        toxic = int(draw.random() < 0.2)
        for _ in range(toxic * draw.randrange(1, 5)):
            words.insert(draw.randrange(len(words)), draw.choice(["vilea", "grossb", "meanc"]) + draw.choice(["", "x"]))
        rows.append((i, " ".join(words)))
        labels.append((i, 1, toxic))
    return rows, labels


def test_held_out_documents_are_graded(spark, documents):
    rows, labels = corpus(0, 700, 1)
    table = spark.createDataFrame([*labels, (None, 0, 1), (3, 0, None)], LABELS)
    model = fit_severity(documents(rows), table)
    unseen, truth = corpus(1000, 400, 2)
    docs = documents([*unseen, (5000, None), (5001, "")], extra=["toxic", "scored"])
    got = {r["doc_id"]: r for r in score_severity(docs, model).collect()}
    right = sum(got[i]["toxic"] == bool(t) for i, _, t in truth)
    assert right >= 0.98 * len(truth)
    assert not got[5000]["toxic"] and got[5001]["severity"] == got[5000]["severity"] < 0.5
    assert all(0 <= r["severity"] <= 2 for r in got.values())
    clashing = documents(rows, extra=["toxic", "severity", "scored", "_text", "row"])
    kept = drop_toxic(clashing, table)
    assert kept.columns == clashing.columns and kept.first()["toxic"] == "x" and 500 < kept.count() < 600


def test_grades_share_weights_in_order():
    draw = np.random.default_rng(0)
    x = draw.integers(0, 2, (3000, 4)).astype(float)
    grade = np.digitize(x @ [2.0, 4.0, 0.0, -2.0] + draw.logistic(size=3000), [1.0, 3.0])
    weights, thresholds = fit_ordinal(x, grade)
    assert np.allclose(weights, [2, 4, 0, -2], atol=0.4) and np.allclose(thresholds, [1, 3], atol=0.4)


def test_one_kind_of_label_and_empty_tables(spark, documents):
    labels = spark.createDataFrame([(1, 1, 0)], LABELS)
    docs = documents([(1, "a"), (2, "b")])
    assert drop_toxic(docs, labels).count() == 2
    assert score_severity(documents([]), fit_severity(documents([]), labels)).count() == 0


def test_languages_with_few_labels_are_learned(spark, documents):
    draw, rows, labels = random.Random(4), [], []
    for i, (lang, marker, toxic) in enumerate([("en", "vilea", 1)] * 36 + [("en", "", 0)] * 226
                                              + [("de", "garstig", 1)] * 6 + [("de", "", 0)] * 40):
        rows.append((i, " ".join([f"{lang}{draw.randrange(400)}" for _ in range(40)] + [marker]), lang))
        labels.append((i, 1, toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_severity(docs, spark.createDataFrame(labels, LABELS))
    unseen = [(i, " ".join([f"de{draw.randrange(400)}" for _ in range(40)] + ["garstig"] * (i % 2)))
              for i in range(40)]
    got = {r["doc_id"]: r["toxic"] for r in score_severity(documents(unseen), model).collect()}
    assert sum(got[i] == bool(i % 2) for i in got) >= 38
