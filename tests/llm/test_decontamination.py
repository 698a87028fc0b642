"""Winnowing against a search of every window in every document."""

import random
import re

import pytest

from strata.llm.decontamination import drop_contaminated, find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lowered)


def expected(docs, items):
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if p else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        out[doc] = (len(w), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_every_shared_window_is_found(spark, documents, monkeypatch, limit):
    # The fingerprints of a benchmark beyond the limit are joined, not broadcast.
    monkeypatch.setattr("strata.llm.decontamination.BROADCAST_BYTES", limit)
    draw = random.Random(5)
    vocabulary = ["ab", "cd", "É", "ef9", "gh", "ij"]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    items = [(i, text(draw.choice([0, 1, 3, 7, 9, 10, 11, 30, 60]))) for i in range(12)]
    items += [(20, None), (21, items[-1][1]), (22, "Unique, short; item"), (22, "Unique, short; item")]
    docs = [(i, text(draw.choice([0, 2, 9, 10, 50, 400]))) for i in range(60)]
    docs += [(100, None), (101, "a Unique short-ITEM here"), (102, items[8][1].upper())]
    # A long rare passage between other words, and one that is a word short of a window.
    passage = [f"w{i}" for i in range(40)]
    items.append((30, " ".join(passage)))
    docs += [(200, "x " + " ".join(passage[5:25]) + " y"), (201, "x " + " ".join(passage[5:14]) + " y")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r["doc_id"]: (r["leak"]["n_words"], r["leak"]["n_hit"], r["leak"]["items"])
           for r in find_leaks(documents(docs, extra=["leak", "_part_0", "text_key", "row"]), benchmark).collect()}
    want = expected(docs, items)
    assert got == want
    assert want[200][1] == 20 and want[201][1] == 0
    kept = drop_contaminated(documents(docs, extra=["leak"]), benchmark)
    assert "leak" in kept.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, w in want.items() if not w[1]}


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_repetitive_texts_and_repeated_ids(spark, documents, monkeypatch, limit):
    monkeypatch.setattr("strata.llm.decontamination.BROADCAST_BYTES", limit)
    benchmark = spark.createDataFrame(
        [(1, "so " * 20_000), (2, "so la " * 5_000), (3, "")], "item_id bigint, text string")
    docs = [(1, "so " * 50_000), (1, "clean"), (1, "so " * 50_000), (2, "la so " * 5), (3, "so " * 9)]
    got = sorted((r["doc_id"], *r["leak"]) for r in find_leaks(documents(docs), benchmark).collect())
    assert got == [(1, 1, 0, []), (1, 50_000, 50_000, ["1"]), (1, 50_000, 50_000, ["1"]),
                   (2, 10, 10, ["2"]), (3, 9, 0, [])]
    assert find_leaks(documents([]), benchmark).count() == 0
    assert find_leaks(documents(docs), benchmark.limit(0)).filter("leak.n_hit > 0").count() == 0
