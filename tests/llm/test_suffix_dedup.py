"""Removal of repeated strings against a search for every 50-byte string."""

import random

import pytest

from strata.llm.suffix_dedup import remove_repeated_strings


def expected(rows):
    first = {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        for a in range(len(raw) - 49):
            first.setdefault(raw[a:a + 50], i)
    out = {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for a in range(len(raw) - 49):
            if first[raw[a:a + 50]] < i:
                gone[a:a + 50] = b"\1" * 50
        spans = sum(1 for a, g in enumerate(gone) if g and (a == 0 or not gone[a - 1]))
        out[i] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), spans)
    return out


@pytest.mark.parametrize("batch, partitions", [("10000", "4"), ("3", "13")])
def test_every_shared_string_is_removed(spark, documents, batch, partitions):
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch, "spark.sql.shuffle.partitions": partitions}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        check_shared_strings(documents)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def check_shared_strings(documents):
    draw = random.Random(6)
    word = lambda: draw.choice(["ab", "cé", "def", "g", "hij", "漢"]) + str(draw.randrange(30))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (12, 16, 20, 60, 200)]
    rows = [(i, text(draw.randrange(40)) + draw.choice(passages)[draw.randrange(30):] + text(draw.randrange(40)))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, "x" * 49), (103, "x" * 50), (104, "x" * 51), (105, "x" * 700),
             (106, "ab" * 300), (107, "b" + "ab" * 40), (108, rows[3][1]), (-5, passages[3])]
    docs = documents(rows, extra=["trigger", "_id"])
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_strings(docs).collect()}
    assert got == expected(rows)


def test_missing_ids_and_empty_tables(documents):
    same = "The very same sentence stands in every one of these documents."
    got = remove_repeated_strings(documents([(None, same), (1, same), (2, same), (2, same)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 0), (2, 62), (2, 62)]
    assert remove_repeated_strings(documents([])).count() == 0
