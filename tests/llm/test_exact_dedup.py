"""Exact duplicates against a plain grouping in Python."""

import hashlib
from collections import defaultdict

from strata.llm.common import UPPER
from strata.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

LOWER = str.maketrans(UPPER, UPPER.lower())


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def test_groups_keep_the_largest_id(documents):
    rows = [(1, "Some Text"), (2, "some text"), (3, "SOME TEXT "), (4, None), (5, ""), (6, "É"),
            (7, "é"), (8, "x" * 200_000), (9, "X" * 200_000), (10, "x" * 200_000 + "y")]
    rows += [(i, "Copied everywhere") for i in range(100, 180)]
    rows += [(i, "The same long opening of many texts, then " + str(i)) for i in range(200, 240)]
    docs = documents(rows, extra=["hash", "content", "keep_id"])
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == expected(rows)
    kept = {r["doc_id"] for r in drop_exact_duplicates(docs).collect()}
    assert kept == {r[0] for r in expected(rows) if r[3]}
    assert drop_exact_duplicates(docs).columns == docs.columns


def test_repeated_rows_and_missing_ids(documents):
    got = exact_duplicates(documents([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]))
    rows = got.collect()
    assert sum(r["kept"] for r in rows) == 2
    assert {(r["keep_id"], r["group_size"]) for r in rows} == {(1, 3), (None, 2)}


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0
