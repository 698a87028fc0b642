"""The lookup table is balanced and stable; documents follow it."""

from collections import Counter

import pytest

from strata.llm.sharding import assign_shards, lookup_table, write_shards

NAMES = [f"node-{i}" for i in range(10)]


def test_table_is_balanced_and_stable():
    before = lookup_table(NAMES, 5003)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    after = lookup_table(NAMES[:-1], 5003)
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 5003


def test_rejects_impossible_tables():
    for names, size in (([], 7), (["a", "a"], 7), (["a"], 8), (list("abcd"), 3)):
        with pytest.raises(ValueError):
            lookup_table(names, size)


def test_documents_follow_the_table(documents, tmp_path):
    docs = documents([(i, "t") for i in range(3000)] + [(7, "again")] + [(None, "n")] * 50,
                     extra=["shard"])
    placed = assign_shards(docs, NAMES, size=5003)
    rows = placed.collect()
    assert len(rows) == 3051 and placed.columns == [c for c in docs.columns if c != "shard"] + ["slot", "shard"]
    table = lookup_table(NAMES, 5003)
    assert all(r["shard"] == NAMES[table[r["slot"]]] for r in rows)
    assert len({r["shard"] for r in rows if r["doc_id"] == 7}) == 1
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) > 1
    assert assign_shards(documents([]), NAMES).count() == 0
    write_shards(docs, str(tmp_path / "out"), NAMES, size=5003)
    assert docs.sparkSession.read.parquet(str(tmp_path / "out")).count() == 3051
