"""Divergence of sources equals a plain count over all words, however the words are split up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import divergence
from strata.llm.divergence import source_divergence
from strata.llm.perfect_hash import PerfectHash

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made up: NULLs in every column, repeated rows, a language of one source, a source without words.
ROWS = [("a b c a É é", "en", "s1"), ("A b d", "en", "s2"), ("b b c É", "en", "s2"), ("a d c1d", "en", None),
        ("a É b", "en", "s1"), ("...", "en", "s4"), (None, "en", "s5"), ("x y", "fr", "s1"), ("x", "fr", "s1"),
        ("x", "fr", "s1"), ("z", None, None), ("z a", None, None), ("z", None, "s1"), ("q", "de", "s1"), ("r", "de", "s2"),
        ("a b", "en", "s1"), ("a b", "en", "s1")] + [(f"w{'abcdefghij'[i % 10]} common", "en", f"s{i % 3}") for i in range(60)]


def plainly(rows, top=200):
    docs = [((t or "").translate(UPPER), lang or "", source or "") for t, lang, source in rows]
    seen, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        words = TERM.findall(text)
        seen[lang].update(set(words))
        counts[lang, source].update(words)
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [w for w, n in seen[lang].items() if n >= 3]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])
        share = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (sum(c[k] for k in kept) + len(kept)) for w in kept}
        p = {s: share(counts[lang, s]) for s in sources}
        q = share(whole)
        for s in sources:
            f = lambda a, b: (a - b) ** 2 // b
            pair = {o: sum(f(p[s][w], p[o][w]) for w in kept) for o in sources - {s}}
            term = {w: f(p[s][w], q[w]) for w in kept if counts[lang, s][w] and p[s][w] > q[w]}
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                order = sorted(found, key=lambda i: (-found[i], i.encode()))[:most]
                out += [(lang, s, part, i, found[i], n) for n, i in enumerate(order, 1)]
    return sorted(out)


@pytest.mark.parametrize("limit, shard, held", [(1 << 20, 1 << 17, 1 << 19), (1 << 20, 2, 3), (4, 2, 1 << 19), (0, 1, 3)])
def test_equals_plain_count(spark, monkeypatch, limit, shard, held):
    monkeypatch.setattr(divergence, "SHARD_TERMS", shard)
    monkeypatch.setattr(divergence, "HELD_WORDS", held)
    monkeypatch.setattr(divergence, "HELD_SLOTS", held)
    docs = spark.createDataFrame([(*r, "x", "y") for r in ROWS],
                                 "text string, lang string, source string, term string, n string").repartition(3)
    got = source_divergence(docs, limit=limit)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plainly(ROWS)
    few = source_divergence(docs, limit=limit, top=2)
    assert sorted(map(tuple, few.collect())) == plainly(ROWS, top=2)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_perfect_hash():
    words = [f"wort{i}é".encode() for i in range(5000)] + [b""]
    hashes = PerfectHash(words)
    assert sorted(hashes.slots(words)) == list(range(len(words)))
    assert set(hashes.slots([w + b"!" for w in words])) == {-1}
    assert list(PerfectHash([]).slots([b"a"])) == [-1]


def test_shares_of_very_large_counts():
    counts, totals = np.array([[0, 4 * 10**14]]), np.array([7, 9 * 10**14])
    assert divergence._shares(counts, totals).tolist() == [
        [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts[0], totals)]]
