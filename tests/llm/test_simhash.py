"""SimHash fingerprints and their groups against comparisons of all pairs."""

import random
import re

import xxhash

from strata.llm import components as components_module
from strata.llm.common import staged
from strata.llm.components import connected_components
from strata.llm.simhash import close_pairs, drop_near_duplicates, near_duplicates


def plain_fingerprint(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if bin(prints[i] ^ prints[j]).count("1") <= 2:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {i: root(i) for i in prints}


def test_groups_match_all_pairs(documents):
    draw = random.Random(3)
    base = [[f"w{draw.randrange(500)}" for _ in range(300)] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "one"), (4, "One"), (5, "one two"), (6, "a b c"), (7, "É é")]
    for i in range(80):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(3)):
            words[draw.randrange(300)] = "changed"
        rows.append((10 + i, " ".join(words)))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = components(prints)
    docs = documents(rows, extra=["print", "component"])
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(rows) - 40
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == set(want.values())


def test_anchors_find_every_close_pair(spark):
    draw = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        value = draw.getrandbits(64)
        prints |= {value, value ^ 1 << draw.randrange(64)}
        prints |= {value ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(6)}
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    found = close_pairs(spark.createDataFrame([(x,) for x in signed], "print bigint")).collect()
    got = {frozenset(r) for r in found}
    want = {frozenset((a, b)) for a in signed for b in signed
            if 0 < bin((a ^ b) & ((1 << 64) - 1)).count("1") <= 2}
    assert got == want


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain_without_broadcasts(spark, monkeypatch):
    plans = []

    def seen(df, name):
        out = staged(df, name)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(components_module, "staged", seen)
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(2, 41)} | {(101, 100), (102, 100)}
    # Later passes are no larger than the first, and no links pass through the driver.
    assert len(plans) > 4 and not any("BroadcastExchange" in p for p in plans)
    assert max(map(len, plans[3:])) < 1.5 * max(map(len, plans[:3]))
