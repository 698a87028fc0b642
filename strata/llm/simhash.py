"""Near duplicates by SimHash, found through anchor points.

Anchors are the words of a perfect code: every 31-bit string lies within one
bit of exactly one anchor. Two fingerprints within ``2`` bits agree to one bit
in at least one half. In each half a fingerprint is at home at its nearest
anchor, and visits every anchor within covering radius plus the threshold left
for a half. So close fingerprints meet at an anchor, where all 64 bits are
compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import column, staged, text_udf, without
from strata.llm.components import connected_components

SHINGLE = 3
MAX_BITS = 2
SEED = 42
HALF_BITS = 31
# Shingles counted at once, so that a very long text needs no more memory.
STRETCH = 1 << 15


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle, len(words)))]
    ones, total = np.zeros(64, np.int64), len(parts[-1])
    for start in range(0, total, STRETCH):
        grams = map(b" ".join, zip(*[p[start:start + STRETCH] for p in parts]))
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed integer; NULL has no words."""
    simhash = text_udf(
        lambda texts: pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64()),
        "bigint")
    return docs.select(column(id_column).alias("doc_id"),
                       simhash(column(text_column).cast("binary")).alias("print"))


def _syndrome(half: Column) -> Column:
    """0 for an anchor, else the place (1 to 31) of the bit that leads to the nearest one."""
    out = F.lit(0)
    for i in range(5):
        mask = sum(1 << (place - 1) for place in range(1, HALF_BITS + 1) if place >> i & 1)
        parity = F.bit_count(half.bitwiseAND(F.lit(mask))).cast("int").bitwiseAND(F.lit(1))
        out = out + parity * (1 << i)
    return out


def _flipped(half: Column, place: Column) -> Column:
    """``half`` with the bit at ``place`` (from 1) changed; place 0 changes nothing."""
    one = F.lit(1).cast("long")
    bit = F.when(place > 0, F.call_function("shiftleft", one, place - 1)).otherwise(one - one)
    return half.bitwiseXOR(bit)


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in one or two bits.

    ``prints`` has one row per distinct value of ``print``.
    """
    low = F.col("print").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("print", 33)
    halves = prints.select("print", F.inline(F.array(
        F.struct(F.lit(0).alias("side"), low.alias("half")),
        F.struct(F.lit(1).alias("side"), high.alias("half")))))
    near = halves.select("print", "side", "half", _syndrome(F.col("half")).alias("place"))
    home = near.select(F.col("print").alias("a"), "side",
                       _flipped(F.col("half"), F.col("place")).alias("anchor"))
    # Anchors within two bits of a string: the nearest, and those behind two changed
    # bits whose places combine to the same syndrome.
    first = F.explode(F.when(F.col("place") == 0, F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.lit(HALF_BITS)),
                                          lambda i: i < i.bitwiseXOR(F.col("place")))))
    visits = (near.select("print", "side", "half", "place", first.alias("i"))
              .select(F.col("print").alias("b"), "side",
                      _flipped(_flipped(F.col("half"), F.col("i")),
                               F.col("i").bitwiseXOR(F.col("place"))).alias("anchor")))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (home.join(visits, ["side", "anchor"])
            .filter(differing.between(1, MAX_BITS)).select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = SHINGLE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most two bits, the document's own included. Texts are lower-cased
    (A-Z) and split at ASCII white space; texts without words, NULL included,
    have fingerprint zero and are linked like any other. Copies meet in one row
    per fingerprint before the search, so their number adds no pairs. A NULL id
    takes part, but names a component only if no other id does.
    """
    prints = staged(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    parts = connected_components(close_pairs(groups.select("print")))
    # Components are named by fingerprint first, then by the smallest id of their documents.
    labelled = groups.join(parts, groups["print"] == parts["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    names = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one document of every group of near duplicates, that of the smallest id."""
    groups = near_duplicates(docs, id_column, text_column)
    dropped = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return without(docs, id_column, dropped)
