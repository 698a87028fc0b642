"""Repeated passages, found as runs of consecutive sentences.

Every run of several consecutive sentences is hashed and the hashes are joined
over the whole corpus. Sentences that any repetition of a run covers are
removed; the first occurrence, by document id and position, stays.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import column, staged, text_udf
from strata.llm.words import BASE, BASE_INVERSE, mixed, powers

# Sentences and words that a run has at least, and words that a sentence has at most.
RUN_SENTENCES = 3
RUN_WORDS = 20
SENTENCE_WORDS = 12
# Long sentences are cut after words whose hash is the least among so many on either side.
NEIGHBOURS = 3
# Runs with more than one in so many of all repetitions are broadcast, which are fewer than this.
COMMON_RUNS = 1000

# A sentence ends after .!? and white space, or a line break. Pieces cover the whole text.
_SENTENCE = re.compile(rb"[^.!?\n]*+(?:[.!?]++(?!\s)[^.!?\n]*+)*+(?:[.!?]*+\s++|[.!?]++|$)")
_WORD = re.compile(rb"\s*+\S++\s*+")


def _parts(sentence: bytes) -> list[bytes]:
    """A long sentence cut where its words say so, and after twelve words at the latest.

    A cut depends on the words around it only, so a passage is cut alike
    wherever in a sentence it begins.
    """
    words = _WORD.findall(sentence)
    hashes = [zlib.crc32(w.strip().lower()) for w in words]
    out, first = [], 0
    for i in range(len(words)):
        near = hashes[max(i - NEIGHBOURS, 0):i + NEIGHBOURS + 1]
        least = len(near) > 2 * NEIGHBOURS and near.index(min(near)) == NEIGHBOURS
        if least or i + 1 - first == SENTENCE_WORDS or i + 1 == len(words):
            out.append(b"".join(words[first:i + 1]))
            first = i + 1
    return out


def sentences(text: bytes) -> list[bytes]:
    """The text cut into sentences; long ones are cut again where their words say so."""
    out = []
    for piece in _SENTENCE.findall(text):
        if len(piece) > 2 * SENTENCE_WORDS and len(piece.split()) > SENTENCE_WORDS:
            out += _parts(piece)
        elif piece:
            out.append(piece)
    return out


def runs(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and end of the shortest full run from, and up to, every sentence."""
    words = [b" ".join(p.lower().split()) for p in pieces]
    count = np.array([w.count(b" ") + 1 if w else 0 for w in words], np.int64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    n, before = len(pieces), np.concatenate([[0], np.cumsum(count)])
    starts = np.arange(n)
    stops = np.maximum(starts + RUN_SENTENCES, np.searchsorted(before, before[:-1] + RUN_WORDS))
    ends = np.arange(1, n + 1)
    begins = np.minimum(ends - RUN_SENTENCES, np.searchsorted(before, before[1:] - RUN_WORDS, "right") - 1)
    pairs = np.unique(np.concatenate([(starts << 32 | stops)[stops <= n],
                                      (begins << 32 | ends)[begins >= 0]]))
    start, stop = pairs >> 32, pairs & 0xFFFFFFFF
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, n), out=total[1:])
    joined = (total[stop] - total[start]) * powers(BASE_INVERSE, n + 1)[start]
    return mixed(joined + (stop - start).astype(np.uint64)).view(np.int64), start, stop


def _runs_of(texts: pa.Array) -> pa.Array:
    sizes, parts = [0], []
    for text in texts:
        pieces = sentences(text.as_py() or b"")
        found = runs(pieces) if pieces else (np.zeros(0, np.int64),) * 3
        parts.append(found)
        sizes.append(sizes[-1] + len(found[0]))
    hashes, start, stop = (np.concatenate(x) for x in zip(*parts))
    run = pa.StructArray.from_arrays(
        [pa.array(hashes), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
        names=["hash", "start", "stop"])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), run)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, removed in zip(texts, spans):
        text, removed = text.as_py() or b"", removed.as_py() or ()
        if not removed:
            out.append({"text": text.decode(), "n_removed": 0, "n_removed_words": 0})
            continue
        pieces = sentences(text)
        keep = np.ones(len(pieces), bool)
        for span in removed:
            keep[span["start"]:span["stop"]] = False
        gone = b"".join(p for p, k in zip(pieces, keep) if not k)
        out.append({"text": b"".join(p for p, k in zip(pieces, keep) if k).decode(),
                    "n_removed": int((~keep).sum()), "n_removed_words": len(gone.split())})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_removed", pa.int64()),
                                    ("n_removed_words", pa.int64())]))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text``, ``n_removed``, ``n_removed_words``.

    ``text`` lacks the sentences covered by a repeated run; ``n_removed`` counts
    them. Runs have three sentences and twenty words at least, compared without
    regard to A-Z case and white space, so that short phrases may recur. NULL
    counts as the empty text. A document that repeats itself loses the later
    passage. Rows that repeat an id count as one document, and rows without an
    id keep their whole text, though others are not compared with them.
    """
    found = text_udf(_runs_of, "array<struct<hash:bigint, start:int, stop:int>>")
    table = staged(docs.filter(column(id_column).isNotNull())
                   .select(column(id_column).alias("doc_id"),
                           found(column(text_column).cast("binary")).alias("runs")), "sentence-runs")
    spans = table.select("doc_id", F.inline("runs"))
    # Partial aggregation leaves one row per task of even the most common run.
    repeated = staged(spans.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                                F.count(F.lit(1)).alias("n"))
                      .filter(F.col("n") > 1), "repeated-runs")
    total = repeated.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON_RUNS > total
    common = F.broadcast(repeated.filter(is_common).select("hash", "first"))
    others = repeated.filter(~is_common).select("hash", "first")
    later = staged(
        spans.join(common, "hash")
        .unionByName(spans.join(common.select("hash"), "hash", "left_anti").join(others, "hash"))
        .filter(F.struct("doc_id", "start") > F.col("first"))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set(F.struct("start", "stop")).alias("removed")), "removed-runs")
    cut = text_udf(_cut, "struct<text:string, n_removed:bigint, n_removed_words:bigint>")
    texts = docs.select(column(id_column).alias("doc_id"), column(text_column).cast("binary").alias("raw"))
    return (texts.join(later, texts["doc_id"] == later["_id"], "left")
            .select("doc_id", cut("raw", "removed").alias("out")).select("doc_id", "out.*"))
