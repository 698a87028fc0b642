"""Benchmark decontamination by winnowing.

Of every window of words only the word k-gram with the smallest hash is a
fingerprint. A document and a benchmark item that share a whole window therefore
share its fingerprint. Fingerprints of both are matched, and each hit is extended
to the windows that chose it, which are compared as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import column, staged, text_udf
from strata.llm.words import Words, blocks

WINDOW = 10
GRAM = 5
# Bytes of benchmark text up to which its fingerprints are broadcast; those of a larger one are joined.
BROADCAST_BYTES = 32 << 20

LEAK = "struct<n_words:bigint, n_hit:bigint, items:array<string>>"
WINDOWS = "array<struct<size:int, print:bigint, hash:bigint, start:int>>"
WINDOW_TYPE = pa.list_(pa.struct([
    ("size", pa.int32()), ("print", pa.int64()), ("hash", pa.int64()), ("start", pa.int32())]))


def fingerprints(words: Words, size: int, gram: int) -> np.ndarray:
    """The smallest hash of a k-gram in the window of ``size`` words at each word.

    Windows that reach into the next text are included; ``words.room`` tells them apart.
    """
    gram = min(gram, size)
    grams = words.runs(gram)
    count = max(0, len(words.hashes) - size + 1)
    least = grams[:count]
    for i in range(1, size - gram + 1):
        least = np.minimum(least, grams[i:i + count])
    return least


def hit_windows(words: Words, size: int, gram: int, known: np.ndarray) -> np.ndarray:
    """First words of the windows whose fingerprint is in the sorted array ``known``."""
    least = fingerprints(words, size, gram)
    if not len(least) or not len(known):
        return np.zeros(0, np.int64)
    # Neighbouring windows mostly share their fingerprint, which is looked up once.
    new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    place = np.minimum(np.searchsorted(known, least[new]), len(known) - 1)
    hit = np.repeat(known[place] == least[new], np.diff(np.append(new, len(least))))
    return np.flatnonzero(hit & (words.room(len(least)) >= size))


def item_windows(words: Words, size: int, gram: int, window: int) -> tuple[np.ndarray, ...]:
    """Item number, fingerprint and hash of the windows of ``size`` words that items are searched by."""
    sizes = np.diff(words.first)
    fits = sizes >= window if size == window else sizes == size
    item = np.repeat(np.arange(len(sizes)), sizes)
    least = fingerprints(words, size, gram)
    at = np.flatnonzero(fits[item[:len(least)]] & (words.room(len(least)) >= size))
    return item[at], least[at], words.runs(size)[at]


@dataclass
class Windows:
    """Distinct windows of one size in the benchmark, sorted by hash, and the items that hold each."""

    size: int
    prints: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray


@dataclass
class Index:
    """The windows of all benchmark items, by size, and the items' ids."""

    gram: int
    ids: list[str | None]
    windows: list[Windows]


def build_index(items: list[tuple[str | None, str | None]], window: int, gram: int) -> Index:
    """Index benchmark items; an item shorter than a window is one window of its own."""
    words = Words.of([(text or "").encode() for _, text in items])
    found = []
    for size in sorted({min(int(s), window) for s in np.diff(words.first) if s}):
        item, prints, hashes = item_windows(words, size, gram, window)
        order = np.lexsort((item, hashes))
        item, hashes = item[order], hashes[order]
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1])])
        item, hashes = item[new], hashes[new]
        distinct, first = np.unique(hashes, return_index=True)
        found.append(Windows(size, np.unique(prints), distinct, np.append(first, len(hashes)), item))
    return Index(gram, [i for i, _ in items], found)


def search(texts: pa.Array, index: Index) -> pa.Array:
    """For every text its number of words, how many of them are hit, and the items that hit them."""
    out = []
    for block in blocks(texts):
        words = Words.of(block)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        pairs = [np.zeros(0, np.int64)]
        for windows in index.windows:
            at = hit_windows(words, windows.size, index.gram, windows.prints)
            if not len(at):
                continue
            hashes = words.runs(windows.size)[at]
            place = np.minimum(np.searchsorted(windows.hashes, hashes), len(windows.hashes) - 1)
            same = windows.hashes[place] == hashes
            at, place = at[same], place[same]
            np.add.at(change, at, 1)
            np.add.at(change, at + windows.size, -1)
            # A window that a text repeats brings its items once.
            text = np.searchsorted(words.first, at, "right") - 1
            text, place = np.unique(np.stack([text, place]), axis=1)
            times = windows.first[place + 1] - windows.first[place]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            item = windows.items[np.repeat(windows.first[place], times) + nth]
            pairs.append(np.unique(np.repeat(text, times) * len(index.ids) + item))
        hit = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
        counts = hit[words.first[1:]] - hit[words.first[:-1]]
        rows = [{"n_words": int(n), "n_hit": int(h), "items": set()}
                for n, h in zip(np.diff(words.first), counts)]
        for pair in np.concatenate(pairs).tolist():
            text, item = divmod(pair, len(index.ids))
            rows[text]["items"].add(index.ids[item])
        for row in rows:
            row["items"] = sorted(row["items"] - {None})
        out += rows
    return pa.array(out, pa.struct([
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]))


def _signed(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def _join_fingerprints(docs: DataFrame, items: DataFrame, text_column: str,
                       window: int, gram: int) -> DataFrame:
    """``text_key``, ``n_hit`` and ``items`` of the texts that share windows with items.

    Documents and benchmark meet in joins on fingerprints and then on windows.
    Texts are told apart by a digest, so that copies share one result.
    """
    def of_items(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = Words.of([text.as_py() or b""])
            size = min(len(words.hashes), window)
            if not size:
                out.append([])
                continue
            _, prints, hashes = item_windows(words, size, gram, window)
            out.append([{"size": size, "print": p, "hash": h, "start": 0}
                        for p, h in set(zip(_signed(prints), _signed(hashes)))])
        return pa.array(out, WINDOW_TYPE)

    benchmark = staged(items.select("item_id", F.inline(text_udf(of_items, WINDOWS)(F.col("text").cast("binary")))),
                       "benchmark-windows")
    prints = benchmark.select("size", "print").distinct()
    sizes = sorted(r["size"] for r in benchmark.select("size").distinct().collect())

    def of_texts(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words, rows = Words.of([text.as_py() or b""]), []
            for size in sizes:
                rows += [{"size": size, "print": p} for p in _signed(np.unique(fingerprints(words, size, gram)))]
            out.append(rows)
        return pa.array(out, pa.list_(pa.struct([("size", pa.int32()), ("print", pa.int64())])))

    def around_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, hits):
            words, rows = Words.of([text.as_py() or b""]), []
            for size in sizes:
                known = np.array([h["print"] for h in found.as_py() if h["size"] == size], np.int64)
                at = hit_windows(words, size, gram, np.sort(known.view(np.uint64)))
                rows += [{"size": size, "print": 0, "hash": h, "start": s}
                         for h, s in zip(_signed(words.runs(size)[at]), at.tolist())]
            out.append(rows)
        return pa.array(out, WINDOW_TYPE)

    text = column(text_column).cast("binary")
    texts = docs.select(F.md5(text).alias("text_key"), text.alias("text")).filter(F.col("text").isNotNull())
    hits = (texts.select("text_key", F.inline(text_udf(
                of_texts, "array<struct<size:int, print:bigint>>")("text")))
            .join(prints, ["size", "print"], "left_semi")
            .groupBy("text_key").agg(F.collect_set(F.struct("size", "print")).alias("hits")))
    # One text of every group of copies goes on.
    once = texts.join(hits, "text_key").groupBy("text_key").agg(
        F.first("text").alias("text"), F.first("hits").alias("hits"))
    windows = staged(once.select("text_key", F.inline(text_udf(around_hits, WINDOWS)("text", "hits")))
                     .drop("print"), "windows-around-hits")
    shared = windows.join(benchmark.select("size", "hash").distinct(), ["size", "hash"], "left_semi")
    hit = shared.select("text_key", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("word"))
    hit = hit.distinct().groupBy("text_key").agg(F.count("word").alias("n_hit"))
    holders = (windows.select("text_key", "size", "hash").distinct()
               .join(benchmark.select("item_id", "size", "hash"), ["size", "hash"])
               .groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return hit.join(holders, "text_key")


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.concatenate(
        [np.zeros(0, np.int64), *[np.diff(Words.of(block).first) for block in blocks(texts)]]), pa.int64())


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
               window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``docs`` with a column ``leak``: ``n_words``, ``n_hit``, ``items`` (sorted ids as text).

    Words are lower-cased runs of letters, digits and characters beyond ASCII.
    A document word is hit when it lies in any occurrence of ``window``
    consecutive words of an item; an item with fewer words is one window. NULL
    and empty texts have no words, and items without words match nothing. An
    item with a NULL id marks words but is not listed. Every row is judged by its
    own text, whatever its id. A column ``leak`` of ``docs`` is replaced.

    ``benchmark`` has the columns ``item_id`` and ``text``. Up to
    ``BROADCAST_BYTES`` of text its fingerprints are broadcast; those of a larger
    one are joined with the documents' fingerprints.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    others = [c for c in docs.columns if c.lower() != "leak"]
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        index = docs.sparkSession.sparkContext.broadcast(
            build_index([(r["item_id"], r["text"]) for r in items.collect()], window, gram))
        scan = text_udf(lambda texts: search(texts, index.value), LEAK)
        return docs.select(*map(column, others), scan(column(text_column).cast("binary")).alias("leak"))
    found = _join_fingerprints(docs, items, text_column, window, gram)
    text = column(text_column).cast("binary")
    # The columns travel as one, so that none of their names can clash.
    rows = docs.select(F.struct(*map(column, others)).alias("row"), F.md5(text).alias("text_key"),
                       text_udf(_count_words, "bigint")(text).alias("n_words"))
    return rows.join(found, "text_key", "left").select(
        *[F.col("row")[c].alias(c) for c in others],
        F.struct("n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                 F.coalesce("items", F.array().cast("array<string>")).alias("items")).alias("leak"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame,
                      text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold any window of a benchmark item.

    NULL and empty texts stay; rows that share an id are judged one by one.
    """
    # The found column must not replace one of the documents' own.
    kept = docs.select(F.struct(*map(column, docs.columns)).alias("row"), column(text_column).alias("text"))
    kept = find_leaks(kept, benchmark).filter(F.col("leak")["n_hit"] == 0)
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])
