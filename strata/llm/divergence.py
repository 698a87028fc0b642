"""How sources of one language differ in their use of words.

A first pass finds the exact number of documents per word and keeps the words
of several documents. Their perfect hashes are broadcast in shards, and a second
pass counts them per language and source in dense slots. The smoothed shares
of two sources, or of a source and its whole language, are then compared.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import column, small_batches, staged
from strata.llm.perfect_hash import PerfectHash
from strata.llm.words import byte_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

# Words counted in dense slots, the most frequent ones first, and words per perfect hash.
DENSE_TERMS = 1 << 20
SHARD_TERMS = 1 << 17
# Distinct words, and dense slots, that a task holds before it passes its counts on.
HELD_WORDS = 1 << 19
HELD_SLOTS = 1 << 23

# Letters and everything beyond ASCII.
_LETTERS = byte_table(lambda b: b >= 128 or 97 <= b <= 122)
_COUNTS = "lang string, source string, term string, n bigint"

Shards = dict[str, list[PerfectHash]]


def _counts_batch(rows: list[tuple[str, str, list[bytes], np.ndarray]]) -> pa.RecordBatch:
    """Counts of (language, source, words, numbers) groups as rows."""
    sizes = [len(words) for _, _, words, _ in rows]
    label = lambda i: pa.array([r[i] for r in rows], pa.string()).take(pa.array(np.repeat(np.arange(len(rows)), sizes)))
    words = pa.array([w for _, _, words, _ in rows for w in words], pa.binary()).cast(pa.string())
    numbers = np.concatenate([np.zeros(0, np.int64), *[r[3] for r in rows]])
    return pa.RecordBatch.from_arrays([label(0), label(1), words, pa.array(numbers, pa.int64())],
                                      names=["lang", "source", "term", "n"])


def _tallies(batches: Iterator[pa.RecordBatch], words_of: Callable) -> Iterator[dict[tuple, Counter]]:
    """Word counts per (language, source), passed on before they take much memory."""
    held: dict[tuple, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            words = (text.as_py() or b"").translate(_LETTERS).split()
            held[lang.as_py(), source.as_py()].update(words_of(words))
        if sum(map(len, held.values())) > HELD_WORDS:
            yield held
            held = defaultdict(Counter)
    yield held


def kept_terms(docs: DataFrame, least: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``documents`` for the words of at least ``least`` documents of a language."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _tallies(batches, set):
            yield _counts_batch([(*key, list(n), np.fromiter(n.values(), np.int64, len(n)))
                                 for key, n in held.items()])

    by_language = docs.select("lang", F.lit("").alias("source"), "text")
    return (by_language.mapInArrow(frequencies, _COUNTS).groupBy("lang", "term")
            .agg(F.sum("n").alias("documents")).filter(F.col("documents") >= least))


def _dense_floor(kept: DataFrame, limit: int) -> int:
    """The least power of two of documents such that at most ``limit`` words are in as many."""
    size = F.length(F.bin("documents")) - 1
    sizes = {r["size"]: r["count"] for r in kept.groupBy(size.alias("size")).count().collect()}
    floor = max(sizes, default=0) + 1
    while floor > 0 and sum(n for size, n in sizes.items() if size >= floor - 1) <= limit:
        floor -= 1
    return 1 << floor


def _shard(words: list[bytes], shards: int) -> np.ndarray:
    if shards == 1:
        return np.zeros(len(words), np.int64)
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % shards


def perfect_hashes(terms: DataFrame) -> Shards:
    """Perfect hashes of each language's words, each built by one task from a bounded share of them."""
    sizes = terms.groupBy("lang").agg((F.count(F.lit(1)) / SHARD_TERMS).cast("int").alias("more"))

    def build(table: pa.Table) -> pa.Table:
        words = table["term"].cast(pa.binary()).to_pylist()
        return pa.table({"lang": table["lang"][:1], "shard": table["shard"][:1],
                         "hashes": pa.array([pickle.dumps(PerfectHash(words))], pa.binary())})

    shard = F.crc32(F.col("term").cast("binary")) % (F.col("more") + 1)
    # A row per language: broadcast, so that words are dealt by shard and not by language.
    built = (terms.join(F.broadcast(sizes), "lang").select("lang", "term", "more", shard.alias("shard"))
             .groupBy("lang", "shard").applyInArrow(build, "lang string, shard bigint, hashes binary"))
    counts = {r["lang"]: r["more"] + 1 for r in sizes.collect()}
    empty = PerfectHash([])
    out: Shards = {lang: [empty] * n for lang, n in counts.items()}
    for row in built.collect():
        out[row["lang"]][row["shard"]] = pickle.loads(row["hashes"])
    return out


def recount(docs: DataFrame, kept: DataFrame, limit: int = DENSE_TERMS) -> DataFrame:
    """Occurrences of the kept words: ``lang``, ``source``, ``term``, ``n``, several rows per word.

    At most ``limit`` words, the most frequent ones, are broadcast as perfect
    hashes. Should there be more, the rare rest is counted word by word and
    joined with ``kept``.
    """
    floor = _dense_floor(kept, limit)
    shared = docs.sparkSession.sparkContext.broadcast(perfect_hashes(kept.filter(F.col("documents") >= floor)))
    complete = kept.filter(F.col("documents") < floor).isEmpty()

    def emitted(dense: dict[tuple, np.ndarray]) -> pa.RecordBatch:
        rows = []
        for (lang, source, shard), counts in dense.items():
            used = np.flatnonzero(counts)
            words = shared.value[lang][shard].words.take(pa.array(used)).to_pylist()
            rows.append((lang, source, words, counts[used]))
        return _counts_batch(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense: dict[tuple, np.ndarray] = {}
        for held in _tallies(batches, lambda words: words):
            for (lang, source), tally in held.items():
                words, numbers = list(tally), np.fromiter(tally.values(), np.int64, len(tally))
                shards = shared.value.get(lang, [PerfectHash([])])
                home = _shard(words, len(shards))
                for shard in np.unique(home):
                    at = np.flatnonzero(home == shard)
                    slots = shards[shard].slots([words[i] for i in at])
                    found = slots >= 0
                    if found.any():
                        counts = dense.setdefault((lang, source, shard), np.zeros(len(shards[shard]), np.int64))
                        counts[slots[found]] += numbers[at[found]]
                    if not complete:
                        rest = at[~found]
                        yield _counts_batch([(lang, source, [words[i] for i in rest], numbers[rest])])
                if sum(map(len, dense.values())) > HELD_SLOTS:
                    yield emitted(dense)
                    dense = {}
        yield emitted(dense)

    counted = docs.select("lang", "source", "text").mapInArrow(count, _COUNTS)
    return counted if complete else counted.join(kept.select("lang", "term"), ["lang", "term"], "left_semi")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths, 1 at least; decimals hold counts of any size."""
    wide = lambda value: value.cast("decimal(19,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(n + 1), wide(total + terms)) + 1


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for a table of counts, by long division, three digits at a time."""
    share, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // totals, rest % totals
    return share + 1


def _pair_sums(terms: DataFrame, groups: dict[str, dict[str, tuple[int, int]]]) -> DataFrame:
    """Squared differences between every two sources of a language, summed over its words.

    ``groups`` has each source's total and the number of words, by language.
    """
    shared = terms.sparkSession.sparkContext.broadcast(groups)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {lang: pa.array(list(sources), pa.string()) for lang, sources in shared.value.items()}
        totals = {lang: np.array([n + v for n, v in sources.values()]) for lang, sources in shared.value.items()}
        value = {lang: np.zeros((len(n), len(n)), np.int64) for lang, n in names.items()}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang)).column("counts")
                size = len(names[lang])
                step = max(1, (1 << 20) // size)
                for start in range(0, len(rows), step):
                    lists = rows.slice(start, step)
                    table, entries = np.zeros((len(lists), size), np.int64), pc.list_flatten(lists)
                    place = pc.index_in(pc.struct_field(entries, "source"), names[lang])
                    table[pc.list_parent_indices(lists), place] = pc.struct_field(entries, "n")
                    p = _shares(table, totals[lang])
                    for other in range(size):
                        q = p[:, other:other + 1]
                        value[lang][:, other] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, held in value.items():
            mine, other = np.divmod(np.arange(held.size), len(held))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * held.size, pa.string()), names[lang].take(pa.array(mine)),
                 names[lang].take(pa.array(other)), pa.array(held.ravel())], names=["lang", "source", "item", "value"])

    return terms.mapInArrow(sums, "lang string, source string, item string, value bigint")


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                      source_column: str = "source", least: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                      limit: int = DENSE_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``: what sets each source apart.

    Words are runs of letters and characters beyond ASCII, with A-Z lower-cased;
    a language keeps those in at least ``least`` of its documents. Shares are
    smoothed and counted in billionths. Part ``pair`` compares a source with
    every other one of its language: the squared differences of their shares
    over the other's, summed over all kept words. Part ``term`` lists the
    ``top`` words that a source uses more than its language does. Ranks run
    from 1 by falling value, then by item. NULL counts as an empty text,
    language or source; repeated rows count each; a source without words takes
    part. The result has a row per pair of sources, so the table of sources is
    small enough to broadcast.
    """
    small_batches(docs.sparkSession)
    plain = docs.select(F.coalesce(column(lang_column), F.lit("")).alias("lang"),
                        F.coalesce(column(source_column), F.lit("")).alias("source"),
                        column(text_column).cast("binary").alias("text"))
    kept = staged(kept_terms(plain, least), "kept-terms")
    # Each word's counts over all sources, side by side.
    by_source = F.array_sort(F.collect_list(F.struct("source", "n")))
    terms = staged(
        recount(plain, kept, limit).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
        .groupBy("lang", "term").agg(F.sum("n").alias("total"), by_source.alias("counts")), "term-counts")
    flat = terms.select("lang", "term", "total", F.inline("counts"))
    words = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("words"))
    groups = (plain.select("lang", "source").distinct()
              .join(flat.groupBy("lang", "source").agg(F.sum("n").alias("in_source")), ["lang", "source"], "left")
              .join(words, "lang", "left").fillna(0))
    by_language = defaultdict(dict)
    for r in groups.collect():
        by_language[r["lang"]][r["source"]] = (r["in_source"], r["words"])
    table = docs.sparkSession.createDataFrame(
        [(lang, s, n, v, sum(x for x, _ in sources.values())) for lang, sources in by_language.items()
         for s, (n, v) in sources.items()], "lang string, source string, in_source bigint, words bigint, in_lang bigint")

    others = table.select("lang", F.col("source").alias("item"))
    pairs = (table.select("lang", "source").join(others, "lang").filter(F.col("source") != F.col("item"))
             .join(_pair_sums(terms, dict(by_language)).groupBy("lang", "source", "item")
                   .agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left").fillna(0, ["value"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    shares = (flat.join(F.broadcast(table), ["lang", "source"])
              .select("lang", "source", "term", _share(F.col("n"), F.col("in_source"), F.col("words")).alias("p"),
                      _share(F.col("total"), F.col("in_lang"), F.col("words")).alias("q")).filter("p > q"))
    distinctive = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                F.expr("(p - q) * (p - q) div q").alias("value"))
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", ranks)
            .unionByName(distinctive.withColumn("rank", ranks).filter(F.col("rank") <= top)))
