"""Repeated byte strings, removed by prefix-free parsing.

A rolling hash picks trigger strings so that every string of ``LENGTH`` bytes
holds one. Triggers cut each text into phrases that overlap far enough for no
such string to be split. The distinct phrases are the dictionary, the phrases
of a text in order its parse. Only suffixes of dictionary phrases that share a
trigger can begin alike. So the phrases are sorted by trigger: a phrase that
came before is a copy as a whole, and where different phrases share a trigger,
their suffixes are compared to the depth of ``LENGTH`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import column, staged, text_udf
from strata.llm.words import BASE, blocks, mixed

LENGTH = 50
# Shorter triggers give fewer phrases; longer ones are seldom shared by chance.
TRIGGER = 20
PHRASES = "array<struct<trigger:bigint, phrase:bigint, start:int, n:int>>"
SUFFIXES = "array<struct<trigger:bigint, suffix:bigint, start:int>>"


def _joined(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of longer strings from those of a part and of another one ``gap`` bytes further."""
    size = min(len(left), len(right) - gap)
    return left[:size] * np.uint64(pow(int(BASE), gap, 1 << 64)) + right[gap:gap + size]


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of ``TRIGGER`` and of ``LENGTH`` bytes at every place."""
    by_2 = _joined(data + np.uint64(1), data + np.uint64(1), 1)
    by_4 = _joined(by_2, by_2, 2)
    by_8 = _joined(by_4, by_4, 4)
    by_16 = _joined(by_8, by_8, 8)
    by_32 = _joined(by_16, by_16, 16)
    return _joined(by_16, by_4, 16), _joined(_joined(by_32, by_16, 32), by_2, 48)


def parse(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Phrases of the texts: text, trigger hash, phrase hash, first start, number of starts.

    A phrase stands for the strings of ``LENGTH`` bytes that begin at ``n``
    consecutive places and have the same trigger.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts) + bytes(2 * LENGTH), np.uint8).astype(np.uint64)
    triggers, whole = _hashes(data)
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = np.flatnonzero(ends - np.arange(len(ends)) >= LENGTH)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    triggers = mixed(triggers)
    least = (triggers & ~np.uint64(0xFFFFFFFF)) | np.arange(len(triggers), dtype=np.uint64)
    span = 1
    while 2 * span <= LENGTH - TRIGGER + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = LENGTH - TRIGGER + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], np.diff(trigger) != 0]))
    n = np.diff(np.append(new, len(starts)))
    first = starts[new]
    last = first + n - 1
    # Both outer strings overlap, so together they fix every byte of the phrase.
    phrase = mixed(whole[first] * BASE + whole[last] + n.astype(np.uint64))
    text = np.searchsorted(np.cumsum(sizes), first, "right")
    before = np.cumsum(sizes) - sizes
    return (text, triggers[trigger[new]].view(np.int64), phrase.view(np.int64),
            first - before[text], n)


def _phrases(texts: pa.Array) -> pa.Array:
    counts, parts = [np.zeros(1, np.int64)], []
    for block in blocks(texts):
        text, *columns = parse(block)
        counts.append(np.bincount(text, minlength=len(block)))
        parts.append(columns)
    trigger, phrase, start, n = (np.concatenate(x) for x in zip(*parts))
    rows = pa.StructArray.from_arrays(
        [pa.array(trigger), pa.array(phrase), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
        names=["trigger", "phrase", "start", "n"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), rows)


def _copies_and_rivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copied phrases, and first ones that share their trigger with a different phrase.

    Rows come in order of trigger, phrase and document. Copies lose their
    trigger. The first and the last trigger of a partition may go on in another
    one; their first phrases always count as rivals, so that their suffixes are
    compared. At most one document's rows of one phrase are held back.
    """
    held, contested = [], True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*held, batch]).combine_chunks()
        triggers, phrases, docs = (rows[x].to_numpy() for x in ("trigger", "phrase", "doc_id"))
        new_trigger = np.concatenate([[True], triggers[1:] != triggers[:-1]])
        new_phrase = new_trigger.copy()
        new_phrase[1:] |= phrases[1:] != phrases[:-1]
        trigger, phrase = np.cumsum(new_trigger) - 1, np.cumsum(new_phrase) - 1
        several = np.bincount(trigger[new_phrase]) > 1
        several[0] |= contested
        first = docs == docs[new_phrase][phrase]
        last = phrase == phrase[-1]
        held, contested = rows.filter(pa.array(first & last)).to_batches(), bool(several[-1])
        yield from _places(rows, ~first | (several[trigger] & ~last), first)
    if held:
        rows = pa.Table.from_batches(held)
        yield from _places(rows, np.full(len(rows), True), np.full(len(rows), True))


def _places(rows: pa.Table, chosen: np.ndarray, first: np.ndarray) -> list[pa.RecordBatch]:
    trigger = pa.array(rows["trigger"].to_numpy(), mask=~first)
    places = pa.table({"doc_id": rows["doc_id"], "trigger": trigger, "start": rows["start"], "n": rows["n"]})
    return places.filter(pa.array(chosen)).to_batches()


def _suffixes(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Hashes of the first ``LENGTH`` bytes of every suffix that begins in the given phrases."""
    counts, parts = [0], [np.zeros((3, 0), np.int64)]
    for text, phrases in zip(texts, places):
        phrases = phrases.values if phrases.is_valid else None
        if not phrases:
            counts.append(0)
            continue
        trigger, start, n = (phrases.field(x).to_numpy() for x in ("trigger", "start", "n"))
        data = np.frombuffer(text.as_buffer(), np.uint8).astype(np.uint64)
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        parts.append(np.stack([np.repeat(trigger, n), mixed(_hashes(data)[1][at]).view(np.int64), at]))
        counts.append(len(at))
    trigger, suffix, start = np.concatenate(parts, axis=1)
    rows = pa.StructArray.from_arrays(
        [pa.array(trigger), pa.array(suffix), pa.array(start.astype(np.int32))],
        names=["trigger", "suffix", "start"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), rows)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, removed in zip(texts, spans):
        text = text.as_py() or b""
        change = np.zeros(len(text) + 1, np.int64)
        for span in removed.as_py() or ():
            change[span["start"]] += 1
            change[span["stop"]] -= 1
        gone = np.cumsum(change[:-1]) > 0
        runs = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        out.append({"kept": kept, "n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": runs})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()),
                                    ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``kept``, ``n_bytes``, ``n_removed``, ``n_spans``.

    Texts are UTF-8 bytes; NULL counts as empty. A byte is removed when a
    string of 50 bytes that covers it also begins in a document with a smaller
    id. ``kept`` holds the remaining bytes, ``n_spans`` the number of removed
    runs. Strings don't cross documents and are compared in the input as it is.
    Ids should be unique; exact repetitions of a row share its result, and rows
    without an id keep their whole text.
    """
    texts = docs.select(column(id_column).cast("bigint").alias("doc_id"),
                        column(text_column).cast("binary").alias("raw"))
    parsed = (texts.filter(F.col("doc_id").isNotNull())
              .select("doc_id", F.inline(text_udf(_phrases, PHRASES)("raw"))))
    order = ["trigger", "phrase", "doc_id"]
    places = staged(parsed.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_copies_and_rivals, "doc_id bigint, trigger bigint, start int, n int"),
                    "shared-phrases")
    copied = places.filter(F.col("trigger").isNull()).select(
        "doc_id", "start", (F.col("start") + F.col("n") - 1 + LENGTH).alias("stop"))

    first = (places.filter(F.col("trigger").isNotNull()).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_list(F.struct("trigger", "start", "n")).alias("places")))
    suffixes = (texts.join(first, texts["doc_id"] == first["_id"], "left")
                .select("doc_id", F.inline(text_udf(_suffixes, SUFFIXES)("raw", "places"))))
    # Sorted ranges serve the window too, and keep a phrase's suffixes together, which packs them well.
    alike = Window.partitionBy("trigger", "suffix")
    single = (suffixes.repartitionByRange("trigger", "suffix")
              .withColumn("owner", F.min("doc_id").over(alike)).filter(F.col("owner") < F.col("doc_id"))
              .select("doc_id", "start", (F.col("start") + LENGTH).alias("stop")))

    removed = (copied.unionByName(single).groupBy(F.col("doc_id").alias("_id"))
               .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    cut = text_udf(_cut, "struct<kept:binary, n_bytes:bigint, n_removed:bigint, n_spans:bigint>")
    return (texts.join(removed, texts["doc_id"] == removed["_id"], "left")
            .select("doc_id", cut("raw", "spans").alias("out")).select("doc_id", "out.*"))
