"""Packing tokenised documents into training sequences of a fixed length.

Few-document length patterns that fill a sequence are enumerated on a coarse
histogram, and non-negative least squares finds how often to repeat each.
Rounded down, the patterns are filled from the exact histogram as long as they
fill sequences to the last token; what is left over is packed best-fit, longest
first. Only the histogram, which has one entry
per length, reaches the driver; documents find their places by rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import column, shuffle_partitions, staged
from strata.llm.tokens import token_pieces

SEQUENCE_TOKENS = 2048
# Coarse histogram bins, and documents per pattern.
BINS = 32
PATTERN_DOCUMENTS = 4
# Parts of a task's fair share of documents; those of one length are ranked in such parts.
RANK_SHARE = 8

Group = tuple[int, list[int]]  # how many sequences, and the lengths each one holds


def patterns(bins: int, documents: int) -> np.ndarray:
    """Every way to fill ``bins`` with two to ``documents`` parts, as counts per part size."""
    rows = [parts for n in range(2, documents + 1)
            for parts in combinations_with_replacement(range(1, bins + 1), n) if sum(parts) == bins]
    out = np.zeros((bins + 1, len(rows)))
    for i, parts in enumerate(rows):
        np.add.at(out[:, i], list(parts), 1)
    return out[1:]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises ||a x - b||, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            falling = active & (trial <= 0)
            if not falling.any():
                x = trial
                break
            step = np.min(x[falling] / np.maximum(x[falling] - trial[falling], 1e-300))
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Group]:
    """Groups of equal sequences that hold every document of the histogram exactly once.

    Patterns of many documents use up the short ones that close gaps later, so
    plans with shorter patterns are tried too, and the fewest sequences win.
    """
    plans = [_plan(histogram, size, n) for n in range(2, PATTERN_DOCUMENTS + 1)]
    return min(plans, key=lambda groups: sum(n for n, _ in groups))


def _plan(histogram: dict[int, int], size: int, documents: int) -> list[Group]:
    left = {length: n for length, n in histogram.items() if n > 0 and length < size}
    groups: list[Group] = [(n, [length]) for length, n in histogram.items() if n > 0 and length == size]
    width = size / BINS
    counts = np.zeros(BINS)
    for length, n in left.items():
        counts[int(np.ceil(length / width)) - 1] += n
    shapes = patterns(BINS, documents)
    for shape, repeat in zip(shapes.T, np.floor(nonnegative_least_squares(shapes, counts))):
        parts = [range(int((part - 1) * width) + 1, int(part * width) + 1)
                 for part in np.repeat(np.arange(1, BINS + 1), shape.astype(int))[::-1]]
        while repeat > 0 and (held := _exact_fill(left, parts, size)):
            n = int(min(repeat, *(left[x] // held.count(x) for x in held)))
            for x in held:
                left[x] -= n
            groups.append((n, held))
            repeat -= n
    return groups + _best_fit(left, size)


def _exact_fill(left: dict[int, int], parts: list[range], size: int) -> list[int] | None:
    """Lengths in stock, one from each part but the last, whose sum with one more is ``size``."""
    held: list[int] = []

    def stock(length: int) -> bool:
        return left.get(length, 0) > held.count(length)

    for part in parts[:-2]:
        length = next((x for x in reversed(part) if stock(x)), None)
        if length is None:
            return None
        held.append(length)
    room = size - sum(held)
    for length in reversed(parts[-2]):
        if stock(length):
            held.append(length)
            if stock(room - length):
                return [*held, room - length]
            held.pop()
    return None


def _best_fit(left: dict[int, int], size: int) -> list[Group]:
    """Pack what is left, longest first, each into the fullest sequence with room."""
    open_groups: dict[int, list[Group]] = {}
    rooms: list[int] = []

    def put(room: int, group: Group) -> None:
        if room not in open_groups:
            open_groups[room] = []
            insort(rooms, room)
        open_groups[room].append(group)

    for length in sorted((x for x in left if left[x]), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = size // length
                if n >= each:
                    put(size - each * length, (n // each, [length] * each))
                    n %= each
                if n:
                    put(size - n * length, (1, [length] * n))
                break
            room = rooms[at]
            count, held = open_groups[room].pop()
            if not open_groups[room]:
                del open_groups[room]
                rooms.remove(room)
            each = min(room // length, n)
            used = min(count, n // each)
            put(room - each * length, (used, held + [length] * each))
            if count > used:
                put(room, (count - used, held))
            n -= used * each
    return [g for groups in open_groups.values() for g in groups]


def _places(groups: list[Group]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For ranks of documents within their length: range starts, first sequences, offsets."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for n, held in groups:
        offset = 0
        for length in held:
            rank = used.get(length, 0)
            rows.append(((length << 44) + rank, sequence, offset))
            used[length] = rank + n
            offset += length
        sequence += n
    rows.sort()
    return tuple(np.array(x, np.int64) for x in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 3


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length``, ...) with ``sequence_id`` and ``offset``.

    Lengths lie between 1 and ``size``. Pieces of a sequence follow each other
    without gaps from offset 0. Repeated rows are packed once each.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    starts, sequences, offsets = _places(plan(histogram, size))
    # A common length is dealt to several tasks, so that none ranks more rows than the others.
    fair = 1 + sum(histogram.values()) // (RANK_SHARE * shuffle_partitions(pieces.sparkSession))
    slices = 1 + max(histogram.values(), default=0) // fair
    dealt = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    before = (dealt.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "slice", (F.sum("n").over(
                  Window.partitionBy("length").orderBy("slice")) - F.col("n")).alias("before")))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1)
              .join(before, ["length", "slice"])
              .withColumn("rank", F.col("rank") + F.col("before")))

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        key = (lengths.to_numpy(zero_copy_only=False) << 44) + ranks.to_numpy(zero_copy_only=False)
        at = np.searchsorted(starts, key, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequences[at] + key - starts[at]), pa.array(offsets[at])],
            names=["sequence_id", "offset"])

    place = F.arrow_udf(place, "struct<sequence_id:bigint, offset:bigint>")
    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(*[column(c) for c in pieces.columns], "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece of at most ``size`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset``. Every
    document ends with token 0; NULL and empty texts consist of it alone. Only
    documents longer than a sequence are cut. An empty table gives no rows.
    """
    pieces = staged(token_pieces(docs, tokenizer, id_column, text_column, size), "token-pieces")
    return pack(pieces, size)
