"""License notices found by MinHash bands over overlapping text windows.

Documents are read in overlapping windows of words, sized to the notices looked
for. The smallest hash under each of several permutations is compared with
those of the templates; one agreement retrieves a window. Its word shingles are
then compared with the template's in full.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import column
from strata.llm.license_texts import LICENSES

SHINGLE = 5
CONTAINMENT = 0.8
# The chance that the bands miss a window that holds a notice.
MISS = 0.005


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, as an array; empty without any."""
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def shingles(words: Column, size: int) -> Column:
    """A hash for every ``size`` consecutive words, in order."""
    last = F.size(words) - size + 1
    return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, size))))


@dataclass(frozen=True)
class Windows:
    """Window layout for templates of ``length`` shingles of ``size`` words each.

    Some window holds every run of ``length`` shingles whole, so a notice that
    passes the containment check has at least ``similarity`` to its window.
    """

    size: int
    length: int

    @property
    def stride(self) -> int:
        return max(1, self.length // 2)

    @property
    def width(self) -> int:
        return self.length + self.stride - 1

    @property
    def bands(self) -> int:
        needed = math.ceil(CONTAINMENT * self.length)
        similarity = needed / (self.width + self.length - needed)
        return 1 if similarity == 1 else math.ceil(math.log(MISS) / math.log(1 - similarity))


def _seed(band: int) -> int:
    """A fixed 64-bit pattern per band; flipping its bits in every hash permutes their order."""
    return int.from_bytes(hashlib.sha256(b"band %d" % band).digest()[:8], "big", signed=True)


def _least(hashes: list[int], band: int) -> int:
    """The hash that comes first in the band's order."""
    return min(hashes, key=lambda h: h ^ _seed(band))


def _holds_any(hashes: str, known: list[int]) -> Column:
    return F.exists(hashes, lambda h: h.isin(known))


def _retrieved(hashes: Column, layout: Windows, templates: list[list[int]]) -> Column:
    """Starts of windows whose smallest hash agrees with a template's in any band."""
    def agrees(start: Column) -> Column:
        window = F.slice(hashes, start, layout.width)
        found = F.lit(False)
        for band in range(layout.bands):
            seed = _seed(band)
            least = F.array_min(F.transform(window, lambda h: h.bitwiseXOR(F.lit(seed))))
            found = found | least.isin(sorted({_least(t, band) ^ seed for t in templates}))
        return found

    starts = F.sequence(F.lit(1), F.size(hashes), F.lit(layout.stride))
    return F.when(F.size(hashes) > 0, F.filter(starts, agrees))


def _once(*values: Column) -> Column:
    """Columns that later expressions read instead of computing them again per array element."""
    return F.inline(F.array(F.struct(*values)))


def find_licenses(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = LICENSES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and license in it: ``doc_id``, ``license``, ``containment``, ``start_word``.

    ``containment`` is the share of the notice's distinct five-word shingles
    (the whole notice, if shorter) within a window, 0.8 at least; ``start_word``
    counts from 0 to the first such window. Case and punctuation don't matter.
    NULL and empty texts hold no notice; rows that repeat an id are one
    document. ``notices`` maps each license to its notice or to several, of
    which the best counts. It is broadcast, so it must fit in memory. Without
    it, the notices and texts of common licenses are looked for.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(name, notice) for name, known in sorted(notices.items())
         for notice in ([known] if isinstance(known, str) else known)], "license string, notice string")
    table = table.select("license", words(F.col("notice")).alias("words"))
    templates: dict[Windows, list[tuple[str, list[int]]]] = {}
    for size in range(1, SHINGLE + 1):
        long_enough = F.size("words") >= size if size == SHINGLE else F.size("words") == size
        for row in table.filter(long_enough).select(
                "license", F.array_distinct(shingles(F.col("words"), size)).alias("hashes")).collect():
            templates.setdefault(Windows(size, len(row["hashes"])), []).append(tuple(row))
    sizes = sorted({layout.size for layout in templates})
    read = docs.select(column(id_column).alias("doc_id"),
                       _once(words(column(text_column)).alias("words")))
    read = read.select("doc_id", _once(*[shingles(F.col("words"), s).alias(f"by_{s}") for s in sizes]))
    layouts = list(templates)
    # A window can only agree with a template if it holds the template's smallest hash,
    # so documents without any of these need no windows.
    smallest: dict[int, set[int]] = {s: set() for s in sizes}
    for layout in layouts:
        for _, hashes in templates[layout]:
            smallest[layout.size] |= {_least(hashes, band) for band in range(layout.bands)}
    possible = F.lit(False)
    for size in sizes:
        possible = possible | _holds_any(f"by_{size}", sorted(smallest[size]))
    read = read.filter(possible)
    hits = read.select("doc_id", *[f"by_{s}" for s in sizes], F.array(*[
        F.coalesce(_retrieved(F.col(f"by_{layout.size}"), layout, [h for _, h in templates[layout]]),
                   F.array().cast("array<int>")) for layout in layouts]).alias("starts"))
    hits = hits.filter(F.exists("starts", lambda s: F.size(s) > 0))
    windows = hits.select("doc_id", *[f"by_{s}" for s in sizes],
                          F.posexplode("starts").alias("layout", "at"))
    width = F.element_at(F.array(*[F.lit(w.width) for w in layouts]), F.col("layout") + 1)
    hashes = F.coalesce(*[F.when(F.col("layout") == i, F.col(f"by_{w.size}"))
                          for i, w in enumerate(layouts)])
    windows = (windows.select("doc_id", "layout", hashes.alias("hashes"), F.explode("at").alias("start"))
               .select("doc_id", "layout", "start", F.slice("hashes", F.col("start"), width).alias("window")))
    known = F.broadcast(spark.createDataFrame(
        [(i, name, h) for i, w in enumerate(layouts) for name, h in templates[w]],
        "layout int, license string, template array<bigint>"))
    containment = F.size(F.array_intersect("template", "window")) / F.size("template")
    return (windows.join(known, "layout").withColumn("containment", containment)
            .filter(F.col("containment") >= CONTAINMENT).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"),
                 (F.min("start") - 1).cast("long").alias("start_word")))
