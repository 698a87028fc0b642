"""Words of many texts at once, as arrays: boundaries, hashes and hashes of word runs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text that one set of arrays covers; a longer text gets a set of its own.
BLOCK_BYTES = 1 << 18

# Bytes of a word's opening, where inflected forms agree.
HEAD_BYTES = 4

BASE = np.uint64(0x9E3779B97F4A7C15)
# Inverse of BASE modulo 2**64, which shifts a word's hash to a common origin.
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    return _powers(base, 1 << max(18, (count - 1).bit_length()))[:count]


@lru_cache(maxsize=8)
def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def byte_table(word_bytes) -> bytes:
    """A translation table: A-Z lower-cased, bytes that belong to no word turned into spaces."""
    return bytes(b + 32 if 65 <= b <= 90 else b if word_bytes(b) else 32 for b in range(256))


# Letters, digits and everything beyond ASCII.
WORD_TABLE = byte_table(lambda b: b >= 128 or 48 <= b <= 57 or 97 <= b <= 122)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about ``limit`` bytes; NULL becomes an empty text."""
    group, size = [], 0
    for scalar in texts:
        text = scalar.as_py() or b""
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@dataclass
class Words:
    """Words of consecutive texts: a hash per word and per word's opening bytes, and the
    position of each text's first word, with the number of words at the end."""

    hashes: np.ndarray
    heads: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], table: bytes = WORD_TABLE) -> Words:
        data = np.frombuffer((b" ".join(texts) + b" ").translate(table), np.uint8)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = data != 32
        edges = np.diff(inside)
        starts = np.flatnonzero(edges == 1)
        ends = np.flatnonzero(edges == -1)
        if len(data) and inside[-1]:
            ends = np.append(ends, len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)),
                  out=total[1:])
        origin = powers(BASE_INVERSE, len(data))[starts]
        hashes = (total[ends] - total[starts]) * origin
        heads = (total[np.minimum(starts + HEAD_BYTES, ends)] - total[starts]) * origin
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        begins = np.concatenate([[0], np.cumsum(lengths)])
        return cls(mixed(hashes), mixed(heads), np.searchsorted(starts, begins))

    def runs(self, length: int) -> np.ndarray:
        """A hash for the run of ``length`` words that starts at each word."""
        count = max(0, len(self.hashes) - length + 1)
        out = np.zeros(count, np.uint64)
        for i in range(length):
            out = out * BASE + self.hashes[i:i + count]
        return mixed(out)

    def room(self, count: int) -> np.ndarray:
        """Words from each of the first ``count`` words to the end of its own text."""
        ends = np.repeat(self.first[1:], np.diff(self.first))
        return (ends - np.arange(len(ends)))[:count]
