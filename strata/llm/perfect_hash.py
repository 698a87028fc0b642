"""A minimal perfect hash of a set of words: each word has a slot of its own, without gaps.

Words fall into a bit table by a hash; those alone in their place keep it, the
others go on to a smaller table with another hash. A word's slot is the number
of kept places before its own. The words themselves are stored by slot, so that
a word outside the set is told apart for certain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def _hashes(words: list[bytes], level: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, level) for w in words), np.uint64, len(words))


class PerfectHash:
    """Slots 0 to ``len(words) - 1`` for distinct words."""

    def __init__(self, words: list[bytes]):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # bits, and kept places before each 64
        left, kept, slots = np.arange(len(words)), 0, np.zeros(len(words), np.int64)
        while len(left):
            # Twice as many places as words, in groups of 64.
            groups = len(left) // 32 + 1
            place = (_hashes([words[i] for i in left], len(self.levels)) % np.uint64(64 * groups)).astype(np.int64)
            alone = np.bincount(place, minlength=64 * groups) == 1
            before = kept + np.cumsum(alone) - alone
            bits = np.packbits(alone, bitorder="little").view("<u8")
            self.levels.append((bits, before[::64]))
            found = alone[place]
            slots[left[found]] = before[place[found]]
            left, kept = left[~found], kept + int(found.sum())
        self.words = pa.array(words, pa.binary()).take(pa.array(np.argsort(slots)))

    def __len__(self) -> int:
        return len(self.words)

    def slots(self, words: list[bytes]) -> np.ndarray:
        """The slot of each word, -1 for words outside the set."""
        out, left = np.full(len(words), -1), np.arange(len(words))
        for level, (bits, before) in enumerate(self.levels):
            if not len(left):
                break
            place = _hashes([words[i] for i in left], level) % np.uint64(64 * len(bits))
            group, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            found = (bits[group] >> bit & np.uint64(1)).astype(bool)
            below = bits[group] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (before[group] + np.bitwise_count(below))[found]
            left = left[~found]
        hit = np.flatnonzero(out >= 0)
        same = pc.equal(self.words.take(pa.array(out[hit])), pa.array([words[i] for i in hit], pa.binary()))
        out[hit[~same.to_numpy(zero_copy_only=False)]] = -1
        return out
