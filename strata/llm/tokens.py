"""Token ids of whole texts for a BPE vocabulary with word ends.

White space separates tokens of this vocabulary, so the distinct chunks of a
batch of texts are encoded once each. Latin words with any closing punctuation,
which are most of them, go through the merge table together, every other chunk
through the tokenizer itself. Each worker remembers the chunks it has met.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import column, text_udf

VOCABULARY = "word_bpe_49k.json"
END_ID = 0
# Chunks remembered by one Python worker.
REMEMBERED = 600_000
# Texts encoded together. A worker keeps what memory they took for as long as it lives.
TEXTS_TOGETHER = 250
WORD_END = "</w>"
# Marks the end of a word in the merge table; neither letter nor punctuation.
END_MARK = "\x01"
# Letters before this one are single code points in normal form, whatever surrounds them.
AFTER_LATIN = "\u0250"


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder(dict):
    """Encodes texts to little-endian 32-bit token ids, exactly as the tokenizer file does.

    Holds the ids of the chunks met so far.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.special = [t["content"] for t in settings["added_tokens"]]
        byte_of = _byte_characters()
        ranks = {}
        for token, rank in settings["model"]["vocab"].items():
            if token not in self.special:
                end = token.endswith(WORD_END)
                body = bytes(byte_of[c] for c in (token[:-len(WORD_END)] if end else token))
                ranks[body + END_MARK.encode() * end] = rank
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{END_MARK}]+{END_MARK}", mergeable_ranks=ranks,
                                        special_tokens={})
        self.is_end = np.zeros(max(ranks.values()) + 1, bool)
        self.is_end[[rank for token, rank in ranks.items() if token.endswith(END_MARK.encode())]] = True

    def _plainly(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks: all of them go through the merge table at once."""
        if len(self) > REMEMBERED:
            self.clear()
            self[""] = b""
        new, words, sizes = [], [], []
        for chunk in chunks:
            if chunk not in self:
                word = chunk.rstrip(punctuation)
                if word and not _is_latin(word):
                    self[chunk] = self._plainly(chunk)
                    continue
                new.append(chunk)
                parts = [part for part in (word.lower(), chunk[len(word):]) if part]
                words += parts
                sizes.append(len(parts))
        if not new:
            return
        ids = np.array(self.merges.encode_ordinary(END_MARK.join([*words, ""])), np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(self.is_end[ids]) + 1])
        bounds = 4 * ends[np.concatenate([[0], np.cumsum(sizes)])]
        data = ids.astype("<u4").tobytes()
        self.update(zip(new, [data[start:stop] for start, stop in pairwise(bounds.tolist())]))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, a few texts at a time."""
        for start in range(0, len(texts), TEXTS_TOGETHER):
            yield from self._encode(texts.slice(start, TEXTS_TOGETHER))
            pa.default_memory_pool().release_unused()

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text. Equal chunks of all the texts are encoded once."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        special = {i for s in self.special for i in np.flatnonzero(pc.match_substring(texts, s))}
        chunks = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        found = pc.list_flatten(chunks).dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        joined = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary()).take(found.indices)
        # The ids of all chunks lie side by side; a text's are those from its first chunk to its last.
        places = np.frombuffer(joined.buffers()[1], np.int64)[chunks.offsets.to_numpy()]
        data = joined.buffers()[2]
        for i, (start, stop) in enumerate(pairwise(map(int, places))):
            yield self._plainly(texts[i].as_py()) if i in special else data[start:stop].to_pybytes()


def _is_latin(word: str) -> bool:
    """Whether a chunk is one word whose lower case doesn't depend on its surroundings."""
    return word.isalpha() and (word.isascii() or max(word) < AFTER_LATIN and "\u0130" not in word)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, built once per Python worker."""
    return Encoder(path)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", size: int = 2048) -> DataFrame:
    """Pieces of at most ``size`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``tokenizer`` is the path of the vocabulary file, readable on every
    executor. NULL counts as the empty text.
    """
    path = tokenizer or default_tokenizer()
    step = 4 * size

    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for ids in encoder(path).encode(texts):
            ids += array("I", [END_ID]).tobytes()
            parts = [ids[i:i + step] for i in range(0, len(ids), step)]
            rows.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for p in parts])
        return pa.array(rows, pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64())])))

    cut = text_udf(cut, "array<struct<length:bigint, ids_crc32:bigint>>")
    found = docs.select(column(id_column).alias("doc_id"), cut(column(text_column)).alias("pieces"))
    return (found.select("doc_id", F.posexplode("pieces").alias("piece", "cut"))
            .select("doc_id", "piece", (F.col("piece").cast("long") * size).alias("start"),
                    "cut.length", "cut.ids_crc32"))
