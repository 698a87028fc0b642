"""Token pieces against the tokenizer, and packing against its own rules."""

import zlib
from array import array
from collections import defaultdict

import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm import tokens
from strata.llm.packing import nonnegative_least_squares, pack_documents, plan
from strata.llm.tokens import default_tokenizer


def test_pieces_hold_all_tokens_and_sequences_are_gapless(documents):
    long = "Several ordinary words, and then some more. " * 700
    rows = [(1, None), (2, ""), (3, "don't  stop it! İΣσ é <|endoftext|> 12,5"),
            (4, long), (5, long), (6, "x" * 50_000), (7, "Ünïcode WORDS\twith\x1cseparators...")]
    rows += [(100 + i, "word " * (17 * i % 900)) for i in range(200)]
    placed = pack_documents(documents(rows, extra=["length", "slice"])).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = defaultdict(dict)
    for r in placed:
        pieces[r["doc_id"]][r["piece"]] = (r["start"], r["length"], r["ids_crc32"])
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [ids[a:a + 2048] for a in range(0, len(ids), 2048)]
        assert pieces[i] == {k: (2048 * k, len(c), zlib.crc32(array("I", c).tobytes()))
                             for k, c in enumerate(cuts)}
    sequences = defaultdict(list)
    for r in placed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    bound = -(-sum(r["length"] for r in placed) // 2048)
    assert len(sequences) <= 1.02 * bound + 1


def test_plan_uses_every_document_once():
    for histogram in ({}, {2048: 5}, {1: 1}, {1025: 7, 1023: 3}, {n: n % 7 for n in range(1, 2049)}):
        used = defaultdict(int)
        groups = plan(histogram)
        for n, held in groups:
            assert sum(held) <= 2048
            for length in held:
                used[length] += n
        assert dict(used) == {k: v for k, v in histogram.items() if v}


def test_least_squares_stays_nonnegative():
    import numpy as np
    a = np.array([[1.0, 1.0], [0.0, 1.0]])
    assert np.allclose(nonnegative_least_squares(a, np.array([1.0, 2.0])), [0, 1.5])


def test_empty_table(documents):
    assert pack_documents(documents([])).count() == 0


def test_many_texts_are_encoded_a_few_at_a_time(monkeypatch):
    encoder, sizes, learn = tokens.Encoder(default_tokenizer()), [], tokens.Encoder.learn
    monkeypatch.setattr(tokens.Encoder, "learn", lambda self, chunks: sizes.append(len(chunks)) or learn(self, chunks))
    texts = [f"common word{i} text {i}" for i in range(1000)]
    found = list(encoder.encode(pa.array(texts)))
    plain = Tokenizer.from_file(default_tokenizer())
    assert found == [array("I", plain.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert len(sizes) == 4 and max(sizes) <= 502
