"""Repeated passages are removed after their first occurrence, and nothing else is."""

import random

from strata.llm.sentence_dedup import remove_repeated_passages, sentences


def prose(draw, count):
    return " ".join(" ".join(f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(2, 30))) + "."
                    for _ in range(count))


def test_sentences_cover_the_text():
    for text in (b"", b" ", b"One. Two! Three?\nFour", b"\n\n", b"a.b. c... d\n", b"  lead " + b"x " * 90, b"...",
                 "É. ü ß!\n".encode()):
        assert b"".join(sentences(text)) == text


def test_passages_over_fifty_words_are_removed_once(documents):
    draw = random.Random(1)
    passages = [prose(draw, n) for n in (4, 6, 9)] + [" ".join(f"v{i}" for i in range(51)) + "."]
    rows = [(i, prose(draw, 3) + " " + draw.choice(passages) + "\n" + prose(draw, 3)) for i in range(30)]
    clean = [(100 + i, prose(draw, 20)) for i in range(10)]
    clean += [(200, None), (201, ""), (202, "Yes. No. Yes. No."), (203, "Yes. No. Yes. No.")]
    itself = (300, passages[0].replace("w", "z") + "\n" + passages[0].replace("w", "z"))
    docs = documents(rows + clean + [itself, (None, rows[0][1])], extra=["removed", "_id"])
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == docs.count()
    seen = set()
    for i, text in rows:
        (passage,) = (p for p in passages if p in text)
        want = text if passage in seen else None
        if want:
            assert passage not in got[i]["text"] and got[i]["n_removed_words"] == len(passage.split())
            assert got[i]["text"].split() == text.replace(passage, "").split()
        else:
            assert got[i]["text"] == text
        seen.add(passage)
    for i, text in clean:
        assert got[i]["text"] == (text or "") and got[i]["n_removed"] == 0
    assert got[300]["text"].split() == itself[1].split("\n")[0].split()
    assert got[None]["text"] == rows[0][1]
    assert remove_repeated_passages(documents([])).count() == 0


def test_passages_inside_long_sentences_are_removed_at_any_offset(documents):
    draw = random.Random(3)
    unpunctuated = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    passage = unpunctuated(60)
    rows = [(i, f"{unpunctuated(i)} {passage} {unpunctuated(30)}") for i in range(14)]
    got = {r["doc_id"]: r for r in remove_repeated_passages(documents(rows)).collect()}
    assert got[0]["text"] == rows[0][1]
    for i, text in rows[1:]:
        left = got[i]["text"].split()
        own = [w for w in text.split() if w not in passage.split()]
        assert [w for w in left if w in own] == own
        assert len(left) - len(own) < 30
