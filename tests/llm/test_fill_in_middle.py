"""Cuts equal those of a plain implementation, and texts come back exactly."""

import hashlib
import re

from pyspark.sql import functions as F

from strata.llm.fill_in_middle import fill_in_middle, restored

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
        return n, "plain", text, None, None
    low, high = sorted((a % (n + 1), b % (n + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if d % 100 < 80:
        return n, "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return n, "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_equals_plain_implementation(spark, documents):
    # Made up: no text, white space only, markers and near-markers, control characters, a long text.
    texts = [None, "", "  ", "a", " a b\n\nc  ", "x<P>y", "<<S <S <", "P> S>a < M>", "é\u0085ç   a\x00b\tc",
             "\U0001f600 \\0 \\1 $1", "word " * 20_000]
    rows = [(100 * k + i, t) for k in range(12) for i, t in enumerate(texts)] + [(5, "twice a row"), (None, "no id at all")] * 2
    docs = documents(rows, extra=("output", "form"))
    out = fill_in_middle(docs.select("doc_id", "text"))
    got = out.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = [(i, *plainly(i, t), t or "") for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs).columns == ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"]


def test_empty_table(documents):
    assert fill_in_middle(documents([])).collect() == []
