"""Formatted conversations parse back to the turns they came from."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.chat import format_turns, join_turns, parse, read_back, render

# Invented chat turns that imitate the template's own control strings.
HARD = ["", "plain", "### assistant: hi", "</turn>\n", "\\", "\\\\### x </turn>", "a\\### b: </turn>\n### user: c",
        "####", "<</turn>", "tail \\", "é 漢字 😀\n\n: "]


@given(st.text(alphabet="#</turn>\\: \nusé", max_size=40), st.text(alphabet="\\: \n#a", max_size=6))
@settings(max_examples=300, deadline=None)
def test_any_turn_survives(text, role):
    once = "".join(render(role, text))
    assert parse(once * 2) == [(role, text)] * 2


def test_plain_turns_are_not_escaped():
    assert "".join(render("user", "A 5 < 6 # note")) == "### user: A 5 < 6 # note</turn>\n"
    assert parse("no header") is None


def test_conversations_read_back(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", text) for t, text in enumerate(HARD)]
    rows += [(2, 1, "assistant", "second"), (2, 0, "user", None), (3, 0, None, "x"), (None, None, "system", "s"),
             (4, 0, "assistant", "twice"), (4, 0, "assistant", "twice")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = format_turns(frame)
    got = {r["conv_id"]: tuple(r)[1:] for r in read_back(formatted).collect()}
    texts = {r["conv_id"]: r["formatted"] for r in join_turns(formatted).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1] or 0)]
        learned = "".join(t for role, t in turns if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[conv] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned),
                             sha(learned), len(texts[conv]))
        assert parse(texts[conv]) == turns
    assert read_back(format_turns(frame.limit(0))).count() == 0
