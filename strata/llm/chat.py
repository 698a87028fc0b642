"""Chat formatting with a template whose text can be parsed back.

Each turn is rendered between a role header and an end mark. The rendered turn
is parsed again by the same grammar; if role or text come back different, the
characters that clash with the grammar are escaped until they come back
identical. Formatted turns of a conversation, joined in order, are its text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HEADER, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
# The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

# A turn is a header, a role, a text and an end mark. A backslash makes the next
# character plain; without one, "###" and "</turn>" can't occur in a text.
_TURN = re.compile(r"### ((?:[^\\:\n]|\\.)*+): ((?:[^\\#<]++|\\.|#(?!##)|<(?!/turn>))*+)</turn>\n", re.S)
_PLAIN = re.compile(r"\\(.)", re.S)
_CLASHING = re.compile(r"[\\#<]")
_CLASHING_IN_ROLE = re.compile(r"[\\:\n]")


def unescape(text: str) -> str:
    return _PLAIN.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of formatted text; None if it doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            return None
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def render(role: str, text: str) -> tuple[str, str, str]:
    """Header, text and end mark of a turn, escaped only as far as the round trip needs."""
    head, body = role, text
    for part in ("", "text", "role"):
        if part == "text":
            body = _CLASHING.sub(r"\\\g<0>", text)
        elif part == "role":
            head = _CLASHING_IN_ROLE.sub(r"\\\g<0>", role)
        if parse(HEADER + head + AFTER_ROLE + body + END) == [(role, text)]:
            break
    return HEADER + head + AFTER_ROLE, body, END


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``formatted``, ``loss_start``, ``loss_stop``.

    The loss mask covers the characters from ``loss_start`` to before
    ``loss_stop``: the text of assistant turns, nothing of others. NULL roles
    and texts count as empty; repeated rows are turns of their own.
    """
    def rendered(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for role, text in zip(roles.to_pylist(), texts.to_pylist()):
            header, body, end = render(role or "", text or "")
            learned = len(body) if role == LEARNED_ROLE else 0
            rows.append({"formatted": header + body + end, "loss_start": len(header),
                         "loss_stop": len(header) + learned})
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("loss_start", pa.int64()),
                                         ("loss_stop", pa.int64())]))

    rendered = F.arrow_udf(rendered, "struct<formatted:string, loss_start:bigint, loss_stop:bigint>")
    return (conversations.select("conv_id", "turn", rendered("role", "text").alias("out"))
            .select("conv_id", "turn", "out.*"))


def join_turns(formatted: DataFrame) -> DataFrame:
    """Each conversation's formatted text as one string: ``conv_id``, ``formatted``."""
    turns = F.array_sort(F.collect_list(F.struct("turn", "formatted")))
    return formatted.groupBy("conv_id").agg(F.array_join(turns["formatted"], "").alias("formatted"))


class _Digest:
    """What one conversation's formatted turns say, read turn by turn."""

    def __init__(self):
        self.turns, self.characters, self.learned = 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, stop: int) -> None:
        for role, text in parse(formatted) or ():
            self.all.update(f"{role}\n{text}\n".encode())
            self.turns += 1
        text = unescape(formatted[start:stop])
        self.loss.update(text.encode())
        self.learned += len(text)
        self.characters += len(formatted)

    def row(self) -> tuple:
        return (self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.characters)


DIGEST = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
          "loss_sha256 string, formatted_chars bigint")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the text under the loss mask.

    Turns follow each other by ``turn`` (NULL first), equal ones by their
    formatted text. Sorted turns stream through the task, so that a
    conversation of any length takes the memory of one turn.
    """
    names = [part.split()[0] for part in DIGEST.split(", ")]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, *turn in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "formatted", "loss_start", "loss_stop"))):
                if digest is None or conversation != current:
                    if digest:
                        done.append((current, *digest.row()))
                    current, digest = conversation, _Digest()
                digest.add(*turn)
            yield _batch(done)
        if digest:
            yield _batch([(current, *digest.row())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(digests, DIGEST))
