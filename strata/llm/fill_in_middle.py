"""Fill-in-the-middle training texts.

A share of the documents is cut into prefix, middle and suffix at two random
places between words, and written with the middle last, so that a model learns
to fill gaps. The work runs on whole Arrow batches: every text becomes a list
of units, the lists are flattened beside the number of their text, each unit
gets its place within the text and so its role, and the units of a role are
joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import column, text_udf

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

# A unit is a word with the white space before it, or white space at the end.
_UNIT = rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+"
# UTF-8 never uses this byte, so it can mark the end of a unit.
_END = b"\xff"

_CUT = "struct<n:bigint, form:string, output:string, prefix_chars:bigint, middle_chars:bigint>"


def _joined(values: pa.Array, parents: np.ndarray, chosen: np.ndarray, texts: int) -> pa.Array:
    """The chosen units of each text as one string."""
    sizes = np.bincount(parents[chosen], minlength=texts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, values.filter(pa.array(chosen)))
    return pc.binary_join(lists, b"").cast(pa.string())


def _cut(texts: pa.Array, first: pa.Array, second: pa.Array, kind: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, b"")
    marked = pc.replace_substring_regex(texts, pattern=_UNIT, replacement=rb"\0" + _END)
    # Each text ends with a mark or is empty, so its list has one empty string too many.
    units = pc.split_pattern(marked, _END)
    n = pc.list_value_length(units).to_numpy() - 1
    parents = pc.list_parent_indices(units).to_numpy()
    starts = np.concatenate([[0], np.cumsum(n + 1)])
    ordinals = np.arange(len(parents)) - starts[parents]
    ends = np.sort(np.stack([first.to_numpy() % (n + 1), second.to_numpy() % (n + 1)]), axis=0)
    role = (ordinals >= ends[0][parents]).astype(np.int8) + (ordinals >= ends[1][parents])
    values = pc.list_flatten(units)
    prefix, middle, suffix = (_joined(values, parents, role == r, len(texts)) for r in range(3))
    marks = pc.match_substring_regex(texts, pattern="<[PSM]>")
    form = pc.if_else(pc.or_(marks, pa.array(n == 0)), PLAIN, kind)
    output = pc.case_when(
        pc.make_struct(pc.equal(form, PSM), pc.equal(form, SPM)),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        texts.cast(pa.string()))
    cut = pc.not_equal(form, PLAIN)
    chars = [pc.if_else(cut, pc.utf8_length(part).cast(pa.int64()), None) for part in (prefix, middle)]
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), form, output, *chars],
        names=["n", "form", "output", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   seed: int = 42, cut_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n``, ``form``, ``output``, ``prefix_chars``, ``middle_chars``.

    ``n`` counts the units of the text. ``cut_percent`` of the documents are
    cut, and ``spm_percent`` of those have the suffix before the prefix (form
    ``spm``, else ``psm``). The others keep their text (``plain``), as do empty
    texts and those that hold a marker themselves. Cuts depend on the seed and
    the id only, so a rerun repeats them; rows of one id are cut at the same
    numbers. NULL counts as the empty text, a NULL id as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(column(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    kind = (F.when(draws[2] % 100 >= cut_percent, PLAIN)
            .when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM))
    cut = text_udf(_cut, _CUT)
    return (docs.select(column(id_column).alias("doc_id"),
                        cut(column(text_column).cast("binary"), draws[0], draws[1], kind).alias("cut"))
            .select("doc_id", "cut.*"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    def parts(first: str) -> tuple[Column, Column, Column]:
        rest = F.substr(output, F.lit(len(first) + 1))
        second = SUFFIX if first == PREFIX else PREFIX
        tail = F.split_part(rest, F.lit(second), F.lit(2))
        return (F.split_part(rest, F.lit(second), F.lit(1)), F.split_part(tail, F.lit(MIDDLE), F.lit(1)),
                F.split_part(tail, F.lit(MIDDLE), F.lit(2)))

    prefix, suffix, middle = parts(PREFIX)
    late_suffix, late_prefix, late_middle = parts(SUFFIX)
    return (F.when(form == PSM, F.concat(prefix, middle, suffix))
            .when(form == SPM, F.concat(late_prefix, late_middle, late_suffix)).otherwise(output))
