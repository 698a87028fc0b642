"""Text rules: match keys, code decoding, prefixes and padding tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import UNKNOWN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: str | Column) -> Column:
    """Key for comparing, joining and grouping text: upper-cased, trailing spaces dropped.

    Leading spaces still count, and NULL stays NULL (so it never joins).
    """
    return F.upper(F.rtrim(_col(c)))


def decode_labels(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code, trimmed of spaces and upper-cased, to its label; anything else to ``default``."""
    code = F.upper(F.trim(_col(c)))
    expr = None
    for key, label in mapping.items():
        expr = (F.when(code == F.lit(key), F.lit(label)) if expr is None
                else expr.when(code == F.lit(key), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` in any letter case; nothing is trimmed first."""
    c = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
                  F.substring(c, n + 1, 2**31 - 1)).otherwise(c)


def remove_separator(c: str | Column, sep: str = "-") -> Column:
    """Remove every occurrence of a one-character separator."""
    return F.translate(_col(c), sep, "")


def normalize_country(c: str | Column, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Country codes to names; blank or NULL to ``blank``; other values trimmed, case kept."""
    c = _col(c)
    t = F.trim(c)
    code = F.upper(t)
    expr = F.when(c.isNull() | (t == F.lit("")), F.lit(blank))
    for key, name in aliases.items():
        expr = expr.when(code == F.lit(key), F.lit(name))
    return expr.otherwise(t)


def leading_space(c: str | Column) -> Column:
    """True when the text starts with a space (trailing spaces alone do not count)."""
    return F.startswith(_col(c), F.lit(" "))


def padded(c: str | Column) -> Column:
    """True when the text starts or ends with a space."""
    c = _col(c)
    return F.startswith(c, F.lit(" ")) | F.endswith(c, F.lit(" "))
