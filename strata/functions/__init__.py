"""Column-level rules: each function returns a built-in Spark Column expression.

They stay JVM-side and inside whole-stage code generation, so a rule costs
no Python round trip, and several rules can share one ``select``.
"""

from strata.functions.amounts import repair_amount, repair_price
from strata.functions.dates import (
    as_of_date, as_of_timestamp, calendar_months_between, completed_years, parse_int_date,
    strict_int_date_invalid)
from strata.functions.text import (
    decode_labels, leading_space, match_key, normalize_country, padded, remove_separator,
    strip_prefix)

__all__ = [
    "repair_amount", "repair_price", "as_of_date", "as_of_timestamp", "calendar_months_between",
    "completed_years", "parse_int_date", "strict_int_date_invalid", "decode_labels",
    "leading_space", "match_key", "normalize_country", "padded", "remove_separator",
    "strip_prefix",
]
