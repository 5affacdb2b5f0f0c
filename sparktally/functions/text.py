"""Word and label formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator of words: any run of characters that are not Unicode letters.
WORD_SEPARATOR = r"[^\p{L}]+"
#: Default pattern of the filtered word count.
DEFAULT_WORD_FILTER = "Flourish|stomach"


def tokens(line: Column, separator: str = WORD_SEPARATOR) -> Column:
    """Array of the non-empty words of ``line``."""
    return F.filter(F.split(line, separator, -1), lambda w: w != "")


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole of ``c`` matches ``pattern`` (case-sensitive)."""
    return c.rlike(r"\A(?:" + pattern + r")\z")


def format_count(word: Column, count: Column) -> Column:
    """``word: count``."""
    return F.concat(word, F.lit(": "), count.cast("string"))


def labelled_row(fields: list[tuple[str, Column]]) -> Column:
    """``name: value, name: value`` in the given order; null shows as ``null``."""
    parts = []
    for name, value in fields:
        parts.append(F.concat(F.lit(name + ": "), F.coalesce(value.cast("string"), F.lit("null"))))
    return F.concat_ws(", ", *parts)


def json_string(c: Column) -> Column:
    """``c`` as a quoted, escaped JSON string literal."""
    quoted = F.to_json(F.array(c))
    return _strip_brackets(quoted)


def _strip_brackets(arr_json: Column) -> Column:
    # to_json(array(s)) is '["..."]'; keep what is between the brackets.
    return F.substring(arr_json, F.lit(2), F.length(arr_json) - 2)
