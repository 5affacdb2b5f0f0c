"""Splitting delimited lines and validating text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 (controls and space), removed by ``trim_control``.
_CONTROL_RUN_EDGES = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# Optional sign and ASCII digits.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# A date written year-month-day with 4-digit year and 1 or 2 digit month and day.
_YMD = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
BOM = "﻿"


def split_keep_empty(line: Column, sep: str = ",") -> Column:
    """Split on every separator, keeping empty fields (also trailing ones)."""
    return F.split(line, _regex_quote(sep), -1)


def split_drop_trailing_empty(line: Column, sep: str = ",") -> Column:
    """Split on every separator, then drop trailing empty fields.

    ``"a,,b,,"`` gives ``[a, "", b]`` and ``",,,"`` gives no fields.
    """
    q = _regex_quote(sep)
    return F.split(F.regexp_replace(line, rf"(?:{q})+\z", ""), q, -1)


def field(parts: Column, i: int) -> Column:
    """The i-th field (0-based) or null when the array is shorter."""
    return F.get(parts, i)


def trim_control(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (space, tab, CR ...)."""
    return F.regexp_replace(c, _CONTROL_RUN_EDGES, "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def strict_int(c: Column) -> Column:
    """Signed 32-bit integer from optional sign and ASCII digits, else null."""
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def strict_long(c: Column) -> Column:
    """Signed 64-bit integer from optional sign and ASCII digits, else null."""
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("bigint"))


def strict_date(c: Column) -> Column:
    """Date from ``yyyy-M-d`` naming a real calendar day, else null."""
    return F.when(c.rlike(_YMD), F.try_to_date(c, "yyyy-M-d"))


def is_signed_digits(c: Column) -> Column:
    return c.rlike(_SIGNED_DIGITS)


def strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^" + BOM, "")


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)
