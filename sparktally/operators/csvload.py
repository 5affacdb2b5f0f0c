"""Loading comma-separated lines into typed tables.

The loaders read raw lines, not a CSV reader's records, because the files
carry headers anywhere (also mid-file, behind a byte-order mark) and their
damage must be reported line by line. For each line the rules are:

* a line *containing* the header text is a header and is skipped;
* an empty line (length zero) is skipped;
* the rest is split on every comma with no quoting or trimming, trailing
  empty fields are dropped, and fields are named by position;
* missing fields and empty fields are null;
* more fields than columns rejects the line (``too_many_fields``), and so
  does a value that does not convert to its column type (``bad_value``,
  naming the first such column).

Everything is a per-row projection; a load never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.functions.fields import empty_to_null, field, split_drop_trailing_empty, strict_date, strict_long
from sparktally.operators.common import evaluate_once

_SPARK_TYPES = {"text": T.StringType(), "int": T.LongType(), "date": T.DateType()}


@dataclass(frozen=True)
class CsvSpec:
    """Columns of a delimited file, in order, as ``(name, kind)`` with kind
    ``text``, ``int`` (64-bit, optional sign and ASCII digits) or ``date``
    (``yyyy-M-d``, a real calendar day)."""

    columns: tuple[tuple[str, str], ...]

    @property
    def header(self) -> str:
        return ",".join(name for name, _ in self.columns)

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in self.columns])


# Column layouts of the fitness files, in file order.
MEMBER_ACTIVITY = CsvSpec((
    ("Member_ID", "int"), ("First_Name", "text"), ("Last_Name", "text"), ("Gender", "text"),
    ("Birth_Date", "date"), ("Height", "int"), ("Weight", "int"), ("Hours_Sleep", "int"),
    ("Calories_Consumed", "int"), ("Exercise_Calories_Burned", "int"), ("Date", "date"),
))
CODED_VALUES = CsvSpec((("ID", "text"), ("Code", "text"), ("Value", "text"), ("Date", "text")))
CALORIE_GUIDE = CsvSpec((
    ("Gender", "text"), ("Min_Age", "int"), ("Max_Age", "int"),
    ("Sedentary", "int"), ("Moderately_Active", "int"), ("Active", "int"),
))
SLEEP_GUIDE = CsvSpec((
    ("Age_Group", "text"), ("Min_Age", "int"), ("Max_Age", "int"),
    ("Min_Sleep_Hours_Per_Day", "int"), ("Max_Sleep_Hours_Per_Day", "int"),
))

# Kinds of line in a classified table.
HEADER, EMPTY, LOADED, REJECTED = "header", "empty", "loaded", "rejected"


def _convert(raw: Column, kind: str) -> Column:
    if kind == "int":
        return strict_long(raw)
    if kind == "date":
        return strict_date(raw)
    return raw


def classify_lines(lines: DataFrame, spec: CsvSpec, line_col: str = "line") -> DataFrame:
    """Add ``line_kind``, the typed columns of ``spec``, ``reason`` and
    ``bad_column`` to each line.

    The work is staged in three projections (split, convert, classify) so
    that each field is split and converted once per line.
    """
    line = F.col(line_col)
    split = lines.select("*", split_drop_trailing_empty(line).alias("__parts"))
    raws = [empty_to_null(field(F.col("__parts"), i)).alias(f"__raw{i}") for i in range(len(spec.columns))]
    split = split.select("*", F.size("__parts").alias("__n"), *raws).drop("__parts")
    typed = split.select(
        "*", *[_convert(F.col(f"__raw{i}"), kind).alias(name) for i, (name, kind) in enumerate(spec.columns)]
    )
    bad = [
        F.when(F.col(f"__raw{i}").isNotNull() & F.col(name).isNull(), F.lit(name))
        for i, (name, kind) in enumerate(spec.columns)
        if kind != "text"
    ]
    first_bad = F.coalesce(*bad) if bad else F.lit(None).cast("string")
    flagged = typed.select(
        "*", (F.col("__n") > len(spec.columns)).alias("__too_many"), first_bad.alias("__first_bad")
    )
    too_many, first_bad = F.col("__too_many"), F.col("__first_bad")
    kind = (
        F.when(line.contains(spec.header), F.lit(HEADER))
        .when(F.length(line) == 0, F.lit(EMPTY))
        .when(too_many | first_bad.isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(LOADED))
    )
    reason = F.when(too_many, F.lit("too_many_fields")).when(first_bad.isNotNull(), F.lit("bad_value"))
    out = flagged.select("*", kind.alias("line_kind"))
    return evaluate_once(out.select(
        *[c for c in lines.columns],
        "line_kind",
        *spec.names,
        F.when(F.col("line_kind") == REJECTED, reason).alias("reason"),
        F.when((F.col("line_kind") == REJECTED) & ~too_many, first_bad).alias("bad_column"),
    ))


def load_rows(lines: DataFrame, spec: CsvSpec) -> DataFrame:
    """The typed rows of every line that loads."""
    return classify_lines(lines, spec).where(F.col("line_kind") == LOADED).select(*spec.names)


def rejected_lines(lines: DataFrame, spec: CsvSpec) -> DataFrame:
    """``path, line_no, line, reason, bad_column`` of every rejected line."""
    return (
        classify_lines(lines, spec)
        .where(F.col("line_kind") == REJECTED)
        .select("path", "line_no", "line", "reason", "bad_column")
    )


def load_counts(lines: DataFrame, spec: CsvSpec) -> DataFrame:
    """Per file: lines read, header and empty lines skipped, rows loaded and
    lines rejected."""
    kind = F.col("line_kind")
    return classify_lines(lines, spec).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(kind == HEADER).alias("header_lines"),
        F.count_if(kind == EMPTY).alias("empty_lines"),
        F.count_if(kind == LOADED).alias("loaded_rows"),
        F.count_if(kind == REJECTED).alias("rejected_lines"),
    )


def glob_regex(pattern: str) -> str:
    """A file glob (``*``, ``?``, ``[...]``, ``{a,b}``) as an anchored regex;
    ``*`` and ``?`` do not cross ``/``."""
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            if pattern[i:i + 2] == "**":
                out.append(".*")
                i += 2
                continue
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(r"\[")
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            j = pattern.find("}", i + 1)
            if j < 0:
                out.append(r"\{")
            else:
                alts = pattern[i + 1:j].split(",")
                out.append("(?:" + "|".join(glob_regex(a)[1:-1] for a in alts) + ")")
                i = j
        else:
            out.append("\\" + c if c in r".^$+()|\\" else c)
        i += 1
    return "^" + "".join(out) + "$"


def matching_paths(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines of the files whose path matches the glob ``pattern``."""
    return lines.where(F.col("path").rlike(glob_regex(pattern)))
