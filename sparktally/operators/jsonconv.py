"""Turning CSV lines into JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.fields import field, is_signed_digits, split_drop_trailing_empty, strip_bom
from sparktally.functions.text import json_string
from sparktally.operators.common import evaluate_once
from sparktally.operators.csvload import MEMBER_ACTIVITY, CsvSpec

# A comma and the field after it: quoted (only when the quote opens the field,
# "" escapes a quote, and the closing quote ends the field) or anything up to
# the next comma. Possessive, so that long fields need no deep recursion.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf',({_QUOTED}(?=,|\z)|[^,]*+)'


def split_csv_fields(line: Column) -> Column:
    """Fields of a CSV line, unquoting fields that start with a double quote."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(rf"\A{_QUOTED}\z"),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def json_object(names: Column, values: Column) -> Column:
    """Compact JSON object pairing ``names`` with ``values`` by position,
    over as many pairs as there are values; all values are JSON strings."""
    pairs = F.transform(
        values, lambda v, i: F.concat(json_string(F.get(names, i)), F.lit(":"), json_string(v))
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def json_object_pretty(names: Column, values: Column, indent: str = "  ") -> Column:
    """The object of :func:`json_object` laid out one member per line,
    indented for its place inside a JSON array."""
    pairs = F.transform(
        values,
        lambda v, i: F.concat(F.lit(indent * 2), json_string(F.get(names, i)), F.lit(": "), json_string(v)),
    )
    return F.concat(F.lit(indent + "{\n"), F.array_join(pairs, ",\n"), F.lit("\n" + indent + "}"))


def csv_records_to_json(lines: DataFrame) -> DataFrame:
    """Each non-empty line after a file's first line as a JSON object named by
    that first line (its byte-order mark removed).

    Returns ``path, line_no, line, fields, names, json, reason``: ``reason`` is
    ``too_many_fields`` (and ``json`` null) when the record has more fields
    than the header names. A header repeated mid-file is an ordinary record.

    The first line of each file is found with a per-file aggregate (one row
    per file) and joined back, so no file is ever sorted as a whole.
    """
    firsts = (
        lines.groupBy("path")
        .agg(F.min_by("line", "line_no").alias("__first_line"), F.min("line_no").alias("__first_no"))
        .select("path", "__first_no", split_csv_fields(strip_bom(F.col("__first_line"))).alias("names"))
    )
    recs = (
        lines.join(firsts, "path")
        .where((F.col("line_no") > F.col("__first_no")) & (F.length("line") > 0))
        .withColumn("fields", split_csv_fields(F.col("line")))
    )
    recs = evaluate_once(recs.select("path", "line_no", "line", "fields", "names"))
    too_many = F.size("fields") > F.size("names")
    return recs.select(
        "path", "line_no", "line", "fields", "names",
        F.when(~too_many, json_object(F.col("names"), F.col("fields"))).alias("json"),
        F.when(too_many, F.lit("too_many_fields")).alias("reason"),
    )


def _plain_integer(text: Column) -> Column:
    """Signed digits of any length without plus sign and leading zeros."""
    plain = F.regexp_replace(text, r"\A(?:\+|(-))?0*([0-9]+)\z", "$1$2")
    return F.when(plain == "-0", "0").otherwise(plain)


def _typed_json(spec: CsvSpec) -> Column:
    """A compact JSON object of the columns of ``spec``, all given as text."""
    members = [F.concat(F.lit(f'"{name}":'), F.col(name) if kind == "int" else json_string(F.col(name))) for name, kind in spec.columns]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def member_line_to_json(lines: DataFrame, spec: CsvSpec = MEMBER_ACTIVITY) -> DataFrame:
    """Add ``value`` (compact JSON of a member line) and ``reason``.

    Header and empty lines get neither. Fields are split on commas with
    trailing empty fields dropped; a line with fewer fields than columns, or
    with a non-integer in an integer column, is rejected. Extra fields are
    ignored. Integers are written as plain decimal numbers, everything else
    as JSON strings exactly as written.
    """
    line = F.col("line")
    split = lines.select("*", split_drop_trailing_empty(line).alias("__parts"))
    fields = split.select(
        *lines.columns,
        F.size("__parts").alias("__n"),
        *[field(F.col("__parts"), i).alias(f"__f{i}") for i in range(len(spec.columns))],
    )
    members, bad = [], []
    for i, (name, kind) in enumerate(spec.columns):
        raw = F.col(f"__f{i}")
        if kind == "int":
            members.append(F.when(is_signed_digits(raw), _plain_integer(raw)).alias(name))
            bad.append(F.col(name).isNull())
        else:
            members.append(raw.alias(name))
    typed = fields.select(*lines.columns, "__n", *members)
    short = F.col("__n") < len(spec.columns)
    any_bad = F.lit(False)
    for b in bad:
        any_bad = any_bad | b
    skipped = line.contains(spec.header) | (F.length(line) == 0)
    flagged = typed.select("*", skipped.alias("__skipped"), (~skipped & (short | any_bad)).alias("__rejected"))
    return evaluate_once(flagged.select(
        *lines.columns,
        F.when(~F.col("__skipped") & ~F.col("__rejected"), _typed_json(spec)).alias("value"),
        F.when(F.col("__rejected"), F.when(short, F.lit("missing_field")).otherwise(F.lit("bad_value"))).alias("reason"),
    ))
