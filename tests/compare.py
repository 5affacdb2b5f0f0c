"""Multiset comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("game_lines", "game_messages", "activity_lines", "coded_lines", "calorie_guide_lines",
          "sleep_guide_lines", "text_lines")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(spark_df, con, sql, skip=("processing_time",)):
    sql_cols = con.sql(sql).columns
    columns = [c for c in spark_df.columns if c not in skip]
    assert columns == [c for c in sql_cols if c not in skip], (columns, sql_cols)
    a = rows_of_spark(spark_df, columns)
    b = rows_of_sql(con, sql, columns)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=_key)[:5]}; "
            f"only in SQL: {sorted(sb - sa, key=_key)[:5]}"
        )
