"""Comparing Spark results with DuckDB reference SQL as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["post_lines", "headline_lines", "listing_lines", "price_lines", "timeline_pages",
          "watch_lines", "places", "lexicon", "post_languages", "search_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def rows_of_spark(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(norm(d[c]) for c in columns))
    return out


def key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_rows, sql_rows, label: str = ""):
    a, b = sorted(spark_rows, key=key), sorted(sql_rows, key=key)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{label}: {len(a)} spark rows vs {len(b)} sql rows\n"
                             f"only spark: {only_a}\nonly sql: {only_b}")
