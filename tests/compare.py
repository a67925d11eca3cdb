"""Compare a Spark result with a DuckDB reference statement as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from rentstar.sources.schemas import SOURCE_DDL
from rentstar.sources.raw import source_path

IGNORED = {"updated_at"}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_DDL:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_path(source_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql):
    columns = [c for c in df.columns if c not in IGNORED]
    ref_cols = [c for c in con.sql(sql).columns if c not in IGNORED]
    assert columns == ref_cols, f"columns differ: {columns} vs {ref_cols}"
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark     {a}\n reference {b}"
