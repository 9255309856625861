"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import decimal

TABLES = ["patients", "admissions", "diagnoses_icd", "icustays", "chartevents", "vital_messages",
          "d_items", "extract_lines"]


def duckdb_rows(folder: str, sql: str):
    """(column names, rows as tuples) of a DuckDB query; NULL and NaN stay distinct."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else
                 (1, f"{x:.6f}") if isinstance(x, float) else (1, str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def frame_rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    """Rows of ``df`` equal the rows of ``sql`` (as a multiset unless ``ordered``)."""
    columns, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    got = spark_rows(df)
    want = frame_rows(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
