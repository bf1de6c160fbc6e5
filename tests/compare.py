"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from costlake.sources.tables import SCHEMAS


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return ("v", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    return ("v", str(v))


def _key(row):
    return tuple((t, "" if x is None else (repr(x) if t != "n" else f"{x:.6g}")) for t, x in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    (ta, va), (tb, vb) = a, b
    if ta == "n" and tb == "n":
        if math.isnan(va) and math.isnan(vb):
            return True
        return math.isclose(va, vb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(df, root: str, sql: str, float_rel: float = 1e-6) -> None:
    """The DataFrame and the SQL return the same rows (any order, floats within tolerance)."""
    cols = df.columns
    sql_cols, sql_rows = duckdb_rows(root, sql)
    assert [c.lower() for c in sql_cols] == [c.lower() for c in cols], (sql_cols, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel=float_rel) for a, b in zip(g, w)), f"\nspark: {g}\nsql:   {w}"
