"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else _Approx(v)
    if isinstance(v, Decimal):
        return _Approx(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


class _Approx(float):
    """A float that compares equal to floats within a relative 1e-9."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-6)

    def __hash__(self):
        return 0

    def __repr__(self):
        return repr(float(self))


def _key(row):
    return tuple("~float" if isinstance(v, _Approx) else (type(v).__name__, v) for v in row)


def duckdb_rows(sql: str, root: str, tables) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(spark_result, duck_result) -> tuple[bool, str]:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=lambda r: repr(_key(r)))
    if len(a) != len(b):
        return False, f"{len(a)} vs {len(b)} rows"
    groups_a, groups_b = {}, {}
    for r in a:
        groups_a.setdefault(repr(_key(r)), []).append(r)
    for r in b:
        groups_b.setdefault(repr(_key(r)), []).append(r)
    if Counter({k: len(v) for k, v in groups_a.items()}) != Counter({k: len(v) for k, v in groups_b.items()}):
        only_s = [k for k in groups_a if k not in groups_b][:3]
        only_d = [k for k in groups_b if k not in groups_a][:3]
        return False, f"keys differ; only spark {only_s}; only duckdb {only_d}"
    for k, rows_a in groups_a.items():
        rows_b = list(groups_b[k])
        for r in rows_a:
            for i, other in enumerate(rows_b):
                if all(x == y if not isinstance(x, _Approx) else x == y for x, y in zip(r, other)):
                    del rows_b[i]
                    break
            else:
                return False, f"no match for {r}"
    return True, ""
