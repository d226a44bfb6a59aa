"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, tables_dir: str, sql: str, ordered: bool = False, max_show: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement; empty when equal."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} duckdb {d_cols}")
        common = [c for c in s_cols if c in d_cols]
        s_rows = [tuple(r[s_cols.index(c)] for c in common) for r in s_rows]
        d_rows = [tuple(r[d_cols.index(c)] for c in common) for r in d_rows]
    s = [_norm(r) for r in s_rows]
    d = [_norm(r) for r in d_rows]
    if ordered:
        if s != d:
            first = next((i for i, (a, b) in enumerate(zip(s, d)) if a != b), min(len(s), len(d)))
            problems.append(f"order or rows differ at {first}: spark {s[first:first + 2]} "
                            f"duckdb {d[first:first + 2]} (rows {len(s)} vs {len(d)})")
        return problems
    cs, cd = Counter(s), Counter(d)
    only_s, only_d = cs - cd, cd - cs
    if only_s or only_d:
        problems.append(f"rows {len(s)} vs {len(d)}; only in spark {sum(only_s.values())}: "
                        f"{list(only_s)[:max_show]}; only in duckdb {sum(only_d.values())}: "
                        f"{list(only_d)[:max_show]}")
    return problems
