"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("invoice_lines", "invoice_feed", "user_rollup")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x)) for x in v.toArray())
    return ("str", str(v))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement; empty when equal."""
    problems = []
    names, expected = duckdb_rows(data_dir, sql)
    if [n.lower() for n in spark_df.columns] != [n.lower() for n in names]:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {names}")
        return problems
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got != want:
        gs, ws = set(got), set(want)
        problems.append(
            f"rows differ: spark {len(got)} vs sql {len(want)}; "
            f"only spark: {sorted(gs - ws, key=repr)[:3]}; only sql: {sorted(ws - gs, key=repr)[:3]}"
        )
    return problems
