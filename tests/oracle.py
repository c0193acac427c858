"""Compare a Spark job's result with its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "alignkit" / "plans" / "sql"
TABLES = [
    "model_runs", "probe_questions", "probe_answers", "chat_samples", "preference_pairs", "math_problems",
    "rollouts", "eval_responses", "pair_logprobs",
]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in row)


def compare(spark_df, root: str, sql: str) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    cols, want = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return [f"columns differ: spark {got_cols} vs sql {cols}"]
    got = sorted((_norm(tuple(r)) for r in spark_df.collect()), key=_key)
    want = sorted((_norm(tuple(r)) for r in want), key=_key)
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} vs sql {len(want)}")
    for g, w in zip(got, want):
        if not _close(g, w):
            problems.append(f"spark {str(g)[:300]} != sql {str(w)[:300]}")
            if len(problems) > 5:
                break
    return problems
