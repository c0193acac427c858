"""Approximate and sampled jobs stay inside their stated error bounds."""

from __future__ import annotations

import math

import duckdb

from alignkit.plans import grpo, math as math_jobs
from tests.oracle import duckdb_rows


def _exact(root: str, sql: str) -> dict:
    _, rows = duckdb_rows(root, sql)
    return {r[0]: r[1:] for r in rows}


def test_approx_distinct_within_five_percent(spark, sf001, odd):
    for root in (sf001, odd):
        exact = _exact(root, r"""
            SELECT split, count(*), count(DISTINCT lower(regexp_replace(regexp_replace(question,
                '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')))
            FROM math_problems GROUP BY split""")
        for r in math_jobs.approx_distinct_questions(spark, root).collect():
            problems, distinct = exact[r["split"]]
            assert r["problems"] == problems
            assert abs(r["distinct_estimate"] - distinct) <= 0.05 * distinct


def test_length_quantiles_rank_error(spark, sf001):
    _, rows = duckdb_rows(sf001, """
        SELECT run_id, list(len(token_ids) ORDER BY len(token_ids)) FROM
        (SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1) GROUP BY run_id""")
    lengths = {r[0]: r[1] for r in rows}
    for r in grpo.completion_length_quantiles(spark, sf001).collect():
        xs = lengths[r["run_id"]]
        n = len(xs)
        assert r["rollouts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks, f"{col} is not a length of the run"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_guarantee(spark, sf001, odd):
    for root in (sf001, odd):
        _, rows = duckdb_rows(root, """
            SELECT problem_id, count(*) FROM
            (SELECT * FROM rollouts QUALIFY row_number() OVER (PARTITION BY rollout_id) = 1) GROUP BY problem_id""")
        true = dict(rows)
        total = sum(true.values())
        got = {r["problem_id"]: r for r in grpo.heavy_hitter_problems(spark, root).collect()}
        for pid, c in true.items():
            if c / total >= 0.01:
                assert pid in got
            if c / total < 0.009:
                assert pid not in got
        for pid, r in got.items():
            assert abs(r["count_estimate"] - true[pid]) <= 0.001 * total
            assert r["share_estimate"] == r["count_estimate"] / total


def test_stratified_sample_bounds_and_repeatable(spark, sf001):
    a = math_jobs.stratified_eval_sample(spark, sf001)
    b = math_jobs.stratified_eval_sample(spark, sf001)
    ids_a = {r["problem_id"] for r in a.collect()}
    ids_b = {r["problem_id"] for r in b.repartition(5).collect()}
    assert ids_a == ids_b
    per_split = dict(duckdb.sql(f"SELECT split, count(*) FROM '{sf001}/math_problems.parquet' GROUP BY split").fetchall())
    kept = {}
    for r in a.collect():
        kept[r["split"]] = kept.get(r["split"], 0) + 1
    f = 0.05
    for split, n in per_split.items():
        assert abs(kept.get(split, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f))
