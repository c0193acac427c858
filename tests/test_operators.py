"""Operators checked against brute-force Python versions on small tables built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alignkit.functions.objectives import dpo_terms, token_kl
from alignkit.operators.graph import connected_components, resolve_chains
from alignkit.operators.numbering import dense_row_numbers
from alignkit.operators.ordering import prefix_max_before
from alignkit.operators.rating import bradley_terry
from alignkit.operators.rollouts import group_advantages
from alignkit.operators.similarity import near_duplicate_pairs


def test_dense_row_numbers_gap_free(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10**9), 500) + [5] * 0
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(13)
    got = {r["k"]: r["row_number"] for r in dense_row_numbers(df, ["k"], num_partitions=7).collect()}
    want = {k: i for i, k in enumerate(sorted(keys))}
    assert got == want


def test_prefix_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    # One hot part holding most rows, ties on the order key, several small parts.
    rows = [(i, 1 if i % 3 else rng.randint(2, 6), rng.randint(0, 40), rng.randint(0, 1000)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, part long, ord long, val long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        got = {r["id"]: r["prev_max"] for r in prefix_max_before(df, "part", "ord", "val", num_partitions=5).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, p, o, _ in rows:
        earlier = [v for _, p2, o2, v in rows if p2 == p and o2 < o]
        assert got[i] == (max(earlier) if earlier else -math.inf)


def _union_find(n_ids, edges):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for i in n_ids:
        comp.setdefault(find(i), []).append(i)
    return {i: min(members) for members in comp.values() for i in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    ids = list(range(200))
    # A long chain, a hub touching many vertices, and random edges.
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, j) for j in range(150, 190)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(30)]
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == _union_find(ids, edges)


def test_connected_components_follow_a_long_shuffled_chain(spark):
    order = list(range(1500))
    random.Random(5).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = connected_components(
        spark.range(1501).select("id"), spark.createDataFrame(edges, "src long, dst long")
    ).groupBy("component").count().collect()
    assert {(r["component"], r["count"]) for r in got} == {(0, 1500), (1500, 1)}


def test_resolve_chains_with_missing_parent_and_cycle(spark):
    rows = [
        (1, None, "sft"), (2, 1, "dpo"), (3, 2, "grpo"), (4, 99, "dpo"),  # 99 is not in the table
        (5, 6, "a"), (6, 5, "b"), (7, 5, "c"),  # 5 and 6 form a cycle; 7 hangs off it
    ]
    df = spark.createDataFrame(rows, "id long, parent long, label string")
    got = {r["id"]: (r["root"], r["depth"], r["path"]) for r in resolve_chains(df, "id", "parent").collect()}
    assert got[1] == (1, 0, "sft")
    assert got[3] == (1, 2, "sft>dpo>grpo")
    assert got[4] == (4, 0, "dpo")
    assert got[5] == got[6] == got[7] == (None, None, None)


def test_bradley_terry_solves_likelihood_equations(spark):
    pairs = [(1, 2, 5, 1), (1, 3, 2, 2), (2, 3, 0, 4), (10, 11, 3, 0)]
    df = spark.createDataFrame(pairs, "a long, b long, wins_a long, wins_b long")
    got = {r["player"]: r for r in bradley_terry(df).collect()}
    s = {k: r["rating"] for k, r in got.items()}
    # Each player's expected wins equal its wins plus half a virtual win per pair.
    for p in s:
        wins, expected = 0.0, 0.0
        for a, b, wa, wb in pairs:
            if p in (a, b):
                q = b if p == a else a
                wins += (wa if p == a else wb) + 0.5
                expected += (wa + wb + 1.0) * s[p] / (s[p] + s[q])
        assert wins == pytest.approx(expected, rel=1e-8)
    assert math.prod(s[p] for p in (1, 2, 3)) == pytest.approx(1.0)
    assert s[10] * s[11] == pytest.approx(1.0)
    assert (got[1]["wins"], got[1]["comparisons"]) == (7, 10)


def test_near_duplicates_recall_and_precision(spark):
    rng = random.Random(2)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(vocab) for _ in range(60)) for _ in range(30)]
    docs = []
    for i, text in enumerate(base):
        docs.append((i, text))
        words = text.split()
        words[rng.randrange(60)] = "edited"
        docs.append((100 + i, " ".join(words)))  # one word changed: similarity near 0.9
        docs.append((200 + i, text))  # exact copy
    docs.append((999, "too short"))
    df = spark.createDataFrame(docs, "id long, text string")

    def shingles(t):
        w = t.split()
        return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}

    want = {}
    for (a, ta) in docs:
        for (b, tb) in docs:
            if a < b and len(ta.split()) >= 5 and len(tb.split()) >= 5:
                sa, sb = shingles(ta), shingles(tb)
                j = len(sa & sb) / len(sa | sb)
                if j >= 0.8:
                    want[(a, b)] = j
    got = {(r["a_id"], r["b_id"]): r["similarity"] for r in near_duplicate_pairs(df, threshold=0.8).collect()}
    assert set(got) == set(want)
    for k in got:
        assert got[k] == pytest.approx(want[k])


def test_objective_examples(spark):
    df = spark.createDataFrame(
        [(1, 1, 1.0), (2, 1, 0.0), (3, 1, 0.0), (4, 1, 0.0), (5, 2, 1.0), (6, 2, 1.0), (7, 2, 0.0), (8, 2, 0.0),
         (9, 3, 1.0), (10, 4, 0.0), (11, 4, 0.0)],
        "rollout_id long, group_id long, reward double",
    )
    adv = {r["rollout_id"]: r["advantage"] for r in group_advantages(df).collect()}
    assert adv[1] == pytest.approx(1.499700, abs=1e-6) and adv[2] == pytest.approx(-0.499900, abs=1e-6)
    assert adv[5] == pytest.approx(0.865875, abs=1e-6) and adv[7] == pytest.approx(-0.865875, abs=1e-6)
    assert adv[9] == 0.0 and adv[10] == 0.0
    cases = spark.createDataFrame(
        [(0.2, -1.0, -3.0, -2.0, -2.0), (0.2, -2.0, -2.0, -2.0, -2.0), (1.0, -800.0, 0.0, 0.0, 0.0)],
        "beta double, pc double, pr double, rc double, rr double",
    )
    t = dpo_terms(F.col("beta"), F.col("pc"), F.col("pr"), F.col("rc"), F.col("rr"))
    rows = cases.select(t["margin"].alias("m"), t["loss"].alias("l"), t["win"].alias("w")).collect()
    assert rows[0]["m"] == pytest.approx(0.4) and rows[0]["l"] == pytest.approx(0.513015, abs=1e-6)
    assert rows[1]["l"] == pytest.approx(math.log(2)) and rows[1]["w"] is False
    assert rows[2]["l"] == pytest.approx(800.0)
    kl = spark.range(1).select(token_kl(F.lit(-1.0), F.lit(-1.5)).alias("k")).first()["k"]
    assert kl == pytest.approx(0.106531, abs=1e-6)


def test_grpo_token_value_examples():
    def value(p, o, r, a, c=0.2, beta=0.04):
        ratio = np.exp(p - o)
        kl = np.exp(r - p) - (r - p) - 1
        return min(ratio * a, min(max(ratio, 1 - c), 1 + c) * a) - beta * kl

    assert value(-1.0, -1.5, -1.5, 1.0) == pytest.approx(1.195739, abs=1e-6)
    assert value(-1.0, -1.5, -1.5, -1.0) == pytest.approx(-1.652982, abs=1e-6)


def test_centered_rewards_sum_to_zero_per_group(spark, odd):
    from alignkit.plans.grpo import group_advantages as advantages_job

    sums = advantages_job(spark, odd).groupBy("group_id").agg(F.sum("centered").alias("s"), F.sum("advantage").alias("a"))
    assert sums.where((F.abs("s") > 1e-9) | (F.abs("a") > 1e-6)).count() == 0


def test_broadcast_check_falls_back_beyond_bound(spark):
    from alignkit.operators.joins import broadcast_if_small

    big = spark.range(0, 50).withColumnRenamed("id", "k")
    small = spark.range(0, 5).withColumnRenamed("id", "k")
    for side in (broadcast_if_small(small, max_rows=10), broadcast_if_small(small, max_rows=2)):
        assert big.join(side, "k").count() == 5


def test_scored_rollouts_keep_their_column_types(spark, sf001):
    from alignkit.plans.grpo import score_rollouts

    scored = score_rollouts(spark, sf001)
    assert dict(scored.dtypes)["run_id"] == "bigint" and scored.count() > 0


def test_near_duplicate_sets_are_not_broadcast(spark):
    """Texts are far larger than their table's estimated size suggests, so no join may gather them on the driver."""
    docs = spark.range(6).select("id", F.lit("one two three four five six seven").alias("text"))
    pairs = near_duplicate_pairs(docs)
    assert pairs.count() == 15
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
