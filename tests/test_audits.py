"""Audit jobs on small tables written here, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from alignkit.functions.rewards import plain_number
from alignkit.operators.rollouts import group_advantages
from alignkit.plans.audits import reward_misjudgements, training_coverage
from alignkit.plans.dpo import pair_score_drift
from alignkit.plans.evaluation import accuracy_gain_test, sign_test
from alignkit.plans.grpo import grpo_training_set, training_rollouts
from alignkit.plans.requests import answer_reuse, inference_requests
from alignkit.sources.tables import Tables


def test_numbers_compare_by_value(spark):
    long = "123456789" * 7
    same = {"72": ["72", " 72.0\n", "0072", "72.000", "7,2"], "1250": ["1,250", "1250.0"], "0": ["0", "-0.00", "000"],
            "-7.5": ["-7.50", "-07.5"], f"{long}.{long}": [f"{long}.{long}", f"0{long}.{long}00"],
            None: ["", "-", "7.", ".5", "+5", "5 6", "1e3", "٣", "--5", None, "5.5.5", "5\n6"]}
    rows = [(text, number) for number, texts in same.items() for text in texts]
    got = spark.createDataFrame(rows, "text string, number string").select("text", "number", plain_number(F.col("text")).alias("got"))
    assert got.where("not (got <=> number)").collect() == []


def test_misjudged_rewards(spark, write):
    problems = {1: "#### 72", 2: "so\n#### 1,250", 3: "none", 4: None, 5: "#### 7.5\nmore"}
    boxes = [(1, "72"), (1, "72.0"), (1, "71"), (2, "1"), (2, "1250"), (3, "5"), (4, "5"), (5, "7"), (5, None), (9, "1")]
    root = write(
        math_problems=[{"problem_id": i, "answer": a} for i, a in problems.items()],
        rollouts=[{"rollout_id": i, "run_id": 1, "problem_id": p, "completion": b and f"\\boxed{{{b}}}"}
                  for i, (p, b) in [*enumerate(boxes), (0, boxes[0])]])
    # completions, judged, rewarded, right, missed, false credit
    assert [tuple(r) for r in reward_misjudgements(spark, root).collect()] == [(1, 10, 7, 3, 3, 2, 2)]


def test_coverage_counts_groups_not_rows(spark, write):
    sampled = [(1, 10), (1, 10), (1, 11), (2, 12), (3, 13), (99, 14)]
    root = write(
        model_runs=[{"run_id": 1, "stage": "grpo"}, {"run_id": 2, "stage": "grpo"}, {"run_id": 3, "stage": "sft"}],
        math_problems=[{"problem_id": i, "split": "test" if i == 3 else "train"} for i in range(1, 7)],
        rollouts=[{"rollout_id": i, "run_id": 1, "problem_id": p, "group_id": g} for i, (p, g) in enumerate(sampled)])
    assert sorted(tuple(r) for r in training_coverage(spark, root).collect()) == [
        (1, 5, 3, 1, 1, 1, 1, 2), (2, 5, 5, 0, 0, 0, 0, 0)]


def test_gain_example_and_large_counts(spark, write):
    outcomes = [("x", "right")] * 5 + [("right", "x")] + [("right", "right")] * 10 + [(None, "x")] * 4
    text = {"right": "\\boxed{5}", "x": "no box", None: None}
    root = write(
        math_problems=[{"problem_id": i, "answer": "#### 5"} for i in range(21)],
        eval_responses=[{"response_id": 2 * i + late, "run_id": 7, "phase": phase, "problem_id": i, "response": text[pair[late]]}
                        for i, pair in enumerate(outcomes) for late, phase in enumerate(("before", "after"))]
        + [{"response_id": 900, "run_id": 7, "phase": "after", "problem_id": 20, "response": text["right"]}])
    row = accuracy_gain_test(spark, root).first()
    assert row[:4] == (7, 20, 5, 1)
    assert row[4:] == pytest.approx((0.2, 0.114018, 0.21875), abs=1e-6)


def test_sign_test_matches_exact_fractions():
    for fixed in range(0, 40, 3):
        for broken in (0, 1, 2, 5, 17, 39, 300):
            n = fixed + broken
            tail = Fraction(2 * sum(comb(n, i) for i in range(min(fixed, broken) + 1)), 2**n)
            assert sign_test(fixed, broken) == pytest.approx(float(min(Fraction(1), tail)), rel=1e-9)
    assert sign_test(10**7, 10**7) == 1 and sign_test(10**6, 2 * 10**6) == 0
    # Three standard deviations: close to the normal distribution's 0.0027.
    assert sign_test(50_000_000 - 15_000, 50_000_000 + 15_000) == pytest.approx(0.0027, abs=1e-5)


def test_drift_takes_latest_scores(spark, write):
    def score(pair, scorer, step, day, chosen, rejected, tokens=10):
        return {"pair_id": pair, "run_id": 1, "scorer": scorer, "checkpoint_step": step, "chosen_logp": chosen, "rejected_logp": rejected,
                "chosen_tokens": tokens, "rejected_tokens": tokens, "scored_at": datetime(2026, 3, day)}

    root = write(pair_logprobs=[
        score(1, "reference", 0, 1, -5.0, -5.0), score(1, "reference", 0, 2, -4.0, -6.0), score(1, "policy", 12, 3, -3.0, -8.0),
        score(2, "reference", 0, 1, -4.0, -4.0), score(2, "policy", 12, 1, -7.0, -5.0), score(3, "policy", 12, 1, -1.0, -1.0),
        score(4, "reference", 0, 1, None, -4.0), score(4, "policy", 12, 1, -1.0, -1.0), score(5, "policy", 0, 1, -1.0, -1.0)])
    got = {r["checkpoint_step"]: tuple(r)[2:] for r in pair_score_drift(spark, root).collect()}
    assert got == {12: (2, -1.0, -1.5, 2.0, 1.5, -0.1, -0.15, 1, 1), 0: (0, *[None] * 6, 0, 0)}


def test_training_set_quarantines_each_fault_once(spark, write):
    good = {"run_id": 1, "step": 0, "group_id": 5, "problem_id": 1, "token_ids": [4, 5], "logp_old": [-1.0, 0.0], "logp_ref": [-1.0, -2.0]}
    faults = [{"problem_id": 9}, {"token_ids": []}, {"logp_old": [-1.0]}, {"logp_ref": None}, {"logp_old": [-1.0, 0.5]},
              {"logp_ref": [-1.0, float("nan")]}, {"logp_ref": [None, -1.0]}]
    rows = [good | {"completion": "\\boxed{5}"}, good, *[good | fault for fault in faults]]
    root = write(math_problems=[{"problem_id": 1, "question": " 2+3? ", "answer": "#### 5"}],
                 rollouts=[row | {"rollout_id": i} for i, row in [*enumerate(rows), *enumerate(rows)]])
    reasons = {r["rollout_id"]: r["reason"] for r in training_rollouts(Tables(spark, root)).collect()}
    assert list(dict(sorted(reasons.items())).values()) == [
        None, None, "unknown_problem", "no_tokens", "old_scores_misaligned", "reference_scores_misaligned",
        "old_scores_invalid", "reference_scores_invalid", "reference_scores_invalid"]
    got = {r["rollout_id"]: r for r in grpo_training_set(spark, root).collect()}
    # One of nine rewards is 1: mean 1/9, sample deviation 1/3.
    assert {i: r["advantage"] for i, r in got.items()} == pytest.approx({0: 8 / 9 / (1 / 3 + 1e-4), 1: -1 / 9 / (1 / 3 + 1e-4)})
    assert got[0]["prompt"][1]["content"] == " 2+3? "


def test_requests_are_listed_once_and_reuse_answers(spark, write):
    base = {"base_model": "base", "max_new_tokens": 100}
    root = write(
        model_runs=[base | {"run_id": 1, "stage": "sft"}, base | {"run_id": 2, "stage": "dpo", "parent_run_id": 1},
                    base | {"run_id": 3, "stage": "dpo", "parent_run_id": 1}],
        probe_questions=[{"question_id": 1, "question": "Who?", "system_prompt": "Be kind."}, {"question_id": 2, "question": "Who?"}],
        probe_answers=[
            {"answer_id": 1, "run_id": 2, "phase": "before", "question_id": 2, "answer": " Me. "},
            {"answer_id": 2, "run_id": 1, "phase": "after", "question_id": 1, "answer": "Me."},
            {"answer_id": 3, "run_id": 3, "phase": "after", "question_id": 1, "answer": "One."},
            {"answer_id": 4, "run_id": 3, "phase": "after", "question_id": 1, "answer": "Two."},
            {"answer_id": 5, "run_id": 2, "phase": "after", "question_id": 2, "answer": None}])
    template = {"system": ("<s>", "|"), "user": ("<u>", "|")}
    plain, kind = "<u>Who?|>", "<s>Be kind.|<u>Who?|>"
    uses = {(r["model"], r["text"]): r["uses"] for r in inference_requests(spark, root, template, ">").collect()}
    assert uses == {("base", plain): 2, ("run:1", plain): 4, ("run:1", kind): 2, ("run:2", plain): 1, ("run:2", kind): 1,
                    ("run:3", plain): 1, ("run:3", kind): 1}
    reuse = {(r["model"], r["text"]): (r["answers"], r["variants"], r["response"]) for r in answer_reuse(spark, root, template, ">").collect()}
    assert reuse == {key: (0, 0, None) for key in uses} | {("run:1", plain): (2, 1, "Me."), ("run:3", kind): (2, 2, None)}


def test_hot_group_is_split_when_totals_join(spark):
    """One group holds nearly all rows; with broadcasts off, its join runs in several tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 40_000, numPartitions=8).selectExpr(
            "id", "if(id % 50 = 0, id, -1) group_id", "cast(id % 2 as double) reward", "uuid() note")
        joined = group_advantages(rows)
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
