"""Model calls are dealt over a bounded number of tasks, and an online epoch runs each model once per completion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alignkit.operators import inference
from alignkit.plans.training import grpo_train


def test_large_tables_get_larger_tasks_not_ever_more(spark, monkeypatch):
    monkeypatch.setattr(inference, "ROWS_PER_TASK", 1)
    cores = spark.sparkContext.defaultParallelism
    dealt = inference.spread(spark.range(100 * cores))
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == inference.TASKS_PER_CORE * cores
    assert sum(sizes) == 100 * cores and max(sizes) < 2 * 100 / inference.TASKS_PER_CORE + cores
    assert inference.spread(spark.range(3), calls=spark.range(2 * cores)).rdd.getNumPartitions() == 2 * cores + 1


class Encoding:
    ids = [1, 2]


class Letters:
    """A made-up tokenizer: token 7 is a right answer, any other a wrong one."""

    def encode_batch(self, texts):
        return [Encoding() for _ in texts]

    def decode(self, ids, skip_special_tokens=True):
        return " ".join("\\boxed{7}" if i == 7 else "\\boxed{0}" for i in ids)


class Policy:
    """A made-up model: answers nothing, rightly or wrongly by its seed, and counts the calls of each task."""

    calls = None

    def generate(self, prompts, max_new_tokens, seeds):
        self.calls.add(len(prompts))
        return [[[], [7, 7], [3]][seed % 3] for seed in seeds]

    def score(self, sequences, starts):
        return [[-0.5 * i for i in ids] for ids in sequences]


class Reference(Policy):
    def score(self, sequences, starts):
        return [[-0.25 * i for i in ids] for ids in sequences]


def test_an_online_epoch_matches_a_plain_calculation(spark, write):
    problems = [{"problem_id": i, "split": "train", "question": f"Made-up question {i}", "answer": "#### 7"} for i in range(20)]
    root = write(math_problems=problems, model_runs=[{"run_id": 1, "stage": "grpo", "num_generations": 4, "max_new_tokens": 9}])
    calls = spark.sparkContext.accumulator(0)
    policy = type("Counted", (Policy,), {"calls": calls})
    got = {r["batch"]: r for r in grpo_train(spark, root, policy, Reference, Letters).collect()}
    assert calls.value == 80

    slots = spark.range(20).select("id", F.lit(1).cast("long").alias("run"), F.explode(F.sequence(F.lit(0), F.lit(3))).alias("slot"))
    seeds = slots.select(
        F.xxhash64("run", "id").alias("group"), F.xxhash64(F.lit(1234), "run", "id", "slot").alias("seed")).collect()
    groups: dict[int, list[int]] = {}
    for r in seeds:
        groups.setdefault(r["group"], []).append(r["seed"] % 3)
    rows = []
    for _, kinds in sorted(groups.items()):
        rewards = [float(k == 1) for k in kinds]
        mean = sum(rewards) / 4
        deviation = (sum((x - mean) ** 2 for x in rewards) / 3) ** 0.5
        values = []
        for kind, reward in zip(kinds, rewards):
            if kind:
                token = 7 if kind == 1 else 3
                kl = 2.718281828459045 ** (0.25 * token) - 0.25 * token - 1
                values.append(((reward - mean) / (deviation + 1e-4) - 0.04 * kl, reward))
        if values:
            rows.append([sum(x) / len(values) for x in zip(*values)])
    assert len(got) == (len(rows) + 7) // 8
    for batch, r in got.items():
        part = rows[8 * batch:8 * batch + 8]
        assert r["groups"] == len(part)
        assert [r["objective"], r["mean_reward"]] == pytest.approx([sum(x) / len(part) for x in zip(*part)])
