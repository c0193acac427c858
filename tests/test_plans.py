"""Physical plans: Python only where a tokenizer, model or per-task scan needs it;
no single-partition exchange except over inputs bounded by the task count."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from alignkit.plans.catalog import JOBS

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")
# Jobs that run Python inside tasks, and why.
NEEDS_PYTHON = {
    "late_arrivals",  # one sorted scan per task
    "checkpoint_ratings",  # one rating fit per component
    "near_duplicate_conversations",  # shingles and MinHash per document
    "tokenize", "decode_completions", "sft_examples",  # tokenizer
    "apply_reward_function",  # user reward function
    "accuracy_gain_test",  # one exact test per run
}
# Single-partition exchanges over one row per task (row numbering offsets) or a one-row total.
BOUNDED_SINGLE = {"heavy_hitter_problems", "pad_batches", "assign_batches", "combine_distinct", "training_coverage"}
STREAMS = {"reward_windows_stream", "reward_stream_by_step", "upsert_rollouts", "ready_groups_stream"}


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAMS))
def test_plan_shape(spark, sf001, name):
    plan = formatted_plan(JOBS[name](spark, sf001))
    if name not in NEEDS_PYTHON:
        assert not PYTHON_NODES.search(plan), f"{name} runs Python"
    if name not in BOUNDED_SINGLE:
        assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = formatted_plan(JOBS["token_nll"](spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "completion" not in schema and "token_ids" not in schema and "logp_ref" not in schema
    plan = formatted_plan(JOBS["take_first"](spark, sf001))
    assert "EqualTo(split,train)" in plan


@pytest.mark.parametrize("name", ["pass_at_k", "problem_difficulty"])
def test_answers_are_counted_before_labels_join(spark, sf001, name):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            JOBS[name](spark, sf001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above, below = re.split(r"SortMergeJoin|ShuffledHashJoin", buf.getvalue())
    assert "count(1)" in below and "count(1)" not in above
