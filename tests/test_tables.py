"""Table-shaping jobs: merges compose, flattening round-trips, reports hold their sections."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from alignkit.plans.dpo import merge_pair_scores
from alignkit.plans.runs import run_report
from alignkit.plans.sft import flatten, nest
from alignkit.sources.tables import MESSAGES, Tables


def test_pair_score_merges_compose(spark, odd):
    scores = Tables(spark, odd).pair_logprobs
    first, second = scores.where(F.col("scorer") == "policy"), scores.where(F.col("scorer") != "policy")
    later = scores.where(F.col("scored_at") > F.lit("2026-03-20"))
    earlier = scores.where(~(F.col("scored_at") > F.lit("2026-03-20")) | F.col("scored_at").isNull())
    at_once = merge_pair_scores(None, scores)
    for a, b in ((first, second), (later, earlier)):
        stepwise = merge_pair_scores(merge_pair_scores(None, a), b)
        keys = ["pair_id", "run_id", "scorer", "checkpoint_step", "n_rows", "scored_at"]
        assert stepwise.select(*keys).exceptAll(at_once.select(*keys)).count() == 0
        assert at_once.select(*keys).exceptAll(stepwise.select(*keys)).count() == 0


def test_flatten_nest_round_trip(spark):
    # Made-up conversations: odd roles, null content, an empty and a null list.
    rows = [
        (1, [("system", "S"), (" User", "q"), ("assistant", None)]),
        (2, [("tool", "t")]),
        (3, []),
        (4, None),
    ]
    df = spark.createDataFrame(rows, f"sample_id long, messages {MESSAGES.simpleString()}")
    back = {r["sample_id"]: r["messages"] for r in nest(flatten(df).repartition(3)).collect()}
    assert set(back) == {1, 2}
    assert [tuple(m) for m in back[1]] == rows[0][1]
    assert [tuple(m) for m in back[2]] == rows[1][1]


def test_run_reports_hold_their_sections(spark, sf001):
    rows = {r["run_id"]: (r["stage"], json.loads(r["report"])) for r in run_report(spark, sf001).collect()}
    runs = spark.read.parquet(f"{sf001}/model_runs.parquet").count()
    assert len(rows) == runs
    keys = {
        "sft": ["model", "timestamp", "num_training_samples", "before_sft", "after_sft"],
        "dpo": ["model", "timestamp", "num_training_samples", "dpo_beta", "before_dpo", "after_dpo"],
        "grpo": ["model", "timestamp", "num_training_samples", "num_eval_samples", "accuracy_before_grpo",
                 "accuracy_after_grpo", "before_grpo", "after_grpo"],
    }
    for stage, doc in rows.values():
        assert list(doc) == keys[stage]
        if stage in ("sft", "dpo"):
            assert all(set(item) == {"question", "answer"} for item in doc[f"before_{stage}"])
        else:
            detail = spark.read.parquet(doc["after_grpo"]["table"]) if doc["after_grpo"]["rows"] else None
            assert detail is None or detail.count() == doc["after_grpo"]["rows"]


def test_ingest_quarantines_each_invalid_sample_once(spark, odd):
    import tempfile

    import pyarrow.parquet as pq

    from alignkit.plans.sft import ingest_chat_samples
    from alignkit.sources.published import read_published

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ingest"
    for _ in range(2):  # a rerun gives the same table
        good = ingest_chat_samples(spark, odd, path)
    curated = {r["sample_id"] for r in good.collect()}
    written = read_published(spark, path, "samples", spark.createDataFrame([], "sample_id long, reason string, valid boolean"))
    quarantined = [(r["sample_id"], r["reason"]) for r in written.where("not valid").collect()]
    assert len(quarantined) == len({s for s, _ in quarantined})

    def reason(messages):
        if messages is None:
            return "null_messages"
        if not messages:
            return "empty_messages"
        roles = [None if m["role"] is None else m["role"].strip().lower() for m in messages]
        if any(r not in ("system", "user", "assistant") for r in roles):
            return "unknown_role"
        if any(m["content"] is None for m in messages):
            return "null_content"
        if "user" not in roles:
            return "no_user"
        if "assistant" not in roles:
            return "no_assistant"
        return None

    want = {}
    for row in pq.read_table(f"{odd}/chat_samples.parquet", columns=["sample_id", "messages"]).to_pylist():
        want[row["sample_id"]] = reason(row["messages"])
    assert curated == {s for s, r in want.items() if r is None}
    assert dict(quarantined) == {s: r for s, r in want.items() if r is not None}
