"""Helpers behind the previews, the near-duplicate sketch and the streaming change log."""

from __future__ import annotations

import tempfile

import pandas as pd

from alignkit.operators import similarity
from alignkit.operators.joins import first_distinct
from alignkit.streaming.sinks import ChangelogSink, read_latest


def test_first_distinct_keeps_one_row_per_smallest_key(spark):
    rows = [(5, "a"), (3, "b"), (3, "b"), (9, "c"), (1, "d"), (1, "d"), (1, "d"), (7, "e")]
    df = spark.createDataFrame(rows, "k long, v string").repartition(3)
    got = sorted((r["k"], r["v"]) for r in first_distinct(df, "k", 3).collect())
    assert got == [(1, "d"), (3, "b"), (5, "a")]
    assert len(first_distinct(df, "k", 10).collect()) == 5


def test_chunked_minhash_equals_one_pass(monkeypatch):
    # Made-up long text over a small vocabulary.
    text = " ".join(f"w{(i * 7) % 900}" for i in range(20_000))
    texts = pd.Series([text, "too short", None])
    whole = similarity.sketch_texts(texts, 5, 20, 5, 7)
    monkeypatch.setattr(similarity, "_CHUNK", 1000)
    chunked = similarity.sketch_texts(texts, 5, 20, 5, 7)
    assert list(whole["buckets"][0]) == list(chunked["buckets"][0])
    assert whole["set_key"][0] == chunked["set_key"][0]
    assert list(whole["sh"][1]) == [] and whole["set_key"][2] is None


def test_change_log_keeps_latest_batch_and_ignores_replays(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    sink = ChangelogSink(path)
    schema = "run_id long, step int, completions long"
    sink(spark.createDataFrame([(1, 0, 4), (1, 1, 2)], schema), 0)
    sink(spark.createDataFrame([(1, 1, 6)], schema), 1)
    sink(spark.createDataFrame([(1, 1, 6)], schema), 1)  # the same batch replayed after a restart
    got = {(r["run_id"], r["step"]): r["completions"] for r in read_latest(spark, path, ["run_id", "step"]).collect()}
    assert got == {(1, 0): 4, (1, 1): 6}
