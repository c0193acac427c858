"""Streaming jobs: arrival in batches, a stop and a resume give the batch answer, once."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from alignkit.operators.rollouts import problem_labels
from alignkit.sources.tables import Tables
from alignkit.streaming.groups import fill_slots
from alignkit.streaming.rollouts import  run_rollout_upsert


def _stage_batches(spark, root: str, folder: str, parts: int) -> list[str]:
    """Split rollouts into arrival-ordered files (repeated rows included), one folder per delivery."""
    rows = Tables(spark, root).rollouts.withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("logged_at", "rollout_id"))
    )
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/delivery-{i:02d}"
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(paths: list[str], source: str, upto: int) -> None:
    import os
    import shutil

    os.makedirs(source, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet") and not os.path.exists(f"{source}/{i:02d}-{name}"):
                shutil.copy(f"{path}/{name}", f"{source}/{i:02d}-{name}")


def test_rollout_table_quarantine_reasons(spark, odd):
    import math

    import pyarrow.parquet as pq

    from alignkit.streaming.rollouts import stream_path

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = run_rollout_upsert(
        spark, stream_path(odd, "rollouts"), f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ck"
    )
    kept = {r["rollout_id"] for r in table.collect()}
    quarantined = dict((r["rollout_id"], r["reason"]) for r in spark.read.parquet(f"{scratch}/quarantine").collect())

    def bad(values):
        return any(v is None or math.isnan(v) or v > 0 for v in values)

    def reason(row):
        n = len(row["token_ids"])
        if row["logp"] is None or len(row["logp"]) != n:
            return "logp_length"
        if row["logp_old"] is None or len(row["logp_old"]) != n:
            return "logp_old_length"
        if row["logp_ref"] is not None and len(row["logp_ref"]) != n:
            return "logp_ref_length"
        if bad(row["logp"]) or bad(row["logp_old"]) or (row["logp_ref"] is not None and bad(row["logp_ref"])):
            return "bad_logprob"
        return None

    want = {}
    for row in pq.read_table(f"{odd}/rollouts.parquet").to_pylist():
        want[row["rollout_id"]] = reason(row)
    assert kept == {k for k, r in want.items() if r is None}
    assert quarantined == {k: r for k, r in want.items() if r is not None}


class Held:
    """The state of one group, kept in memory."""

    exists = hasTimedOut = False

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        self.timeout = at

    def getCurrentWatermarkMs(self):
        return 0


def test_a_group_is_ready_at_its_latest_completion_in_any_order_of_arrival():
    state, got = Held(), []
    for slot, at in ((0, 2_000_000), (1, 1_000_000)):
        row = {"at": at, "rollout_id": slot, "size_of_group": 2, "sample_idx": slot, "reward": 1.0}
        got += fill_slots((1, 1), iter([pd.DataFrame([row])]), state)
    assert [ready["ready_at"].tolist() for ready in got] == [[2_000_000] * 2]
