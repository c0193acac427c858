"""Sampling groups handed on as soon as all their completions have arrived."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from alignkit.functions.rewards import boxed, boxed_reward
from alignkit.operators.rollouts import problem_labels
from alignkit.session import scratch_path, ship_package
from alignkit.sources.tables import Tables
from alignkit.streaming.rollouts import rollout_stream, stream_path

# Longest time between a group's first and last completion.
PATIENCE = pd.Timedelta(days=2)
READY = "run_id long, group_id long, rollout_id long, sample_idx int, reward double, advantage double, ready_at long"
# Filled slots as parallel arrays, and whether the group was handed on or given up.
FILLED = "slots array<int>, rollouts array<long>, rewards array<double>, times array<long>, closed boolean"


def fill_slots(
    key: tuple[int, int], batches: Iterator[pd.DataFrame], state: GroupState, eps: float = 1e-4
) -> Iterator[pd.DataFrame]:
    """Fill a group's slots in order of arrival, and hand it on once all are filled.

    Only filled slots are kept between micro-batches. The state goes when the
    watermark passes the group's patience: copies that come later are dropped
    as late rows before they get here.
    """
    if state.hasTimedOut:
        state.remove()
        return
    *filled, closed = state.get if state.exists else ([], [], [], [], False)
    slots, rollouts, rewards, times = map(list, filled)
    patience = PATIENCE // pd.Timedelta(microseconds=1)
    size = 0
    for row in pd.concat(batches).sort_values(["at", "rollout_id"]).itertuples():
        size = row.size_of_group
        closed = closed or bool(times) and row.at > times[0] + patience
        if closed or row.sample_idx in slots or not 0 <= row.sample_idx < size:
            continue
        for values, value in zip((slots, rollouts, rewards, times), (row.sample_idx, row.rollout_id, row.reward, row.at)):
            values.append(value)
        if len(slots) == size:
            closed = True
            centred = np.array(rewards) - np.mean(rewards)
            spread = np.std(rewards, ddof=1) if size > 1 else 0.0
            yield pd.DataFrame({
                "run_id": key[0], "group_id": key[1], "rollout_id": rollouts, "sample_idx": slots, "reward": rewards,
                "advantage": centred / (spread + eps), "ready_at": max(times)})
    if times:
        state.update((slots, rollouts, rewards, times, closed))
        state.setTimeoutTimestamp(max((times[0] + patience) // 1000, state.getCurrentWatermarkMs()) + 1)


def run_ready_groups(
    spark: SparkSession, source: str, runs: DataFrame, labels: DataFrame, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every group that completes to ``sink``, once, and return the table so far."""
    ship_package(spark)
    arrived = rollout_stream(spark, source, max_files_per_trigger).select(
        "rollout_id", "run_id", "group_id", "problem_id", "sample_idx", "logged_at", F.unix_micros("logged_at").alias("at"),
        boxed(F.col("completion")).alias("boxed"))
    sizes = runs.where("num_generations is not null").select("run_id", F.col("num_generations").alias("size_of_group"))
    scored = arrived.withWatermark("logged_at", f"{PATIENCE.days} days").join(sizes, "run_id").join(labels, "problem_id", "left")
    scored = scored.withColumn("reward", boxed_reward(F.col("boxed"), F.col("ground_truth"))).drop("boxed", "ground_truth", "problem_id")
    ready = scored.groupBy("run_id", "group_id").applyInPandasWithState(
        fill_slots, READY, FILLED, "append", GroupStateTimeout.EventTimeTimeout)
    table = ready.select("rollout_id", "run_id", "group_id", "sample_idx", "reward", "advantage",
                         F.timestamp_micros("ready_at").alias("ready_at"))
    table.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    return spark.read.schema(table.schema).parquet(sink)


def ready_groups_stream(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Streaming: hand each complete sampling group to the trainer, with rewards and advantages.

    A second call with the same ``place`` resumes there and reads only new files
    (default: a new folder).
    """
    t, place = Tables(spark, root), place or scratch_path(spark, "ready_groups")
    return run_ready_groups(spark, stream_path(root, "rollouts"), t.model_runs, problem_labels(t.math_problems),
                            f"{place}/table", f"{place}/checkpoint")
