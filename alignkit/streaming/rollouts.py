"""Structured Streaming jobs over rollouts as they arrive.

Every job reads rollout files as a stream with the declared schema, keeps its
state in a checkpoint folder (so a restart neither loses nor double counts
rows) and writes through a sink that tolerates replayed micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.rewards import boxed, boxed_reward
from alignkit.operators.rollouts import problem_labels
from alignkit.session import scratch_path
from alignkit.sources.tables import SCHEMAS, Tables, table_path
from alignkit.streaming.sinks import ChangelogSink, read_latest

LATENESS = "2 days"


def stream_path(root: str, name: str) -> str:
    """A stream source path for one table: a glob naming its file (or folder) only."""
    path = table_path(root, name)
    head, _, tail = path.rpartition("/")
    return f"{head}/{{{tail}}}"


def rollout_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rollout files under ``source`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["rollouts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def scored_stream(stream: DataFrame, labels: DataFrame, lateness: str = LATENESS, *extra: Column | str) -> DataFrame:
    """Score a rollout stream against a static label table.

    Copies of a rollout share ``generated_at``; de-duplication keeps state only
    until the watermark (event time minus ``lateness``) passes, so state stays
    bounded by the lateness window. Completions of unknown problems score 0.0.
    """
    r = stream.select(
        "rollout_id", "run_id", "step", "problem_id", "generated_at", boxed(F.col("completion")).alias("boxed"), *extra
    )
    r = r.withWatermark("generated_at", lateness).dropDuplicatesWithinWatermark(["rollout_id"])
    joined = r.join(labels, "problem_id", "left")
    return joined.withColumn("reward", boxed_reward(F.col("boxed"), F.col("ground_truth")))


# ---------------------------------------------------------------- hourly windows

def hourly_windows(scored: DataFrame, width: str = "1 hour") -> DataFrame:
    """Completions and reward sum per run and tumbling window of ``generated_at``."""
    return scored.groupBy("run_id", F.window("generated_at", width).alias("window")).agg(
        F.count(F.lit(1)).alias("completions"), F.sum("reward").alias("reward_sum")
    )


def _window_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "run_id", F.col("window.start").alias("window_start"), "completions",
        (F.col("reward_sum") / F.col("completions")).alias("mean_reward"),
    )


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the aggregation state (not yet past the watermark)."""
    meta = spark.read.format("state-metadata").load(checkpoint).collect()
    for row in meta:
        state = spark.read.format("statestore").option("operatorId", row["operatorId"]).load(checkpoint)
        if "window" in state.schema["key"].dataType.fieldNames():
            return state.select(
                F.col("key.run_id").alias("run_id"), F.col("key.window").alias("window"),
                F.col("value").cast("struct<completions:long,reward_sum:double>").alias("v"),
            ).select("run_id", "window", "v.completions", "v.reward_sum")
    raise RuntimeError("no windowed aggregation state found in the checkpoint")


def run_reward_windows(
    spark: SparkSession, source: str, labels: DataFrame, sink: str, checkpoint: str,
    lateness: str = LATENESS, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the hourly reward stream over all available files and return its final table.

    Windows are appended to ``sink`` once the watermark passes them, so each
    is written exactly once. When the input is exhausted, windows still open
    are final too; they are read from the checkpointed state and added.
    """
    scored = scored_stream(rollout_stream(spark, source, max_files_per_trigger), labels, lateness)
    query = (
        hourly_windows(scored).writeStream.outputMode("append").format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    closed = spark.read.parquet(sink)
    return _window_rows(closed).unionByName(_window_rows(open_windows(spark, checkpoint)))


def reward_windows_stream(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Hourly mean reward per online run by sampling time, accepting rows two days late.

    A second call with the same ``place`` resumes there and reads only new files
    (default: a new folder).
    """
    labels = problem_labels(Tables(spark, root).math_problems)
    base = place or scratch_path(spark, "reward_windows")
    return run_reward_windows(spark, stream_path(root, "rollouts"), labels, f"{base}/table", f"{base}/checkpoint")


# ---------------------------------------------------------------- per-step monitor

def run_reward_by_step(
    spark: SparkSession, source: str, labels: DataFrame, table: str, checkpoint: str,
    lateness: str = LATENESS, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Completions and reward per run and step, updated as rollouts arrive.

    Each micro-batch's updated rows go to a change log keyed by batch id; the
    table is the latest row per (run, step). A replayed batch rewrites the
    same rows, so a restart never double counts.
    """
    scored = scored_stream(rollout_stream(spark, source, max_files_per_trigger), labels, lateness)
    agg = scored.groupBy("run_id", "step").agg(
        F.count(F.lit(1)).alias("completions"), F.sum("reward").alias("reward_sum")
    )
    query = (
        agg.writeStream.outputMode("update").foreachBatch(ChangelogSink(table))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    latest = read_latest(spark, table, ["run_id", "step"])
    return latest.select(
        "run_id", "step", "completions", "reward_sum", (F.col("reward_sum") / F.col("completions")).alias("mean_reward")
    )


def reward_stream_by_step(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Streaming monitor of completions and mean boxed reward per run and step.

    A second call with the same ``place`` resumes there and reads only new files
    (default: a new folder).
    """
    labels = problem_labels(Tables(spark, root).math_problems)
    base = place or scratch_path(spark, "reward_by_step")
    return run_reward_by_step(spark, stream_path(root, "rollouts"), labels, f"{base}/table", f"{base}/checkpoint")


# ---------------------------------------------------------------- rollout table

def rollout_problems() -> Column:
    """Why a rollout row is not stored, or null when its token arrays agree."""
    n = F.array_size("token_ids")

    def bad(arr: str) -> Column:
        return F.exists(arr, lambda x: x.isNull() | F.isnan(x) | (x > 0))

    return (
        F.when(F.col("logp").isNull() | (F.array_size("logp") != n), "logp_length")
        .when(F.col("logp_old").isNull() | (F.array_size("logp_old") != n), "logp_old_length")
        .when(F.col("logp_ref").isNotNull() & (F.array_size("logp_ref") != n), "logp_ref_length")
        .when(bad("logp") | bad("logp_old"), "bad_logprob")
        .when(F.col("logp_ref").isNotNull() & bad("logp_ref"), "bad_logprob")
    )


TABLE_COLUMNS = [
    "rollout_id", "group_id", "run_id", "step", "problem_id", "sample_idx", "n_tokens", "finish_reason", "has_ref",
    "generated_at", "logged_at",
]


def run_rollout_upsert(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge arriving rollout files into a table keyed by ``rollout_id``.

    Valid rows are de-duplicated on the key with checkpointed state and
    appended through the file sink, which commits each micro-batch once (a
    replay after a restart is skipped), so reruns and resumes never change
    the table. Invalid rows go, once per id, to the quarantine with a reason.
    The key state grows with distinct ids; use the RocksDB state store
    provider for large tables.
    """
    stream = rollout_stream(spark, source, max_files_per_trigger).withColumn("reason", rollout_problems())
    valid = stream.where(F.col("reason").isNull()).dropDuplicates(["rollout_id"]).select(
        "rollout_id", "group_id", "run_id", "step", "problem_id", "sample_idx",
        F.array_size("token_ids").cast("int").alias("n_tokens"), "finish_reason",
        F.col("logp_ref").isNotNull().alias("has_ref"), "generated_at", "logged_at",
    )
    invalid = stream.where(F.col("reason").isNotNull()).select("rollout_id", "reason", "logged_at").dropDuplicates(
        ["rollout_id"]
    )
    queries = [
        valid.writeStream.format("parquet").option("path", table).option("checkpointLocation", f"{checkpoint}/table")
        .trigger(availableNow=True).start(),
        invalid.writeStream.format("parquet").option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(table).select(*TABLE_COLUMNS)


def upsert_rollouts(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Merge all rollouts into the keyed rollout table, quarantining inconsistent rows.

    A second call with the same ``place`` resumes there and reads only new files
    (default: a new folder).
    """
    base = place or scratch_path(spark, "rollout_table")
    return run_rollout_upsert(
        spark, stream_path(root, "rollouts"), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    )
