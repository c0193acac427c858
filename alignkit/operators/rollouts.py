"""Operators over sampled completions (rollouts) and their labels.

Rollout rows carry long token and log-probability arrays. Every operator here
reduces those arrays to per-row scalars in the scan stage (JVM higher-order
functions), collapses exact copies on ``rollout_id`` after that projection,
and only then shuffles; the arrays never cross a shuffle unless the output
needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alignkit.functions.objectives import token_kl
from alignkit.functions.rewards import boxed, boxed_reward, ground_truth
from alignkit.operators.joins import join_totals

ROLLOUT_KEYS = ["rollout_id", "run_id", "step", "group_id", "problem_id", "sample_idx"]


def problem_labels(math_problems: DataFrame, *extra: Column | str) -> DataFrame:
    """``problem_id``, other columns asked for, and ``ground_truth`` (null when unlabelled) of every problem."""
    return math_problems.select("problem_id", *extra, ground_truth(F.col("answer")).alias("ground_truth"))


def distinct_rollouts(rollouts: DataFrame, *columns: Column | str) -> DataFrame:
    """Project per-row columns, then keep one row per ``rollout_id``.

    Rows equal in ``rollout_id`` are exact copies, so any per-row expression is
    the same for every copy and can be computed before the de-duplication.
    """
    cols = list(dict.fromkeys(["rollout_id", *[c for c in columns if isinstance(c, str)]]))
    exprs = [c for c in columns if not isinstance(c, str)]
    return rollouts.select(*cols, *exprs).dropDuplicates(["rollout_id"])


def attach_rewards(rollouts: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Join labels on ``problem_id`` and add ``reward`` from the ``boxed`` column.

    ``how="left"`` keeps completions of unknown problems with reward 0.0;
    ``"inner"`` drops them. A hot problem is split by adaptive skew-join
    handling; a small label table is broadcast by the planner's size check.
    """
    joined = rollouts.join(labels, "problem_id", how)
    return joined.withColumn("reward", boxed_reward(F.col("boxed"), F.col("ground_truth")))


def scored_rollouts(
    rollouts: DataFrame, math_problems: DataFrame, *extra: Column | str, how: str = "left"
) -> DataFrame:
    """Distinct rollouts with ``boxed``, ``ground_truth`` and ``reward``."""
    base = distinct_rollouts(rollouts, *ROLLOUT_KEYS, boxed(F.col("completion")).alias("boxed"), *extra)
    return attach_rewards(base, problem_labels(math_problems), how)


def solved_counts(rollouts: DataFrame, math_problems: DataFrame, *keys: str) -> DataFrame:
    """Completions (``n``) and right ones (``c``) per ``keys``, from run_id and problem_id.

    Equal answers are counted before labels are joined, so a problem sampled
    very often enters the join with one row per run and distinct answer.
    """
    answers = distinct_rollouts(rollouts, "run_id", "problem_id", boxed(F.col("completion")).alias("boxed"))
    tallies = answers.groupBy("run_id", "problem_id", "boxed").agg(F.count(F.lit(1)).alias("times"))
    scored = attach_rewards(tallies, problem_labels(math_problems))
    return scored.groupBy(*keys).agg(
        F.sum("times").alias("n"), F.sum(F.when(F.col("reward") > 0, F.col("times")).otherwise(0)).alias("c")
    )


def token_count(arr: str = "token_ids") -> Column:
    """Number of elements of an array column, 0 for null."""
    return F.coalesce(F.array_size(F.col(arr)), F.lit(0))


def ref_aligned() -> Column:
    """True when ``logp_ref`` has one element per token."""
    return F.col("logp_ref").isNotNull() & (F.array_size("logp_ref") == F.array_size("token_ids"))


def kl_sum() -> Column:
    """Sum over tokens of the KL estimator between policy and reference."""
    zipped = F.arrays_zip(F.col("logp").alias("p"), F.col("logp_ref").alias("r"))
    return F.aggregate(
        zipped, F.lit(0.0), lambda acc, t: acc + token_kl(t["p"].cast("double"), t["r"].cast("double"))
    )


def group_advantages(scored: DataFrame, eps: float = 1e-4) -> DataFrame:
    """Add ``centered`` and ``advantage``: reward relative to its ``group_id``.

    advantage = (reward - mean) / (sample stddev + eps); a group of one, or one
    with equal rewards, gives 0. Group statistics come from a partial
    (map-side) aggregation, are stored, and are joined back on ``group_id``, so
    even a group holding a large share of the rows is never gathered into one task.
    """
    stats = scored.groupBy("group_id").agg(
        F.avg("reward").alias("_mean"), F.coalesce(F.stddev_samp("reward"), F.lit(0.0)).alias("_sd")
    )
    joined = join_totals(scored, stats, "group_id")
    centered = F.col("reward") - F.col("_mean")
    return (
        joined.withColumn("centered", centered)
        .withColumn("advantage", F.col("centered") / (F.col("_sd") + F.lit(eps)))
        .drop("_mean", "_sd")
    )


def grpo_token_sums(clip: float) -> Column:
    """Per-rollout sums that make the clipped objective exact for any advantage, in one pass.

    For advantage A >= 0, min(ratio*A, clip(ratio)*A) = A * min(ratio, clip(ratio));
    for A < 0 it is A * max(ratio, clip(ratio)). Clipping decides the minimum
    when ratio > 1+c (A > 0) or ratio < 1-c (A < 0). Returns a struct with
    ``sum_min_ratio``, ``sum_max_ratio``, ``sum_kl``, ``n_above`` and
    ``n_below``; select it as one column before reading its fields, so the
    token arrays are walked once.
    """
    lo, hi = 1.0 - clip, 1.0 + clip
    ratios = F.transform(
        F.arrays_zip(F.col("logp").alias("p"), F.col("logp_old").alias("o")),
        lambda t: F.exp(t["p"].cast("double") - t["o"].cast("double")),
    )
    zipped = F.arrays_zip(ratios.alias("r"), F.col("logp").alias("p"), F.col("logp_ref").alias("q"))
    start = F.struct(
        F.lit(0.0).alias("sum_min_ratio"), F.lit(0.0).alias("sum_max_ratio"), F.lit(0.0).alias("sum_kl"),
        F.lit(0).alias("n_above"), F.lit(0).alias("n_below"),
    )

    def step(acc: Column, t: Column) -> Column:
        r = t["r"]
        clipped = F.least(F.greatest(r, F.lit(lo)), F.lit(hi))
        return F.struct(
            (acc["sum_min_ratio"] + F.least(r, clipped)).alias("sum_min_ratio"),
            (acc["sum_max_ratio"] + F.greatest(r, clipped)).alias("sum_max_ratio"),
            (acc["sum_kl"] + token_kl(t["p"].cast("double"), t["q"].cast("double"))).alias("sum_kl"),
            (acc["n_above"] + F.when(r > F.lit(hi), 1).otherwise(0)).alias("n_above"),
            (acc["n_below"] + F.when(r < F.lit(lo), 1).otherwise(0)).alias("n_below"),
        )

    return F.aggregate(zipped, start, step)
