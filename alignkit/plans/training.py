"""One training epoch's data side for each stage: batches and the objective per batch.

Weight updates belong to the caller's trainer on its own hardware. These jobs
prepare exactly what one epoch of that trainer consumes (batches of eight in
a fixed order) and evaluate, with the supplied models, the objective the
trainer minimizes on each batch: token-weighted negative log-likelihood
(supervised), the pair loss with beta 0.2 (preference), and the clipped
group-relative objective (online).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.objectives import dpo_terms
from alignkit.functions.rewards import boxed
from alignkit.operators import inference as inf
from alignkit.operators import rollouts as ro
from alignkit.operators.numbering import dense_row_numbers
from alignkit.plans.inference import pair_sequences, sample_completions
from alignkit.plans.sft import training_texts
from alignkit.session import checkpoint_root
from alignkit.sources.tables import Tables

BATCH_SIZE = 8


def _batched(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    numbered = dense_row_numbers(df, [key])
    return numbered.withColumn("batch", F.floor(F.col("row_number") / batch_size).cast("long"))


def sft_train(spark: SparkSession, root: str, model: Callable[[], object],
              tokenizer: Callable[[], object] | None = None, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Supervised epoch: train samples in id order, batches of eight, loss per batch under ``model``."""
    t = Tables(spark, root)
    texts = inf.tokenize(training_texts(t.chat_samples), "text", tokenizer or inf.default_tokenizer(), "token_ids")
    batches = _batched(texts.select("sample_id", "token_ids"), "sample_id", batch_size)
    # Every token after the first is predicted from the ones before it.
    scored = inf.score_tokens(batches, "token_ids", 1, {"logp": model})
    per = scored.select(
        "batch", F.array_size("logp").alias("n"), F.aggregate("logp", F.lit(0.0), lambda a, x: a + x).alias("s")
    )
    return per.groupBy("batch").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("n").cast("long").alias("tokens"),
        F.try_divide(-F.sum("s"), F.sum("n")).alias("loss"),
    )


def dpo_train(spark: SparkSession, root: str, policy: Callable[[], object], reference: Callable[[], object],
              tokenizer: Callable[[], object] | None = None, beta: float = 0.2,
              batch_size: int = BATCH_SIZE) -> DataFrame:
    """Preference epoch: usable pairs in id order, batches of eight, pair loss per batch."""
    t = Tables(spark, root)
    seqs = pair_sequences(t, tokenizer or inf.default_tokenizer())
    scored = inf.score_tokens(seqs, "token_ids", F.col("start"), {"p": policy, "r": reference})
    sums = scored.select(
        "kind", F.col("item_id").alias("pair_id"),
        F.aggregate("p", F.lit(0.0), lambda a, x: a + x).alias("p"),
        F.aggregate("r", F.lit(0.0), lambda a, x: a + x).alias("r"),
    )
    sides = sums.groupBy("pair_id").agg(
        F.max(F.when(F.col("kind") == "pair_chosen", F.col("p"))).alias("pc"),
        F.max(F.when(F.col("kind") == "pair_rejected", F.col("p"))).alias("pr"),
        F.max(F.when(F.col("kind") == "pair_chosen", F.col("r"))).alias("rc"),
        F.max(F.when(F.col("kind") == "pair_rejected", F.col("r"))).alias("rr"),
    )
    terms = dpo_terms(F.lit(beta), F.col("pc"), F.col("pr"), F.col("rc"), F.col("rr"))
    pairs = _batched(sides.select("pair_id", terms["loss"].alias("loss"), terms["win"].alias("win")), "pair_id", batch_size)
    return pairs.groupBy("batch").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("loss").alias("loss"),
        F.avg(F.col("win").cast("double")).alias("win_rate"),
    )


def grpo_train(spark: SparkSession, root: str, policy: Callable[[], object], reference: Callable[[], object],
               tokenizer: Callable[[], object] | None = None, clip: float = 0.2, kl_coef: float = 0.04,
               eps: float = 1e-4, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Online step: sample groups from ``policy``, reward them, compute advantages and the objective.

    The sampling policy is the current policy at the start of a step, so the
    importance ratio is 1; the objective per batch of eight groups is what the
    trainer's first update ascends.
    """
    t = Tables(spark, root)
    checkpoint_root(spark)
    # Samples are stored, so that the policy samples once, and scored where they lie. Only what the objective
    # needs of their tokens is kept for the joins: neither texts nor token arrays are shuffled.
    samples = sample_completions(spark, root, policy, tokenizer).select(
        "run_id", "problem_id", boxed(F.col("completion")).alias("boxed"), "token_ids").checkpoint()
    lp = inf.score_tokens(samples, "token_ids", 0, {"logp": policy, "logp_ref": reference}, dealt=True)
    sums = lp.withColumn("logp_old", F.col("logp")).select(
        "run_id", "problem_id", F.xxhash64("run_id", "problem_id").alias("group_id"), "boxed",
        F.array_size("token_ids").alias("n"), ro.grpo_token_sums(clip).alias("sums"),
    ).checkpoint()
    scored = ro.attach_rewards(sums, ro.problem_labels(t.math_problems))
    rated = ro.group_advantages(scored, eps)
    adv = F.col("advantage")
    ratio_term = F.when(adv >= 0, adv * F.col("sums.sum_min_ratio")).otherwise(adv * F.col("sums.sum_max_ratio"))
    # A completion without tokens counts in its group's rewards but has no objective.
    per = rated.select(
        "run_id", "group_id", F.try_divide(ratio_term - F.lit(kl_coef) * F.col("sums.sum_kl"), F.col("n")).alias("value"), "reward",
    ).where(F.col("value").isNotNull())
    groups = per.groupBy("run_id", "group_id").agg(F.avg("value").alias("objective"), F.avg("reward").alias("reward"))
    batches = _batched(groups, "group_id", batch_size)
    return batches.groupBy("batch").agg(
        F.count(F.lit(1)).alias("groups"), F.avg("objective").alias("objective"), F.avg("reward").alias("mean_reward"),
    )
