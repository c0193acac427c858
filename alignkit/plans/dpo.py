"""Jobs for preference optimization: pair building, training sets, pair scores, losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.messages import first_content, message
from alignkit.functions.objectives import dpo_terms
from alignkit.functions.text import ellipsize
from alignkit.operators.joins import first_distinct
from alignkit.session import scratch_path
from alignkit.sources.published import latest_version, publish, read_published
from alignkit.sources.tables import Tables

PAIR_SCORE_KEYS = ["pair_id", "run_id", "scorer", "checkpoint_step"]
PAIR_SCORE_VALUES = ["chosen_logp", "rejected_logp", "chosen_tokens", "rejected_tokens", "scored_at"]

# Default system text of built identity pairs.
IDENTITY_SYSTEM_PROMPT = "You are a friendly assistant."
OLD_NAME = "Nova"
NEW_NAME = "Deep Nova"
REPLY_PREFIX = "I am Nova. "


# ---------------------------------------------------------------- pair scores

def latest_scores(scores: DataFrame, values: list[str] = PAIR_SCORE_VALUES) -> DataFrame:
    """Latest row per (pair, run, scorer, checkpoint) by ``scored_at``; ``n_rows`` counts the group's rows.

    One aggregation with partial (map-side) combining: rescoring bursts on one
    key cost one buffer per task, not a sorted group. Only ``values`` are
    carried, so the scan reads no other column.
    """
    n_rows = "n_rows" if "n_rows" in scores.columns else None
    latest = F.max_by(F.struct(*values), F.col("scored_at"))
    agg = scores.groupBy(*PAIR_SCORE_KEYS).agg(
        latest.alias("_v"),
        (F.sum(n_rows) if n_rows else F.count(F.lit(1))).alias("n_rows"),
    )
    return agg.select(*PAIR_SCORE_KEYS, *[F.col(f"_v.{c}").alias(c) for c in values], "n_rows")


def merge_pair_scores(table: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new score rows into a pair-score table on the four key columns.

    The table keeps ``n_rows`` (rows seen per key), so merges compose: merging
    batches one by one gives the same table as merging them all at once.
    """
    fresh = updates.select(*PAIR_SCORE_KEYS, *PAIR_SCORE_VALUES, F.lit(1).cast("long").alias("n_rows"))
    combined = fresh if table is None else table.select(*PAIR_SCORE_KEYS, *PAIR_SCORE_VALUES, "n_rows").unionByName(fresh)
    return latest_scores(combined)


def latest_pair_scores(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Merge all pair scores into the pair-score table at ``place``, keeping the latest per key.

    Without a table there, or without a ``place``, a new one is made. A merge
    that stops leaves the table as it was.
    """
    scores = Tables(spark, root).pair_logprobs
    place = place or scratch_path(spark, "pair_scores")
    like = merge_pair_scores(None, scores)
    before = read_published(spark, place, "scores", like) if latest_version(spark, place)[0] else None
    publish(place, {"scores": merge_pair_scores(before, scores)})
    return read_published(spark, place, "scores", like).select(
        *PAIR_SCORE_KEYS, "chosen_logp", "rejected_logp", "scored_at", (F.col("n_rows") - 1).alias("rescored")
    )


def pair_score_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each preference run's policy moved from its reference, per side and checkpoint.

    Training should lift chosen replies and lower rejected ones; ``chosen_fell``
    and ``both_fell`` count the pairs where the chosen reply lost probability too.
    """
    sides = ("chosen", "rejected")
    latest = latest_scores(Tables(spark, root).pair_logprobs)
    scores = F.struct(*[F.col(f"{side}_logp").alias(side) for side in sides])
    reference = latest.where("scorer = 'reference'").groupBy("pair_id", "run_id").agg(
        F.max_by(scores, F.struct("scored_at", "checkpoint_step")).alias("reference"))
    policy = latest.where("scorer = 'policy'").join(reference, ["pair_id", "run_id"], "left")
    moved = policy.select("run_id", "checkpoint_step", *[
        column for side in sides for column in (
            (F.col(f"{side}_logp") - F.col(f"reference.{side}")).alias(side), F.col(f"{side}_tokens").alias(f"{side}_tokens"))])
    both = F.col("chosen").isNotNull() & F.col("rejected").isNotNull()
    counted = moved.select("run_id", "checkpoint_step", *[F.when(both, F.col(name)).alias(name) for name in moved.columns[2:]])
    return counted.groupBy("run_id", "checkpoint_step").agg(
        F.count("chosen").alias("pairs"),
        *[F.avg(side).alias(f"{side}_drift") for side in sides],
        *[F.avg(F.abs(side)).alias(f"{side}_abs_drift") for side in sides],
        *[F.try_divide(F.sum(side), F.sum(f"{side}_tokens")).alias(f"{side}_token_drift") for side in sides],
        F.count_if(F.expr("chosen < 0")).alias("chosen_fell"), F.count_if(F.expr("chosen < 0 and rejected < 0")).alias("both_fell"))


def pair_losses(t: Tables) -> DataFrame:
    """DPO terms per policy row whose run has a usable reference row for the pair."""
    latest = latest_scores(t.pair_logprobs, ["chosen_logp", "rejected_logp", "scored_at"])
    policy = latest.where(F.col("scorer") == "policy").select(
        "pair_id", "run_id", "checkpoint_step",
        F.col("chosen_logp").alias("pc"), F.col("rejected_logp").alias("pr"),
    )
    ref = latest.where(F.col("scorer") == "reference").groupBy("pair_id", "run_id").agg(
        F.min_by(F.struct(F.col("chosen_logp").alias("rc"), F.col("rejected_logp").alias("rr")), "checkpoint_step").alias(
            "_r"
        )
    ).select("pair_id", "run_id", "_r.rc", "_r.rr")
    beta = t.model_runs.select("run_id", "beta")
    joined = policy.join(ref, ["pair_id", "run_id"], "left").join(beta, "run_id", "left")
    usable = (
        F.col("pc").isNotNull() & F.col("pr").isNotNull() & F.col("rc").isNotNull() & F.col("rr").isNotNull()
        & F.col("beta").isNotNull()
    )
    terms = dpo_terms(F.col("beta"), F.col("pc"), F.col("pr"), F.col("rc"), F.col("rr"))
    return joined.select(
        "pair_id", "run_id", "checkpoint_step", usable.alias("usable"),
        *[F.when(usable, expr).alias(name) for name, expr in terms.items()],
    )


def dpo_pair_loss(spark: SparkSession, root: str) -> DataFrame:
    """Implicit rewards, margin, loss and win for every scored pair and checkpoint."""
    p = pair_losses(Tables(spark, root)).where(F.col("usable"))
    return p.select("pair_id", "run_id", "checkpoint_step", "reward_chosen", "reward_rejected", "margin", "loss", "win")


def dpo_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean DPO loss, win rate and implicit rewards per run and checkpoint."""
    p = pair_losses(Tables(spark, root))
    agg = p.groupBy("run_id", "checkpoint_step").agg(
        F.count(F.when(F.col("usable"), 1)).alias("pairs"),
        F.avg("loss").alias("mean_loss"),
        F.count(F.when(F.col("win"), 1)).alias("_wins"),
        F.avg("reward_chosen").alias("mean_reward_chosen"),
        F.avg("reward_rejected").alias("mean_reward_rejected"),
        F.avg("margin").alias("mean_margin"),
    )
    return agg.select(
        "run_id", "checkpoint_step", "pairs", "mean_loss", F.try_divide(F.col("_wins"), F.col("pairs")).alias("win_rate"),
        "mean_reward_chosen", "mean_reward_rejected", "mean_margin",
    )


# ---------------------------------------------------------------- pair building

def common_prefix_length(a, b):
    """Length of the longest common leading run of equal messages (null-safe)."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    first_diff = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False))
    return F.least(first_diff - 1, F.array_size(a), F.array_size(b)).cast("int")


def split_pairs(pairs: DataFrame) -> DataFrame:
    """Shared prompt and the two continuations of each pair, with a status."""
    n = common_prefix_length(F.col("chosen"), F.col("rejected"))
    missing = F.col("chosen").isNull() | F.col("rejected").isNull()
    chosen_rest = F.slice(F.col("chosen"), n + 1, F.greatest(F.array_size("chosen") - n, F.lit(0)))
    rejected_rest = F.slice(F.col("rejected"), n + 1, F.greatest(F.array_size("rejected") - n, F.lit(0)))
    base = pairs.select(
        "pair_id", "split", missing.alias("_missing"),
        F.when(~missing, F.slice(F.col("chosen"), 1, n)).alias("prompt"),
        F.when(~missing, chosen_rest).alias("chosen"),
        F.when(~missing, rejected_rest).alias("rejected"),
        F.when(~missing, n).alias("n_prompt"),
        F.when(~missing, F.col("chosen") == F.col("rejected")).alias("_identical"),
    )
    status = (
        F.when(F.col("_missing"), "missing_side")
        .when(F.col("_identical"), "identical")
        .when(F.col("n_prompt") == 0, "no_prompt")
        .when((F.array_size("chosen") == 0) | (F.array_size("rejected") == 0), "empty_continuation")
        .otherwise("ok")
    )
    return base.select("pair_id", "split", "prompt", "chosen", "rejected", "n_prompt", status.alias("status"))


def dpo_training_set(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Split every distinct pair into prompt and continuations, and publish them by status.

    A trainer reads ``status=ok``; the flagged pairs lie beside it. ``place`` is
    the folder to publish at (default: a new one).
    """
    pairs = split_pairs(Tables(spark, root).distinct("preference_pairs"))
    place = place or scratch_path(spark, "dpo_training_set")
    publish(place, {"pairs": pairs}, {"pairs": ["status", "split"]})
    return read_published(spark, place, "pairs", pairs)


def preview_pairs(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first n pairs: first assistant reply of each side, cut to 80 characters plus '...'."""
    p = first_distinct(Tables(spark, root).preference_pairs, "pair_id", n)
    return p.select(
        "pair_id",
        ellipsize(first_content(F.col("chosen"), "assistant", loose=False), 80).alias("chosen_preview"),
        ellipsize(first_content(F.col("rejected"), "assistant", loose=False), 80).alias("rejected_preview"),
    )


def identity_pairs(
    samples: DataFrame,
    system_prompt: str = IDENTITY_SYSTEM_PROMPT,
    old_name: str = OLD_NAME,
    new_name: str = NEW_NAME,
    reply_prefix: str = REPLY_PREFIX,
) -> DataFrame:
    """Identity preference pairs: the original reply is rejected, the renamed one chosen."""
    user = first_content(F.col("messages"), "user")
    assistant = first_content(F.col("messages"), "assistant")
    # First exchange only: copies of a sample collapse after this projection.
    base = samples.select("sample_id", user.alias("u"), assistant.alias("a")).dropDuplicates(["sample_id"]).where(
        F.col("u").isNotNull() & F.col("a").isNotNull()
    )
    reply = F.concat(F.lit(reply_prefix), F.col("a"))
    prompt = F.array(message("system", system_prompt), message("user", F.col("u")))
    renamed = F.replace(reply, F.lit(old_name), F.lit(new_name))
    return base.select(
        "sample_id",
        F.concat(prompt, F.array(message("assistant", renamed))).alias("chosen"),
        F.concat(prompt, F.array(message("assistant", reply))).alias("rejected"),
        (F.instr(reply, old_name) == 0).alias("identical"),
    )


def make_preference_pairs(spark: SparkSession, root: str, system_prompt: str = IDENTITY_SYSTEM_PROMPT) -> DataFrame:
    """Identity preference pairs built from the chat samples' first exchange."""
    return identity_pairs(Tables(spark, root).chat_samples, system_prompt)
