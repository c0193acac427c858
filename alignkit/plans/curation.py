"""The next round's training data, taken from completions whose answers were checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.messages import build_prompt, message
from alignkit.functions.rewards import exact_match_reward
from alignkit.functions.text import normalize_text, unicode_strip
from alignkit.operators.rollouts import distinct_rollouts, problem_labels, solved_counts
from alignkit.plans.math import label_fault, prompt_set
from alignkit.plans.requests import SOLVER_SYSTEM_PROMPT
from alignkit.session import scratch_path
from alignkit.sources.published import publish, read_published
from alignkit.sources.tables import Tables


def train_labels(t: Tables) -> DataFrame:
    """``problem_id, question, ground_truth`` of the train problems."""
    return problem_labels(t.math_problems.where(F.col("split") == "train"), "question")


def solution_chat(solution: Column | str) -> Column:
    """System text, the problem's question and a solution, as one conversation."""
    return F.concat(build_prompt(F.col("question"), F.lit(SOLVER_SYSTEM_PROMPT)), F.array(message("assistant", solution)))


def rewarded_chat_set(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Publish every distinct rewarded solution of a train problem as a supervised chat sample.

    Equal solutions of a problem are counted first, so a problem sampled very
    often meets its label with one row per solution. Truncated completions are
    left out. ``place`` is the folder to publish at (default: a new one).
    """
    t = Tables(spark, root)
    finished = t.rollouts.where(F.col("finish_reason") == "stop")
    solutions = distinct_rollouts(finished, "problem_id", unicode_strip(F.col("completion")).alias("solution"))
    counted = solutions.groupBy("problem_id", "solution").agg(
        F.min("rollout_id").alias("rollout_id"), F.count(F.lit(1)).alias("times"))
    rewarded = counted.join(train_labels(t), "problem_id").where(exact_match_reward(F.col("solution"), F.col("ground_truth")) == 1)
    samples = rewarded.select("rollout_id", "problem_id", solution_chat(F.col("solution")).alias("messages"), "times")
    place = place or scratch_path(spark, "rewarded_chats")
    publish(place, {"samples": samples})
    return read_published(spark, place, "samples", samples)


def verified_preference_pairs(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Publish preference pairs from checked answers: in a group, each rewarded completion beats each unrewarded one.

    ``place`` is the folder to publish at (default: a new one).
    """
    t = Tables(spark, root)
    answered = t.rollouts.where(F.col("completion").isNotNull())
    rollouts = distinct_rollouts(answered, "run_id", "group_id", "problem_id", unicode_strip(F.col("completion")).alias("solution"))
    scored = rollouts.join(train_labels(t), "problem_id").withColumn(
        "reward", exact_match_reward(F.col("solution"), F.col("ground_truth")))
    group = ["run_id", "group_id", "problem_id"]
    chosen = scored.where("reward = 1").select(*group, "question", F.col("rollout_id").alias("chosen_id"), F.col("solution").alias("better"))
    rejected = scored.where("reward = 0").select(*group, F.col("rollout_id").alias("rejected_id"), F.col("solution").alias("worse"))
    pairs = chosen.join(rejected, group).select(
        "chosen_id", "rejected_id", "run_id", "problem_id",
        solution_chat(F.col("better")).alias("chosen"), solution_chat(F.col("worse")).alias("rejected"))
    place = place or scratch_path(spark, "verified_pairs")
    publish(place, {"pairs": pairs})
    return read_published(spark, place, "pairs", pairs)


def next_round_prompts(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Publish every train problem's prompt with whether the next online round should sample it.

    Left out are problems also in the test split (``leaked``), with an unsound
    label (``label``), and whose rewards no longer differ (``unsolved``,
    ``saturated``). The table is written by status, so the next round reads
    ``status=next``. ``place`` is the folder to publish at (default: a new one).
    """
    t = Tables(spark, root)
    wording = normalize_text(F.col("question")).alias("wording")
    tested = t.math_problems.where(F.col("split") == "test").select(wording, F.lit(True).alias("leaked")).distinct()
    tried = solved_counts(t.rollouts, t.math_problems, "problem_id")
    train = t.math_problems.where(F.col("split") == "train")
    faults = train.select("problem_id", wording, label_fault().alias("fault"))
    prompts = prompt_set(train, SOLVER_SYSTEM_PROMPT).drop("split").join(faults, "problem_id")
    known = prompts.join(tested, "wording", "left").join(tried, "problem_id", "left")
    rate = F.col("c") / F.col("n")
    status = (
        F.when(F.col("leaked"), "leaked").when(F.col("fault").isNotNull(), "label")
        .when(rate == 0, "unsolved").when(rate == 1, "saturated").otherwise("next"))
    chosen = known.select("problem_id", status.alias("status"), F.coalesce("n", F.lit(0)).alias("attempts"),
                          rate.alias("solve_rate"), "prompt", "ground_truth")
    place = place or scratch_path(spark, "next_round")
    publish(place, {"prompts": chosen}, {"prompts": ["status"]})
    return read_published(spark, place, "prompts", chosen)
