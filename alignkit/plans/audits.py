"""Audits of online runs: what they sampled, and whether their rewards can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.objectives import token_kl
from alignkit.functions.rewards import boxed, boxed_reward, exact_match_reward, plain_number, written_result
from alignkit.operators.rollouts import distinct_rollouts, problem_labels
from alignkit.sources.tables import Tables

# A stretch of digits, commas and points that starts and ends with a digit, and its sign.
NUMBER_PATTERN = r"-?[0-9](?:[0-9.,]*[0-9])?"


def reward_misjudgements(spark: SparkSession, root: str) -> DataFrame:
    """How often each online run's exact-match reward misjudges a completion.

    The reward compares text: it misses right numbers written another way
    (``missed``), and credits wrong ones when the label was cut short at a comma
    or point (``false_credit``). The judge here compares the whole written result
    with the boxed text as numbers. Equal answers are counted before problems join.
    """
    t = Tables(spark, root)
    answers = distinct_rollouts(t.rollouts, "run_id", "problem_id", boxed(F.col("completion")).alias("boxed"))
    tallies = answers.groupBy("run_id", "problem_id", "boxed").agg(F.count(F.lit(1)).alias("times"))
    results = problem_labels(t.math_problems, plain_number(written_result(F.col("answer"))).alias("true"))
    judged = tallies.join(results, "problem_id", "left").select(
        "run_id", "times", F.col("true").isNotNull().alias("judged"),
        (boxed_reward(F.col("boxed"), F.col("ground_truth")) == 1).alias("rewarded"),
        F.coalesce(plain_number(F.col("boxed")) == F.col("true"), F.lit(False)).alias("right"))

    def completions(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("times")).otherwise(0))

    return judged.groupBy("run_id").agg(
        F.sum("times").alias("completions"), completions("judged").alias("judged"),
        completions("judged and rewarded").alias("rewarded"), completions("judged and right").alias("right"),
        completions("judged and right and not rewarded").alias("missed"),
        completions("judged and rewarded and not right").alias("false_credit"))


def gain_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """How much of each online run's accuracy gain is answer format, and how much is better results.

    A problem is ``solved`` if an answer is rewarded, lost to ``format`` if an
    unrewarded answer still ends on the right number, and ``wrong`` otherwise.
    """
    t = Tables(spark, root)
    true = plain_number(written_result(F.col("answer"))).alias("true")
    answers = t.eval_responses.select("response_id", "run_id", "phase", "problem_id", "response").dropDuplicates(["response_id"])
    scored = answers.join(problem_labels(t.math_problems, true), "problem_id")
    last = F.try_element_at(F.regexp_extract_all("response", F.lit(NUMBER_PATTERN), 0), F.lit(-1))
    state = (
        F.when(exact_match_reward(F.col("response"), F.col("ground_truth")) == 1, 2)
        .when(plain_number(last) == F.col("true"), 1).otherwise(0))
    best = scored.groupBy("run_id", "problem_id").agg(*[
        F.max(F.when(F.col("phase") == phase, state)).alias(phase) for phase in ("before", "after")])
    names = F.array(*map(F.lit, ("wrong", "format", "solved")))
    both = best.where("before is not null and after is not null").groupBy("run_id", "before", "after").agg(F.count(F.lit(1)).alias("problems"))
    return both.select("run_id", F.get(names, "before").alias("before"), F.get(names, "after").alias("after"), "problems")


def token_shift(spark: SparkSession, root: str) -> DataFrame:
    """Which tokens each online run learned to prefer or avoid, and which cause its penalty for leaving the reference.

    Each rollout hands on one entry per use of a token and one per different
    token, so uses and rollouts are both plain sums, added up within tasks first.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    zipped = F.arrays_zip(F.col("token_ids").alias("token"), F.col("logp").alias("p"), F.col("logp_ref").alias("r"))
    uses = F.filter(zipped, lambda use: use["token"].isNotNull() & usable(use["p"]) & usable(use["r"]))
    aligned = (F.array_size("logp") == F.array_size("token_ids")) & (F.array_size("logp_ref") == F.array_size("token_ids"))
    rollouts = distinct_rollouts(Tables(spark, root).rollouts.where(aligned), "run_id", uses.alias("uses"))

    def entry(token: Column, used: int, shift: Column, kl: Column) -> Column:
        return F.struct(token.alias("token_id"), F.lit(used).alias("used"), shift.alias("shift"), kl.alias("kl"))

    every = F.transform("uses", lambda use: entry(
        use["token"], 1, use["p"].cast("double") - use["r"].cast("double"), token_kl(use["p"].cast("double"), use["r"].cast("double"))))
    different = F.transform(F.array_distinct("uses.token"), lambda token: entry(token, 0, F.lit(0.0), F.lit(0.0)))
    entries = rollouts.select("run_id", F.inline(F.concat(every, different)))
    return entries.groupBy("run_id", "token_id").agg(
        F.sum("used").alias("uses"), F.count_if(F.col("used") == 0).alias("rollouts"),
        (F.sum("shift") / F.sum("used")).alias("mean_shift"), F.sum("kl").alias("kl_sum"))


def training_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How well each online run covered the train problems, and what it sampled by mistake.

    A visit is one sampling group of a problem. Only visited problems are
    counted per run; the unseen ones are what is left of the total, so runs and
    problems are never paired.
    """
    t = Tables(spark, root)
    visits = t.rollouts.select("run_id", "problem_id", "group_id").distinct().groupBy("run_id", "problem_id").agg(
        F.count(F.lit(1)).alias("visits"))
    seen = visits.join(t.math_problems.select("problem_id", "split"), "problem_id", "left").groupBy("run_id").agg(
        F.count_if(F.expr("split = 'train' and visits = 1")).alias("seen_once"),
        F.count_if(F.expr("split = 'train' and visits > 1")).alias("repeated"),
        F.count_if(F.expr("split = 'test'")).alias("test_sampled"), F.count_if(F.expr("split is null")).alias("unknown_sampled"),
        F.max("visits").alias("max_visits"))
    counts = ["seen_once", "repeated", "test_sampled", "unknown_sampled", "max_visits"]
    total = t.math_problems.where(F.col("split") == "train").agg(F.count(F.lit(1))).scalar()
    runs = t.model_runs.where(F.col("stage") == "grpo").select("run_id", total.alias("train_problems"))
    covered = runs.join(seen, "run_id", "left").fillna(0, counts)
    unseen = F.col("train_problems") - F.col("seen_once") - F.col("repeated")
    return covered.select("run_id", "train_problems", unseen.alias("unseen"), *counts)
