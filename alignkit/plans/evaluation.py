"""Jobs over greedy evaluation answers to test problems, before and after training."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alignkit.functions.rewards import all_boxes, boxed, exact_match_reward
from alignkit.functions.text import unicode_strip
from alignkit.operators.rating import bradley_terry
from alignkit.operators.rollouts import problem_labels
from alignkit.session import scratch_path, ship_package
from alignkit.sources.published import publish, read_published
from alignkit.sources.tables import Tables


def scored_responses(t: Tables, *extra: str) -> DataFrame:
    """Distinct responses to known problems with their exact-match reward, and other columns of the problem."""
    r = t.eval_responses.select("response_id", "run_id", "phase", "problem_id", "response").dropDuplicates(
        ["response_id"]
    )
    r = r.join(problem_labels(t.math_problems, *extra), "problem_id", "inner")
    return r.withColumn("reward", exact_match_reward(F.col("response"), F.col("ground_truth")))


def accuracy_columns(correct, total) -> list:
    """``accuracy`` (correct / total, null for no rows) and ``pct`` rounded half-even as '37.50%'."""
    accuracy = F.try_divide(correct, total)
    pct = F.concat(F.format_number(F.bround(accuracy * 100, 2), 2), F.lit("%"))
    return [accuracy.alias("accuracy"), pct.alias("pct")]


def accuracy_by_phase(scored: DataFrame) -> DataFrame:
    """Right answers, answers and their share per run and phase."""
    agg = scored.groupBy("run_id", "phase").agg(
        F.sum("reward").cast("long").alias("correct"), F.count(F.lit(1)).alias("total")
    )
    return agg.select("run_id", "phase", "correct", "total", *accuracy_columns(F.col("correct"), F.col("total")))


def math_eval_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Exact-match accuracy of each run's before and after model."""
    return accuracy_by_phase(scored_responses(Tables(spark, root)))


def evaluation_records(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Publish every evaluation answer with its question, label and reward, and each run's accuracy beside them.

    ``place`` is the folder to publish at (default: a new one). The table there
    outlives the job, and a rerun replaces it in one step (see
    ``alignkit.sources.published``). Responses have outer white space removed;
    the reward is that of the text as it was generated.
    """
    scored = scored_responses(Tables(spark, root), "question")
    records = scored.select(
        "response_id", "run_id", "phase", "problem_id", "question", unicode_strip(F.col("response")).alias("response"),
        "ground_truth", "reward")
    place = place or scratch_path(spark, "evaluation")
    publish(place, {"records": records, "accuracy": accuracy_by_phase(scored)}, {"records": ["run_id", "phase"]})
    return read_published(spark, place, "records", records)


def sign_test(fixed: int, broken: int) -> float:
    """Chance of a split at least this uneven if each changed answer had been a fair coin's toss.

    The tail of the binomial distribution is summed from its largest term down,
    as shares of that term, whose logarithm doesn't underflow. Terms over five
    roots of the number of tosses away are too small to count.
    """
    tosses, fewer = fixed + broken, min(fixed, broken)
    heads = np.arange(fewer, max(fewer - 5 * math.isqrt(tosses) - 50, 0), -1, dtype=float)
    shares = 1 + np.cumprod(heads / (tosses - heads + 1)).sum()
    largest = math.lgamma(tosses + 1) - math.lgamma(fewer + 1) - math.lgamma(tosses - fewer + 1) - tosses * math.log(2)
    return min(1.0, 2 * shares * math.exp(largest))


def accuracy_gain_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether each online run's accuracy gain is real or chance, from problems answered before and after.

    Only problems whose outcome changed carry evidence (McNemar's exact test).
    """
    outcome = scored_responses(Tables(spark, root)).groupBy("run_id", "problem_id").agg(*[
        F.max(F.when(F.col("phase") == phase, F.col("reward"))).alias(phase) for phase in ("before", "after")])
    runs = outcome.where("before is not null and after is not null").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("problems"), F.count_if(F.expr("after > before")).alias("fixed"),
        F.count_if(F.expr("after < before")).alias("broken"))
    change = F.col("fixed") - F.col("broken")
    spread = F.sqrt(F.col("fixed") + F.col("broken") - change * change / F.col("problems"))

    @F.pandas_udf("double")
    def p_value(fixed: pd.Series, broken: pd.Series) -> pd.Series:
        return pd.Series([sign_test(f, b) for f, b in zip(fixed.tolist(), broken.tolist())], dtype=float)

    ship_package(spark)
    return runs.select(
        "run_id", "problems", "fixed", "broken", (change / F.col("problems")).alias("gain"),
        (spread / F.col("problems")).alias("std_error"), p_value("fixed", "broken").alias("p_value"))


def solved_by_phase(t: Tables) -> DataFrame:
    """``run_id, problem_id, phase, solved``: any response of that phase rewarded."""
    return scored_responses(t).groupBy("run_id", "problem_id", "phase").agg(
        (F.max("reward") == 1.0).alias("solved")
    )


def eval_flips(spark: SparkSession, root: str) -> DataFrame:
    """Test problems that training fixed or broke, per run."""
    solved = solved_by_phase(Tables(spark, root))
    sides = solved.groupBy("run_id", "problem_id").agg(
        F.max(F.when(F.col("phase") == "before", F.col("solved"))).alias("before_solved"),
        F.max(F.when(F.col("phase") == "after", F.col("solved"))).alias("after_solved"),
    )
    both = sides.where(F.col("before_solved").isNotNull() & F.col("after_solved").isNotNull())
    flip = (
        F.when(~F.col("before_solved") & F.col("after_solved"), "fixed")
        .when(F.col("before_solved") & ~F.col("after_solved"), "broken")
        .otherwise("same")
    )
    return both.select("run_id", "problem_id", "before_solved", "after_solved", flip.alias("flip"))


def head_to_head(solved: DataFrame) -> DataFrame:
    """Decisive wins between runs on shared problems, one row per run pair (a < b).

    Problems are first reduced to their outcome pattern (which runs answered,
    which solved), and patterns are counted; only then are run pairs emitted,
    once per pattern. The per-problem data never fans out into pairs.
    """
    pattern = solved.groupBy("problem_id").agg(
        F.array_sort(F.collect_list(F.struct("run_id", "solved"))).alias("pattern")
    )
    counted = pattern.groupBy("pattern").agg(F.count(F.lit(1)).alias("problems"))
    winners = counted.select("pattern", "problems", F.explode("pattern").alias("w")).where(F.col("w.solved"))
    beats = winners.select(
        "problems", F.col("w.run_id").alias("winner"), F.explode("pattern").alias("l")
    ).where(~F.col("l.solved"))
    beats = beats.select("winner", F.col("l.run_id").alias("loser"), "problems")
    a = F.least("winner", "loser")
    b = F.greatest("winner", "loser")
    return beats.groupBy(a.alias("a"), b.alias("b")).agg(
        F.sum(F.when(F.col("winner") == a, F.col("problems")).otherwise(0)).alias("wins_a"),
        F.sum(F.when(F.col("winner") == b, F.col("problems")).otherwise(0)).alias("wins_b"),
    )


def checkpoint_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Bradley-Terry ratings of the runs' final models from head-to-head results."""
    solved = solved_by_phase(Tables(spark, root)).where(F.col("phase") == "after").select(
        "run_id", "problem_id", "solved"
    )
    ratings = bradley_terry(head_to_head(solved))
    return ratings.select(F.col("player").alias("run_id"), "wins", "comparisons", "rating")


def strip_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses with leading and trailing Unicode white space removed."""
    r = Tables(spark, root).eval_responses.select("response_id", "response").dropDuplicates(["response_id"])
    stripped = unicode_strip(F.col("response"))
    return r.select("response_id", stripped.alias("stripped"), (~stripped.eqNullSafe(F.col("response"))).alias("changed"))


def eval_failure_forms(spark: SparkSession, root: str) -> DataFrame:
    """Why evaluation answers failed, per run and phase: no box, spacing, a later box, wrong."""
    s = scored_responses(Tables(spark, root))
    b = boxed(F.col("response"))
    later = F.filter(all_boxes(F.col("response")), lambda _x, i: i > 0)
    label = F.col("ground_truth")
    cls = (
        F.when(F.coalesce(F.length("response"), F.lit(0)) == 0, "null")
        .when(label.isNull(), "no_label")
        .when(F.col("reward") == 1.0, "correct")
        .when(b == "", "no_box")
        .when(unicode_strip(b) == label, "spacing")
        .when(F.exists(later, lambda x: x == label), "other_box_right")
        .otherwise("wrong")
    )
    counts = s.groupBy("run_id", "phase", cls.alias("class")).agg(F.count(F.lit(1)).alias("responses"))
    return counts.withColumn(
        "share", F.col("responses") / F.sum("responses").over(Window.partitionBy("run_id", "phase"))
    )
