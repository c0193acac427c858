"""Jobs over the sampled completions of online (group-relative) training runs.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Rewards are the boxed exact-match reward against the ``####`` label
of the completion's problem; completions of unknown problems score 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alignkit.functions.messages import build_prompt
from alignkit.functions.rewards import all_boxes, boxed, ground_truth
from alignkit.functions.text import code_points, unicode_strip
from alignkit.operators import rollouts as ops
from alignkit.operators.rollouts import (
    attach_rewards,
    distinct_rollouts,
    grpo_token_sums,
    kl_sum,
    problem_labels,
    ref_aligned,
    scored_rollouts,
    solved_counts,
    token_count,
)
from alignkit.plans.requests import SOLVER_SYSTEM_PROMPT
from alignkit.session import scratch_path
from alignkit.sources.published import publish, read_published
from alignkit.sources.tables import Tables


def score_rollouts_frame(t: Tables) -> DataFrame:
    """Distinct rollouts of known problems with boxed text, label and reward."""
    return scored_rollouts(t.rollouts, t.math_problems, how="inner").select(
        "rollout_id", "run_id", "step", "group_id", "problem_id", "sample_idx", "boxed", "ground_truth", "reward"
    )


def write_scored_rollouts(scored: DataFrame, path: str) -> None:
    """Write the scored rollout table, partitioned by run for per-run reads.

    Each task writes its own rows grouped by run; rows are not gathered by
    run first, so a run holding a large share of rollouts spreads over all tasks.
    """
    scored.sortWithinPartitions("run_id").write.mode("errorifexists").partitionBy("run_id").parquet(path)


def score_rollouts(spark: SparkSession, root: str) -> DataFrame:
    """Score every distinct completion and write the scored rollout table."""
    path = scratch_path(spark, "scored_rollouts")
    scored = score_rollouts_frame(Tables(spark, root))
    write_scored_rollouts(scored, path)
    # The declared schema keeps the partition column's type and reads an empty table.
    return spark.read.schema(scored.schema).parquet(path).select(*scored.columns)


def usable_scores(column: str):
    """Whether an array holds a log-probability for every token: nothing null, NaN or above 0."""
    return F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (x <= 0))


def training_rollouts(t: Tables, eps: float = 1e-4) -> DataFrame:
    """Every distinct rollout as a trainer reads it, and the ``reason`` why it can't be used, if any.

    Rewards and advantages are those within the whole group, unusable rollouts included.
    """
    rollouts = distinct_rollouts(
        t.rollouts, "run_id", "step", "group_id", "problem_id", "token_ids", "logp_old", "logp_ref",
        boxed(F.col("completion")).alias("boxed"))
    labels = problem_labels(t.math_problems, "question", F.lit(True).alias("known"))
    rows = ops.group_advantages(attach_rewards(rollouts, labels), eps)
    tokens = token_count()
    reason = (
        F.when(F.col("known").isNull(), "unknown_problem")
        .when(tokens == 0, "no_tokens")
        .when(token_count("logp_old") != tokens, "old_scores_misaligned")
        .when(token_count("logp_ref") != tokens, "reference_scores_misaligned")
        .when(~usable_scores("logp_old"), "old_scores_invalid")
        .when(~usable_scores("logp_ref"), "reference_scores_invalid")
    )
    prompt = build_prompt(F.col("question"), F.lit(SOLVER_SYSTEM_PROMPT))
    return rows.select("rollout_id", "run_id", "step", "group_id", prompt.alias("prompt"), "token_ids", "logp_old", "logp_ref",
                       "reward", "advantage", reason.alias("reason"))


def grpo_training_set(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Publish the table that a trainer needs for online updates, and the rollouts it can't use with the reason.

    Both are one table in one write, by ``usable`` and run: the trainer reads
    ``usable=true``, and ``usable=false`` is the quarantine. A large run is
    spread over several files. ``place`` is the folder to publish at (default: a new one).
    """
    rollouts = training_rollouts(Tables(spark, root)).withColumn("usable", F.col("reason").isNull())
    place = place or scratch_path(spark, "online_training")
    publish(place, {"rollouts": rollouts}, {"rollouts": ["usable", "run_id"]})
    return read_published(spark, place, "rollouts", rollouts).where("usable").drop("usable", "reason")


def pass_at_k(spark: SparkSession, root: str, ks: tuple[int, ...] = (1, 4)) -> DataFrame:
    """Unbiased pass@k per (run, problem): 1 - C(n-c, k) / C(n, k), for n >= k."""
    t = Tables(spark, root)
    per = solved_counts(t.rollouts, t.math_problems, "run_id", "problem_id")
    k_values = F.array(*[F.lit(int(k)) for k in ks])
    per = per.withColumn("k", F.explode(k_values)).where(F.col("n") >= F.col("k"))
    # C(n-c, k) / C(n, k) = prod_{i<k} (n-c-i) / (n-i); a zero factor appears when n-c < k.
    miss = F.aggregate(
        F.sequence(F.lit(0), F.col("k") - 1),
        F.lit(1.0),
        lambda acc, i: acc * F.greatest(F.col("n") - F.col("c") - i, F.lit(0)).cast("double") / (F.col("n") - i),
    )
    return per.select(
        "run_id", "problem_id", F.col("k").cast("int").alias("k"), "n", "c", (F.lit(1.0) - miss).alias("pass_at_k")
    )


def majority_vote(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent non-empty boxed answer per group and whether it is right.

    One pass: answers are counted per (group, boxed text), then each group
    keeps its most frequent non-empty answer (ties to the smallest text).
    """
    t = Tables(spark, root)
    s = scored_rollouts(t.rollouts, t.math_problems)
    tallies = s.groupBy("group_id", "boxed").agg(
        F.count(F.lit(1)).alias("votes"),
        F.min("run_id").alias("run_id"),
        F.min(F.struct("problem_id", "ground_truth")).alias("_p"),
    )
    voted = F.col("boxed") != ""
    groups = tallies.groupBy("group_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("_p").alias("_p"),
        F.min_by(F.when(voted, F.col("boxed")), F.when(voted, F.struct((-F.col("votes")).alias("n"), "boxed"))).alias(
            "vote"
        ),
        F.max(F.when(voted, F.col("votes"))).alias("votes"),
    )
    return groups.select(
        "group_id", "run_id", F.col("_p.problem_id").alias("problem_id"), "vote",
        F.coalesce(F.col("votes"), F.lit(0)).cast("long").alias("votes"),
        F.coalesce(F.col("vote") == F.col("_p.ground_truth"), F.lit(False)).alias("correct"),
    )


def problem_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Solve rate per problem over all completions, with a difficulty band."""
    t = Tables(spark, root)
    per = solved_counts(t.rollouts, t.math_problems, "problem_id").withColumnsRenamed({"n": "attempts", "c": "solved"})
    rate = F.col("solved") / F.col("attempts")
    band = (
        F.when(F.col("solved") == 0, "unsolved")
        .when(F.col("solved") == F.col("attempts"), "saturated")
        .when(rate < 0.25, "hard")
        .when(rate < 0.75, "medium")
        .otherwise("easy")
    )
    return per.select("problem_id", "attempts", "solved", rate.alias("solve_rate"), band.alias("band"))


def _group_summary(s: DataFrame) -> DataFrame:
    return s.groupBy("group_id").agg(
        F.min("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("size"),
        F.sum("reward").alias("correct"),
        F.min("reward").alias("lo"),
        F.max("reward").alias("hi"),
    )


def informative_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per run: groups whose rewards differ (learning signal) and what is dropped."""
    t = Tables(spark, root)
    g = _group_summary(scored_rollouts(t.rollouts, t.math_problems))
    multi = F.col("size") >= 2
    return g.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count(F.when(multi & (F.col("lo") != F.col("hi")), 1)).alias("informative"),
        F.count(F.when(multi & (F.col("lo") == 1.0) & (F.col("hi") == 1.0), 1)).alias("all_correct"),
        F.count(F.when(multi & (F.col("lo") == 0.0) & (F.col("hi") == 0.0), 1)).alias("all_wrong"),
        F.count(F.when(~multi, 1)).alias("singletons"),
    )


def group_reward_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how many groups of each size had 0, 1, 2, ... correct completions."""
    t = Tables(spark, root)
    g = _group_summary(scored_rollouts(t.rollouts, t.math_problems))
    return g.groupBy("run_id", "size", F.col("correct").cast("long").alias("correct")).agg(
        F.count(F.lit(1)).alias("groups")
    )


def failure_forms(spark: SparkSession, root: str) -> DataFrame:
    """Why each unrewarded completion failed, counted per run with its share."""
    t = Tables(spark, root)
    completion = F.col("completion")
    later_boxes = F.filter(all_boxes(completion), lambda _x, i: i > 0).alias("later_boxes")
    empty = (F.coalesce(F.length(completion), F.lit(0)) == 0).alias("is_empty")
    s = scored_rollouts(t.rollouts, t.math_problems, "finish_reason", later_boxes, empty)
    label = F.col("ground_truth")
    cls = (
        F.when(F.col("is_empty"), "null")
        .when(label.isNull(), "no_label")
        .when(F.col("reward") == 1.0, "correct")
        .when(F.col("finish_reason") == "length", "truncated")
        .when(F.col("boxed") == "", "no_box")
        .when(unicode_strip(F.col("boxed")) == label, "spacing")
        .when(F.exists("later_boxes", lambda x: x == label), "other_box_right")
        .otherwise("wrong")
    )
    counts = s.groupBy("run_id", cls.alias("class")).agg(F.count(F.lit(1)).alias("completions"))
    per_run = Window.partitionBy("run_id")
    return counts.withColumn("share", F.col("completions") / F.sum("completions").over(per_run))


def length_by_reward(spark: SparkSession, root: str) -> DataFrame:
    """Completion length in tokens and characters, rewarded against unrewarded, per run."""
    t = Tables(spark, root)
    s = scored_rollouts(
        t.rollouts, t.math_problems, token_count().alias("n_tokens"), code_points(F.col("completion")).alias("n_chars")
    )
    return s.groupBy("run_id", "reward").agg(
        F.count(F.lit(1)).alias("completions"),
        F.avg("n_tokens").alias("mean_tokens"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
        F.avg("n_chars").alias("mean_chars"),
    )


def reward_trend(spark: SparkSession, root: str, half: int = 125) -> DataFrame:
    """Least-squares slope and intercept of reward against step per run."""
    t = Tables(spark, root)
    s = scored_rollouts(t.rollouts, t.math_problems)
    x = F.col("step").cast("double")
    return s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col("reward"), x).alias("slope"),
        F.regr_intercept(F.col("reward"), x).alias("intercept"),
        F.avg(F.when(F.col("step") < half, F.col("reward"))).alias("first_half_mean"),
        F.avg(F.when(F.col("step") >= half, F.col("reward"))).alias("second_half_mean"),
    )


def group_advantages(spark: SparkSession, root: str, eps: float = 1e-4) -> DataFrame:
    """Each completion's reward centered and standardized within its group."""
    t = Tables(spark, root)
    s = scored_rollouts(t.rollouts, t.math_problems)
    return ops.group_advantages(s, eps).select("rollout_id", "group_id", "reward", "centered", "advantage")


def grpo_objective(
    spark: SparkSession, root: str, clip: float = 0.2, kl_coef: float = 0.04, eps: float = 1e-4
) -> DataFrame:
    """Clipped group-relative objective with KL penalty per group, from stored log-probabilities."""
    t = Tables(spark, root)
    n = token_count()
    usable = (ref_aligned() & (n > 0)).alias("usable")
    sums = F.when(ref_aligned() & (n > 0), grpo_token_sums(clip)).alias("_sums")
    s = scored_rollouts(t.rollouts, t.math_problems, n.alias("n_tokens"), usable, sums).select(
        "*", *[F.col(f"_sums.{f}").alias(f) for f in ("sum_min_ratio", "sum_max_ratio", "sum_kl", "n_above", "n_below")]
    )
    a = ops.group_advantages(s, eps).where(F.col("usable"))
    adv = F.col("advantage")
    ratio_term = F.when(adv >= 0, adv * F.col("sum_min_ratio")).otherwise(adv * F.col("sum_max_ratio"))
    per = a.select(
        "group_id", "run_id", "step", "n_tokens",
        ((ratio_term - F.lit(kl_coef) * F.col("sum_kl")) / F.col("n_tokens")).alias("value"),
        (F.col("sum_kl") / F.col("n_tokens")).alias("kl"),
        F.when(adv > 0, F.col("n_above")).when(adv < 0, F.col("n_below")).otherwise(F.lit(0)).alias("clipped"),
    )
    return per.groupBy("group_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("step").alias("step"),
        F.avg("value").alias("objective"),
        F.avg("kl").alias("mean_kl"),
        (F.sum("clipped") / F.sum("n_tokens")).alias("clipped_share"),
    )


def batch_metrics(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Mean reward per logging interval of ``k`` consecutive steps, per run."""
    t = Tables(spark, root)
    s = scored_rollouts(t.rollouts, t.math_problems)
    return s.groupBy("run_id", F.floor(F.col("step") / k).cast("int").alias("interval")).agg(
        F.count(F.lit(1)).alias("completions"),
        F.avg("reward").alias("mean_reward"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )


def grpo_step_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run and step: volume, reward, groups without signal, KL to reference, truncation."""
    t = Tables(spark, root)
    aligned = ref_aligned()
    s = scored_rollouts(
        t.rollouts, t.math_problems,
        (F.col("finish_reason") == "length").alias("truncated"),
        F.when(aligned, kl_sum()).alias("kl_sum"),
        F.when(aligned, token_count()).alias("kl_tokens"),
    )
    per_group = s.groupBy("run_id", "step", "group_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("reward").alias("reward_sum"),
        (F.min("reward") == F.max("reward")).alias("flat"),
        F.sum(F.col("truncated").cast("int")).alias("truncated"),
        F.sum("kl_sum").alias("kl_sum"),
        F.sum("kl_tokens").alias("kl_tokens"),
    )
    return per_group.groupBy("run_id", "step").agg(
        F.sum("n").alias("completions"),
        (F.sum("reward_sum") / F.sum("n")).alias("mean_reward"),
        F.count(F.lit(1)).alias("groups"),
        F.count(F.when(F.col("flat"), 1)).alias("flat_groups"),
        F.try_divide(F.sum("kl_sum"), F.sum("kl_tokens")).alias("mean_kl"),
        (F.sum("truncated") / F.sum("n")).alias("truncated_rate"),
    )


def off_policy_share(spark: SparkSession, root: str) -> DataFrame:
    """How far the sampling policy lagged: stale rollouts, stale tokens, ratio gap."""
    t = Tables(spark, root)
    zipped = F.arrays_zip(F.col("logp").alias("p"), F.col("logp_old").alias("o"))
    stale = F.aggregate(zipped, F.lit(0), lambda acc, x: acc + F.when(x["p"] != x["o"], 1).otherwise(0))
    gap = F.aggregate(
        zipped, F.lit(0.0),
        lambda acc, x: acc + F.abs(F.exp(x["p"].cast("double") - x["o"].cast("double")) - F.lit(1.0)),
    )
    r = distinct_rollouts(
        t.rollouts, "run_id", "step", token_count("logp").alias("n"), stale.alias("stale"), gap.alias("gap")
    )
    return r.groupBy("run_id", "step").agg(
        F.count(F.lit(1)).alias("rollouts"),
        F.count(F.when(F.col("stale") > 0, 1)).alias("stale_rollouts"),
        F.sum("n").cast("long").alias("tokens"),
        F.sum("stale").cast("long").alias("stale_tokens"),
        F.try_divide(F.sum("gap"), F.sum("n")).alias("mean_abs_ratio_gap"),
    )


def token_nll(spark: SparkSession, root: str) -> DataFrame:
    """Token-weighted mean negative log-likelihood per run and step."""
    t = Tables(spark, root)
    total = F.aggregate("logp", F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    r = distinct_rollouts(t.rollouts, "run_id", "step", token_count("logp").alias("n"), total.alias("logp_sum"))
    return r.groupBy("run_id", "step").agg(
        F.sum("n").cast("long").alias("tokens"),
        F.try_divide(-F.sum("logp_sum"), F.sum("n")).alias("nll"),
    )


def tokens_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Generated tokens and completions per run and UTC day."""
    t = Tables(spark, root)
    day = F.date_from_unix_date(F.floor(F.unix_micros("generated_at") / F.lit(86_400_000_000)).cast("int"))
    r = distinct_rollouts(
        t.rollouts, "run_id", day.alias("day"), token_count().alias("n"),
        (F.col("finish_reason") == "length").cast("int").alias("truncated"),
    )
    return r.groupBy("run_id", "day").agg(
        F.count(F.lit(1)).alias("completions"),
        F.sum("n").cast("long").alias("tokens"),
        F.sum("truncated").cast("long").alias("truncated"),
    )


def completion_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of completion length in tokens per run.

    ``percentile_approx`` merges per-partition sketches, so a hot run costs no
    more than any other; its rank error is at most 1/accuracy of the rows.
    """
    t = Tables(spark, root)
    r = distinct_rollouts(t.rollouts, "run_id", token_count().alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("run_id").agg(F.count(F.lit(1)).alias("rollouts"), q.alias("q")).select(
        "run_id", "rollouts",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_problems(
    spark: SparkSession, root: str, threshold: float = 0.01, support: float = 0.009
) -> DataFrame:
    """Problems holding at least ``threshold`` of all distinct rollouts, counted in bounded memory.

    A frequent-items sketch (at most 1/``support`` counters per task, merged
    into one) names every problem above ``support`` of the rollouts, with
    possible false positives. Only those candidates, at most 1/``support`` of
    them, are then counted exactly, so no task ever keeps a counter per
    problem; the listed counts and shares are exact.
    """
    t = Tables(spark, root)
    r = distinct_rollouts(t.rollouts, "problem_id")
    sketch = r.stat.freqItems(["problem_id"], support)
    candidates = sketch.select(F.explode("problem_id_freqItems").alias("problem_id"))
    total = r.agg(F.count(F.lit(1))).scalar()
    # The candidate list has at most ceil(1 / support) rows.
    counts = r.join(F.broadcast(candidates), "problem_id").groupBy("problem_id").agg(
        F.count(F.lit(1)).alias("count_estimate")
    )
    return (
        counts.withColumn("share_estimate", F.col("count_estimate") / total)
        .where(F.col("share_estimate") >= threshold)
        .select("problem_id", "count_estimate", "share_estimate")
    )


def group_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Check each group's size and sample slots against its run's group size."""
    t = Tables(spark, root)
    r = distinct_rollouts(t.rollouts, "group_id", "run_id", "step", "problem_id", "sample_idx")
    g = r.groupBy("group_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("step").alias("step"),
        F.min("problem_id").alias("problem_id"),
        F.count(F.lit(1)).alias("size"),
        ((F.countDistinct("run_id") > 1) | (F.countDistinct("step") > 1) | (F.countDistinct("problem_id") > 1)).alias(
            "mixed"
        ),
        F.min("sample_idx").alias("lo"),
        F.max("sample_idx").alias("hi"),
        F.countDistinct("sample_idx").alias("slots"),
    )
    runs = t.model_runs.select("run_id", F.col("num_generations").alias("expected"))
    g = g.join(runs, "run_id", "left")
    status = (
        F.when(F.col("mixed"), "mixed")
        .when(F.col("size") < F.col("expected"), "short")
        .when(F.col("size") > F.col("expected"), "long")
        .when(
            (F.col("lo") != 0) | (F.col("hi") != F.col("size") - 1) | (F.col("slots") != F.col("size")), "gap"
        )
        .otherwise("ok")
    )
    return g.select("group_id", "run_id", "step", "problem_id", "size", "expected", status.alias("status"))


def wrap_completions(spark: SparkSession, root: str) -> DataFrame:
    """Each completion as a one-message assistant list, and the text read back."""
    from alignkit.functions.messages import completion_text, wrap_completion

    t = Tables(spark, root)
    r = distinct_rollouts(t.rollouts, wrap_completion(F.col("completion")).alias("completion_messages"))
    return r.select("rollout_id", "completion_messages", completion_text(F.col("completion_messages")).alias("read_back"))


def late_arrivals(spark: SparkSession, root: str, late_after_s: float = 3600.0) -> DataFrame:
    """Per run: rollouts logged late relative to sampling time, the worst delay, and out-of-order arrivals.

    A rollout is out of order when some rollout of its run was logged earlier
    but sampled later; that is a running maximum in logging order, computed
    without gathering a run into one task.
    """
    from alignkit.operators.ordering import prefix_max_before

    t = Tables(spark, root)
    r = distinct_rollouts(
        t.rollouts, "run_id",
        F.unix_micros("generated_at").alias("gen_us"), F.unix_micros("logged_at").alias("log_us"),
    )
    flagged = prefix_max_before(r, "run_id", "log_us", "gen_us")
    delay = (F.col("log_us") - F.col("gen_us")) / F.lit(1e6)
    return flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rollouts"),
        F.count(F.when(delay > late_after_s, 1)).alias("late"),
        (F.count(F.when(delay > late_after_s, 1)) / F.count(F.lit(1))).alias("late_share"),
        F.max(delay).alias("max_delay_s"),
        F.count(F.when(F.col("gen_us") < F.col("prev_max"), 1)).alias("out_of_order"),
    )


def pad_batches(spark: SparkSession, root: str, batch_size: int = 8, pad_id: int = 50256) -> DataFrame:
    """Pad each batch of rollouts (in rollout_id order) to its longest token sequence, with a mask.

    Numbering and batch widths are computed on light ``(rollout_id, length)``
    rows; the token arrays cross a single shuffle (their de-duplication on
    ``rollout_id``), whose partitioning the final join on ``rollout_id`` reuses.
    """
    from alignkit.operators.numbering import dense_row_numbers

    t = Tables(spark, root)
    lengths = distinct_rollouts(t.rollouts, token_count().alias("n"))
    numbered = dense_row_numbers(lengths, ["rollout_id"]).withColumn(
        "batch", F.floor(F.col("row_number") / batch_size).cast("long")
    )
    # Batches hold batch_size rows, so a window per batch spreads evenly over tasks.
    sized = numbered.select(
        "rollout_id", "batch", "n", F.max("n").over(Window.partitionBy("batch")).cast("int").alias("width")
    )
    tokens = distinct_rollouts(t.rollouts, "token_ids")
    joined = tokens.join(sized, "rollout_id")
    pad = (F.col("width") - F.col("n")).cast("int")
    return joined.select(
        "rollout_id", "batch", "width",
        F.concat(F.coalesce("token_ids", F.array().cast("array<int>")), F.array_repeat(F.lit(pad_id), pad)).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), F.col("n").cast("int")), F.array_repeat(F.lit(0), pad)).alias("mask"),
        pad.alias("pad"),
    )


def reward_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Mean reward and solved share per online run and math problem source.

    Shows which data sources a run learns from; completions of unknown
    problems have no source and are left out.
    """
    t = Tables(spark, root)
    labels = t.math_problems.select("problem_id", "source", ground_truth(F.col("answer")).alias("ground_truth"))
    base = distinct_rollouts(t.rollouts, "run_id", "problem_id", boxed(F.col("completion")).alias("boxed"))
    per = ops.attach_rewards(base, labels, "inner").groupBy("run_id", "source").agg(
        F.count(F.lit(1)).alias("completions"),
        F.countDistinct("problem_id").alias("problems"),
        F.avg("reward").alias("mean_reward"),
    )
    return per


def extract_boxed(spark: SparkSession, root: str) -> DataFrame:
    """Text of the first closed box of every distinct completion ('' when none, null for null text)."""
    r = distinct_rollouts(Tables(spark, root).rollouts, boxed(F.col("completion")).alias("boxed"))
    return r.select("rollout_id", "boxed")


def ref_alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and step: rollouts whose reference log-probabilities are missing or misaligned.

    Such rollouts drop out of the KL and clipped-objective figures, so a high
    count means those figures describe only part of the step.
    """
    t = Tables(spark, root)
    n = token_count()
    r = distinct_rollouts(
        t.rollouts, "run_id", "step",
        F.col("logp_ref").isNull().alias("missing"),
        (F.col("logp_ref").isNotNull() & (F.array_size("logp_ref") != n)).alias("misaligned"),
        (ref_aligned() & (n > 0)).alias("usable"),
    )
    return r.groupBy("run_id", "step").agg(
        F.count(F.lit(1)).alias("rollouts"),
        F.count(F.when(F.col("missing"), 1)).alias("missing_ref"),
        F.count(F.when(F.col("misaligned"), 1)).alias("misaligned_ref"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
    )


def redelivered_rollouts(spark: SparkSession, root: str) -> DataFrame:
    """Per run and UTC day of logging: rollout rows, distinct rollouts and rows that repeat an earlier one.

    Repeated rows are exact copies of a rollout logged again; a rising count
    points at retries in the logging path. Copies are counted per rollout first
    (a partial aggregation), then per run and day.
    """
    t = Tables(spark, root)
    day = F.date_from_unix_date(F.floor(F.unix_micros("logged_at") / F.lit(86_400_000_000)).cast("int"))
    per_rollout = t.rollouts.groupBy("run_id", day.alias("day"), "rollout_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_rollout.groupBy("run_id", "day").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("rollouts"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )
