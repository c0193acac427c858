"""Jobs over the math problem set: labels, prompts, splits, samples, contamination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.messages import build_prompt, last_message
from alignkit.functions.rewards import GROUND_TRUTH_PATTERN, ground_truth
from alignkit.functions.text import PY_SPACE, ellipsize, normalize_text
from alignkit.operators.joins import first_distinct
from alignkit.operators.rollouts import problem_labels
from alignkit.session import scratch_path
from alignkit.sources.tables import COPY_KEYS, Tables, read_split

# Default system prompt of the online-training prompt set.
MATH_SYSTEM_PROMPT = (
    "You are a careful math tutor. Reason step by step, then give the final answer "
    "as a number inside \\boxed{}."
)

# The label's digit run followed by ',' or '.' and a digit: the label was cut short.
CUT_LABEL_PATTERN = rf"(?U)####{PY_SPACE}*-?\d+([.,]\d)?"


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Problems per split, with how many carry a usable label."""
    m = Tables(spark, root).math_problems
    return m.groupBy("split").agg(
        F.count(F.lit(1)).alias("problems"), F.count(ground_truth(F.col("answer"))).alias("labelled")
    )


def label_fault() -> Column:
    """Why the label of a problem's ``answer`` is missing or likely cut short, or null when it is sound."""
    cut = F.regexp_extract(F.col("answer"), CUT_LABEL_PATTERN, 1) != ""
    repeated = F.regexp_count(F.col("answer"), F.lit("####")) > 1
    return (
        F.when(F.col("answer").isNull(), "no_answer")
        .when(ground_truth(F.col("answer")).isNull(), "no_label")
        .when(cut, "cut")
        .when(repeated, "repeated")
    )


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Problems whose label is missing or likely cut short by the answer format."""
    labelled = problem_labels(Tables(spark, root).math_problems, "split", "answer")
    return labelled.select("problem_id", "split", "ground_truth", label_fault().alias("reason")).where(F.col("reason").isNotNull())


def take_first_problems(math_problems: DataFrame, split: str, n: int) -> DataFrame:
    """The first ``n`` problems of a split in id order (a distributed top-n)."""
    return (
        math_problems.where(F.col("split") == F.lit(split))
        .orderBy("problem_id")
        .limit(n)
        .select("problem_id", "split", "question", "answer")
    )


def take_first(spark: SparkSession, root: str, split: str = "train", n: int = 10, table: str = "math_problems") -> DataFrame:
    """The first N problems of a split in id order, as a small subset is cut.

    ``table`` may also name the chat samples or preference pairs, whose repeated
    rows count once.
    """
    if table == "math_problems":
        return take_first_problems(Tables(spark, root).math_problems, split, n)
    return first_distinct(read_split(spark, root, split, table), COPY_KEYS[table], n)


def prompt_set(math_problems: DataFrame, system_prompt: str = MATH_SYSTEM_PROMPT) -> DataFrame:
    """Every problem with its label and its ``[system, user]`` prompt."""
    system = F.lit(system_prompt) if system_prompt else None
    return math_problems.select(
        "problem_id", "split", build_prompt(F.col("question"), system).alias("prompt"),
        ground_truth(F.col("answer")).alias("ground_truth"),
    )


def write_prompt_set(prompts: DataFrame, path: str) -> None:
    """Write the prompt table partitioned by split."""
    prompts.write.mode("errorifexists").partitionBy("split").parquet(path)


def grpo_prompt_set(spark: SparkSession, root: str, system_prompt: str = MATH_SYSTEM_PROMPT) -> DataFrame:
    """Prepare the online-training prompts, keep every row, write them by split."""
    path = scratch_path(spark, "grpo_prompt_set")
    write_prompt_set(prompt_set(Tables(spark, root).math_problems, system_prompt), path)
    return spark.read.parquet(path).select("problem_id", "split", "prompt", "ground_truth")


def preview_prompts(spark: SparkSession, root: str, n: int = 3, system_prompt: str = MATH_SYSTEM_PROMPT) -> DataFrame:
    """The first n prompts: question cut to 80 characters plus '...', and the label."""
    p = prompt_set(Tables(spark, root).math_problems, system_prompt).orderBy("problem_id").limit(n)
    return p.select(
        "problem_id", ellipsize(last_message(F.col("prompt"))["content"], 80).alias("question_preview"), "ground_truth"
    )


def approx_distinct_questions(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct normalized questions per split (HyperLogLog++ sketch).

    A relative standard deviation of 2% puts the 5% bound beyond three
    standard deviations; sketches merge across partitions, so the cost is one
    pass and a few kilobytes per split.
    """
    m = Tables(spark, root).math_problems
    return m.groupBy("split").agg(
        F.count(F.lit(1)).alias("problems"),
        F.approx_count_distinct(normalize_text(F.col("question")), rsd).alias("distinct_estimate"),
    )


def keep_fraction(key, fraction: float, seed: int):
    """True for a repeatable fraction of keys, decided by a hash of key and seed only."""
    bits = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1))
    return (bits.cast("double") / F.lit(float(1 << 53))) < F.lit(fraction)


def stratified_eval_sample(spark: SparkSession, root: str, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """A repeatable sample of about ``fraction`` of the problems of every split."""
    m = Tables(spark, root).math_problems
    return m.where(keep_fraction(F.col("problem_id"), fraction, seed)).select(
        "problem_id", "split", "question", "answer"
    )


def eval_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Test problems whose normalized question also appears in the train split."""
    m = Tables(spark, root).math_problems
    q = normalize_text(F.col("question"))
    test = m.where(F.col("split") == "test").select(
        F.col("problem_id").alias("test_problem_id"), q.alias("q"), F.col("answer").alias("test_answer")
    )
    train = m.where(F.col("split") == "train").select(
        F.col("problem_id").alias("train_problem_id"), q.alias("q"), F.col("answer").alias("train_answer")
    )
    pairs = test.where(F.col("q").isNotNull()).join(train, "q")
    same = F.coalesce(F.col("test_answer") == F.col("train_answer"), F.lit(False))
    return pairs.select("test_problem_id", "train_problem_id", same.alias("same_answer"))


__all__ = [
    "GROUND_TRUTH_PATTERN", "split_counts", "suspect_labels", "take_first", "grpo_prompt_set", "preview_prompts",
    "approx_distinct_questions", "stratified_eval_sample", "eval_contamination", "prompt_set",
]


def extract_ground_truth(spark: SparkSession, root: str) -> DataFrame:
    """The label of every math problem's worked answer (null when it has none)."""
    m = Tables(spark, root).math_problems
    return m.select("problem_id", "split", ground_truth(F.col("answer")).alias("ground_truth"))
