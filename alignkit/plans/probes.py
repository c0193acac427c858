"""Jobs over the fixed probe questions and the answers given before and after each run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.messages import PLAIN_TEMPLATE, build_prompt, render_chat
from alignkit.functions.text import contains_text
from alignkit.operators.numbering import dense_row_numbers
from alignkit.sources.tables import Tables

OLD_NAME = "Nova"
NEW_NAME = "Deep Nova"
DEFAULT_SUITES = ("general", "identity", "math")


def identity_shift(spark: SparkSession, root: str, new_name: str = NEW_NAME, old_name: str = OLD_NAME) -> DataFrame:
    """Share of identity answers using the new assistant name, per run and phase."""
    t = Tables(spark, root)
    identity = t.probe_questions.where(F.col("suite") == "identity").select("question_id")
    a = t.probe_answers.join(identity, "question_id", "left_semi")
    has_new = contains_text(F.col("answer"), new_name)
    has_old = contains_text(F.col("answer"), old_name)
    agg = a.groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(has_new, 1)).alias("new_name"),
        F.count(F.when(has_old & ~has_new, 1)).alias("old_name_only"),
    )
    return agg.withColumn("share_new", F.col("new_name") / F.col("answers"))


def probe_before_after(spark: SparkSession, root: str, new_name: str = NEW_NAME) -> DataFrame:
    """Each run's before and after answer per probe question, side by side."""
    t = Tables(spark, root)
    sides = t.probe_answers.groupBy("run_id", "question_id").agg(
        F.max_by(F.when(F.col("phase") == "before", F.col("answer")),
                 F.when(F.col("phase") == "before", F.struct("generated_at", "answer_id"))).alias("before"),
        F.max_by(F.when(F.col("phase") == "after", F.col("answer")),
                 F.when(F.col("phase") == "after", F.struct("generated_at", "answer_id"))).alias("after"),
    )
    q = t.probe_questions.select("question_id", "suite", "question")
    out = sides.join(q, "question_id", "left")
    return out.select(
        "run_id", "question_id", "suite", "question", "before", "after",
        (~F.col("before").eqNullSafe(F.col("after"))).alias("changed"),
        contains_text(F.col("after"), new_name).alias("mentions_new_name"),
    )


def combine_suites(questions: DataFrame, suites: Sequence[str]) -> DataFrame:
    """Concatenate suites in the given order and keep the first row per question text."""
    order = F.array_position(F.array(*[F.lit(s) for s in suites]), F.col("suite"))
    ranked = questions.select("question_id", "suite", "question", order.alias("_pos")).where(F.col("_pos") > 0)
    first = ranked.groupBy("question").agg(F.min(F.struct("_pos", "question_id", "suite")).alias("_f"))
    kept = first.select(F.col("_f._pos").alias("_pos"), F.col("_f.question_id").alias("question_id"),
                        F.col("_f.suite").alias("suite"), "question")
    numbered = dense_row_numbers(kept, ["_pos", "question_id"], name="_rn")
    return numbered.select("question_id", "suite", "question", (F.col("_rn") + 1).cast("int").alias("rank"))


def combine_distinct(spark: SparkSession, root: str, suites: Sequence[str] = DEFAULT_SUITES) -> DataFrame:
    """Probe suites concatenated in order, each question text kept once with its rank."""
    return combine_suites(Tables(spark, root).probe_questions, suites)


def probe_prompts(questions: DataFrame) -> DataFrame:
    """``question_id, prompt`` with the system message only when its text is non-empty."""
    return questions.select("question_id", build_prompt(F.col("question"), F.col("system_prompt")).alias("prompt"))


def build_probe_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Each probe's message list: system then user, or user alone."""
    return probe_prompts(Tables(spark, root).probe_questions)


def render_chat_template(
    spark: SparkSession,
    root: str,
    template: Mapping[str, tuple[str, str]] = PLAIN_TEMPLATE,
    cue: str = "",
    add_cue: bool = True,
) -> DataFrame:
    """Probe prompts rendered to text under a per-role prefix and suffix spec."""
    p = probe_prompts(Tables(spark, root).probe_questions)
    return p.select("question_id", render_chat(F.col("prompt"), template, cue, add_cue).alias("text"))
