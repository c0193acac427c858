"""The generations that all runs need, each listed once, and the stored answers that serve them.

A run is judged by its starting model and by its final model. Both answer every
probe question and, for online runs, every test problem. Runs share starting
models and questions share wordings, so the same generation is often needed
many times: it is requested once, and its answer serves every need.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.messages import PLAIN_TEMPLATE, build_prompt, render_chat
from alignkit.functions.text import unicode_strip
from alignkit.session import scratch_path
from alignkit.sources.published import publish, read_published
from alignkit.sources.tables import Tables

SOLVER_SYSTEM_PROMPT = (
    "You are a helpful assistant that solves problems step-by-step. "
    "Always include the final numeric answer inside \\boxed{}."
)
REQUEST_KEYS = ["model", "text", "max_new_tokens"]


class Asking:
    """How questions become prompt text: a template by role, and a cue at the end if wanted."""

    def __init__(self, template: Mapping[str, tuple[str, str]] = PLAIN_TEMPLATE, cue: str = "",
                 math_system: str = SOLVER_SYSTEM_PROMPT):
        self.template, self.cue, self.math_system = template, cue, math_system

    def text(self, system: Column | None = None) -> Column:
        """Prompt text for the column ``question``, with a system message unless its text is null or empty."""
        return render_chat(build_prompt(F.col("question"), system), self.template, self.cue, add_cue=bool(self.cue))

    def probes(self, questions: DataFrame) -> DataFrame:
        """``question_id, style, text``: supervised runs get the question alone, all others its system text too."""
        styles = F.array(
            F.struct(F.lit("plain").alias("style"), self.text().alias("text")),
            F.struct(F.lit("probe").alias("style"), self.text(F.col("system_prompt")).alias("text")))
        return questions.select("question_id", F.inline(styles))

    def problems(self, problems: DataFrame) -> DataFrame:
        """``problem_id, style, text`` of math problems, which only online runs answer."""
        return problems.select("problem_id", F.lit("math").alias("style"), self.text(F.lit(self.math_system)).alias("text"))


def run_models(runs: DataFrame) -> DataFrame:
    """Two rows per run: ``run_id, stage, phase, model, max_new_tokens`` of its starting and its final model."""
    start = F.coalesce(F.concat(F.lit("run:"), F.col("parent_run_id").cast("string")), "base_model")
    final = F.concat(F.lit("run:"), F.col("run_id").cast("string"))
    phases = F.array(
        F.struct(F.lit("before").alias("phase"), start.alias("model")),
        F.struct(F.lit("after").alias("phase"), final.alias("model")))
    return runs.select("run_id", "stage", "max_new_tokens", F.inline(phases))


def probe_style(stage: Column) -> Column:
    """The style of probe prompts for runs of a stage."""
    return F.when(stage == "sft", "plain").otherwise("probe")


def requests_of(t: Tables, asking: Asking) -> DataFrame:
    """One row per distinct model, prompt text and cap on new tokens, with the needs it serves.

    Equal prompt texts are counted first. The models, a few for each run, are
    one value in the plan, and each text is unfolded over those that need it;
    so the texts are shuffled once, and nothing is joined.
    """
    online = F.count_if(F.col("stage") == "grpo")
    models = run_models(t.model_runs).groupBy("model", "max_new_tokens").agg(
        F.count_if(F.col("stage") == "sft").alias("plain"), F.count_if(F.col("stage") != "sft").alias("probe"),
        online.alias("math"))
    askers = models.agg(F.collect_list(F.struct(*models.columns))).scalar()
    tests = t.math_problems.where(F.col("split") == "test")
    texts = asking.probes(t.probe_questions).select("style", "text").unionAll(asking.problems(tests).select("style", "text"))
    styles = ("plain", "probe", "math")
    counted = texts.groupBy("text").agg(*[F.count_if(F.col("style") == style).alias(f"{style}_texts") for style in styles])
    uses = sum((F.col(f"asker.{style}") * F.col(f"{style}_texts") for style in styles), F.lit(0))
    return counted.withColumn("asker", F.explode(askers)).select(
        F.col("asker.model").alias("model"), "text", F.col("asker.max_new_tokens").alias("max_new_tokens"),
        uses.cast("long").alias("uses")).where(F.col("uses") > 0)


def inference_requests(
    spark: SparkSession, root: str, template: Mapping[str, tuple[str, str]] = PLAIN_TEMPLATE, cue: str = "",
    place: str | None = None,
) -> DataFrame:
    """Every distinct generation that the runs need, written by model, with how many needs it serves."""
    requests = requests_of(Tables(spark, root), Asking(template, cue))
    place = place or scratch_path(spark, "requests")
    # One folder per model, since a job that generates loads one model.
    publish(place, {"requests": requests}, {"requests": ["model"]})
    return read_published(spark, place, "requests", requests)


def stored_answers(t: Tables, asking: Asking) -> DataFrame:
    """Answers already given, with the model, prompt text and cap that they came from.

    Equal answers of a run to a question are counted before prompt texts join.
    Null answers are left out, and so are answers to prompts that the run
    doesn't need.
    """
    models = run_models(t.model_runs)
    keys = ["run_id", "phase", "response"]
    probes = t.probe_answers.select("run_id", "phase", "question_id", unicode_strip(F.col("answer")).alias("response"))
    probes = probes.where("response is not null").groupBy("question_id", *keys).agg(F.count(F.lit(1)).alias("times"))
    probes = probes.join(models, ["run_id", "phase"]).withColumn("style", probe_style(F.col("stage")))
    probes = probes.join(asking.probes(t.probe_questions), ["question_id", "style"])
    solved = t.eval_responses.select(
        "response_id", "run_id", "phase", "problem_id", unicode_strip(F.col("response")).alias("response"))
    solved = solved.where("response is not null").dropDuplicates(["response_id"])
    solved = solved.groupBy("problem_id", *keys).agg(F.count(F.lit(1)).alias("times"))
    solved = solved.join(models.where("stage = 'grpo'"), ["run_id", "phase"]).join(asking.problems(t.math_problems), "problem_id")
    columns = [*REQUEST_KEYS, "response", "times"]
    return probes.select(*columns).unionAll(solved.select(*columns))


def answer_reuse(
    spark: SparkSession, root: str, template: Mapping[str, tuple[str, str]] = PLAIN_TEMPLATE, cue: str = "",
    place: str | None = None,
) -> DataFrame:
    """Every request with the one answer stored for it, if its stored answers agree.

    Decoding is greedy, so answers to one request that differ contradict each
    other, and the request has to be generated again like one never answered.
    The table is written by ``pending``: the folder ``pending=true`` holds the
    requests still to generate.
    """
    t, asking = Tables(spark, root), Asking(template, cue)
    variants = stored_answers(t, asking).groupBy(*REQUEST_KEYS, "response").agg(F.sum("times").alias("times"))
    known = variants.groupBy(*REQUEST_KEYS).agg(
        F.sum("times").alias("answers"), F.count("response").alias("variants"), F.min("response").alias("response"))
    reuse = requests_of(t, asking).join(known, REQUEST_KEYS, "left").select(
        *REQUEST_KEYS, F.coalesce("answers", F.lit(0)).alias("answers"), F.coalesce("variants", F.lit(0)).alias("variants"),
        F.when(F.col("variants") == 1, F.col("response")).alias("response"))
    reuse = reuse.withColumn("pending", F.col("response").isNull())
    place = place or scratch_path(spark, "answers")
    publish(place, {"requests": reuse}, {"requests": ["pending"]})
    return read_published(spark, place, "requests", reuse).drop("pending")
