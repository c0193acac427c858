"""Jobs over training runs: lineage and per-run reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.operators.graph import resolve_chains
from alignkit.plans.evaluation import accuracy_columns, scored_responses
from alignkit.session import scratch_path
from alignkit.sources.tables import Tables


def run_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each run's chain of parents: root run, depth, root base model and stage path."""
    runs = Tables(spark, root).model_runs
    chains = resolve_chains(runs.select("run_id", "parent_run_id", F.col("stage").alias("label")), "run_id", "parent_run_id")
    base = runs.select(F.col("run_id").alias("root"), F.col("base_model").alias("root_base_model"))
    out = chains.join(base, "root", "left")
    return out.select(
        "run_id", F.col("root").alias("root_run_id"), "depth",
        F.when(F.col("root").isNotNull(), F.col("root_base_model")).alias("root_base_model"),
        F.col("path").alias("stage_path"),
    )


def probe_sections(t: Tables) -> DataFrame:
    """Per run, the before and after probe answers as ordered lists of (question, answer).

    The probe set is a fixed, small suite, so each list is bounded by its size.
    """
    q = t.probe_questions.select("question_id", "question")
    a = t.probe_answers.join(q, "question_id", "left")
    item = F.struct("question_id", "question", "answer")

    def section(phase: str) -> Column:
        items = F.array_sort(F.collect_list(F.when(F.col("phase") == phase, item)))
        return F.transform(items, lambda x: F.struct(x["question"].alias("question"), x["answer"].alias("answer")))

    return a.groupBy("run_id").agg(section("before").alias("before_probes"), section("after").alias("after_probes"))


def eval_sections(t: Tables) -> DataFrame:
    """Per run, evaluation size and accuracy before and after; detail rows stay in their own table."""
    s = scored_responses(t)
    acc = s.groupBy("run_id", "phase").agg(F.sum("reward").cast("long").alias("correct"), F.count(F.lit(1)).alias("total"))
    acc = acc.select("run_id", "phase", "correct", "total", *accuracy_columns(F.col("correct"), F.col("total")))
    return acc.groupBy("run_id").agg(
        F.max(F.when(F.col("phase") == "before", F.col("total"))).alias("before_rows"),
        F.max(F.when(F.col("phase") == "after", F.col("total"))).alias("after_rows"),
        F.max(F.when(F.col("phase") == "before", F.col("accuracy"))).alias("accuracy_before"),
        F.max(F.when(F.col("phase") == "after", F.col("accuracy"))).alias("accuracy_after"),
    )


def training_sizes(t: Tables) -> DataFrame:
    """Training examples behind each run: valid train conversations (supervised),
    usable train pairs (preference), distinct problems sampled (online)."""
    from alignkit.operators.rollouts import distinct_rollouts
    from alignkit.plans.dpo import split_pairs
    from alignkit.plans.sft import training_texts

    sft_n = training_texts(t.chat_samples).agg(F.count(F.lit(1))).scalar()
    pairs = split_pairs(t.distinct("preference_pairs"))
    dpo_n = pairs.where((F.col("status") == "ok") & (F.col("split") == "train")).agg(F.count(F.lit(1))).scalar()
    sampled = distinct_rollouts(t.rollouts, "run_id", "problem_id").groupBy("run_id").agg(
        F.countDistinct("problem_id").alias("sampled_problems")
    )
    runs = t.model_runs.select("run_id", "stage").join(sampled, "run_id", "left")
    n = (
        F.when(F.col("stage") == "sft", sft_n)
        .when(F.col("stage") == "dpo", dpo_n)
        .otherwise(F.coalesce(F.col("sampled_problems"), F.lit(0)))
    )
    return runs.select("run_id", n.cast("long").alias("num_training_samples"))


def run_reports(t: Tables, detail_path: str) -> DataFrame:
    """One JSON document per run, with the keys of its stage in a fixed order.

    Every report starts with ``model``, ``timestamp`` and
    ``num_training_samples``. Supervised runs add ``before_sft`` and
    ``after_sft`` (probe answers); preference runs add ``dpo_beta``,
    ``before_dpo`` and ``after_dpo``; online runs add ``num_eval_samples``,
    ``accuracy_before_grpo``, ``accuracy_after_grpo`` and ``before_grpo`` /
    ``after_grpo``, which name the detail table and its row count, since
    evaluation sets grow with the data and are not folded into one row.
    """
    runs = t.model_runs.select(
        "run_id", "stage", "beta", F.col("base_model").alias("model"),
        F.date_format("finished_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
    )
    doc = (
        runs.join(training_sizes(t), "run_id", "left")
        .join(probe_sections(t), "run_id", "left")
        .join(eval_sections(t), "run_id", "left")
    )
    head = [F.col("model"), F.col("timestamp"), F.col("num_training_samples")]

    def detail(phase: str) -> Column:
        return F.struct(
            F.concat(F.lit(f"{detail_path}/run_id="), F.col("run_id").cast("string"), F.lit(f"/phase={phase}")).alias(
                "table"
            ),
            F.coalesce(F.col(f"{phase}_rows"), F.lit(0)).alias("rows"),
        )

    sft = F.struct(*head, F.col("before_probes").alias("before_sft"), F.col("after_probes").alias("after_sft"))
    dpo = F.struct(
        *head, F.col("beta").alias("dpo_beta"), F.col("before_probes").alias("before_dpo"),
        F.col("after_probes").alias("after_dpo"),
    )
    grpo = F.struct(
        *head, F.col("before_rows").alias("num_eval_samples"),
        F.col("accuracy_before").alias("accuracy_before_grpo"), F.col("accuracy_after").alias("accuracy_after_grpo"),
        detail("before").alias("before_grpo"), detail("after").alias("after_grpo"),
    )
    options = {"ignoreNullFields": "false"}
    report = (
        F.when(F.col("stage") == "sft", F.to_json(sft, options))
        .when(F.col("stage") == "dpo", F.to_json(dpo, options))
        .otherwise(F.to_json(grpo, options))
    )
    return doc.select("run_id", "stage", report.alias("report"))


def write_run_reports(reports: DataFrame, eval_detail: DataFrame, path: str) -> None:
    """Write each run's report as a JSON document in its own folder (``reports/run_id=<id>``),
    and evaluation detail rows as a table by run and phase."""
    reports.select("run_id", "report").write.mode("errorifexists").partitionBy("run_id").text(f"{path}/reports")
    eval_detail.write.mode("errorifexists").partitionBy("run_id", "phase").parquet(f"{path}/eval_detail")


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Write one report per run and return ``run_id, stage, report`` (JSON text)."""
    t = Tables(spark, root)
    detail = scored_responses(t).join(t.math_problems.select("problem_id", "question"), "problem_id", "left").select(
        "run_id", "phase", "problem_id", "question", "response", "ground_truth", "reward"
    )
    path = scratch_path(spark, "run_reports")
    write_run_reports(run_reports(t, f"{path}/eval_detail"), detail, path)
    written = spark.read.text(f"{path}/reports").select("run_id", F.col("value").alias("report"))
    return written.join(t.model_runs.select("run_id", "stage"), "run_id").select("run_id", "stage", "report")
