"""Jobs that tokenize, decode, generate, score and reward with supplied tokenizers and models.

The tokenizer defaults to the byte-level BPE vocabulary available offline.
Models are supplied by the caller as factories (see
``alignkit.operators.inference``); the jobs here take them as arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.functions.messages import PLAIN_TEMPLATE, render_chat
from alignkit.functions.rewards import exact_match_reward, ground_truth
from alignkit.operators import inference as inf
from alignkit.operators.numbering import dense_row_numbers
from alignkit.operators.rollouts import distinct_rollouts, problem_labels
from alignkit.plans.requests import Asking, probe_style
from alignkit.plans.sft import training_texts
from alignkit.sources.tables import Tables

# Caps on new tokens per stage when a run does not name its own.
DEFAULT_MAX_NEW_TOKENS = {"sft": 150, "dpo": 200, "grpo": 300}
ASSISTANT_CUE = "Assistant:"


def tokenize(spark: SparkSession, root: str, tokenizer: Callable[[], object] | None = None) -> DataFrame:
    """Rendered training texts of the chat samples as token ids and their lengths."""
    texts = training_texts(Tables(spark, root).chat_samples)
    tok = inf.tokenize(texts, "text", tokenizer or inf.default_tokenizer())
    return tok.select("sample_id", "input_ids", "n_tokens")


def decode_completions(
    spark: SparkSession, root: str, tokenizer: Callable[[], object] | None = None, prompt_tokens: int = 0
) -> DataFrame:
    """Generated token ids after the prompt, decoded without special tokens and stripped.

    Rollout token ids hold only the completion, so the prompt length is 0 here.
    """
    r = distinct_rollouts(Tables(spark, root).rollouts, "token_ids")
    out = inf.decode_after_prompt(r, "token_ids", prompt_tokens, tokenizer or inf.default_tokenizer(), "text")
    return out.select("rollout_id", "text")


def sft_examples(spark: SparkSession, root: str, tokenizer: Callable[[], object] | None = None) -> DataFrame:
    """Supervised examples: rendered text, token ids and next-token labels."""
    texts = training_texts(Tables(spark, root).chat_samples)
    tok = inf.tokenize(texts, "text", tokenizer or inf.default_tokenizer(), out="token_ids")
    inputs, labels = inf.shift_labels(F.col("token_ids"))
    return tok.select("sample_id", "text", inputs.alias("input_ids"), labels.alias("labels"), "n_tokens")


# ---------------------------------------------------------------- prompts

def runs_of_stage(t: Tables, *columns: Column | str, stages: tuple[str, ...]) -> Column:
    """The runs of some stages as one array of structs: the run table has a row per training run."""
    return t.model_runs.where(F.col("stage").isin(*stages)).agg(F.collect_list(F.struct(*columns))).scalar()


def run_cap(t: Tables, stage: str, run_id: int | None) -> Column:
    """Cap on new tokens of one run, or the largest among the runs of a stage."""
    wanted = F.col("run_id") == run_id if run_id is not None else F.col("stage") == stage
    return t.model_runs.where(wanted).agg(F.coalesce(F.max("max_new_tokens"), F.lit(DEFAULT_MAX_NEW_TOKENS[stage]))).scalar()


# ---------------------------------------------------------------- model jobs

def generate_responses(spark: SparkSession, root: str, model: Callable[[], object],
                       tokenizer: Callable[[], object] | None = None,
                       template: Mapping[str, tuple[str, str]] = PLAIN_TEMPLATE, cue: str = ASSISTANT_CUE) -> DataFrame:
    """Greedy responses of a model to what each run is asked: the probes, and the test problems of online runs.

    One row per run and question, under the caller's chat template and the
    run's cap; a prompt that runs share is answered once for each cap.
    """
    t, asking = Tables(spark, root), Asking(template, cue)
    tests = asking.problems(t.math_problems.where(F.col("split") == "test"))
    items = asking.probes(t.probe_questions).select(F.lit("probe").alias("kind"), F.col("question_id").alias("item_id"), "style", "text")
    items = items.unionAll(tests.select(F.lit("math_test"), "problem_id", "style", "text"))
    runs = runs_of_stage(t, "run_id", "stage", "max_new_tokens", stages=tuple(DEFAULT_MAX_NEW_TOKENS))
    asked = F.when(F.col("style") == "math", F.col("stage") == "grpo").otherwise(F.col("style") == probe_style(F.col("stage")))
    needs = items.select("*", F.inline(runs)).where(asked).drop("style", "stage")
    out = inf.generate_once(needs, "text", "max_new_tokens", model, tokenizer or inf.default_tokenizer())
    return out.select("run_id", "kind", "item_id", "response", "n_new_tokens", "max_new_tokens")


def sample_completions(spark: SparkSession, root: str, model: Callable[[], object],
                       tokenizer: Callable[[], object] | None = None, seed: int = 1234,
                       template: Mapping[str, tuple[str, str]] = PLAIN_TEMPLATE, cue: str = ASSISTANT_CUE) -> DataFrame:
    """A group of sampled completions per train problem and online run, with per-row seeds.

    Each completion's seed hashes (seed, run, problem, slot), so a retried
    task samples the same text.
    """
    t = Tables(spark, root)
    tok = tokenizer or inf.default_tokenizer()
    prompts = Asking(template, cue).problems(t.math_problems.where(F.col("split") == "train"))
    runs = runs_of_stage(t, "run_id", "max_new_tokens", F.coalesce("num_generations", F.lit(4)).alias("size"), stages=("grpo",))

    def grid(asked: DataFrame, *columns: str) -> DataFrame:
        return asked.select("problem_id", *columns, F.inline(runs)).withColumn(
            "sample_idx", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))

    # Prompts are dealt over tasks and tokenized once; each then fans out to runs and samples where it lies.
    prompts = inf.tokenize(inf.spread(prompts, grid(prompts)), "text", tok, out="prompt_ids")
    calls = grid(prompts, "prompt_ids").withColumn("seed", F.xxhash64(F.lit(seed), "run_id", "problem_id", "sample_idx"))
    out = inf.generate(calls.select("run_id", "problem_id", "sample_idx", "seed", "prompt_ids", "max_new_tokens"),
                       "prompt_ids", model, tok, "max_new_tokens", seed_col="seed", prompt_is_ids=True, dealt=True)
    return out.select("run_id", "problem_id", "sample_idx", "seed", F.col("response").alias("completion"),
                      F.col("new_ids").alias("token_ids"))


def pair_sequences(t: Tables, tokenizer: Callable[[], object]) -> DataFrame:
    """Token ids of each usable pair's prompt plus one continuation, per side, with the prompt length."""
    from alignkit.plans.dpo import split_pairs

    pairs = split_pairs(t.distinct("preference_pairs")).where(F.col("status") == "ok")
    sides = pairs.select(
        "pair_id", "prompt",
        F.explode(F.array(
            F.struct(F.lit("chosen").alias("side"), F.col("chosen").alias("rest")),
            F.struct(F.lit("rejected").alias("side"), F.col("rejected").alias("rest")),
        )).alias("s"),
    )
    texts = sides.select(
        F.concat(F.lit("pair_"), F.col("s.side")).alias("kind"), F.col("pair_id").alias("item_id"),
        render_chat(F.col("prompt")).alias("prompt_text"),
        render_chat(F.concat(F.col("prompt"), F.col("s.rest"))).alias("full_text"),
    )
    texts = inf.tokenize(texts, "prompt_text", tokenizer, out="prompt_ids").withColumnRenamed("n_tokens", "start")
    texts = inf.tokenize(texts, "full_text", tokenizer, out="token_ids")
    return texts.select("kind", "item_id", F.lit(None).cast("long").alias("run_id"), "token_ids", "start")


def score_sequence_logprobs(spark: SparkSession, root: str, policy: Callable[[], object],
                            reference: Callable[[], object], tokenizer: Callable[[], object] | None = None) -> DataFrame:
    """Per-token log-probabilities under the policy and the frozen reference.

    Rollout completions are scored whole; each preference pair side is scored
    on its continuation after the shared prompt, the quantity the pair loss sums.
    """
    t = Tables(spark, root)
    rollouts = distinct_rollouts(t.rollouts, "run_id", "token_ids").select(
        F.lit("rollout").alias("kind"), F.col("rollout_id").alias("item_id"), "run_id", "token_ids",
        F.lit(0).alias("start"),
    )
    items = rollouts.unionByName(pair_sequences(t, tokenizer or inf.default_tokenizer()))
    scored = inf.score_tokens(items, "token_ids", F.col("start"), {"policy_logp": policy, "ref_logp": reference})
    total = F.aggregate("policy_logp", F.lit(0.0), lambda a, x: a + x)
    ref_total = F.aggregate("ref_logp", F.lit(0.0), lambda a, x: a + x)
    return scored.select("kind", "item_id", "run_id", "policy_logp", "ref_logp",
                         total.alias("policy_sum"), ref_total.alias("ref_sum"))


def apply_reward_function(spark: SparkSession, root: str, fn: inf.RewardFn = inf.exact_match_reward_fn) -> DataFrame:
    """Run a Python reward function over every distinct completion and its label."""
    t = Tables(spark, root)
    r = distinct_rollouts(t.rollouts, "run_id", "problem_id", "completion").join(
        problem_labels(t.math_problems), "problem_id", "left"
    )
    out = inf.apply_reward(r, fn, "completion", ["ground_truth"])
    return out.select("rollout_id", "run_id", "problem_id", "reward")


def probe_model(spark: SparkSession, root: str, model: Callable[[], object],
                tokenizer: Callable[[], object] | None = None, with_system: bool = True, run_id: int | None = None,
                template: Mapping[str, tuple[str, str]] = PLAIN_TEMPLATE, cue: str = ASSISTANT_CUE) -> DataFrame:
    """Answer the probe questions with a model: ``(id, question, answer)`` with 1-based ids.

    New tokens are capped as in the run ``run_id``, or as in the most generous
    preference run.
    """
    t = Tables(spark, root)
    text = Asking(template, cue).text(F.col("system_prompt") if with_system else None)
    probes = t.probe_questions.select("question_id", "suite", "question", text.alias("text"))
    numbered = dense_row_numbers(probes, ["question_id"], name="_n").withColumn("cap", run_cap(t, "dpo", run_id))
    out = inf.generate_once(numbered, "text", "cap", model, tokenizer or inf.default_tokenizer())
    return out.select((F.col("_n") + 1).alias("id"), "question_id", "suite", "question", F.col("response").alias("answer"))


def evaluate_model(spark: SparkSession, root: str, model: Callable[[], object],
                   tokenizer: Callable[[], object] | None = None, run_id: int | None = None,
                   template: Mapping[str, tuple[str, str]] = PLAIN_TEMPLATE, cue: str = ASSISTANT_CUE) -> DataFrame:
    """Greedy answers to the test problems, scored, with the overall accuracy on every row.

    New tokens are capped as in the run ``run_id``, or as in the most generous
    online run.
    """
    t, asking = Tables(spark, root), Asking(template, cue)
    tests = t.math_problems.where(F.col("split") == "test").select(
        "problem_id", "question", ground_truth(F.col("answer")).alias("ground_truth"),
        asking.text(F.lit(asking.math_system)).alias("text"), run_cap(t, "grpo", run_id).alias("cap"))
    out = inf.generate_once(tests, "text", "cap", model, tokenizer or inf.default_tokenizer())
    scored = out.select("problem_id", "question", "response", "ground_truth",
                        exact_match_reward(F.col("response"), F.col("ground_truth")).alias("reward"))
    return scored.withColumn("accuracy", scored.agg(F.avg("reward")).scalar())
