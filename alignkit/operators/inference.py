"""Tokenizers, models and reward functions run inside Spark tasks.

A tokenizer or model is given as a *factory*: a picklable, zero-argument
callable that loads it. Each Python worker calls a factory once and keeps the
result, so a task never reloads weights per row; rows reach the model in
Arrow batches of ``batch_size``. Selecting inputs and applying limits before
these operators keeps the expensive step to the rows that need it.

Model interface (duck-typed):

- ``generate(prompts: list[list[int]], max_new_tokens: int, seeds: list[int] | None) -> list[list[int]]``
  returns new token ids per prompt; ``seeds`` is None for greedy decoding.
- ``score(sequences: list[list[int]], starts: list[int]) -> list[list[float]]``
  returns the log-probability of each token from ``starts[i]`` on.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from alignkit.functions.text import unicode_strip
from alignkit.session import checkpoint_root, ship_package

_LOADED: dict = {}


def loaded(factory: Callable[[], object]) -> object:
    """The object made by ``factory``, built once per Python worker.

    Spark gives a worker one core. A tokenizer that starts a thread for each core
    of the machine would take time from other tasks, and memory for every thread.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = getattr(factory, "key", None) or repr(factory)
    if key not in _LOADED:
        _LOADED[key] = factory()
    return _LOADED[key]


@dataclass(frozen=True)
class TokenizerFile:
    """Factory for a tokenizer saved as a ``tokenizers`` JSON file, on this machine or shipped by Spark."""

    path: str

    @property
    def key(self) -> str:
        return f"tokenizer:{self.path}"

    def __call__(self):
        from tokenizers import Tokenizer

        shipped = SparkFiles.get(Path(self.path).name)
        return Tokenizer.from_file(shipped if Path(shipped).exists() else self.path)


def default_tokenizer() -> TokenizerFile:
    """The byte-level BPE vocabulary in the folder TOKENIZER_DIR (end-of-text id 50256), shipped to all executors."""
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    SparkSession.active().sparkContext.addFile(path)
    return TokenizerFile(path)


# Characters or token ids that a Python worker handles at a time. Python needs some hundred bytes for each.
CHUNK = 250_000


def chunks(sizes: Sequence[int], most: int = CHUNK) -> Iterator[slice]:
    """Slices of rows in a row whose sizes add up to at most ``most``; a larger row is alone.

    An Arrow batch has thousands of rows, whatever their length; in chunks, a
    worker's memory does not depend on how many long rows a batch holds.
    """
    first = total = 0
    for i, size in enumerate(sizes):
        if i > first and total + size > most:
            yield slice(first, i)
            first, total = i, 0
        total += size
    if len(sizes) > first:
        yield slice(first, len(sizes))


# ---------------------------------------------------------------- tokenizer jobs

def tokenize(df: DataFrame, text_col: str, tokenizer: Callable[[], object], out: str = "input_ids") -> DataFrame:
    """Add ``out`` (token ids) and ``n_tokens`` for a text column, in Arrow batches."""
    ship_package(df.sparkSession)

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        tok = loaded(tokenizer)
        values = texts.fillna("").tolist()
        ids = [np.array(e.ids, np.int32) for rows in chunks([*map(len, values)]) for e in tok.encode_batch(values[rows])]
        return pd.Series([i if t is not None else None for i, t in zip(ids, texts.tolist())], dtype=object)

    return df.withColumn(out, encode(F.col(text_col))).withColumn("n_tokens", F.array_size(out).cast("int"))


def decode(ids: Column, tokenizer: Callable[[], object], skip_special_tokens: bool = True) -> Column:
    """Token ids back to text (special tokens dropped), in Arrow batches."""

    @F.pandas_udf(StringType())
    def run(batch: pd.Series) -> pd.Series:
        tok = loaded(tokenizer)
        return pd.Series(
            [None if x is None else tok.decode(list(x), skip_special_tokens=skip_special_tokens) for x in batch]
        )

    return run(ids)


def decode_after_prompt(
    df: DataFrame, ids_col: str, prompt_len: Column | int, tokenizer: Callable[[], object], out: str = "text"
) -> DataFrame:
    """Drop the prompt's tokens, decode the rest without special tokens, strip white space."""
    ship_package(df.sparkSession)
    start = (F.lit(prompt_len) if isinstance(prompt_len, int) else prompt_len) + 1
    rest = F.slice(F.col(ids_col), start, F.greatest(F.array_size(ids_col) - start + 1, F.lit(0)))
    return df.withColumn(out, unicode_strip(decode(rest, tokenizer)))


def shift_labels(ids: Column) -> tuple[Column, Column]:
    """Next-token pairs: inputs are ids[0..n-2], labels ids[1..n-1]."""
    n = F.array_size(ids)
    return F.slice(ids, 1, F.greatest(n - 1, F.lit(0))), F.slice(ids, 2, F.greatest(n - 1, F.lit(0)))


# ---------------------------------------------------------------- model jobs

# Rows of one model task: enough to fill many batches, few enough to repeat when a task is lost.
ROWS_PER_TASK = 2_000
# Tasks for each core, at most. Every task starts Python functions anew and adds blocks to each shuffle after it;
# more tasks than this don't share the work out any better.
TASKS_PER_CORE = 16


def spread(df: DataFrame, calls: DataFrame | None = None) -> DataFrame:
    """Deal rows evenly over tasks of about ``ROWS_PER_TASK`` rows, and over all cores at least.

    Model calls cost far more than counting and shuffling their inputs.
    Round-robin repartitioning sorts rows first, so a retried task gets the
    same rows. Large tables get larger tasks, not ever more of them. When each
    row will unfold into several model calls, ``calls`` holds those to count;
    dealing rows before they unfold shuffles far less.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    most = max(TASKS_PER_CORE * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = (df if calls is None else calls).count()
    return df.repartition(max(cores, min(rows // ROWS_PER_TASK + 1, most)))


GENERATED = [
    StructField("new_ids", ArrayType(IntegerType())),
    StructField("response", StringType()),
    StructField("n_new_tokens", IntegerType()),
]


def generate(
    df: DataFrame,
    prompt_col: str,
    model: Callable[[], object],
    tokenizer: Callable[[], object],
    max_new_tokens: Column | str | int,
    seed_col: str | None = None,
    batch_size: int = 16,
    prompt_is_ids: bool = False,
    dealt: bool = False,
) -> DataFrame:
    """One response per row from a prompt: greedy, or sampled with a per-row seed.

    ``prompt_col`` holds rendered text, or token ids when ``prompt_is_ids``
    (tokenize once before fanning a prompt out to many samples). Adds
    ``new_ids``, ``response`` (decoded without special tokens, stripped) and
    ``n_new_tokens``. The limit comes per row, so one job serves runs with
    different caps. Output for a row depends only on that row, so a retried
    task reproduces it. Rows that are ``dealt`` evenly already stay in their tasks.
    """
    ship_package(df.sparkSession)
    cap = F.lit(max_new_tokens) if isinstance(max_new_tokens, int) else F.col(max_new_tokens) if isinstance(
        max_new_tokens, str) else max_new_tokens
    seed = F.col(seed_col).cast("long") if seed_col else F.lit(None).cast("long")
    staged = df.withColumn("_cap", cap.cast("int")).withColumn("_seed", seed)
    staged = staged if dealt else spread(staged)
    schema = StructType([*staged.schema.fields, *GENERATED])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tok = loaded(tokenizer)
        lm = loaded(model)
        for pdf in batches:
            news, texts = [], []
            given = (pdf[prompt_col] if prompt_is_ids else pdf[prompt_col].fillna("")).tolist()
            caps, seeds = pdf["_cap"].tolist(), pdf["_seed"].tolist()
            for start in range(0, len(pdf), batch_size):
                rows = range(start, min(start + batch_size, len(pdf)))
                if prompt_is_ids:
                    prompts = [[] if given[i] is None else given[i].tolist() for i in rows]
                else:
                    prompts = [e.ids for e in tok.encode_batch([given[i] for i in rows])]
                # Rows sharing a cap are generated together.
                out: list = [None] * len(rows)
                for cap_value in sorted({caps[i] for i in rows}):
                    same = [i for i in rows if caps[i] == cap_value]
                    got = lm.generate([prompts[i - start] for i in same], int(cap_value),
                                      None if seed_col is None else [int(seeds[i]) for i in same])
                    for i, ids in zip(same, got):
                        out[i - start] = list(ids)[: int(cap_value)]
                news.extend(np.array(ids, np.int32) for ids in out)
                texts.extend(tok.decode(ids, skip_special_tokens=True).strip() for ids in out)
            yield pdf.assign(new_ids=news, response=texts, n_new_tokens=[len(x) for x in news])

    return staged.mapInPandas(run, schema).drop("_cap", "_seed")


def generate_once(
    df: DataFrame, text_col: str, cap_col: str, model: Callable[[], object], tokenizer: Callable[[], object],
) -> DataFrame:
    """Greedy responses, made once for each distinct prompt text and cap and joined back to every row.

    The answers are stored before the join, so no model runs twice and a prompt
    that very many rows share can be split over tasks.
    """
    checkpoint_root(df.sparkSession)
    requests = df.select(text_col, cap_col).distinct().checkpoint()
    answers = generate(requests, text_col, model, tokenizer, cap_col).checkpoint()
    return df.join(answers, [text_col, cap_col])


def score_tokens(
    df: DataFrame, ids_col: str, start_col: Column | int, models: Mapping[str, Callable[[], object]], batch_size: int = 16,
    dealt: bool = False,
) -> DataFrame:
    """Per-token log-probabilities of each sequence from ``start`` on, one array<double> column per named model.

    All models read a task's rows in turn, so sequences are shuffled once, and
    not at all when they are ``dealt`` evenly over tasks already, as stored
    samples are. Rows of similar length share a batch, which limits padding; a
    row's scores depend only on that row.
    """
    ship_package(df.sparkSession)
    start = F.lit(start_col) if isinstance(start_col, int) else start_col
    staged = df.withColumn("_start", start.cast("int"))
    staged = staged if dealt else spread(staged)
    schema = StructType([*staged.schema.fields, *[StructField(name, ArrayType(DoubleType())) for name in models]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            given, first_scored = batch[ids_col].tolist(), batch["_start"].tolist()
            for part in chunks([0 if x is None else len(x) for x in given]):
                seqs, begins = [[] if x is None else x.tolist() for x in given[part]], first_scored[part]
                by_length = sorted(range(len(seqs)), key=lambda i: len(seqs[i]))
                scores = {name: [None] * len(seqs) for name in models}
                for first in range(0, len(seqs), batch_size):
                    rows = by_length[first:first + batch_size]
                    starts = [int(begins[i]) for i in rows]
                    for name, model in models.items():
                        for i, values in zip(rows, loaded(model).score([seqs[i] for i in rows], starts)):
                            scores[name][i] = np.array(values, float)
                yield batch.iloc[part].assign(**scores)

    return staged.mapInPandas(run, schema).drop("_start")


# ---------------------------------------------------------------- reward functions

RewardFn = Callable[..., Sequence[float]]

# First '\boxed{' closed by '}' before any line feed.
PY_BOXED = re.compile(r"\\boxed\{([^}\n]*)\}")


def exact_match_reward_fn(completions: Sequence[str | None], ground_truth: Sequence[str | None], **_) -> list[float]:
    """Python reward function: 1.0 when the first box equals the label exactly."""
    out = []
    for text, label in zip(completions, ground_truth):
        if text is None or label is None:
            out.append(0.0)
            continue
        m = PY_BOXED.search(text)
        out.append(1.0 if (m.group(1) if m else "") == label else 0.0)
    return out


def apply_reward(
    df: DataFrame, fn: RewardFn, completion_col: str, label_cols: Sequence[str], out: str = "reward"
) -> DataFrame:
    """Run a Python reward function over batches of completions and named label columns.

    The function gets a list of completions and one list per label column
    (as keyword arguments) and must return one float per completion; a
    different count fails the task rather than misaligning rewards.
    """
    ship_package(df.sparkSession)
    schema = StructType([*df.schema.fields, StructField(out, DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            completions = [None if pd.isna(x) else x for x in pdf[completion_col].tolist()]
            labels = {c: [None if pd.isna(x) else x for x in pdf[c].tolist()] for c in label_cols}
            rewards = list(fn(completions, **labels))
            if len(rewards) != len(pdf):
                raise ValueError(f"reward function returned {len(rewards)} values for {len(pdf)} completions")
            yield pdf.assign(**{out: [float(r) for r in rewards]})

    return df.mapInPandas(run, schema)
