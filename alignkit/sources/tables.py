"""Declared schemas of the post-training tables and readers that apply them.

Every table is read with its declared schema, so a job never depends on
schema inference or on how the files were laid out. Parquet scans keep
column pruning and filter pushdown: select only what a job needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MSG = StructType([StructField("role", StringType()), StructField("content", StringType())])
MESSAGES = ArrayType(MSG)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "model_runs": _schema(
        ("run_id", LongType()), ("run_name", StringType()), ("stage", StringType()),
        ("base_model", StringType()), ("parent_run_id", LongType()), ("learning_rate", DoubleType()),
        ("beta", DoubleType()), ("num_generations", IntegerType()), ("max_new_tokens", IntegerType()),
        ("started_at", TimestampType()), ("finished_at", TimestampType()), ("config", StringType()),
    ),
    "probe_questions": _schema(
        ("question_id", LongType()), ("suite", StringType()), ("question", StringType()),
        ("system_prompt", StringType()),
    ),
    "probe_answers": _schema(
        ("answer_id", LongType()), ("run_id", LongType()), ("phase", StringType()),
        ("question_id", LongType()), ("answer", StringType()), ("generated_at", TimestampType()),
    ),
    "chat_samples": _schema(
        ("sample_id", LongType()), ("split", StringType()), ("source", StringType()),
        ("messages", MESSAGES), ("ingested_at", TimestampType()),
    ),
    "preference_pairs": _schema(
        ("pair_id", LongType()), ("split", StringType()), ("source", StringType()),
        ("chosen", MESSAGES), ("rejected", MESSAGES), ("ingested_at", TimestampType()),
    ),
    "math_problems": _schema(
        ("problem_id", LongType()), ("split", StringType()), ("source", StringType()),
        ("question", StringType()), ("answer", StringType()), ("ingested_at", TimestampType()),
    ),
    "rollouts": _schema(
        ("rollout_id", LongType()), ("group_id", LongType()), ("run_id", LongType()),
        ("step", IntegerType()), ("problem_id", LongType()), ("sample_idx", IntegerType()),
        ("completion", StringType()), ("finish_reason", StringType()),
        ("token_ids", ArrayType(IntegerType())), ("logp", ArrayType(FloatType())),
        ("logp_old", ArrayType(FloatType())), ("logp_ref", ArrayType(FloatType())),
        ("generated_at", TimestampType()), ("logged_at", TimestampType()),
    ),
    "eval_responses": _schema(
        ("response_id", LongType()), ("run_id", LongType()), ("phase", StringType()),
        ("problem_id", LongType()), ("response", StringType()), ("generated_at", TimestampType()),
    ),
    "pair_logprobs": _schema(
        ("pair_id", LongType()), ("run_id", LongType()), ("scorer", StringType()),
        ("checkpoint_step", IntegerType()), ("chosen_logp", DoubleType()), ("rejected_logp", DoubleType()),
        ("chosen_tokens", IntegerType()), ("rejected_tokens", IntegerType()), ("scored_at", TimestampType()),
    ),
}

# The key whose equal values mark exact copies of one record.
COPY_KEYS = {
    "chat_samples": "sample_id",
    "preference_pairs": "pair_id",
    "rollouts": "rollout_id",
    "eval_responses": "response_id",
}


def table_path(root: str, name: str) -> str:
    """Path of one table file in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from a folder of ``<name>.parquet`` files with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_split(spark: SparkSession, root: str, split: str, table: str = "chat_samples") -> DataFrame:
    """One named split of a table, compared exactly; repeated rows stay as stored.

    The filter on ``split`` reaches the parquet scan. Rows come in no
    particular order; callers that need the stable id order sort by id.
    """
    return read_table(spark, root, table).where(F.col("split") == F.lit(split))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).rollouts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def distinct(self, name: str) -> DataFrame:
        """The table with exact copies collapsed to one row per copy key."""
        df = self[name]
        key = COPY_KEYS.get(name)
        return df.dropDuplicates([key]) if key else df

    @cached_property
    def model_runs(self) -> DataFrame:
        return self["model_runs"]

    @cached_property
    def probe_questions(self) -> DataFrame:
        return self["probe_questions"]

    @cached_property
    def probe_answers(self) -> DataFrame:
        return self["probe_answers"]

    @cached_property
    def chat_samples(self) -> DataFrame:
        return self["chat_samples"]

    @cached_property
    def preference_pairs(self) -> DataFrame:
        return self["preference_pairs"]

    @cached_property
    def math_problems(self) -> DataFrame:
        return self["math_problems"]

    @cached_property
    def rollouts(self) -> DataFrame:
        return self["rollouts"]

    @cached_property
    def eval_responses(self) -> DataFrame:
        return self["eval_responses"]

    @cached_property
    def pair_logprobs(self) -> DataFrame:
        return self["pair_logprobs"]
