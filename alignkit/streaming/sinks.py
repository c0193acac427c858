"""Sinks for streaming updates that stay correct when a micro-batch is replayed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangelogSink:
    """``foreachBatch`` writer: each micro-batch's rows go to ``<path>/batch_id=<n>``.

    A batch replayed after a restart carries the same rows, so writing it again
    only adds identical copies; :func:`read_latest` keeps one row per key from
    the highest batch id.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.path}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a change log: the row of the latest batch for each key.

    A partial aggregation keeps one candidate row per key and task, so a key
    updated in many micro-batches is never gathered into one task.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in set(keys) and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
