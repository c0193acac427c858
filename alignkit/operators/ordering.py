"""Running maxima in a global order without collecting a partition key into one task.

``Window.partitionBy(run).orderBy(time)`` puts every row of a run into one
task; a run holding a third of the data would then sit on one executor. Here
rows are range-partitioned on ``(part, order)`` so a hot part spreads over many
tasks, each task scans its sorted rows once, and the maximum carried in from
earlier tasks comes from a table with one row per (task, part), joined after
the scan so that any join strategy keeps the result right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from alignkit.session import checkpoint_root, ship_package


def _strict_prefix_max(batches: Iterator[pd.DataFrame], part: str, order: str, value: str) -> Iterator[pd.DataFrame]:
    # carry[part] = (last order key, max strictly before it, max at it)
    carry: dict = {}
    for pdf in batches:
        if pdf.empty:
            yield pdf.assign(prev_max=pd.Series(dtype="float64"))
            continue
        out = np.empty(len(pdf))
        pdf = pdf.reset_index(drop=True)
        for p, rows in pdf.groupby(part, sort=False).indices.items():
            keys = pdf[order].to_numpy()[rows]
            vals = pdf[value].to_numpy(dtype="float64")[rows]
            last_key, before, at = carry.get(p, (None, -np.inf, -np.inf))
            uniq, start = np.unique(keys, return_index=True)
            gmax = np.maximum.reduceat(vals, start)
            if last_key is not None and uniq[0] == last_key:
                gmax[0] = max(gmax[0], at)
                base = before
            else:
                base = max(before, at)
            running = np.maximum.accumulate(np.concatenate([[base], gmax]))
            prefix = running[:-1]
            out[rows] = prefix[np.searchsorted(uniq, keys)]
            carry[p] = (uniq[-1], prefix[-1], gmax[-1])
        yield pdf.assign(prev_max=out)


def prefix_max_before(df: DataFrame, part: str, order: str, value: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``prev_max``: max of ``value`` over rows of the same ``part`` with a strictly smaller ``order``.

    ``order`` and ``value`` must be numeric; ``prev_max`` is -inf when there is no such row.
    """
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, part, order)
        .sortWithinPartitions(part, order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    schema = StructType([*ranged.schema.fields, StructField("prev_max", DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _strict_prefix_max(batches, part, order, value)

    # Running maximum inside each task, in the task's sorted order.
    local = ranged.mapInPandas(run, schema)
    # Maximum over earlier tasks per part: one row per (task, part). Ranges are
    # contiguous, so that is at most tasks + parts rows; the planner picks the
    # join strategy from its measured size.
    per_task = ranged.groupBy("_pid", part).agg(F.max(F.col(value).cast("double")).alias("_m"))
    earlier = Window.partitionBy(part).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_task.select("_pid", part, F.coalesce(F.max("_m").over(earlier), F.lit(float("-inf"))).alias("_seed"))
    return local.join(seeds, ["_pid", part], "left").withColumn(
        "prev_max", F.greatest(F.col("prev_max"), F.coalesce(F.col("_seed"), F.lit(float("-inf"))))
    ).drop("_pid", "_seed")
