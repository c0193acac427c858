"""Dense, gap-free row numbers in a global sort order, without a one-task window.

A ``Window.orderBy`` with no partition moves every row into one task. Here the
rows are range-partitioned on the sort key and sorted inside each partition;
each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, record
index in the lower 33 bits), and each partition's offset from a table of
per-partition counts, which has one row per partition and so is small by
construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def dense_row_numbers(
    df: DataFrame, order_cols: list[str], name: str = "row_number", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 0-based row number in ascending ``order_cols`` order.

    Ties on ``order_cols`` are numbered in an arbitrary but fixed order; pass a
    unique key for a repeatable result.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    # Materialize once so that the counts and the numbered rows see the same partitioning.
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )
