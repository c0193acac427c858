"""Shards of near-equal size from a consistent-hash ring with bounded loads.

Every shard owns many points on a hash ring (virtual nodes). A document's ring
position is the hash of its text, so equal texts travel together, and its home
is the shard of the next point clockwise. No shard takes more than its capacity:
what does not fit moves on clockwise to the next shard with room. Adding a shard
therefore moves about one shard's worth of data.

The ring is filled from a small table of sizes per arc between two points.
Documents over a thousandth of a shard are placed one by one (there are at most
a thousand times as many as shards); the rest of an arc moves as one, or, where
a shard fills up inside the arc, is divided by a hash of the document id. An
arc that holds a third of all data is thus spread over as many shards as it needs.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alignkit.llm.tables import documents
from alignkit.session import ship_package

# Documents numbered in one sorted run; a shard has as many runs as it needs.
_RUN_ROWS = 1_000_000
_LARGE = 1_000


def ring_points(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ring positions (unsigned 64-bit) and the shard that owns each."""
    points = sorted((xxhash.xxh64_intdigest(f"{s}/{v}"), s) for s in range(shards) for v in range(virtual_nodes))
    return np.array([p for p, _ in points], np.uint64), np.array([s for _, s in points], np.int64)


def fill_ring(
    owners: np.ndarray, shards: int, large: list[tuple[int, int, int]], arcs: dict[int, int], slack: float
) -> tuple[list[int], dict[int, tuple[list[float], list[int]]]]:
    """Place large documents, then whole arcs, clockwise from home within the capacity.

    ``large`` holds (arc, key, size) and ``arcs`` the bytes of small documents per
    arc. Returns the shard of each large document, and for each arc the upper ends
    of its hash shares with the shard that takes each share.
    """
    total = sum(size for _, _, size in large) + sum(arcs.values())
    room = [total / shards * (1 + slack)] * shards

    def clockwise(arc: int):
        for step in range(len(owners)):
            yield int(owners[(arc + step) % len(owners)])

    placed = [0] * len(large)
    for i in sorted(range(len(large)), key=lambda i: (-large[i][2], large[i][:2])):
        arc, _, size = large[i]
        shard = next((s for s in clockwise(arc) if room[s] >= size), None)
        if shard is None:
            shard = max(range(shards), key=room.__getitem__)
        room[shard] -= size
        placed[i] = shard
    shares = {}
    for arc, size in sorted(arcs.items()):
        left, ends, takers = size, [], []
        for shard in clockwise(arc):
            part = min(left, room[shard])
            if part > 0:
                room[shard] -= part
                left -= part
                ends.append(1 - left / size)
                takers.append(shard)
            if left <= 0:
                break
        if not takers:
            takers, ends = [max(range(shards), key=room.__getitem__)], [1.0]
        ends[-1] = 1.0
        shares[arc] = (ends, takers)
    return placed, shares


def shard_by_ring(
    docs: DataFrame, shards: int = 24, virtual_nodes: int = 64, slack: float = 0.001,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Give each document a shard and a gapless slot in it.

    A document's size is the UTF-8 bytes of its text plus 8 (null text: 8).
    ``slack`` is how far a shard may exceed the mean size. Returns one row per
    input row: ``id_col, size, text_crc32, shard, slot``; other input columns are
    ignored. Repeated rows and rows without an id are placed like any other.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    points, owners = ring_points(shards, virtual_nodes)

    @F.pandas_udf("int")
    def arc_of(ring: pd.Series) -> pd.Series:
        return pd.Series((np.searchsorted(points, ring.to_numpy().view(np.uint64)) % len(points)).astype("int32"))

    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("ring"),
    ).withColumn("arc", arc_of("ring")).withColumn("key", F.xxhash64("id", "ring"))
    total, count = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    limit = (total or 0) / (shards * _LARGE)
    sizes = rows.groupBy("arc", F.when(F.col("size") > limit, F.col("key")).alias("key")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")
    ).collect()
    # Rows equal in id and text share a key and are placed as one.
    large = [(r["arc"], r["key"], r["size"]) for r in sizes if r["key"] is not None]
    placed, shares = fill_ring(owners, shards, large, {r["arc"]: r["size"] for r in sizes if r["key"] is None}, slack)
    own = {key: shard for (_, key, _), shard in zip(large, placed)}

    @F.pandas_udf("int")
    def shard_of(arc: pd.Series, key: pd.Series, size: pd.Series) -> pd.Series:
        share = (key.to_numpy().view(np.uint64) >> np.uint64(11)).astype(float) / 2.0**53
        found = []
        for a, k, x, n in zip(arc, key, share, size):
            if n > limit:
                found.append(own[k])
            else:
                ends, takers = shares[a]
                found.append(takers[min(bisect.bisect_right(ends, x), len(takers) - 1)])
        return pd.Series(found, dtype="int32")

    runs = 1 + (count or 0) // (shards * _RUN_ROWS)
    put = rows.withColumn("shard", shard_of("arc", "key", "size")).withColumn("run", F.pmod("key", F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = put.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key", "id"))
    return put.withColumn("place", place).join(F.broadcast(starts), ["shard", "run"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("start") + F.col("place") - 1).alias("slot"),
    )


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, for parallel training readers."""
    placed = shard_by_ring(documents(spark, root))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
