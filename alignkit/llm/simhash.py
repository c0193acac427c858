"""Near-duplicate groups by SimHash, searched with a generalised pigeonhole index.

Two 64-bit fingerprints that differ in few bits must be close on at least one of
several groups of bits. Bits that tend to agree go into one group, and each
group gets its own limit: dynamic programming chooses the number of groups and
their limits for the least estimated work, from how often sampled fingerprints
agree. Every fingerprint is filed under its value in each group and probes all
values within the group's limit; what meets there is compared in full.

Equal fingerprints are folded first. Tasks report a spanning set of links per
bucket rather than all pairs, so large groups of near copies stay cheap, and
buckets of unusual size are split by a second set of bit groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.llm.tables import documents, row_key
from alignkit.operators.graph import connected_components
from alignkit.session import checkpoint_root, ship_package

BITS = 64
# Distinct fingerprints that the bit groups and limits are fitted on; all are indexed.
SAMPLE = 2_000
# Buckets with more fingerprints than this are split.
BUCKET = 20_000


def fingerprint(text: str | None, width: int, seed: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are lower-cased (A-Z) and shingles joined by one space; a text with
    fewer than ``width`` words is one shingle, and one without words gets 0. A bit
    is set when over half of the shingles' XXH64 hashes have it set.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    ends = ends[min(width, len(words)) - 1:]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), ends.tolist())]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, 4096):
        part = np.array(hashes[i:i + 4096], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def to_bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits (lowest first) for each fingerprint."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(bits: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bit positions into groups of near-equal size with correlated bits together."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, result = set(range(BITS)), []
    for g in range(groups):
        size = len(free) // (groups - g)
        group = [min(free)]
        free.remove(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda b: alike[b, group].sum())
            group.append(best)
            free.remove(best)
        result.append(sorted(group))
    return result


def plan_index(sample: np.ndarray, count: int, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their limits: the least estimated work that loses no pair.

    For m groups the limits must sum to distance - m + 1. A group's cost is one
    bucket entry per fingerprint and value probed, plus a tenth of that for every
    pair expected to meet; a limit of -1 leaves a group out.
    """
    bits = to_bits(sample)
    half = len(bits) // 2
    best = (float("inf"), [(list(range(BITS)), distance)])
    for m in range(2, distance + 2):
        groups = group_bits(bits, m)
        costs = []
        for group in groups:
            apart = (bits[:half, None, group] != bits[None, half:2 * half, group]).sum(axis=2) if half else np.zeros((1, 1))
            row = [0.0]
            for limit in range(distance + 1):
                # At least the share expected of evenly spread bits, which a sample may miss.
                even = sum(comb(len(group), k) for k in range(limit + 1)) / 2 ** len(group)
                share = max(float((apart <= limit).mean()), even)
                probes = sum(comb(len(group), k) for k in range(limit + 1))
                row.append(count * (1.0 + (probes if limit else 0)) + count * count / 2 * share / 10)
            costs.append(row)
        # table[s]: least cost of the groups so far with sum(limit + 1) = s, and their limits.
        table = {0: (0.0, [])}
        for row in costs:
            step = {}
            for s, (cost, limits) in table.items():
                for t, more in enumerate(row):
                    if s + t <= distance + 1 and (s + t not in step or cost + more < step[s + t][0]):
                        step[s + t] = (cost + more, [*limits, t - 1])
            table = step
        cost, limits = table[distance + 1]
        best = min(best, (cost, [(g, t) for g, t in zip(groups, limits) if t >= 0]), key=lambda x: x[0])
    return best[1]


def _mask(group: list[int]) -> int:
    return sum(1 << b for b in group)


def find_links(bucket: np.ndarray, value: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Index pairs that connect everything linked within runs of equal ``bucket``."""
    parent = np.arange(len(value))
    links = []
    at = np.arange(len(value) - 1)
    step = 1
    while len(at):
        at = at[at + step < len(value)]
        at = at[bucket[at] == bucket[at + step]]
        near = at[np.bitwise_count(value[at] ^ value[at + step]) <= distance]
        near = near[parent[near] != parent[near + step]]
        for a, b in zip(near.tolist(), (near + step).tolist()):
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(a), int(b)))
        if len(near):
            while (parent[parent] != parent).any():
                parent = parent[parent]
        step += 1
    return links


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``src, dst`` that connect all ids whose fingerprints differ in ``distance`` bits or fewer.

    ``prints`` has one row per distinct fingerprint: ``id, fp``.
    """
    count = prints.count()
    share = min(1.0, 4 * SAMPLE / max(count, 1))
    sample = np.array([r["fp"] for r in prints.sample(share, seed=7).limit(SAMPLE).collect()], np.int64).view(np.uint64)
    tables = plan_index(sample, count, distance)
    second = [_mask(list(range(j, BITS, distance + 1))) for j in range(distance + 1)]

    def flips(group: list[int], limit: int) -> np.ndarray:
        return np.array([_mask(list(c)) for k in range(limit + 1) for c in combinations(group, k)], np.uint64)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value = batch["fp"].to_numpy().view(np.uint64)
            for number, (group, limit) in enumerate(tables):
                for flip in flips(group, limit):
                    bucket = (value & np.uint64(_mask(group))) ^ flip
                    yield pd.DataFrame({"part": number, "bucket": bucket.view(np.int64), "id": batch["id"], "fp": batch["fp"]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held["bucket"].to_numpy()
            # The last bucket may go on in the next batch.
            end = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
            yield _links_of(held.iloc[:end])
            held = held.iloc[end:]
        if held is not None:
            yield _links_of(held)

    def _links_of(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        found = find_links(rows["bucket"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), distance)
        return pd.DataFrame({"src": [ids[a] for a, _ in found], "dst": [ids[b] for _, b in found]}, dtype="int64")

    filed = prints.mapInPandas(file, "part int, bucket long, id long, fp long")
    large = filed.groupBy("part", "bucket").count().where(F.col("count") > BUCKET).select("part", "bucket", F.lit(True).alias("large"))
    # Fingerprints within the distance agree on at least one of the second groups as well.
    halves = F.array(*[F.xxhash64("part", "bucket", F.lit(j), F.col("fp").bitwiseAND(F.lit(m - (1 << BITS) if m >> 63 else m)))
                       for j, m in enumerate(second)])
    keyed = filed.join(large, ["part", "bucket"], "left").select(
        "id", "fp", F.explode(F.when(F.col("large"), halves).otherwise(F.array(F.xxhash64("part", "bucket")))).alias("bucket")
    )
    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(compare, "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The SimHash and the near-duplicate group of every document.

    Documents link when their fingerprints differ in ``distance`` bits or fewer;
    links chain. Returns ``id_col, fingerprint, component_id`` per input row:
    ``fingerprint`` is a signed long and ``component_id`` the smallest id that can be
    reached, the document's own included. Texts without words (null ones too)
    share fingerprint 0. A row without an id joins its fingerprint's group, or
    has a null group when no row with an id has that fingerprint. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    printed = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fp")).checkpoint(eager=True)
    prints = printed.where("id is not null").groupBy("fp").agg(F.min("id").alias("id")).checkpoint(eager=True)
    groups = connected_components(prints, link_fingerprints(prints, distance).toDF("src", "dst"))
    named = prints.join(groups, "id").select("fp", "component")
    return printed.join(named, "fp", "left").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), F.col("component").alias("component_id")
    )


def group_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = near_duplicate_groups(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with one of each near-duplicate group, whichever has the smallest row key.

    Texts without words (null ones too) are one group. Rows are judged by id and
    text: of repeated rows one stays, rows without an id count like others, and
    an id given to several texts keeps those that are copies of nothing.
    """
    keyed = docs.withColumn("row_key", row_key())
    copies = near_duplicate_groups(keyed, id_col="row_key").where("row_key != component_id").select("row_key")
    return keyed.join(copies, "row_key", "left_anti").dropDuplicates(["row_key"]).select(*docs.columns)
