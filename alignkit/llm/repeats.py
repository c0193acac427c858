"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated when it also starts elsewhere. Sorting
all suffixes of a corpus would show every repeat but needs the corpus in one
place, so suffixes are first dealt into small sets that can hold a repeat:

1. Anchors. In every ``length``-byte string the shorter ``core`` strings with the
   smallest hash are its anchors. Equal strings have equal anchors at equal
   places, so repeats meet when anchors are grouped by their hash.
2. Whole matches. Anchors with equal surroundings are folded to one; all bytes
   around them are repeated.
3. Suffix sort. What is left of a group is sorted by the text that follows the
   anchor. Prefix polynomial hashes and binary search find how far two suffixes
   agree, so a comparison takes a logarithmic number of steps, and the bytes
   themselves confirm it. Neighbours in that order, among those with the same
   text before the anchor, show every repeat.
4. Sets too large for one task are counted by the hash of every string instead.

Texts are read to cut the surroundings of the anchors that need sorting, and
again to remove the repeats. Both times only texts with such anchors or repeats
are shuffled; a bitmap of fixed size tells them from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key, lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.llm.tables import documents
from alignkit.session import checkpoint_root, ship_package

_BASE = 0x9E3779B97F4A7C15
# Bytes hashed at once; long texts are hashed in overlapping parts.
_PART = 1 << 16
# Bits that tell which texts are marked: 8 MB, however large the corpus is.
_MARKS = 1 << 26


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n - 1, base, np.uint64))])


def prefix_hashes(data: bytes) -> np.ndarray:
    """Polynomial hashes (mod 2**64) of all prefixes, the empty one first."""
    out = np.zeros(len(data) + 1, np.uint64)
    codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    np.cumsum(codes * _powers(_BASE, _PART)[:len(data)], out=out[1:])
    return out


def string_hashes(data: bytes, width: int) -> np.ndarray:
    """A mixed hash of the ``width``-byte string at every start."""
    sums = prefix_hashes(data)
    n = len(data) - width + 1
    h = (sums[width:] - sums[:n]) * _powers(pow(_BASE, -1, 1 << 64), _PART)[:n]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def sliding(values: np.ndarray, width: int, op: np.ufunc, fill: int) -> np.ndarray:
    """``op`` (minimum or maximum) over every ``width`` values in a row, in linear time."""
    n = len(values)
    padded = np.full((n // width + 2) * width, fill, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = op.accumulate(blocks, axis=1).ravel()
    behind = op.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return op(behind[:n - width + 1], ahead[width - 1:n])


def anchors(data: bytes, length: int, core: int) -> Iterator[tuple[int, int]]:
    """(start, hash) of each core string with the smallest hash in some ``length``-byte string."""
    width = length - core + 1
    last = -1
    for part in range(0, max(1, len(data) - length + 1), _PART - 2 * length):
        piece = data[part:part + _PART]
        if len(piece) < length:
            return
        h = string_hashes(piece, core)
        least = sliding(h, width, np.minimum, 2**64 - 1)
        edge = np.zeros(width - 1, np.uint64)
        chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum, 0) == h)
        # Anchors of an overlap are chosen in both parts; up to the last one, the part before has given them all.
        for start in chosen[chosen + part > last].tolist():
            last = part + start
            yield last, int(h[start].view(np.int64))


class Suffix:
    """The text on both sides of an anchor, with prefix hashes in either direction."""

    def __init__(self, text: bytes, before: int):
        self.left, self.right = text[:before][::-1], text[before:]
        self.left_hashes, self.right_hashes = prefix_hashes(self.left).tolist(), prefix_hashes(self.right).tolist()


def common(a: bytes, a_hashes: list[int], b: bytes, b_hashes: list[int]) -> int:
    """Length of the common start of two strings: binary search on prefix hashes, then the bytes."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a_hashes[middle] == b_hashes[middle]:
            low = middle
        else:
            high = middle - 1
    while a[:low] != b[:low]:  # equal hashes of different strings
        low -= 1
    return low


def _order(a: bytes, a_hashes: list[int], b: bytes, b_hashes: list[int]) -> int:
    n = common(a, a_hashes, b, b_hashes)
    return (a[n] if n < len(a) else -1) - (b[n] if n < len(b) else -1)


def repeated_parts(group: list[Suffix], length: int) -> list[tuple[int, int]]:
    """For each member, the span around its anchor that other members repeat; (0, 0) if none do.

    A span is (bytes before the anchor, bytes from the anchor on) and is covered by
    the ``length``-byte strings that hold the anchor and occur in another member. As
    all of these hold the anchor, together they leave no gap.
    """

    def right(a: int, b: int) -> int:
        return common(group[a].right, group[a].right_hashes, group[b].right, group[b].right_hashes)

    by_right = sorted(range(len(group)), key=cmp_to_key(
        lambda a, b: _order(group[a].right, group[a].right_hashes, group[b].right, group[b].right_hashes)))
    by_left = sorted(range(len(group)), key=cmp_to_key(
        lambda a, b: _order(group[a].left, group[a].left_hashes, group[b].left, group[b].left_hashes)))
    # Any two members agree to the left for as long as some neighbours in this order do.
    shared = {common(group[a].left, group[a].left_hashes, group[b].left, group[b].left_hashes)
              for a, b in zip(by_left, by_left[1:])}
    spans = [(0, 0)] * len(group)
    for before in shared:
        last: dict[bytes, int] = {}
        for i in by_right:
            if len(group[i].left) < before:
                continue
            context = group[i].left[:before]
            if context in last:
                after = right(i, last[context])
                if before + after >= length:
                    for member in (i, last[context]):
                        spans[member] = max(before, spans[member][0]), max(after, spans[member][1])
            last[context] = i
    return spans


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def flag_marked(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """``texts`` with the boolean ``marked``: true where ``marks`` has the same ``row`` and ``version``.

    Texts are looked up by a hash in a broadcast bitmap, so a few others are
    marked too; a join of the marked ones settles these.
    """
    slot = F.xxhash64("row", "version").bitwiseAND(F.lit(_MARKS - 1))
    bitmap = marks.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    looked_up = texts.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "bucket", "left")
    return looked_up.withColumn("marked", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("bucket", "bits")


def remove_repeats(
    docs: DataFrame, length: int = 400, core: int = 272, largest_sort: int = 5_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes (null: empty), strings never cross texts, and all are
    judged on the input. ``core`` is the length of the anchors and ``largest_sort``
    the most suffixes sorted as one set; neither changes the result. Returns one row per input row: ``id_col, n_bytes,
    n_removed, n_spans`` (maximal removed runs) and ``kept`` (the bytes left, which
    may start or end inside a character). Repeated rows repeat each other; rows
    without an id are treated like any other; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    reach = length - core
    texts = docs.select(
        F.coalesce(F.col(id_col), F.lit(-1)).cast("long").alias("row"), F.hash(F.coalesce(F.col(text_col), F.lit(""))).alias("version"),
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (key, xxhash.xxh3_64_intdigest(text[max(0, at - reach):at + length], min(at, reach)) - (1 << 63), row, version, at)
                for row, version, text in zip(batch["row"], batch["version"], batch["text"])
                for at, key in anchors(text, length, core)
            ]
            if rows:
                yield pd.DataFrame(rows, columns=["key", "around", "row", "version", "at"])

    found = texts.where(F.length("text") >= length).select("row", "version", "text").mapInPandas(
        find, "key long, around long, row long, version int, at int"
    )
    counts = found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    shared = found.join(counts, "key").checkpoint(eager=True)
    # One entry per distinct surroundings; those found twice are repeated throughout.
    classes = shared.groupBy("key", "around").agg(
        F.min(F.struct("row", "version", "at")).alias("first"), (F.count(F.lit(1)) > 1).alias("whole")
    ).checkpoint(eager=True)
    sizes = classes.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    wanted = classes.join(sizes, "key").groupBy("first.row", "first.version").agg(
        F.collect_list(F.struct("key", "around", "first.at", "size")).alias("wanted")
    ).checkpoint(eager=True)

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(w["key"], w["around"], w["size"] > largest_sort, min(w["at"], reach), text[max(0, w["at"] - reach):w["at"] + length])
                 for text, spots in zip(batch["text"], batch["wanted"]) for w in spots],
                columns=["key", "around", "large", "before", "text"])

    # Copies of a row would cut the same surroundings again.
    holders = flag_marked(texts.select("row", "version", "text"), wanted).where("marked")
    cut = holders.join(wanted, ["row", "version"]).select("text", "wanted").mapInPandas(
        surroundings, "key long, around long, large boolean, before int, text binary"
    ).checkpoint(eager=True)

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            open_group = held["key"] == held["key"].iloc[-1]
            yield _sorted(held[~open_group])
            held = held[open_group]
        if held is not None:
            yield _sorted(held)

    def _sorted(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, group in rows.drop_duplicates(["key", "around"]).groupby("key", sort=False) if len(rows) else ():
            members = [Suffix(text, before) for text, before in zip(group["text"], group["before"])]
            out += [(key, around, *span) for around, span in zip(group["around"], repeated_parts(members, length)) if span[1]]
        return pd.DataFrame(out, columns=["key", "around", "before", "after"])

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (batch[i:i + 500] for batch in batches for i in range(0, len(batch), 500)):
            starts = [range(min(before, len(text) - length) + 1) for before, text in zip(rows["before"], rows["text"])]
            n = [len(x) for x in starts]
            yield pd.DataFrame({
                "key": np.repeat(rows["key"].to_numpy(), n), "around": np.repeat(rows["around"].to_numpy(), n),
                "before": np.repeat(rows["before"].to_numpy(), n) - np.concatenate(starts),
                "string": [xxhash.xxh3_128_digest(text[i:i + length]) for text, at in zip(rows["text"], starts) for i in at]})

    spans = "key long, around long, before int, after int"
    # Few bytes take long here, so partitions are not merged by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_sort = cut.where(~F.col("large")).repartition(tasks, "key").sortWithinPartitions("key").mapInPandas(sort, spans)
    exploded = cut.where("large").repartition(tasks, "key", "around").dropDuplicates(["key", "around"]).mapInPandas(
        strings, "key long, around long, before int, string binary")
    # A string may hold several anchors: only equal places around the same one are different starts.
    same = ["key", "before", "string"]
    twice = exploded.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*same)
    by_hash = exploded.join(twice, same).groupBy("key", "around").agg(
        F.max("before").alias("before"), (F.lit(length) - F.min("before")).alias("after"))
    # Anchors take the spans of their surroundings; whole ones reach as far as the text does.
    partly = by_sort.unionByName(by_hash).join(classes.where(~F.col("whole")).select("key", "around"), ["key", "around"])
    marked = shared.join(partly, ["key", "around"]).select("row", "version", "at", "before", "after").unionByName(
        shared.join(classes.where("whole").select("key", "around"), ["key", "around"])
        .select("row", "version", "at", F.lit(reach).alias("before"), F.lit(length).alias("after"))
    )

    @F.pandas_udf("array<int>")
    def edges(spans: pd.Series) -> pd.Series:
        return pd.Series([[x for run in merge_spans([divmod(m, 1 << 32) for m in marks.tolist()]) for x in run] for marks in spans])

    # A span is one number, its start in the upper half: lists of these take little memory in Python.
    start, end = F.greatest(F.col("at") - F.col("before"), F.lit(0)).cast("long"), F.col("at") + F.col("after")
    removed = marked.groupBy("row", "version").agg(F.collect_set(start * F.lit(1 << 32) + end).alias("spans")).select(
        "row", "version", edges("spans").alias("edges")).checkpoint(eager=True)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, edges: pd.Series) -> pd.DataFrame:
        out = []
        for text, runs in zip(texts, edges):
            runs = [] if runs is None else [min(x, len(text)) for x in runs]
            bounds = [0, *runs, len(text)]
            kept = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            out.append((len(text), len(text) - len(kept), len(runs) // 2, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    flagged = flag_marked(texts, removed)
    whole = flagged.where(~F.col("marked")).select(
        F.col("id").alias(id_col), F.length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"))
    cleaned = flagged.where("marked").join(removed, ["row", "version"], "left").select("id", remove("text", "edges").alias("r"))
    return whole.unionByName(cleaned.select(F.col("id").alias(id_col), "r.*"))


def strip_corpus(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document as repeated 400-byte strings, and a digest of the rest."""
    cleaned = remove_repeats(documents(spark, root))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
