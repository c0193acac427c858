"""Removal of lines that many documents share, found with two Bloom filters.

A first pass over the corpus fills two filters: one with every line seen once,
one with lines seen in two documents or more. Tasks send only the filter
positions they set, which are merged by filter segment, so the filters have a
fixed size however large the corpus is. A second pass sends on only lines in the
second filter. Those suspects are counted exactly, which removes the filters'
false positives, and lines found in enough documents keep one holder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.llm.tables import documents
from alignkit.operators.joins import join_totals
from alignkit.session import checkpoint_root, ship_package

_SPACE = " \t\n\x0b\x0c\r"
_SEGMENTS = 64


def line_key(line: str, min_chars: int) -> bytes | None:
    """The compared form of a line: stripped, A-Z lower-cased; None if too short."""
    line = line.strip(_SPACE)
    return line.encode().lower() if len(line) >= min_chars else None


def key_hashes(text: str | None, min_chars: int) -> set[bytes]:
    """128-bit hashes of a text's distinct line keys."""
    keys = {line_key(line, min_chars) for line in (text or "").split("\n")} - {None}
    return {xxhash.xxh3_128_digest(key) for key in keys}


def positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two filter positions for each 128-bit hash (rows of two 64-bit integers)."""
    return hashes & np.uint64((1 << bits) - 1)


def _as_rows(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def seen_twice(docs: DataFrame, text_col: str, min_chars: int, bits: int) -> np.ndarray:
    """The filter of lines found in at least two documents, as packed bits."""
    segment_bits = bits - (_SEGMENTS.bit_length() - 1)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((0, 2), np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            new = _as_rows([h for text in batch["text"] for h in key_hashes(text, min_chars)])
            order = np.concatenate([seen, new])
            weight = np.concatenate([counts, np.ones(len(new), np.int64)])
            # The first half of a hash identifies it well enough within one task.
            _, first, group = np.unique(order[:, 0], return_index=True, return_inverse=True)
            seen, counts = order[first], np.bincount(group, weight, len(first)).astype(np.int64)
        once = np.unique(positions(seen, bits))
        twice = np.unique(positions(seen[counts > 1], bits))
        edges = np.arange(_SEGMENTS + 1, dtype=np.uint64) << np.uint64(segment_bits)
        for s in range(_SEGMENTS):
            part = [x[slice(*np.searchsorted(x, edges[s:s + 2]))] - edges[s] for x in (once, twice)]
            if len(part[0]):
                yield pd.DataFrame({"segment": [s], "once": [part[0].astype("<u4").tobytes()],
                                    "twice": [part[1].astype("<u4").tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for s, once, twice in zip(batch["segment"], batch["once"], batch["twice"]):
                if s not in filters:
                    filters[s] = np.zeros(1 << segment_bits, bool), np.zeros(1 << segment_bits, bool)
                all_once, all_twice = filters[s]
                new = np.frombuffer(once, "<u4")
                all_twice[new[all_once[new]]] = True
                all_twice[np.frombuffer(twice, "<u4")] = True
                all_once[new] = True
        for s, (_, twice) in filters.items():
            yield pd.DataFrame({"segment": [s], "bits": [np.packbits(twice).tobytes()]})

    filled = docs.select(F.col(text_col).alias("text")).mapInPandas(fill, "segment int, once binary, twice binary")
    merged = filled.repartition(_SEGMENTS, "segment").mapInPandas(merge, "segment int, bits binary").collect()
    whole = np.zeros((_SEGMENTS, (1 << segment_bits) // 8), np.uint8)
    for row in merged:
        whole[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, filter_bits: int = 26,
    id_col: str = "doc_id", text_col: str = "text", name: str = "lines",
) -> DataFrame:
    """Remove lines whose key is in ``min_docs`` documents or more, except in the one with the largest id.

    Keys are lines stripped of white space with A-Z lower-cased; keys under
    ``min_chars`` code points never count. The filters take 2 ** ``filter_bits``
    bits each; larger ones only reduce the lines that need counting.

    Returns the input columns plus the struct ``name`` of ``n_lines`` (before
    removal), ``n_dropped`` and ``text`` (what is left, joined by newlines; null
    or empty: one empty line). Each row counts as a document, so repeated rows
    count repeatedly and all rows with the largest id keep the line. Rows
    without an id count for no line and keep all of theirs. An input column
    called ``name`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    mask = spark.sparkContext.broadcast(seen_twice(docs.where(F.col(id_col).isNotNull()), text_col, min_chars, filter_bits))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, h) for i, text in zip(batch["id"], batch["text"]) for h in key_hashes(text, min_chars)]
            if not found:
                continue
            at = positions(_as_rows([h for _, h in found]), filter_bits)
            hit = ((mask.value[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)
            yield pd.DataFrame([pair for pair, ok in zip(found, hit) if ok], columns=["id", "key"])

    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    held = ids.mapInPandas(suspects, "id long, key binary").checkpoint(eager=True)
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    drops = (
        join_totals(held, shared, "key").where(F.col("id") != F.col("keeper")).groupBy("id")
        .agg(F.collect_set("key").alias("keys"))
    )

    @F.pandas_udf("n_lines long, n_dropped long, text string")
    def cut(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, keys):
            lines = (text or "").split("\n")
            kept = lines
            if gone is not None:
                gone = set(gone)
                kept = [x for x in lines if (k := line_key(x, min_chars)) is None or xxhash.xxh3_128_digest(k) not in gone]
            out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        return pd.DataFrame(out, columns=["n_lines", "n_dropped", "text"])

    whole = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    cleaned = whole.join(drops, "id", "left").select("doc", cut(F.col("doc")[text_col], "keys").alias("cut"))
    return cleaned.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != name], F.col("cut").alias(name))


def clean_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of what is left of every document once shared lines are gone."""
    cleaned = drop_shared_lines(documents(spark, root).select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.text"), 256).alias("kept_sha256")
    )


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without the lines that many of them share."""
    cleaned = drop_shared_lines(docs)
    text = F.when(F.col("lines.n_dropped") > 0, F.col("lines.text")).otherwise(F.col("text"))
    return cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
