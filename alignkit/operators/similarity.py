"""Near-duplicate detection with MinHash locality-sensitive hashing.

Each document is split, shingled, hashed and MinHashed in one pass over an
Arrow batch (Python's own white-space split, xxh64, numpy); the shingle
strings are kept so that similarities of candidate pairs are exact.
Documents whose shingle sets are identical are folded to one representative
before hashing and bucketing, so groups of copies never fill a bucket; their members are expanded again only in the output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from alignkit.session import checkpoint_root, ship_package

_PRIME = (1 << 31) - 1
# Shingles hashed per step when computing MinHash minima (bounds worker memory).
_CHUNK = 65_536


SKETCH = StructType([
    StructField("sh", ArrayType(StringType())),
    StructField("set_key", StringType()),
    StructField("buckets", ArrayType(LongType())),
])


def sketch_texts(texts: pd.Series, k: int, bands: int, rows: int, seed: int) -> pd.DataFrame:
    """Per text: sorted distinct k-word shingles, a digest of that set, and MinHash band keys.

    Words come from lower-casing and splitting on white space. Shingles are
    hashed once (xxh64); hash j of a shingle hash x is (a_j * x + b_j) mod
    (2^31 - 1) on its low 31 bits, with (a_j, b_j) drawn from ``seed``; a
    band's key mixes its ``rows`` minima. Texts with fewer than ``k`` words get
    an empty set and no keys.
    """
    import hashlib

    import xxhash

    rng = np.random.default_rng(seed)
    n = bands * rows
    a = rng.integers(1, _PRIME, size=n, dtype=np.uint64)
    b = rng.integers(0, _PRIME, size=n, dtype=np.uint64)
    mix = rng.integers(1, _PRIME, size=rows, dtype=np.uint64)
    out_sh, out_key, out_buckets = [], [], []
    for text in texts:
        words = [] if text is None else text.lower().split()
        grams = sorted({" ".join(words[i:i + k]) for i in range(len(words) - k + 1)}) if len(words) >= k else []
        if not grams:
            out_sh.append([])
            out_key.append(None)
            out_buckets.append([])
            continue
        x = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), dtype=np.uint64, count=len(grams))
        x = x & np.uint64(_PRIME)
        # Minima over fixed-size chunks, so a very long text never builds one huge matrix.
        sig = np.full(n, np.uint64(_PRIME), dtype=np.uint64)
        for lo in range(0, len(x), _CHUNK):
            part = x[lo:lo + _CHUNK, None]
            sig = np.minimum(sig, ((part * a[None, :] + b[None, :]) % np.uint64(_PRIME)).min(axis=0))
        sig = sig.reshape(bands, rows)
        keys = (sig * mix[None, :]).sum(axis=1) + np.arange(bands, dtype=np.uint64) * np.uint64(_PRIME)
        out_sh.append(grams)
        out_key.append(hashlib.sha256("\n".join(grams).encode()).hexdigest())
        out_buckets.append(keys.astype(np.int64).tolist())
    return pd.DataFrame({"sh": out_sh, "set_key": out_key, "buckets": out_buckets})


def sketch(text: Column, k: int, bands: int, rows: int, seed: int) -> Column:
    """Shingle set, set digest and band keys of a text column (Arrow-batched pandas UDF)."""

    @F.pandas_udf(SKETCH)
    def run(texts: pd.Series) -> pd.DataFrame:
        return sketch_texts(texts, k, bands, rows, seed)

    return run(text)


def jaccard(a: Column, b: Column) -> Column:
    """|A and B| / |A or B| of two arrays holding distinct elements."""
    return F.array_size(F.array_intersect(a, b)) / F.array_size(F.array_union(a, b))


def near_duplicate_pairs(
    docs: DataFrame, threshold: float = 0.9, bands: int = 20, rows: int = 5, seed: int = 7, k: int = 5
) -> DataFrame:
    """Pairs ``a_id < b_id`` of documents with shingle Jaccard similarity >= threshold.

    ``docs`` has ``id`` and ``text``. Documents with fewer than ``k`` words are
    skipped. Similarities are exact (on the shingle strings) for listed pairs.
    Samples sharing a band bucket are joined on the bucket; a hot bucket is
    split across tasks by adaptive skew-join handling. No join is broadcast: Spark
    would judge the shingle sets by the size of the files they come from, which is
    far smaller, and build them whole in the driver's memory.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    sketched = docs.select("id", sketch(F.col("text"), k, bands, rows, seed).alias("s"))
    sets = sketched.select("id", "s.sh", "s.set_key", "s.buckets").where(F.array_size("sh") > 0)
    # Shingle sets feed four branches below; store them once in the checkpoint folder.
    sets = sets.checkpoint(eager=True)
    reps = sets.groupBy("set_key").agg(F.min("id").alias("rep")).hint("merge")
    member = sets.select("id", "set_key").join(reps, "set_key")
    rep_sets = sets.join(reps, (sets.set_key == reps.set_key) & (sets.id == reps.rep), "left_semi").select(
        F.col("id").alias("rep"), "sh", "buckets"
    )
    keyed = rep_sets.select("rep", F.posexplode("buckets").alias("band", "bucket"))
    left = keyed.select(F.col("rep").alias("ra"), "band", "bucket")
    right = keyed.select(F.col("rep").alias("rb"), "band", "bucket")
    candidates = left.join(right.hint("merge"), ["band", "bucket"]).where(F.col("ra") < F.col("rb")).select("ra", "rb").distinct()
    a_sets = rep_sets.select(F.col("rep").alias("ra"), F.col("sh").alias("sa"))
    b_sets = rep_sets.select(F.col("rep").alias("rb"), F.col("sh").alias("sb"))
    scored = (
        candidates.join(a_sets.hint("merge"), "ra").join(b_sets.hint("merge"), "rb")
        .select("ra", "rb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    ma = member.select(F.col("rep").alias("ra"), F.col("id").alias("x"))
    mb = member.select(F.col("rep").alias("rb"), F.col("id").alias("y"))
    across = scored.join(ma.hint("merge"), "ra").join(mb.hint("merge"), "rb").select(
        F.least("x", "y").alias("a_id"), F.greatest("x", "y").alias("b_id"), "similarity"
    )
    same_a = member.select("rep", F.col("id").alias("a_id"))
    same_b = member.select("rep", F.col("id").alias("b_id"))
    within = same_a.join(same_b.hint("merge"), "rep").where(F.col("a_id") < F.col("b_id")).select(
        "a_id", "b_id", F.lit(1.0).alias("similarity")
    )
    return across.unionByName(within)
