"""Quality rules: simple word counts, then bands of allowed compression ratios.

Prose compresses to a share of its size that depends on its length and little
else. Text far below that share repeats itself (spam, templates, markup), text
above it is close to random (encoded data, key dumps). A document must lie in
the band for its length as a whole, and so must most of its fixed-size chunks,
which catches junk that makes up part of a long document.

How far prose compresses also differs between corpora: manuals repeat their
terms more than news does. The bands given here are wide enough for any prose;
where some documents are labelled good, narrower ones are learned from them.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alignkit.llm.tables import documents, labels, words
from alignkit.session import ship_package

# From this many bytes on: least and greatest compressed share of the size (zstandard, level 3). The least
# shares leave room for manuals and contracts, which repeat their terms more than other prose.
WIDE_BANDS = [
    (0, 0.00, 9.99),
    (200, 0.50, 1.00),
    (400, 0.45, 0.85),
    (800, 0.38, 0.75),
    (1_600, 0.36, 0.70),
    (3_200, 0.31, 0.65),
    (12_800, 0.31, 0.60),
    (51_200, 0.30, 0.60),
]
# A band is learned from at least this many labelled texts; up to this share of them may lie below it.
LEAST_TEXTS = 100
BELOW = 0.005
STEPS = 10_000
CHUNK_BYTES = 2_048
# A document fails when more than this share of its whole chunks fails.
BAD_CHUNKS = 0.3
SYMBOLS = "#*$%&|<>"

_STATS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, ratio double, bad_chunks long, n_chunks long"
)


def repeated_words(tokens: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text."""
    grams = list(zip(*(tokens[i:] for i in range(width))))
    if len(set(grams)) == len(grams):
        return 0
    counts = Counter(grams)
    covered, upto = 0, 0
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            covered += i + width - max(i, upto)
            upto = i + width
    return covered


def one_byte_each(text: str) -> bytes:
    """The text with one byte per character, so that its size does not depend on its script.

    ASCII characters keep their bytes; others get those left over. Texts of more
    than 256 different characters, as in Chinese, stay UTF-8.
    """
    try:
        return text.encode("latin-1")
    except UnicodeEncodeError:
        used = set(map(ord, set(text)))
        others = sorted(c for c in used if c > 127)
        free = [c for c in range(255, -1, -1) if c > 127 or c not in used]
        if len(others) > len(free):
            return text.encode()
        return text.translate(dict(zip(others, free))).encode("latin-1")


def in_band(raw: int, packed: int, bands: list[tuple] = WIDE_BANDS) -> bool:
    """Whether ``packed`` compressed bytes are usual for ``raw`` bytes of prose."""
    least, most = next((low, high) for start, low, high in reversed(bands) if raw >= start)
    return least * raw <= packed <= most * raw or raw == 0


def measure(text: str | None, compressor: zstandard.ZstdCompressor, bands: list[tuple] = WIDE_BANDS) -> tuple:
    """The counts and verdicts of one text, in the order of the result's columns."""
    text = text or ""
    data, tokens = text.encode(), words(text)
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(tokens)
    failed = len(tokens) < 10 or 100 * repeats > 20 * len(tokens)
    data = one_byte_each(text)
    size = len(compressor.compress(data))
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    bad = sum(not in_band(len(c), len(compressor.compress(c)), bands) for c in chunks)
    kept = not failed and in_band(len(data), size, bands) and bad <= BAD_CHUNKS * len(chunks)
    return (
        len(tokens), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeats, failed, kept, size / max(1, len(data)), bad, len(chunks),
    )


def learn_bands(docs: DataFrame, labels: DataFrame) -> list[tuple]:
    """The bands with their lower ends raised to what documents labelled good compress to.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Every document labelled
    good counts. Texts are compressed where they are read, so only ids and ratios
    are shuffled. Ratios are counted in steps of 1 / ``STEPS``, and the largest
    ratio in a step stands for it, so the result does not depend on the order of
    rows and the counts stay small. A band with fewer than
    ``LEAST_TEXTS`` texts, and every upper end, stays as it is. Labels and
    documents without an id, and texts under 10 words, teach nothing.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("start int, ratio double")
    def compressed(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        rows = []
        for data in map(one_byte_each, texts):
            start = max(start for start, _, _ in WIDE_BANDS if len(data) >= start)
            rows.append((start, len(compressor.compress(data)) / max(1, len(data))))
        return pd.DataFrame(rows, columns=["start", "ratio"])

    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    texts = docs.where("doc_id is not null").where(F.size(F.split("text", r"\s+", 10)) >= 10)
    ratios = texts.select("doc_id", compressed("text").alias("c")).join(good, "doc_id").select("c.*")
    steps = ratios.groupBy("start", F.floor(F.col("ratio") * STEPS).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.max("ratio").alias("ratio")
    )
    band = Window.partitionBy("start")
    least = steps.select(
        "start", "ratio", F.sum("n").over(band).alias("n"), F.sum("n").over(band.orderBy("step")).alias("upto")
    ).where((F.col("n") >= LEAST_TEXTS) & (F.col("upto") >= BELOW * F.col("n"))).groupBy("start").agg(F.min("ratio").alias("least"))
    learned = {row["start"]: row["least"] for row in least.collect()}  # at most one row per band
    return [(start, max(low, learned.get(start, low)), high) for start, low, high in WIDE_BANDS]


def rate_quality(
    docs: DataFrame, text_col: str = "text", name: str = "quality", bands: list[tuple] = WIDE_BANDS
) -> DataFrame:
    """Add a struct column ``name`` with every document's counts and verdicts.

    ``kept`` is false for texts under 10 words, for texts of which over a fifth
    of the words lie in repeated five-word windows (both: ``base_failed``), and
    for texts outside the compression ``bands``. Null and empty texts fail. Every
    row is judged alone, so repeated rows get equal verdicts, and an input
    column called ``name`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(_STATS)
    def rate(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        columns = [field.split()[0] for field in _STATS.split(", ")]
        return pd.DataFrame([measure(t, compressor, bands) for t in texts], columns=columns)

    return docs.withColumn(name, rate(F.col(text_col)))


def rate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = documents(spark, root).select("doc_id", "text")
    return rate_quality(docs, bands=learn_bands(docs, labels(spark, root))).select("doc_id", "quality.*")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules, with bands learned from the ``labels`` table (which may be empty)."""
    bands = learn_bands(docs, labels(spark, root))
    return rate_quality(docs.select(F.struct("*").alias("doc"), "text"), bands=bands).where("quality.kept").select("doc.*")
