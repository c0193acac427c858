"""Spelling variants: words one edit apart, and the common word that a rare one stands for.

Words one edit apart differ by at most two in their letter counts (squared
distance), so matrix products of letter counts sift pairs quickly, and only
what is left is compared letter by letter.

Comparing all words would grow with the square of the vocabulary. But one edit
leaves the first or the second half of a word as it is, so words meet in blocks
by a half they share: a pair is found in the block of its first half if that is
equal, and in the block of its second half otherwise. Blocks hold about as many
words at any vocabulary size. A half that very many words share has its block
cut into parts, and each pair of parts is a group of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.session import scratch_path, ship_package

# Letters of the Latin alphabet with the accented ones of western Europe.
RUN = "[A-Za-zÀ-ÿ]+"
# Distinct words and characters that a task counts before it hands on its counts.
WORDS_AT_ONCE = 300_000
CHARACTERS_AT_ONCE = 1 << 26
# Rows of a block, and rows compared in one matrix product.
BLOCK = 16_384
PRODUCT = 2_048
# Columns of letter counts; letters that share one only let more pairs through the sieve.
LETTERS = 64


def count_words(docs: DataFrame, text_col: str = "text", run: str = RUN) -> DataFrame:
    """Occurrences ``word, n`` of all runs of letters, with A-Z lower-cased; tasks add up their own first."""
    pattern = re.compile(run)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, read = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                if text:
                    # Lower-casing bytes leaves all but A-Z alone.
                    counts.update(pattern.findall(text.encode().lower().decode()))
                    read += len(text)
                if len(counts) > WORDS_AT_ONCE or read > CHARACTERS_AT_ONCE:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts, read = Counter(), 0
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    texts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return texts.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """Letters of each word by column, as floats that hold the products exactly."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % LETTERS
    cells = np.repeat(np.arange(len(words)), sizes) * LETTERS + letters
    counts = np.bincount(cells, minlength=len(words) * LETTERS).reshape(-1, LETTERS)
    return counts.astype(np.float32 if sizes.max(initial=0) < 2_000 else np.float64)


def one_edit(short: str, long: str) -> bool:
    """Whether two different words, the second as long or one longer, are one edit apart."""
    at = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def sift(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[tuple[int, int]]:
    """Places of pairs that share their half, are not in one part twice, and have close letter counts."""
    for i in range(0, len(left), PRODUCT):
        a = left.iloc[i:i + PRODUCT]
        a_counts = letter_counts(a["word"].tolist())
        for j in range(0, len(right), PRODUCT):
            b = right.iloc[j:j + PRODUCT]
            b_counts = letter_counts(b["word"].tolist())
            apart = (a_counts**2).sum(1)[:, None] + (b_counts**2).sum(1) - 2 * a_counts @ b_counts.T
            close = (apart <= 2) & (a["half"].to_numpy()[:, None] == b["half"].to_numpy())
            close &= (a["part"].to_numpy()[:, None] != b["part"].to_numpy()) | (a["low"].iat[0] == a["high"].iat[0])
            rows, columns = np.nonzero(close)
            yield from zip((rows + i).tolist(), (columns + j).tolist())


def pairs_of_block(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs ``word, near, near_n`` of one block, both ways round.

    Each word is there once for partners of its length and longer ones, and
    once (``longer``) for partners one letter shorter.
    """
    first_half = not block["side"].iat[0]
    own = dict(list(block[~block["longer"]].groupby("size")))
    longer = dict(list(block[block["longer"]].groupby("size")))
    found = []
    for size, left in own.items():
        for right in (left, longer.get(size)):
            if right is None:
                continue
            names, others = left["word"].tolist(), right["word"].tolist()
            n, others_n = left["n"].tolist(), right["n"].tolist()
            for i, j in sift(left, right):
                a, b = names[i], others[j]
                if a == b or (a[:size // 2] == b[:size // 2]) != first_half or not one_edit(a, b):
                    continue
                found.append((a, b, others_n[j]))
                if right is not left:
                    found.append((b, a, n[i]))
    return pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs ``word, near, near_n`` of all words one edit apart, each pair both ways round.

    ``words`` holds distinct words and their counts ``n``, and is read several times.
    """
    ship_package(words.sparkSession)
    blocks = 4 * words.count() // block + 1
    length, word = F.length("word"), F.col("word")

    def half(side: int, longer: bool):
        """One half of the shorter word of a pair, read from this word."""
        size = length - int(longer)
        kept = F.floor(size / 2).cast("int")
        text = F.substring(word, F.lit(1), kept) if side == 0 else F.substring(word, kept + 1 + int(longer), size - kept)
        return F.struct(
            F.lit(side).alias("side"), F.lit(longer).alias("longer"), size.alias("size"),
            F.xxhash64(size, text).alias("half"))

    rows = words.select("word", "n", F.explode(F.array(*[half(s, l) for s in (0, 1) for l in (False, True)])).alias("key"))
    rows = rows.select("word", "n", "key.*").withColumn("block", F.pmod("half", F.lit(blocks)))
    large = rows.groupBy("side", "block").count().where(F.col("count") > 2 * block)
    parts = large.select("side", "block", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    # Few blocks are large, so this side is small; Spark broadcasts it only if it measures so.
    rows = rows.join(parts, ["side", "block"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other", "parts")
    return rows.groupBy("side", "block", "low", "high").applyInPandas(pairs_of_block, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word ``root`` reached from each word over ``word, form``; every step leads to a more common word.

    Each pass doubles the steps taken, and counts at least double with each
    step, so a few passes reach every end.
    """
    roots = forms.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not roots.join(further, "root", "left_semi").limit(1).count():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()


def group_spellings(
    docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2, text_col: str = "text", block: int = BLOCK,
) -> DataFrame:
    """Words of all texts with the more common spelling that each may be a variant of.

    Words are runs of letters, A-Z lower-cased, of at least ``least_length``
    letters that occur at least ``least_count`` times. Two are near if one
    inserted, deleted or replaced letter turns one into the other. Returns per
    word: ``word, form`` (its most common near word, if that occurs at least
    ``ratio`` times as often; of equals the smallest in code-point order),
    ``root`` (the last word reached by following forms, or the word itself), ``n,
    n_near`` (how many words are near) and ``form_n``. Null and empty texts have
    no words, repeated rows count each time, an empty table gives no rows, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "spelling")
    count_words(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count)).write.parquet(
        f"{folder}/words")
    words = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    best = near_words(words, block).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.schema("word string, form string, n long, n_near long, form_n long").parquet(f"{folder}/forms")
    return forms.join(follow_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
