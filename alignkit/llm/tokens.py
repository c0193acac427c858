"""Token counts of texts under a byte-pair vocabulary, without making the ids.

A word of n symbols that takes m merges has n - m tokens. The merges are found
with a heap of neighbouring pairs, lowest rank first, over a linked list of
symbols: each merge joins two neighbours and offers at most two new pairs, so a
word costs n log n steps, however long it is. Tokens never reach across white
space, and the same words come again and again, so each task keeps the counts
of the words it has seen and adds them up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from alignkit.llm.tables import documents, words
from alignkit.session import ship_package

# Words and pieces that a task remembers, and the longest worth remembering.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
# Odd factor above all symbol ids, so that pairs have keys of their own which spread well in a dictionary.
SPREAD = (1 << 24) + 43
# In place of a symbol that was merged into the one before; no pair holds it.
GONE = -1


def remember(counts: dict, key: str | bytes, count: int) -> int:
    """Keep a count in a dictionary of bounded size, and return it."""
    if len(key) <= LONGEST_REMEMBERED:
        if len(counts) >= REMEMBERED:
            counts.clear()
        counts[key] = count
    return count


def symbols_after_merges(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> int:
    """How many symbols are left when the lowest-ranked neighbours merge first, the leftmost of equals.

    ``ranks`` holds the rank of each pair of symbol ids (``left * SPREAD + right``),
    and ``merged`` the id of the symbol that the merge of each rank makes.
    """
    end = len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    heap = []
    for i in range(end - 1):
        rank = ranks.get(symbols[i] * SPREAD + symbols[i + 1])
        if rank is not None:
            heap.append(rank << 32 | i)
    heapify(heap)
    merges = 0
    while heap:
        rank = heappop(heap)
        i, rank = rank & 0xFFFFFFFF, rank >> 32
        j = after[i]
        # A pair that has changed since it was offered has another rank, or none.
        if j == end or ranks.get(symbols[i] * SPREAD + symbols[j]) != rank:
            continue
        symbol = symbols[i] = merged[rank]
        symbols[j] = GONE
        merges += 1
        left, right = before[i], after[j]
        after[i] = right
        if left >= 0:
            rank = ranks.get(symbols[left] * SPREAD + symbol)
            if rank is not None:
                heappush(heap, rank << 32 | left)
        if right < end:
            before[right] = i
            rank = ranks.get(symbol * SPREAD + symbols[right])
            if rank is not None:
                heappush(heap, rank << 32 | i)
    return end - merges


class PieceCounter(dict):
    """Tokens by piece: what the vocabulary's own rules cut a word into, in its alphabet for bytes."""

    def __init__(self, model: dict):
        super().__init__()
        self.ids, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.ranks = {self.ids[a] * SPREAD + self.ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [self.ids[a + b] for a, b in model["merges"]]

    def __missing__(self, piece: str) -> int:
        symbols = [*map(self.ids.__getitem__, piece[:-1]), self.ids[piece[-1] + self.suffix]]
        count = symbols_after_merges(symbols, self.ranks, self.merged)
        return remember(self, piece, count)


class WordCounter(dict):
    """Token counts by word (UTF-8, no white space), worked out when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        vocabulary = json.loads(Path(path).read_text(encoding="utf-8"))
        special = sorted((token["content"] for token in vocabulary["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.split = regex.compile(vocabulary["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.pieces = PieceCounter(vocabulary["model"])
        self.library = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> int:
        parts = self.special.split(word.decode())
        count = len(parts) - 1 + sum(self.pieces[piece] for part in parts for piece in self.cut(part))
        return remember(self, word, count)

    def cut(self, text: str) -> list[str]:
        """Pieces of a text without special tokens, lower-cased."""
        if text.isascii() and text.isprintable():
            return self.split.findall(text.lower())
        # Normal forms and classes of other characters are the library's.
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, words(text)))


@lru_cache(maxsize=1)
def word_counter(path: str) -> WordCounter:
    return WordCounter(path)


def count_tokens(
    docs: DataFrame, vocabulary_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Number of tokens of every text.

    ``vocabulary_path`` is a byte-pair vocabulary with word ends (``tokenizers``
    JSON) on the driver; Spark ships it. Special tokens written out in a text
    count as one token each. Returns one row per row of ``docs``: ``id_col,
    n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens). Null and empty texts have no bytes and no tokens; repeated rows and
    rows without an id are counted like others; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    name = Path(vocabulary_path).name

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = word_counter(SparkFiles.get(name))
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    text = F.col(text_col)
    return docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def count_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    return count_tokens(documents(spark, root), f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
