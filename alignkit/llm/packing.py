"""Packing of tokenized documents into fixed-length training windows, in order.

Documents stay in their stored order, and a window is a run of consecutive
tokens. Dynamic programming picks the cuts: a window shorter than its length
costs padding, and a cut that is not at the end of a document costs a penalty,
less at a sentence's end than inside a sentence. With f(j) the least cost of
cutting at place j,

    f(j) = penalty(j) - position(j) + length + min over i of (f(i) + position(i)),

where i runs over the places at most one window back. Both ends of that range
only move forward, so a monotone queue holds its minimum and each place costs
constant time. Every task packs its own part of the table as a stream; nothing
is shuffled, and only the last window of a task may be mostly padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.llm.tables import documents
from alignkit.session import ship_package

# How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary's one added token, with the id after all ranks; texts may hold it.
ADDED = "<|endoftext|>"
END_OF_DOCUMENT = 1
# White space as SPLIT means it, in runs too long for that pattern's look-ahead to step back through.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
# Cost of a cut, in tokens of padding.
SENTENCE_CUT = 8
INNER_CUT = 24
# Tokens between the places offered for cuts inside long sentences.
INNER_STEP = 64
# Tokens planned at once; the last window of each plan goes on into the next.
PLAN_TOKENS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder for a rank file, and for each token id whether it ends a sentence."""
    ranks = read_ranks(path)
    added = {ADDED: max(ranks.values()) + 1}
    ends = np.zeros(len(ranks) + len(added), bool)
    for token, rank in ranks.items():
        ends[rank] = token.endswith((b".", b"!", b"?", b"\n"))
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added), ends


@lru_cache(maxsize=1)
def space_tokenizer(path: str) -> tiktoken.Encoding:
    """An encoder with the same ranks that takes a run of white space as one piece."""
    return tiktoken.Encoding("byte-bpe-space", pat_str=r"\s+", mergeable_ranks=read_ranks(path), special_tokens={})


def encode(text: str, path: str) -> list[int]:
    """The token ids of a text, whatever the length of its runs of white space.

    A run is one piece up to its last character, which goes with the word that
    follows; before the added token or the text's end, all of it is one piece.
    """
    encoder, _ = tokenizer(path)
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        start, end = run.span()
        if end < len(text) and not text.startswith(ADDED, end):
            end -= 1
        ids += encoder.encode(text[at:start], allowed_special="all")
        ids += space_tokenizer(path).encode_ordinary(text[start:end])
        at = end
    return ids + encoder.encode(text[at:], allowed_special="all")


def choose_cuts(places: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Indices of ``places`` (sorted token positions, first 0) to cut at, the last one included.

    Neighbouring places must be at most ``length`` apart.
    """
    at, costs = places.tolist(), penalty.tolist()
    back = [0] * len(at)
    queue = deque([(0, 0)])  # (f(i) + position(i), i), values rising
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0][1]] > length:
            queue.popleft()
        value, back[j] = queue[0]
        value += costs[j] + length
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = back[j]
    return cuts[::-1]


class Packer:
    """Collects documents and hands out the pieces of finished windows."""

    def __init__(self, length: int, ends: np.ndarray, first_window: int):
        self.length, self.ends, self.window = length, ends, first_window
        self.docs: list[tuple] = []  # (id, token ids still to place, ids placed before, all ids)
        self.waiting = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0, len(ids)))
        self.waiting += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of the windows planned over the waiting documents; all but the last plan hold back one window."""
        if not self.docs:
            return []
        tokens = np.concatenate([ids for _, ids, _, _ in self.docs])
        doc_ends = np.cumsum([len(ids) for _, ids, _, _ in self.docs])
        penalty = np.full(len(tokens) + 1, -1, np.int64)
        penalty[::INNER_STEP] = INNER_CUT
        penalty[1:][self.ends[tokens]] = SENTENCE_CUT
        penalty[doc_ends] = 0
        penalty[0] = 0
        places = np.flatnonzero(penalty >= 0)
        cuts = places[choose_cuts(places, penalty[places], self.length)]
        if not last:
            cuts = cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0
        edges = np.unique(np.concatenate([[0], cuts, doc_ends[doc_ends < done]]))
        window_starts = np.concatenate([[0], cuts])
        doc_starts = np.concatenate([[0], doc_ends])
        rows = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            w = int(np.searchsorted(window_starts, a, "right")) - 1
            d = int(np.searchsorted(doc_ends, a, "right"))
            doc_id, _, before, total = self.docs[d]
            part = tokens[a:b]
            rows.append((doc_id, before + a - int(doc_starts[d]), b - a, crc32(part.tobytes()), total,
                         self.window + w, a - int(window_starts[w]), part))
        self.window += len(cuts)
        d = int(np.searchsorted(doc_ends, done, "right"))
        rest = self.docs[d:]
        if rest:
            doc_id, ids, before, total = rest[0]
            skip = done - int(doc_starts[d])
            rest[0] = (doc_id, ids[skip:], before + skip, total)
        self.docs, self.waiting = rest, len(tokens) - done
        return rows


def pack_documents(
    docs: DataFrame, ranks_path: str, length: int = 2048, with_tokens: bool = True,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Cut documents into pieces that fill windows of at most ``length`` tokens.

    ``ranks_path`` is a byte-level BPE rank file on the driver; Spark ships it.
    A document is its text's ids and then id 1 (null and empty texts: only that).
    Returns one row per piece: ``id_col, start`` (ids of the document before it),
    ``length, ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens, sequence_id, offset`` (place in its window) and, with
    ``with_tokens``, ``input_ids``. Every id is in exactly one piece. Repeated
    rows and rows without an id are packed like others; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(ranks_path)
    ranks_name = Path(ranks_path).name
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "input_ids"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names).astype({"id": "Int64"})
        return out if with_tokens else out.drop(columns="input_ids")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = SparkFiles.get(ranks_name)
        packer = Packer(length, tokenizer(ranks)[1], TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch["id"].astype("object"), batch["text"]):
                ids = encode(text, ranks) if text else []
                packer.add(doc_id, np.array([*ids, END_OF_DOCUMENT], "<u4"))
                if packer.waiting >= PLAN_TOKENS:
                    yield frame(packer.pack(last=False))
        yield frame(packer.pack(last=True))

    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, schema + (", input_ids array<long>" if with_tokens else "")
    )
    return packed.withColumnRenamed("id", id_col)


def pack_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2,048 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    return pack_stage(spark, documents(spark, root), root, tokenizer_dir)


def pack_stage(spark: SparkSession, docs: DataFrame, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of given documents, without their token ids."""
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return pack_documents(docs, ranks, with_tokens=False)
