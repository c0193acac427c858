"""Benchmark decontamination by latent semantic search with exact confirmation.

Texts are cut into overlapping passages, whose words are weighted by TF-IDF. A
randomised singular value decomposition of the benchmark's passages gives a latent
space of a few dozen dimensions. A copy or paraphrase of an item keeps its length
and direction there, while other text nearly vanishes. Every passage of every document is compared there with
every item; close ones are then compared word by word. A document leaks an item
when it holds most of the item's words in order, or half of them and the item's
answer unbroken.

Word statistics cover all documents, and all documents are searched. Both the
statistics and the decomposition are distributed passes that add up arrays of
fixed size.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.llm.tables import benchmark, documents, row_key
from alignkit.session import ship_package

TERMS = 1 << 14
DIMENSIONS = 64
# Lengths of passages in words; an item is compared with the longest that it fills.
LENGTHS = (32, 16, 8, 4, 2, 1)
# Passages start every quarter of their length, so the nearest one misses at most an eighth of a copy.
QUARTERS = 4
# Items compared in one pass over the documents.
ITEM_BLOCK = 5_000
# Share of an item's words found in order: alone, and with the answer.
MOST, HALF = 0.75, 0.5
# Least similarity of passages compared word by word; a perfect copy has about 1. Words of
# equal weight give HALF less what the nearest passage misses; SPREAD is for unequal ones.
SPREAD = 0.7
CLOSE = HALF * (1 - 0.5 / QUARTERS) * SPREAD

# Words in which passages start that are compared with the same items; a multiple of every step.
STRETCH = 512

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPLITS = 16


def plain_words(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased and without ASCII punctuation marks."""
    return text.encode().translate(_LOWER, b".,;:!?\"'()[]").split() if text else []


class Terms(dict):
    """Column of the term matrix for each word; remembers the words it has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = column = crc32(word) % TERMS
        return column

    def of(self, words: Collection[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _add_up(parts: DataFrame, kind: str) -> np.ndarray:
    """Sum arrays that tasks sent in ``_SPLITS`` pieces; memory and result have the arrays' size."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, data in zip(batch["piece"], batch["data"]):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(data, kind)
        yield pd.DataFrame({"piece": list(sums), "data": [x.tobytes() for x in sums.values()]})

    rows = parts.repartition(_SPLITS, "piece").mapInPandas(add, "piece int, data binary").collect()
    return np.concatenate([np.frombuffer(r["data"], kind) for r in sorted(rows)]) if rows else np.zeros(0, kind)


def _pieces(array: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame([(i, x.tobytes()) for i, x in enumerate(np.split(array.ravel(), _SPLITS))], columns=["piece", "data"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, found = Terms(), np.zeros(TERMS + _SPLITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                here = np.zeros(TERMS, bool)
                here[terms.of(set(plain_words(text)))] = True
                found[:TERMS] += here
            found[TERMS] += len(batch)
        yield _pieces(found)

    found = _add_up(docs.select("text").mapInPandas(count, "piece int, data binary"), "i8")
    if not len(found):
        return np.ones(TERMS, np.float32)
    n = int(found[TERMS])
    return np.log((1 + n) / (1 + np.minimum(found[:TERMS], n))).astype(np.float32)


def latent_space(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Term vectors of the leading right singular vectors of the texts' TF-IDF passages.

    Columns are the dimensions, and last the squared weight of each term; a last
    row of zeros stands for no term.

    Two passes of a randomised decomposition of the passage matrix A: the first
    sums A'(A R) for a random R, whose columns span the leading directions; the
    second sums the small matrix that orders them.
    """
    width = DIMENSIONS + 16
    test = np.random.default_rng(17).standard_normal((TERMS, width)).astype(np.float32)

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        terms = Terms()
        for batch in batches:
            for text in batch["text"]:
                ids = terms.of(plain_words(text))
                yield from (ids[i:i + LENGTHS[0]] for i in range(0, len(ids), LENGTHS[0]))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((TERMS, width), np.float32)
        for ids in passages(batches):
            w = weights[ids] / (np.linalg.norm(weights[ids]) + 1e-9)
            np.add.at(total, ids, w[:, None] * (w @ test[ids]))
        yield _pieces(total)

    found = _add_up(texts.mapInPandas(spread, "piece int, data binary"), "f4")
    basis = np.linalg.qr(found.reshape(TERMS, width) if len(found) else test)[0].astype(np.float32)

    def shape(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for ids in passages(batches):
            w = weights[ids] / (np.linalg.norm(weights[ids]) + 1e-9)
            row = w @ basis[ids]
            total += np.outer(row, row)
        yield _pieces(total)

    small = _add_up(texts.mapInPandas(shape, "piece int, data binary"), "f8")
    order = np.linalg.eigh(small.reshape(width, width) if len(small) else np.eye(width))[1][:, ::-1][:, :DIMENSIONS]
    space = np.column_stack([(basis @ order.astype(np.float32)) * weights[:, None], weights**2])
    return np.concatenate([space, np.zeros((1, DIMENSIONS + 1))]).astype(np.float32)


def step_of(length: int) -> int:
    """Words between the starts of passages of a length."""
    return max(1, length // QUARTERS)


def passage_vectors(ids: np.ndarray, space: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Latent vectors of the passages of each of some falling lengths in words.

    They are divided by the passages' full TF-IDF length, so text unlike the
    benchmark comes out short.
    """
    if not len(ids) or not lengths:
        return [np.zeros((0, space.shape[1] - 1), np.float32) for _ in lengths]
    widest, step = step_of(lengths[0]), step_of(lengths[-1])
    padded = np.full(-(-len(ids) // widest) * widest, TERMS, np.int64)  # the last term has no weight
    padded[:len(ids)] = ids
    blocks = space[padded[::step]]
    for k in range(1, step):
        blocks += space[padded[k::step]]
    result = []
    for length in reversed(lengths):
        while step < step_of(length):
            blocks, step = blocks[::2] + blocks[1::2], 2 * step
        count = max(1, -(-len(ids) // step) - length // step + 1)
        sums = blocks[:count].copy()
        for k in range(1, length // step):
            more = blocks[k:k + count]
            sums[:len(more)] += more
        result.append(sums[:, :-1] / np.sqrt(sums[:, -1:] + 1e-9))
    return result[::-1]


class Item:
    """A benchmark item prepared for comparison in order."""

    def __init__(self, item_id: int, text: str, answer: str | None):
        self.item_id, self.words = item_id, plain_words(text)
        # Without an answer of its own, an item's last sentence stands for it.
        ends = [s for s in text.replace("\n", ". ").split(". ") if s.strip()]
        self.answer = b" ".join(plain_words(answer or (ends[-1] if ends else "")))
        self.places: dict[bytes, int] = {}
        for i, word in enumerate(self.words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def overlap(self, words: list[bytes]) -> float:
        """Share of the item's words in its longest common subsequence with ``words`` (bit-parallel)."""
        full = (1 << len(self.words)) - 1
        row = full
        for word in words:
            hit = row & self.places.get(word, 0)
            row = ((row + hit) | (row - hit)) & full
        return (len(self.words) - row.bit_count()) / len(self.words)


class Contents:
    """The words of some items, to rule out items of which a text lacks over half the words."""

    def __init__(self, items: list[Item]):
        self.numbers = {word: n for n, word in enumerate(dict.fromkeys(word for item in items for word in item.words))}
        self.known = frozenset(self.numbers)
        self.sizes = np.array([len(x.words) for x in items], np.int64)
        self.table = np.full((self.sizes.max(initial=0), len(items)), len(self.numbers))  # no text has the last number
        for i, item in enumerate(items):
            self.table[:len(item.words), i] = [self.numbers[word] for word in item.words]

    def half_in(self, words: list[bytes]) -> np.ndarray:
        """For each item, whether the words hold HALF of its own."""
        present = np.zeros(len(self.numbers) + 1, np.uint8)
        present[[self.numbers[word] for word in self.known.intersection(words)]] = 1
        return present[self.table].sum(axis=0) >= HALF * self.sizes


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
) -> DataFrame:
    """Benchmark items that documents contain, verbatim or reworded.

    Returns one row per leaking document row and item: ``id_col, item_col,
    overlap`` (share of the item's words found in order), ``cosine`` (similarity of
    that passage) and ``answer_found``. Null and empty texts leak nothing, items without
    words are skipped, items with equal texts are all reported, and repeated
    document rows are reported as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    asked = items.select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("text"),
        (F.col(answer_col) if answer_col else F.lit(None)).cast("string").alias("answer"),
    ).where("text is not null")
    shared_space = spark.sparkContext.broadcast(latent_space(asked.select("text"), word_weights(texts)))
    blocks = 1 + asked.count() // ITEM_BLOCK
    result = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        known = [x for x in (Item(r["item"], r["text"], r["answer"]) for r in rows) if x.words]
        found = texts.mapInPandas(
            _searcher(shared_space, known), "id long, item long, overlap double, cosine double, answer_found boolean"
        )
        result = found if result is None else result.unionByName(found)
    return result.withColumnsRenamed({"id": id_col, "item": item_col})


def _searcher(shared_space, known: list[Item]):
    """The search of one block of items, as a function of document batches."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space, terms = shared_space.value, Terms()
        sides = []
        for length in LENGTHS:
            numbers = [n for n, x in enumerate(known) if next(n for n in LENGTHS if n <= len(x.words)) == length]
            vectors = [passage_vectors(terms.of(known[n].words), space, (length,))[0] for n in numbers]
            if numbers:
                # Scaled so that a perfect copy scores 1 however much of the item the space holds.
                scaled = np.concatenate(vectors)
                scaled = scaled / ((scaled**2).sum(axis=1, keepdims=True) + 1e-9)
                sides.append((length, scaled, np.repeat(numbers, list(map(len, vectors)))))
        lengths = tuple(length for length, *_ in sides)
        contents = Contents(known)
        longest = max((len(x.words) for x in known), default=0)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].astype("object"), batch["text"]):
                words = plain_words(text)
                best: dict[int, tuple] = {}
                # Items are ruled out stretch by stretch, by the words in reach of the passages that start there.
                stretches = []
                for start in range(0, len(words), STRETCH):
                    possible = contents.half_in(words[max(0, start - longest):start + STRETCH + LENGTHS[0] + longest])
                    if possible.any():
                        stretches.append((start, possible))
                vectors_by_length = passage_vectors(terms.of(words), space, lengths) if stretches else []
                for (length, vectors, owners), passages in zip(sides, vectors_by_length):
                    step = step_of(length)
                    for start, possible in stretches:
                        here = passages[start // step:(start + STRETCH) // step]
                        wanted = np.flatnonzero(possible[owners])
                        if not len(wanted) or not len(here):
                            continue
                        # An item's own passages are neighbours; the closest one counts.
                        asked, firsts = np.unique(owners[wanted], return_index=True)
                        near = np.maximum.reduceat(here @ vectors[wanted].T, firsts, axis=1)
                        at = -1
                        for p, v in zip(*(x.tolist() for x in np.nonzero(near >= CLOSE))):
                            item, place = known[asked[v]], start + p * step
                            size = len(item.words)
                            if p != at:
                                at, there = p, set(words[max(0, place - longest):place + length + longest])
                            # No more words can be in order than occur at all.
                            if sum(map(there.__contains__, item.words)) < HALF * size:
                                continue
                            region = words[max(0, place - size):place + length + size]
                            overlap = item.overlap(region)
                            if overlap < HALF or best.get(item.item_id, (0, 0)) >= (overlap, near[p, v]):
                                continue
                            answer = bool(item.answer) and b" " + item.answer + b" " in b" " + b" ".join(region) + b" "
                            if overlap >= MOST or answer:
                                best[item.item_id] = (overlap, float(near[p, v]), answer)
                rows += [(doc_id, item, *found) for item, found in best.items()]
            yield pd.DataFrame(rows, columns=["id", "item", "overlap", "cosine", "answer_found"]).astype({"id": "Int64"})

    return search


def leaks_in_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(documents(spark, root), benchmark(spark, root))


def without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that contain no benchmark item.

    Rows are judged by id and text: repeated rows go or stay together, rows
    without an id can go too, and an id given to several texts loses only those
    that contain an item. Null and empty texts stay.
    """
    keyed = docs.withColumn("row_key", row_key())
    leaking = find_leaks(keyed, benchmark(spark, root), id_col="row_key").select("row_key").distinct()
    return keyed.join(leaking, "row_key", "left_anti").select(*docs.columns)
