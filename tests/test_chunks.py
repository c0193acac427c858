"""Rows are handed to tokenizers and models in chunks of bounded size."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from alignkit.operators import inference


class Encoding:
    def __init__(self, text: str):
        self.ids = [ord(c) for c in text]


class Careful:
    """A tokenizer and model that refuses more than a chunk at once."""

    def encode_batch(self, texts):
        assert len(texts) == 1 or sum(map(len, texts)) <= inference.CHUNK
        return [Encoding(text) for text in texts]

    def score(self, sequences, starts):
        return [[float(i) for i in ids[start:]] for ids, start in zip(sequences, starts)]


def test_chunks_cover_all_rows_in_order():
    sizes = [3, 4, 0, 9, 20, 1, 1]
    assert [(s.start, s.stop) for s in inference.chunks(sizes, 10)] == [(0, 3), (3, 4), (4, 5), (5, 7)]
    assert list(inference.chunks([])) == []


def test_long_texts_are_tokenized_and_scored_in_chunks(spark):
    texts = spark.range(0, 40, 1, 1).select("id", F.when(F.col("id") != 7, F.repeat(F.char(F.col("id") + 65), 20_000)).alias("text"))
    tokens = inference.tokenize(texts, "text", Careful, "ids")
    got = inference.score_tokens(tokens, "ids", 1, {"logp": Careful}).select(
        "id", "n_tokens", F.array_size("logp").alias("n"), F.array_distinct("logp").alias("values")).collect()
    assert sorted(tuple(r) for r in got if r["id"] != 7) == [(i, 20_000, 19_999, [65.0 + i]) for i in range(40) if i != 7]
    assert [(r["n_tokens"], r["n"]) for r in got if r["id"] == 7] == [(None, 0)]


class Threads:
    """A tokenizer whose one id tells whether threads are off."""

    def encode_batch(self, texts):
        encodings = [Encoding("") for _ in texts]
        for encoding in encodings:
            encoding.ids = [int(os.environ.get("TOKENIZERS_PARALLELISM") == "false")]
        return encodings


def test_tokenizers_keep_to_the_core_of_their_task(spark):
    texts = spark.range(3).select(F.col("id").cast("string").alias("text"))
    assert [r["ids"] for r in inference.tokenize(texts, "text", Threads, "ids").collect()] == [[1]] * 3
