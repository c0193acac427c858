"""Token counts against the tokenizer library itself, on odd and random texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from alignkit.llm import tokens

TEXTS = [
    None, "", " \n\t", "Plain words, plain WORDS!", "it's we'll I'M 12,345.67", "é é ﬁ Ω Σας İstanbul ß", "日本語のテキスト。改行",
    "a b c\u0085d\x1ce", "<|endoftext|>", "x<|startoftext|>y <|endoftext|><|endoftext|>", "<|ENDOFTEXT|> <|endoftext",
    "🙂🙃 ‍👩‍🚀", "a" * 5_000, "ab" * 40_000, " " * 300_000 + "x", "\x00\x01", "=" * 999 + "-_/" * 50,
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_match_the_library(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)] + [(None, "two words", -1)] * 2,
                                 "doc_id long, text string, n_tokens long").repartition(3)
    got = tokens.count_tokens(docs, path).collect()
    texts = dict(enumerate(TEXTS)) | {None: "two words"}
    assert len(got) == len(TEXTS) + 2
    for row in got:
        text = texts[row["doc_id"]] or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert row[1:] == (len(text.encode()), count, count > 2048), text[:50]
    assert tokens.count_tokens(docs.limit(0), path).count() == 0


def test_random_texts_match_the_library(path):
    library, counter, draw = Tokenizer.from_file(path), tokens.WordCounter(path), random.Random(3)
    letters = "abcdeinorstthe  '\n.,;-09éÉüßņ̃́Ωжя中文　 "
    for _ in range(3_000):
        text = "".join(draw.choices(letters, k=draw.randrange(60)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_forgotten_words_are_counted_again(path, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    counter = tokens.WordCounter(path)
    text = "one two three four five six unbelievable seventeen one two three"
    assert counter.count(text) == counter.count(text) == tokens.WordCounter(path).count(text)
    assert len(counter) <= 3
