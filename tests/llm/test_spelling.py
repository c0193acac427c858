"""Spelling variants against all pairs of words compared one by one."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from alignkit.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """Every text one edit away from a word."""
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts} | {word[:i] + c + word[i:] for i in cuts for c in letters}
            | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in letters}) - {word}


def plain_forms(texts: list[str | None]) -> dict[str, tuple]:
    runs = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            runs["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    n = {word: count for word, count in runs.items() if len(word) >= 5 and count >= 3}
    letters = "".join({c for word in n for c in word})
    near = {word: edits(word, letters if len(word) < 100 else "x") & n.keys() for word in n}
    forms = {word: min(near[word], key=lambda w: (-n[w], w), default=None) for word in n}
    forms = {word: form if form and n[form] >= 2 * n[word] else None for word, form in forms.items()}

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n[w], len(near[w]), n[forms[w]] if forms[w] else None) for w in n}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = np.random.default_rng(4)
    words = ["".join(draw.choice(list("abcdeé"), draw.integers(4, 8))) for _ in range(700)]
    words += ["common" + "".join(draw.choice(list("abcdefgh"), 3)) for _ in range(300)] + ["x" * 3_000, "x" * 3_001]
    # A chain of words, each twice as common as the one before and one letter longer.
    chain = ["chain" + "n" * i for i in range(7)]
    texts = [" ".join([w] * int(draw.integers(1, 30))) for w in words] + [" ".join([w] * 3 * 2**i) for i, w in enumerate(chain)]
    return [*texts, None, "", "ÉÀÉÀÉ éàéàé " * 3, "Mixed-CASE mixed_case9mixed " * 4]


@pytest.mark.parametrize("block", [spelling.BLOCK, 150])
def test_forms_match_all_pairs(spark, texts, block):
    docs = spark.createDataFrame([(None, t, 1) for t in texts], "doc_id long, text string, n long").repartition(4)
    got = spelling.group_spellings(docs, block=block).collect()
    want = plain_forms(texts)
    assert len(got) == len(want) and {row["word"]: row[1:] for row in got} == want
    assert want["chain" + "n" * 0][1] == "chain" + "n" * 6


def test_every_pair_is_found_once(spark, texts):
    words = sorted({t.split()[0] for t in texts if t})
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    want = Counter()
    for a, b in combinations(words, 2):
        if abs(len(a) - len(b)) < 2 and spelling.one_edit(*sorted((a, b), key=len)):
            want.update([(a, b), (b, a)])
    for block in (spelling.BLOCK, 90):
        assert Counter((r["word"], r["near"]) for r in spelling.near_words(table, block).collect()) == want


def test_tables_without_words(spark):
    for rows in ([], [(1, None), (2, "")]):
        assert spelling.group_spellings(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
