"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

Paragraphs are neighbouring lines with words, read line by line and across line
ends, as notices are often wrapped. A logistic regression on hashed words and word pairs tells
the licence family of a paragraph, or that it is none. It is trained on variants
of the notice templates below and on a bounded sample of the corpus's own
paragraphs as counter-examples. A part of both is held out to set the probability
under which a prediction counts as unknown. A notice is reported when it also
holds most words of one of its family's templates in order.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from difflib import SequenceMatcher
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.llm.tables import documents
from alignkit.session import ship_package

# Short notices by licence family.
TEMPLATES = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Distributed under the Apache 2.0 license"],
    "BSD": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GPL v3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3", "Licensed under the LGPL v3"],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3", "Licensed under the AGPL v3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Licensed under the Mozilla Public License, version 2.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 License"],
    "CC0": ["Licensed under CC0 1.0", "Dedicated to the public domain under CC0 1.0 Universal"],
}
FAMILIES = [None, *TEMPLATES]
FEATURES = 1 << 15
# Paragraphs of the corpus used as counter-examples, and the documents they are drawn from.
SAMPLE_PARAGRAPHS, SAMPLE_DOCS, VARIANTS, EPOCHS = 3_000, 500, 60, 4
# Least share of a template's words found in order.
CONFIRMED = 0.8
# Words judged together: long paragraphs are read in overlapping parts.
SPAN = 48
# Words judged together across line ends: a notice of up to three quarters of a length lies whole in one of them.
WRAPPED = (12, 24, 48)
# Most words between parts of one notice.
GAP = 2
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Words with A-Z lower-cased and without ASCII punctuation marks."""
    return text.encode().translate(_LOWER, b".,;:!?\"'()[]*#").split()


class Features(dict):
    """Feature column of each word; remembers the words it has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = column = crc32(word) % FEATURES
        return column

    def of(self, words: list[bytes]) -> np.ndarray:
        """Two features a word: itself, and with the word before it."""
        single = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        pairs = (single * 31 + np.concatenate([[7], single[:-1]])[:len(single)] * 17 + 5) % FEATURES
        return np.stack([single, pairs], axis=1)


def probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Class probabilities of one text from its features."""
    logits = weights[features.ravel()].sum(axis=0) / np.sqrt(features.size)
    logits = np.exp(logits - logits.max())
    return logits / logits.sum()


def train(paragraphs: list[str], seed: int = 9) -> tuple[np.ndarray, float]:
    """Weights of the classifier, and the least probability at which a family counts."""
    pick, features = random.Random(seed), Features()
    spans = [w[i:i + SPAN] for w in map(words_of, paragraphs) for i in range(0, len(w), SPAN)]
    spans = pick.sample(spans, min(SAMPLE_PARAGRAPHS, len(spans)))
    other = [w for w in spans if template_match(w, None)[1] < 0.5]
    examples = [(w, 0) for w in other]
    for label, family in enumerate(FAMILIES[1:], 1):
        for template in TEMPLATES[family]:
            whole = words_of(template)
            for _ in range(VARIANTS):
                kept = [w for w in whole if pick.random() > 0.05] or whole
                around = pick.choice(other)[:pick.choice((0, 0, 4, 12))] if other else []
                examples.append(([*around, *kept] if pick.random() < 0.5 else [*kept, *around], label))
    pick.shuffle(examples)
    data = [(features.of(words), label) for words, label in examples]
    held, used = data[:len(data) // 4], data[len(data) // 4:]
    weights = np.zeros((FEATURES, len(FAMILIES)), np.float32)
    for epoch in range(EPOCHS):
        for x, label in used:
            slope = probabilities(weights, x)
            slope[label] -= 1
            np.subtract.at(weights, x.ravel(), (2.0 / (1 + epoch)) * slope / np.sqrt(x.size))
    clean = [float(probabilities(weights, x)[1:].max()) for x, label in held if label == 0]
    # Parts of wrapped notices may be among the counter-examples; likely families are compared with templates all the same.
    return weights, min(0.5, max(0.3, float(np.quantile(clean, 0.999)) if clean else 0.3))


def template_match(words: list[bytes], family: str | None) -> tuple[str | None, float]:
    """The closest template (of any family if None) and the share of its words found in order."""
    best: tuple[str | None, float] = (None, 0.0)
    for templates in [TEMPLATES[family]] if family else TEMPLATES.values():
        for template in templates:
            wanted = words_of(template)
            if len(set(wanted) & set(words)) < len(set(wanted)) / 2:
                continue
            blocks = SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks()
            best = max(best, (template, sum(b.size for b in blocks) / len(wanted)), key=lambda x: x[1])
    return best


def notice_place(words: list[bytes], template: str) -> tuple[int, int, float]:
    """Where the notice close to a template starts and ends, and the share of the template's words there.

    It is the longest common run with others close by; words scattered around it do not count.
    """
    wanted = words_of(template)
    blocks = SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks()[:-1]
    low = high = max(range(len(blocks)), key=lambda i: blocks[i].size)
    while low and blocks[low].b - blocks[low - 1].b - blocks[low - 1].size <= GAP:
        low -= 1
    while high + 1 < len(blocks) and blocks[high + 1].b - blocks[high].b - blocks[high].size <= GAP:
        high += 1
    return blocks[low].b, blocks[high].b + blocks[high].size, sum(x.size for x in blocks[low:high + 1]) / len(wanted)


def spans_of(lines: list[list[bytes]]) -> np.ndarray:
    """Starts and ends, in words of the text, of the parts judged: of every line, and across line ends."""
    sizes = np.array([len(w) for w in lines])
    starts = np.cumsum([0, *sizes])
    spans = [(starts[n] + i, starts[n] + min(i + SPAN, len(w)))
             for n, w in enumerate(lines) for i in range(0, max(1, len(w) - SPAN // 2), SPAN // 2) if w]
    if not spans:
        return np.zeros((0, 2), np.int64)
    line_of = np.repeat(np.arange(len(lines)), sizes)
    # Paragraphs end before lines without words.
    ends = np.append(starts[:-1][sizes == 0], starts[-1])
    result = [np.array(spans)]
    for length in WRAPPED:
        at = np.union1d(np.arange(0, starts[-1], length // 4), starts[:-1][sizes > 0])
        to = np.minimum(at + length, ends[np.searchsorted(ends, at, "right")])
        wrapped = line_of[at] != line_of[to - 1]
        result.append(np.column_stack([at, to])[wrapped])
    return np.concatenate(result)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices, one row each: ``id_col, line, family, probability, template, similarity``.

    ``line`` counts from 0 and is the notice's first. Null and empty texts have no notices, a document with
    several has several rows, repeated rows are reported as often as they occur,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    share = min(1.0, 3 * SAMPLE_DOCS / max(1, texts.count()))
    sample = texts.select("text").sample(share, seed=4).limit(SAMPLE_DOCS).collect()
    model = spark.sparkContext.broadcast(train([line for r in sample for line in r["text"].split("\n")]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (weights, least), features = model.value, Features()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].astype("object"), batch["text"]):
                lines = [words_of(line) for line in text.split("\n")]
                at = spans_of(lines)
                if not len(at):
                    continue
                # Sums over any run of words are differences of running sums.
                starts = np.cumsum([0, *map(len, lines)])
                words = [w for line in lines for w in line]
                sums = np.zeros((len(words) + 1, weights.shape[1]), np.float32)
                np.cumsum(weights[features.of(words)].sum(axis=1), axis=0, out=sums[1:])
                logits = (sums[at[:, 1]] - sums[at[:, 0]]) / np.sqrt(2 * (at[:, 1] - at[:, 0]))[:, None]
                chance = np.exp(logits - logits.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                label = chance[:, 1:].argmax(axis=1) + 1
                notices = []
                for k in np.flatnonzero(chance[np.arange(len(label)), label] >= least).tolist():
                    (a, b), family = at[k].tolist(), FAMILIES[label[k]]
                    template, similarity = template_match(words[a:b], family)
                    if similarity < CONFIRMED:
                        continue
                    first, last, similarity = notice_place(words[a:b], template)
                    if similarity >= CONFIRMED:
                        notices.append((similarity, float(chance[k, label[k]]), a + first, a + last, family, template))
                # Parts overlap: of what they show of one notice, the closest match counts.
                found: dict[tuple[int, str], tuple] = {}
                taken: list[tuple[int, int, str]] = []
                for similarity, probability, first, last, family, template in sorted(notices, key=lambda x: (-x[0], -x[1], x[2])):
                    line = int(np.searchsorted(starts, first, "right")) - 1
                    if (line, family) not in found and not any(f == family and first < e and s < last for s, e, f in taken):
                        found[line, family] = (probability, template, similarity)
                        taken.append((first, last, family))
                rows += [(doc_id, n, family, *rest) for (n, family), rest in found.items()]
            yield pd.DataFrame(rows, columns=["id", "line", "family", "probability", "template", "similarity"]).astype({"id": "Int64"})

    return texts.mapInPandas(
        search, "id long, line long, family string, probability double, template string, similarity double"
    ).withColumnRenamed("id", id_col)


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(documents(spark, root))
