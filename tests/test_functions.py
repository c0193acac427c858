"""Column functions: edge cases and agreement with Python's own string semantics."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alignkit.functions import (
    PLAIN_TEMPLATE,
    boxed,
    boxed_reward,
    build_prompt,
    ellipsize,
    ground_truth,
    render_chat,
    unicode_strip,
)
from alignkit.functions.messages import completion_text, first_content, wrap_completion
from alignkit.sources.tables import MESSAGES

PY_LABEL = re.compile(r"####\s*(-?\d+)")


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "answer, label",
    [
        ("#### 72", "72"), ("####72", "72"), ("#### -5", "-5"), ("#### 007", "007"), ("#### 1,234", "1"),
        ("#### 3.5", "3"), ("####\n 8", "8"), ("####\u00a04", "4"), ("#### \u0663", "\u0663"),
        ("#### 1 #### 2", "1"), ("#### x #### 2", "2"), ("#### $5", None), ("none", None), (None, None),
    ],
)
def test_ground_truth(spark, answer, label):
    assert one(spark, ground_truth, answer) == label


@pytest.mark.parametrize(
    "response, label, extracted, reward",
    [
        ("\\boxed{72}", "72", "72", 1.0),
        ("\\boxed{ 72 }", "72", " 72 ", 0.0),
        ("x \\boxed{1} \\boxed{72}", "72", "1", 0.0),
        ("\\boxed{\\frac{1}{2}}", "\\frac{1}{2}", "\\frac{1", 0.0),
        ("\\boxed{7\n2} \\boxed{5}", "5", "5", 1.0),
        ("\\boxed{7\r2}", "72", "7\r2", 0.0),
        ("\\boxed{72", "72", "", 0.0),
        ("none", None, "", 0.0),
        ("none", "", "", 1.0),
        (None, "72", None, 0.0),
    ],
)
def test_boxed_and_reward(spark, response, label, extracted, reward):
    df = spark.createDataFrame([(response, label)], "r string, g string")
    row = df.select(boxed(F.col("r")).alias("b"), boxed_reward(boxed(F.col("r")), F.col("g")).alias("w")).first()
    assert row["b"] == extracted
    assert row["w"] == reward


def test_text_helpers(spark):
    assert one(spark, lambda c: ellipsize(c, 80), "hi") == "hi..."
    emoji = "\U0001f600" * 90
    assert one(spark, lambda c: ellipsize(c, 80), emoji) == "\U0001f600" * 80 + "..."
    assert one(spark, unicode_strip, "\u00a0\x1c a b \t\r\n\u3000") == "a b"
    assert one(spark, unicode_strip, None) is None


def test_prompts_and_template(spark):
    df = spark.createDataFrame([("Q", ""), ("Q", "S"), ("Q", None), ("Q", "  ")], "q string, s string")
    got = [r["p"] for r in df.select(build_prompt(F.col("q"), F.col("s")).alias("p")).collect()]
    assert [[m.role for m in p] for p in got] == [["user"], ["system", "user"], ["user"], ["system", "user"]]
    rows = [
        ([("system", "S"), ("user", "Q")], "System: S\nUser: Q\n"),
        ([("user", "Q"), ("assistant", "A"), ("user", "R")], "User: Q\nAssistant: A <|endoftext|>User: R\n"),
        ([("tool", "T")], ""),
        ([("user", None)], "User: \n"),
    ]
    df = spark.createDataFrame([(m,) for m, _ in rows], f"m {MESSAGES.simpleString()}")
    texts = [r["t"] for r in df.select(render_chat(F.col("m"), PLAIN_TEMPLATE).alias("t")).collect()]
    assert texts == [want for _, want in rows]
    cued = df.select(render_chat(F.col("m"), PLAIN_TEMPLATE, cue="Assistant:", add_cue=True).alias("t")).first()["t"]
    assert cued == "System: S\nUser: Q\nAssistant:"


def test_first_content_and_wrap(spark):
    msgs = [(" User", "a"), ("assistant", "b"), ("ASSISTANT", "c")]
    df = spark.createDataFrame([(msgs,), (None,), ([],)], f"m {MESSAGES.simpleString()}")
    rows = df.select(
        first_content(F.col("m"), "user").alias("u"),
        first_content(F.col("m"), "assistant").alias("a"),
        first_content(F.col("m"), "user", loose=False).alias("exact"),
    ).collect()
    assert (rows[0]["u"], rows[0]["a"], rows[0]["exact"]) == ("a", "b", None)
    assert rows[1]["u"] is None and rows[2]["a"] is None
    back = spark.createDataFrame([("x",), (None,)], "c string").select(
        completion_text(wrap_completion(F.col("c"))).alias("r")
    )
    assert [r["r"] for r in back.collect()] == ["x", None]


# Made-up text for the property checks: digits, markers, braces and white space of many kinds.
TEXT = st.text(
    alphabet=st.sampled_from(list("#### 0123456789-.,x{}\\boxed\n\r\t\u00a0\u2003\x1c\u0663")), max_size=40
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=20))
def test_properties_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(
        "x", ground_truth(F.col("x")).alias("g"), boxed(F.col("x")).alias("b"), unicode_strip(F.col("x")).alias("s")
    ).collect()
    for r in rows:
        m = PY_LABEL.search(r["x"])
        assert r["g"] == (m.group(1) if m else None)
        assert r["s"] == r["x"].strip()
        # The first box that closes before a line feed.
        box = re.search(r"\\boxed\{([^}\n]*)\}", r["x"])
        assert r["b"] == (box.group(1) if box else "")


# Made-up text: letters, digits, emoji and white space of many kinds.
FREE_TEXT = st.text(
    alphabet=st.sampled_from(list("aZéß日\U0001f600 \t\n\r  　\x1c\x1f.")), max_size=120
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(FREE_TEXT, min_size=1, max_size=20))
def test_ellipsize_and_normalize_match_python(spark, values):
    from alignkit.functions.text import normalize_text

    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select("x", ellipsize(F.col("x"), 80).alias("e"), normalize_text(F.col("x")).alias("n")).collect()
    for r in rows:
        assert r["e"] == r["x"][:80] + "..."
        assert r["n"] == " ".join(r["x"].split()).lower()
