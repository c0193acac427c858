"""Rule-based rewards for math completions, as JVM column expressions.

Labels come from the last line of a worked solution (``#### 72``); answers are
read from the first ``\\boxed{...}`` of a completion. Matching is exact text
equality: nothing is trimmed or parsed, so `` 72 `` and ``72.0`` do not match
``72``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alignkit.functions.text import PY_SPACE, unicode_strip

# First '####', optional Unicode white space, then an optional '-' and a run of
# Unicode digits. The digit run stops at the first non-digit, so '#### 1,250'
# gives '1' and '#### 7.5' gives '7'.
GROUND_TRUTH_PATTERN = rf"(?U)####{PY_SPACE}*(-?\d+)"

# First '\boxed{' closed by '}' before any line feed; nested braces are cut.
BOXED_PATTERN = r"\\boxed\{([^}\n]*)\}"


def ground_truth(answer: Column) -> Column:
    """The label of a worked answer as text, or null when there is none."""
    return F.nullif(F.regexp_extract(answer, GROUND_TRUTH_PATTERN, 1), F.lit(""))


def written_result(answer: Column) -> Column:
    """Everything a worked answer's first '####' line says after the mark, uncut; null without a mark."""
    return F.when(F.contains(answer, F.lit("####")), F.regexp_extract(answer, r"####([^\n]*)", 1))


def plain_number(text: Column) -> Column:
    """A decimal number in its shortest form, or null when the text isn't one.

    Outer white space and thousands commas are dropped. Equal numbers give equal
    text however many digits they have, so they compare without rounding.
    """
    bare = F.replace(unicode_strip(text), F.lit(","))
    pattern = r"\A(-?)([0-9]+)(?:\.([0-9]+))?\z"
    whole = F.ltrim(F.regexp_extract(bare, pattern, 2), F.lit("0"))
    part = F.rtrim(F.regexp_extract(bare, pattern, 3), F.lit("0"))
    size = F.concat(F.when(whole == "", "0").otherwise(whole), F.when(part == "", "").otherwise(F.concat(F.lit("."), part)))
    number = F.when(size == "0", size).otherwise(F.concat(F.regexp_extract(bare, pattern, 1), size))
    return F.when(F.regexp_like(bare, F.lit(pattern)), number)


def boxed(text: Column) -> Column:
    """Text of the first closed box, the empty string when none; null for null text."""
    return F.regexp_extract(text, BOXED_PATTERN, 1)


def all_boxes(text: Column) -> Column:
    """Every closed box in order (same closing rule as :func:`boxed`)."""
    return F.regexp_extract_all(text, F.lit(BOXED_PATTERN), 1)


def boxed_reward(boxed_text: Column, label: Column) -> Column:
    """1.0 when the boxed text equals the label exactly, else 0.0; never null."""
    return F.when(label.isNotNull() & boxed_text.isNotNull() & (boxed_text == label), F.lit(1.0)).otherwise(
        F.lit(0.0)
    )


def exact_match_reward(completion: Column, label: Column) -> Column:
    """The boxed exact-match reward of a completion against its label."""
    return boxed_reward(boxed(completion), label)
