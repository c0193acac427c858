"""String column functions that keep Python's string semantics on the JVM.

Java's ``\\s`` differs from Python's: with ``(?U)`` it covers Unicode white
space, but not the file, group, record and unit separators U+001C..U+001F,
which Python's ``str.strip`` and ``str.isspace`` treat as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white space: Unicode white space plus U+001C..U+001F.
PY_SPACE = r"[\s\x1c-\x1f]"
STRIP_PATTERN = rf"(?U)\A{PY_SPACE}+|{PY_SPACE}+\z"
SPACE_RUN_PATTERN = rf"(?U){PY_SPACE}+"


def unicode_strip(text: Column) -> Column:
    """``str.strip()``: drop leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(text, STRIP_PATTERN, "")


def ellipsize(text: Column, n: int = 80) -> Column:
    """The first ``n`` code points followed by ``...``, even when nothing was cut."""
    return F.concat(F.substring(text, 1, n), F.lit("..."))


def normalize_text(text: Column) -> Column:
    """Trim, collapse every white-space run to one space, lower-case (Unicode)."""
    return F.lower(F.regexp_replace(unicode_strip(text), SPACE_RUN_PATTERN, " "))


def code_points(text: Column) -> Column:
    """Length in Unicode code points; null counts as 0."""
    return F.coalesce(F.char_length(text), F.lit(0))


def contains_text(text: Column, needle: str) -> Column:
    """Case-sensitive substring test; false for null text."""
    return F.coalesce(F.instr(text, needle) > 0, F.lit(False))
