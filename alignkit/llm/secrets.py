"""Secret scanning: known credential forms, and strings of high sliding-window entropy.

Runs on Spark's own functions only. Matches have no positions in Spark SQL, but
the text between them does: ``split`` and ``regexp_extract_all`` with one pattern
give the pieces between matches and the matches, and their lengths add up to
every match's start and end in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.llm.tables import documents

# Kind, pattern, the group whose length counts, and that group's least length.
KNOWN_FORMS = [
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# A quick test that holds wherever a form may match with enough characters.
_HINTS = {
    "assign": r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{12}",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
}
# Unbroken strings that may be keys; those of one of these shapes get the entropy test.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
_CANDIDATE_HINT = "[A-Za-z0-9+/_=-]{16}"
SHAPES = (
    r"^(?=.*[0-9]).{20,}$"  # long, with a digit
    r"|^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]{16,19}$"  # shorter: letters and digits; digits alone are account numbers
    r"|^(?=(?:[A-Z]*+[a-z]++[A-Z]++){3})[A-Za-z]+$"  # letters alone that change case more often than words do
)
# Character class of a candidate and the least entropy (bits) of its best window of 20 characters.
CLASSES = [("^[0-9]+$", 3.1), ("^[0-9a-fA-F]+$", 3.1), ("^[A-Za-z]+$", 3.6), ("^[A-Za-z0-9]+$", 3.7), ("", 3.9)]
# Characters of a long candidate whose windows are looked at together.
_STRETCH = 10_000
# Strings that look random but are no secrets: UUIDs, dates, placeholders, counting runs.
ALLOWED = (
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2}|(?i:example|placeholder|xxxx|changeme)|01234567|12345678|(?i:abcdefgh)"
)


def running_totals(sizes: Column, block: int = 256) -> Column:
    """The sum of an array up to each of its elements.

    Appending copies an array, so sums are kept within blocks of elements, and
    then each block starts from the total before it.
    """

    def totals(numbers: Column, start: Column) -> Column:
        return F.aggregate(numbers, F.array(start), lambda s, n: F.array_append(s, F.element_at(s, -1) + n))

    blocks = F.transform(
        F.sequence(F.lit(1), F.greatest(F.array_size(sizes), F.lit(1)), F.lit(block)), lambda at: F.slice(sizes, at, block)
    )
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, n: s + n))
    return F.flatten(F.zip_with(
        blocks, F.slice(totals(sums, F.lit(0)), 1, F.array_size(sums)), lambda b, start: F.slice(totals(b, start), 2, block)
    ))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often inner functions read it."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def match_spans(
    text: Column, pattern: str, kind: int, keep: Callable[[Column], Column], group: int = 0
) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches whose ``group`` passes ``keep``."""
    whole = F.regexp_extract_all(text, F.lit(pattern), 0)
    hit = F.regexp_extract_all(text, F.lit(pattern), group) if group else whole
    matches = F.zip_with(
        F.zip_with(whole, hit, lambda w, h: F.struct(F.length(w).alias("size"), h.alias("hit"))),
        F.slice(F.split(text, pattern, -1), 1, F.array_size(whole)),
        lambda m, gap: F.struct((F.length(gap) + m["size"]).alias("step"), m["size"].alias("size"), m["hit"].alias("hit")),
    )
    placed = bound(matches, lambda found: F.zip_with(
        found, bound(F.transform(found, lambda m: m["step"]), running_totals),
        lambda m, end: F.struct(m["hit"].alias("hit"), (end - m["size"]).alias("start"), end.alias("end")),
    ))
    return F.transform(
        F.filter(placed, lambda m: keep(m["hit"])),
        lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")),
    )


def window_entropy(string: Column, width: Column) -> Column:
    """The highest Shannon entropy (bits) of any ``width`` characters in a row of an ASCII string.

    The entropy of counts c is log2(width) - sum(c log2 c) / width. The counts
    are kept while the window slides: each character that enters or leaves
    changes one count and that count's term of the sum. ``width`` is at most
    the string's length, and under 70.
    """

    def term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def moves(chars: Column) -> Column:
        """Each character's entry, then the exit of the one ``width`` places back, after which the window may be full."""
        return F.flatten(F.transform(chars, lambda char, i: F.array(
            F.struct((F.ascii(char) + 1).alias("at"), F.lit(1).alias("by"), F.lit(False).alias("full")),
            F.struct((F.ascii(F.get(chars, i - width)) + 1).alias("at"), F.lit(-1).alias("by"), (i >= width - 1).alias("full")),
        )))

    def move(s: Column, m: Column) -> Column:
        # Counts are the characters from "0" on, one for each ASCII code.
        code = F.ascii(F.substring(s["counts"], m["at"], F.lit(1)))
        change = term(code - 48 + m["by"]) - term(code - 48)
        return F.struct(
            F.coalesce(F.overlay(s["counts"], F.char(code + m["by"]), m["at"], F.lit(1)), s["counts"]).alias("counts"),
            (s["now"] + F.coalesce(change, F.lit(0.0))).alias("now"), m["full"].alias("full"),
            F.least(s["low"], F.when(s["full"], s["now"])).alias("low"),
        )

    def lowest(part: Column) -> Column:
        start = F.struct(
            F.lit("0" * 128).alias("counts"), F.lit(0.0).alias("now"), F.lit(False).alias("full"),
            F.lit(None).cast("double").alias("low"),
        )
        return F.aggregate(bound(F.split(part, ""), moves), start, move, lambda s: F.least(s["low"], s["now"]))

    starts = F.sequence(F.lit(1), F.length(string) - width + 1, F.lit(_STRETCH))
    low = F.array_min(F.transform(starts, lambda at: lowest(F.substring(string, at, width + (_STRETCH - 1)))))
    return F.log2(width) - low / width


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Spans of likely secrets in every text, as ``id_col, spans``.

    ``spans`` is an array of (start, kind, end) ordered by start and then kind:
    0 to 2 for the known forms in their order, 3 for strings whose best window
    of ``window`` characters reaches the entropy of its character class and
    that the allow-list does not name. Strings shorter than the window are one
    window, with a limit lowered in proportion to the most bits it can have. Positions count code points, ends are
    exclusive. Null and empty texts have no spans. One row per input row; other
    columns are ignored. No data leaves its task: there is no shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def random(hit: Column) -> Column:
        least = F.lit(CLASSES[-1][1])
        for characters, bits in reversed(CLASSES[:-1]):
            least = F.when(hit.rlike(characters), F.lit(bits)).otherwise(least)
        width = F.least(F.length(hit), F.lit(window))
        return F.when(
            hit.rlike(SHAPES) & ~hit.rlike(ALLOWED), window_entropy(hit, width) >= least * F.log2(width) / F.log2(F.lit(window))
        ).otherwise(False)

    found = [
        F.when(text.rlike(_HINTS[name]), match_spans(text, pattern, kind, lambda h, n=n: F.length(h) >= n, group))
        .otherwise(none)
        for kind, (name, pattern, group, n) in enumerate(KNOWN_FORMS)
    ]
    found.append(
        F.when(text.rlike(_CANDIDATE_HINT), match_spans(text, CANDIDATE, len(KNOWN_FORMS), random)).otherwise(none)
    )
    return docs.select(F.col(id_col), F.array_sort(F.concat(*found)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in KNOWN_FORMS], F.lit("entropy"))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Likely secrets in every document: counts per known form, a digest of those, and all spans."""
    found = find_secrets(documents(spark, root))

    def count(kind: int) -> Column:
        # A second parameter of the inner function would be the span's place in the array.
        return F.array_size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(KNOWN_FORMS)]
    known = F.filter("spans", lambda s: s["kind"] < len(KNOWN_FORMS))
    return found.select(
        "doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )
