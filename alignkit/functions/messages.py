"""Column functions over message lists (``array<struct<role, content>>``).

All of them run as JVM higher-order functions, so they stay inside Spark's
generated code and never ship rows to Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from alignkit.functions.text import unicode_strip

KNOWN_ROLES = ("system", "user", "assistant")

# Plain chat template: per-role prefix and suffix, joined with no separator.
PLAIN_TEMPLATE = {
    "system": ("System: ", "\n"),
    "user": ("User: ", "\n"),
    "assistant": ("Assistant: ", " <|endoftext|>"),
}


def message(role: Column | str, content: Column | str) -> Column:
    """One message struct ``(role, content)`` from columns or literal text."""
    role_col = F.lit(role) if isinstance(role, str) else role
    content_col = F.lit(content) if isinstance(content, str) else content
    return F.struct(role_col.cast("string").alias("role"), content_col.cast("string").alias("content"))


def norm_role(role: Column) -> Column:
    """Role compared loosely: stripped of Unicode white space and lower-cased."""
    return F.lower(unicode_strip(role))


def first_content(messages: Column, role: str, loose: bool = True) -> Column:
    """Content of the first message with the role; null when none or null list.

    ``loose`` compares roles after trim and lower-case; otherwise exactly.
    """
    if loose:
        matches = F.filter(messages, lambda m: norm_role(m["role"]) == F.lit(role))
    else:
        matches = F.filter(messages, lambda m: m["role"] == F.lit(role))
    return F.try_element_at(matches, F.lit(1))["content"]


def last_message(messages: Column) -> Column:
    """The last message of the list, or null for a null or empty list."""
    return F.try_element_at(messages, F.lit(-1))


def build_prompt(user: Column, system: Column | None = None) -> Column:
    """``[system, user]``, or ``[user]`` when the system text is null or empty."""
    user_msg = message("user", user)
    if system is None:
        return F.array(user_msg)
    return F.when(F.coalesce(F.length(system), F.lit(0)) > 0, F.array(message("system", system), user_msg)).otherwise(
        F.array(user_msg)
    )


def wrap_completion(text: Column) -> Column:
    """A one-message assistant list holding the text (null stays inside)."""
    return F.array(message("assistant", text))


def completion_text(completion_messages: Column) -> Column:
    """Read a completion back: content of the first message."""
    return F.try_element_at(completion_messages, F.lit(1))["content"]


def render_chat(
    messages: Column,
    template: Mapping[str, tuple[str, str]] = PLAIN_TEMPLATE,
    cue: str = "",
    add_cue: bool = False,
    loose_roles: bool = False,
) -> Column:
    """Render messages as text: prefix(role) + content + suffix(role), no separator.

    A role missing from the template renders as empty; null content renders as
    empty. The cue is appended once when ``add_cue`` is true.
    """

    def piece(m: Column) -> Column:
        role = norm_role(m["role"]) if loose_roles else m["role"]
        content = F.coalesce(m["content"], F.lit(""))
        expr = None
        for name, (prefix, suffix) in template.items():
            branch = F.concat(F.lit(prefix), content, F.lit(suffix))
            expr = F.when(role == F.lit(name), branch) if expr is None else expr.when(role == F.lit(name), branch)
        return F.lit("") if expr is None else expr.otherwise(F.lit(""))

    text = F.array_join(F.transform(messages, piece), "")
    if add_cue and cue:
        text = F.concat(text, F.lit(cue))
    return text


def normalize_roles(messages: Column) -> Column:
    """Messages with roles trimmed and lower-cased; content unchanged."""
    return F.transform(messages, lambda m: message(norm_role(m["role"]), m["content"]))


def has_role(messages: Column, role: str) -> Column:
    """True when some message has the role (compared loosely)."""
    return F.exists(messages, lambda m: norm_role(m["role"]) == F.lit(role))
