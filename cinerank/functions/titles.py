"""Title expressions: release year, year-less title, prefix and match text.

Titles carry their release year as ``(yyyy)``.  All helpers are built-in
Spark expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year: '(' + exactly four ASCII digits + ')'.
YEAR_PATTERN = r"\(([0-9]{4})\)"
# A release year with the whitespace in front of it, as removed from titles.
YEAR_WITH_SPACE_PATTERN = r"\s*\([0-9]{4}\)"
# Text before the last release year that has at least one character before it.
PREFIX_PATTERN = r"(?s)^(.+)\([0-9]{4}\)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim leading and trailing whitespace (not only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def release_year(title="title") -> Column:
    """First ``(dddd)`` of the title as an int; null when there is none."""
    digits = F.regexp_extract(_col(title), YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def strip_year(title="title") -> Column:
    """The title with every ``(dddd)`` and the whitespace before it removed, trimmed."""
    return trim_ws(F.regexp_replace(_col(title), YEAR_WITH_SPACE_PATTERN, ""))


def title_prefix(title="title") -> Column:
    """Text before the last ``(dddd)`` preceded by at least one character, trimmed."""
    t = _col(title)
    return F.when(t.rlike(PREFIX_PATTERN), trim_ws(F.regexp_extract(t, PREFIX_PATTERN, 1)))


def clean_text(text="title") -> Column:
    """Matching text: commas and line breaks removed, trimmed, lower-cased (Unicode)."""
    return F.lower(trim_ws(F.regexp_replace(_col(text), r"[,\n\r]", "")))


def case_insensitive(pattern: str) -> str:
    """The pattern with Unicode-aware case-insensitive matching switched on.

    The pattern itself is not altered, so escapes such as ``\\D`` keep their
    meaning.
    """
    return "(?iu)" + pattern


def valid_pattern(pattern) -> Column:
    """True when ``pattern`` compiles as a Java regular expression.

    Compilation runs inside the JVM through ``try_reflect``, which yields null
    instead of failing the task on a syntax error.
    """
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                           F.lit("compile"), _col(pattern)).isNotNull()
