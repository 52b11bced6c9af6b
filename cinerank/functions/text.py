"""Delimited-text expressions: splitting raw CSV lines and rendering rows.

Delivered CSV files arrive as one row per physical line.  Splitting them with
regular expressions keeps the parse in the JVM (no Python per line) and gives
exact control over what counts as a well-formed line:

* fields are separated by commas outside double quotes;
* inside quotes, ``""`` stands for one quote; the quotes themselves are removed;
* a line with an unclosed quote is malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: runs of characters other than comma and quote, or quoted
# segments in which a doubled quote stands for one quote.  Possessive
# quantifiers keep matching linear on long or broken lines.
FIELD = r'(?:[^,"]++|"(?:[^"]++|"")*+")*+'
# A quoted segment, whose content is group 1.
QUOTED_SEGMENT = r'"((?:[^"]++|"")*+)"'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_body(line="line") -> Column:
    """The line without one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(_col(line), r"^\x{FEFF}|\r\z", "")


def is_blank(text) -> Column:
    """Empty or only whitespace (Unicode white space included)."""
    return _col(text).rlike(r"(?U)^\s*\z")


def fields_pattern(count: int) -> str:
    """A pattern that matches a whole line of exactly ``count`` fields."""
    return "^" + ",".join(f"({FIELD})" for _ in range(count)) + r"\z"


def unquote(raw) -> Column:
    """Remove field quotes; a doubled quote inside quotes becomes one quote."""
    return F.replace(F.regexp_replace(_col(raw), QUOTED_SEGMENT, "$1"), F.lit('""'), F.lit('"'))


def is_id(text) -> Column:
    """One or more ASCII digits whose value fits a bigint."""
    t = _col(text)
    return t.rlike(r"^[0-9]+\z") & t.try_cast("bigint").isNotNull()


def is_star_rating(text) -> Column:
    """A plain decimal (digits, optional '.' and digits) from 0.5 to 5.0."""
    t = _col(text)
    value = t.try_cast("double")
    return t.rlike(r"^[0-9]+(\.[0-9]+)?\z") & value.between(0.5, 5.0)


def quote_if_needed(value, sep: str = ";") -> Column:
    """CSV-quote a field that holds the separator, a quote or a line break.

    A null is rendered as an empty field so that it never shifts later fields.
    """
    v = _col(value).cast("string")
    special = "[" + sep.replace("\\", "\\\\").replace("]", "\\]") + '"\n\r]'
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(v.rlike(special), quoted).otherwise(v)


def lossless_field(value, sep: str = ",") -> Column:
    """Like ``quote_if_needed``, but edge spaces and empty strings are quoted too.

    A reader can then tell null (nothing) from an empty string (``""``).
    """
    v = _col(value).cast("string")
    bare = v.rlike(r"^\s|\s\z|^\z") & ~v.contains(sep) & ~v.rlike('["\n\r]')
    return F.when(bare, F.concat(F.lit('"'), v, F.lit('"'))).otherwise(quote_if_needed(v, sep))


def delimited_line(values: Sequence, sep: str = ";", quote: bool = True) -> Column:
    """Render values as one delimited line; nulls become empty fields."""
    parts = [quote_if_needed(v, sep) if quote else F.coalesce(_col(v).cast("string"), F.lit(""))
             for v in values]
    return F.concat_ws(sep, *parts)


def decimal_text(units, digits: int) -> Column:
    """Shortest decimal text of ``units / 10^digits`` (at least one fraction digit).

    ``units`` is an exact integer count of the smallest unit, so the text is
    exact: 31250 with 4 digits gives '3.125', 40000 gives '4.0'.
    """
    u = _col(units).cast("long")
    scale = 10 ** digits
    whole = F.floor(u / F.lit(scale)).cast("long").cast("string")
    frac = F.regexp_replace(F.lpad(F.pmod(u, F.lit(scale)).cast("string"), digits, "0"), "0+$", "")
    return F.when(u.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac)))
