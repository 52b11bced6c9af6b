"""Row filters and projections over films and film-and-genre rows.

Each helper returns a Column predicate or a filtered DataFrame built from
built-in expressions, so predicates on stored columns reach the Parquet scan
and the rest stay in generated code.  Absent parameters add no predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions import case_insensitive, has_genre, release_year, valid_pattern


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only ``columns``, in the given order."""
    return df.select(*columns)


def title_matches(pattern: str, ignore_case: bool = False, title="title") -> Column:
    """The pattern is found anywhere in the title (unanchored).

    With ``ignore_case`` the match ignores letter case, Unicode-aware; the
    pattern text itself is never altered.
    """
    p = case_insensitive(pattern) if ignore_case else pattern
    return F.regexp_like(_col(title), F.lit(p))


def year_within(lower: int | None, upper: int | None, year="year") -> Column | None:
    """Inclusive optional bounds; a null year fails any given bound."""
    y = _col(year)
    cond = None
    if lower:
        cond = y >= F.lit(int(lower))
    if upper:
        c = y <= F.lit(int(upper))
        cond = c if cond is None else cond & c
    return cond


def genre_in(wanted: Sequence[str], genre="genre") -> Column:
    """The genre equals one of the requested names exactly."""
    return _col(genre).isin(list(dict.fromkeys(wanted)))


def genre_overlap(wanted: Sequence[str], tokens="tokens") -> Column:
    """The film's token list shares at least one name with the request."""
    requested = F.array(*[F.lit(g) for g in dict.fromkeys(wanted)])
    return F.coalesce(F.arrays_overlap(_col(tokens), requested), F.lit(False))


def genre_regex(pattern: str, genre="genre") -> Column:
    """The first match of the pattern, ignoring case, spans the whole genre."""
    g = _col(genre)
    first = F.regexp_extract(g, case_insensitive(pattern), 0)
    return (g != "") & (first == g)


def genre_mentioned(text: str | None, genre="genre") -> Column:
    """The genre, read as a case-sensitive pattern, is found in ``text``.

    Genres that are not valid patterns never match.  An absent text keeps all.
    """
    if text is None:
        return F.lit(True)
    g = _col(genre)
    return F.when(valid_pattern(g), F.regexp_like(F.lit(text), g)).otherwise(F.lit(False))


def drop_incomplete(films: DataFrame) -> DataFrame:
    """Films with both a release year and at least one real genre, unchanged."""
    return films.filter(release_year("title").isNotNull() & has_genre("genres"))
