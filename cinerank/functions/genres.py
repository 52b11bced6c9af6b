"""Genre-list expressions.

A film's genres are one string of names joined by ``|``.  Tokens are taken
exactly as written (case and padding count); empty tokens and the no-genre
marker are not genres.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker a catalogue uses for a film without genres.
NO_GENRE = "(no genres listed)"
# split() takes a regular expression, so the separator is escaped.
SEPARATOR_PATTERN = r"\|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_tokens(genres="genres") -> Column:
    """Every token of the list, empty ones included; null for a null list."""
    return F.split(_col(genres), SEPARATOR_PATTERN, -1)


def usable_genres(genres="genres") -> Column:
    """Distinct tokens that are real genres, in first-seen order."""
    return F.array_distinct(F.filter(genre_tokens(genres),
                                     lambda t: (t != "") & (t != NO_GENRE)))


def has_genre(genres="genres") -> Column:
    """True when the list holds at least one real genre (false for null)."""
    return F.coalesce(F.size(usable_genres(genres)) > 0, F.lit(False))


def genre_count(genres="genres") -> Column:
    """Number of tokens: separators plus one; null for a null list."""
    g = _col(genres)
    return (F.length(g) - F.length(F.replace(g, F.lit("|"), F.lit(""))) + 1).cast("int")


def nth_genre(n: int, genres="genres") -> Column:
    """The n-th token (1-based) as written; '' past the end; null for a null list."""
    return F.split_part(_col(genres), F.lit("|"), F.lit(int(n)))


def intersect_genres(wanted: Sequence[str], genres="genres") -> Column:
    """Requested genres the film has, in request order, each once."""
    requested = F.array(*[F.lit(g) for g in wanted]) if wanted else F.array().cast("array<string>")
    return F.coalesce(F.array_intersect(requested, genre_tokens(genres)),
                      F.array().cast("array<string>"))


def normalize_missing_genres(genres="genres") -> Column:
    """Null for a null, empty or no-genre list; the stored value otherwise."""
    g = _col(genres)
    return F.when(g.isNull() | (g == "") | (g == NO_GENRE), F.lit(None).cast("string")).otherwise(g)
