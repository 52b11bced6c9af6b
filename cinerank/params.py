"""Validated search parameters.

A catalogue search takes an optional title pattern, optional inclusive year
bounds, an optional genre list and an optional row count per genre.  Null and
0 both mean "absent"; a negative count is an error.  Each option only adds a
predicate when it is given, so Catalyst never evaluates a no-op filter.
"""

from __future__ import annotations

from dataclasses import dataclass

GENRE_MODES = ("exact", "overlap", "regex", "mentioned")


@dataclass(frozen=True)
class SearchParams:
    """Options of a top-rated or newest search.

    regexp       pattern searched anywhere in the year-less title (Java syntax)
    year_from    inclusive lower bound on the release year
    year_to      inclusive upper bound on the release year
    genres       requested genres; the meaning depends on ``genre_mode``
    n            rows kept per genre
    ignore_case  match ``regexp`` ignoring case, Unicode-aware
    genre_mode   ``exact``: the genre is one of ``genres``;
                 ``overlap``: the film has one of ``genres`` (all its genres kept);
                 ``regex``: a pattern in ``genres`` matches the whole genre at its
                 first match, ignoring case;
                 ``mentioned``: the genre, read as a pattern, occurs in the text
                 of ``genres`` joined by ','
    round_to     round means to this many decimals (half away from zero) before
                 ranking
    keep_yearless   keep films without a release year (they fail any given
                    year bound and rank after equal means with a year)
    keep_no_genre   keep films without a real genre, as one row whose genre
                    is null
    """

    regexp: str | None = None
    year_from: int | None = None
    year_to: int | None = None
    genres: tuple[str, ...] | None = None
    n: int | None = None
    ignore_case: bool = False
    genre_mode: str = "exact"
    round_to: int | None = None
    keep_yearless: bool = False
    keep_no_genre: bool = False

    def __post_init__(self):
        if self.n is not None and self.n < 0:
            raise ValueError(f"n must not be negative, got {self.n}")
        mode = (self.genre_mode or "exact").strip().lower()
        if mode not in GENRE_MODES:
            raise ValueError(f"unknown genre_mode {self.genre_mode!r}")
        object.__setattr__(self, "genre_mode", mode)
        if self.genres is not None:
            # A repeated genre is used once, at its first place.
            seen: list[str] = []
            for g in self.genres:
                if g not in seen:
                    seen.append(g)
            object.__setattr__(self, "genres", tuple(seen))

    @property
    def limit(self) -> int | None:
        return self.n or None

    @property
    def lower(self) -> int | None:
        return self.year_from or None

    @property
    def upper(self) -> int | None:
        return self.year_to or None

    @property
    def wanted(self) -> tuple[str, ...] | None:
        return self.genres or None

    @property
    def pattern(self) -> str | None:
        return self.regexp if self.regexp not in (None, "") else None
