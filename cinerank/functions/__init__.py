"""Column expressions shared by every job."""

from cinerank.functions.genres import (NO_GENRE, genre_count, genre_tokens, has_genre,
                                       intersect_genres, normalize_missing_genres, nth_genre,
                                       usable_genres)
from cinerank.functions.ratings import event_time, exact_sum, is_counted, rating_time, round_half_up
from cinerank.functions.text import (delimited_line, is_blank, is_id,
                                     is_star_rating, line_body, lossless_field, quote_if_needed, unquote)
from cinerank.functions.titles import (case_insensitive, clean_text, release_year, strip_year,
                                       title_prefix, trim_ws, valid_pattern)

__all__ = [
    "NO_GENRE", "genre_count", "genre_tokens", "has_genre", "intersect_genres",
    "normalize_missing_genres", "nth_genre", "usable_genres", "event_time", "exact_sum", "is_counted",
    "rating_time", "round_half_up", "delimited_line", "lossless_field", "is_blank", "is_id",
    "is_star_rating", "line_body", "quote_if_needed", "unquote", "case_insensitive",
    "clean_text", "release_year", "strip_year", "title_prefix", "trim_ws", "valid_pattern",
]
