"""Column expressions against plain-Python versions on random titles and genre lists."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cinerank.functions import (clean_text, genre_count, intersect_genres, normalize_missing_genres,
                                nth_genre, release_year, strip_year, title_prefix, usable_genres)
from cinerank.functions.text import decimal_text
from cinerank.functions.ratings import round_half_up

PIECES = ["Harbor", "The", " ", "  ", ",", "(1987)", "(2006–2007)", "(Le Port)", "(500)", "(TV)",
          '"', "ÅNGSTRÖM", "café", "\n", "\r", "(19)", "(12345)", "(2001) (1999)", "x(2000)y", "\t"]
GENRES = ["Drama", "Comedy", " Drama", "drama", "", "(no genres listed)", "Sci-Fi", "Drama"]


def py_year(t):
    if t is None:
        return None
    m = re.search(r"\(([0-9]{4})\)", t)
    return int(m.group(1)) if m else None


def py_strip(t):
    if t is None:
        return None
    return re.sub(r"[ \t\n\x0b\f\r]*\([0-9]{4}\)", "", t).strip(" \t\n\x0b\f\r")


def py_prefix(t):
    if t is None:
        return None
    m = re.match(r"(?s)^(.+)\([0-9]{4}\)", t)
    return m.group(1).strip(" \t\n\x0b\f\r") if m else None


def py_clean(t):
    if t is None:
        return None
    return re.sub(r"[,\n\r]", "", t).strip(" \t\n\x0b\f\r").lower()


def py_usable(g):
    if g is None:
        return None
    return list(dict.fromkeys(t for t in g.split("|") if t not in ("", "(no genres listed)")))


def test_title_expressions_on_random_titles(spark):
    rng = random.Random(11)
    titles = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 6))) for _ in range(2000)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id int, title string")
    rows = df.select("id", release_year("title").alias("y"), strip_year("title").alias("s"),
                     title_prefix("title").alias("p"), clean_text("title").alias("c")).collect()
    for r in rows:
        t = titles[r.id]
        assert (r.y, r.s, r.p, r.c) == (py_year(t), py_strip(t), py_prefix(t), py_clean(t)), repr(t)


def test_genre_expressions_on_random_lists(spark):
    rng = random.Random(5)
    lists = ["|".join(rng.choice(GENRES) for _ in range(rng.randint(1, 5))) for _ in range(1000)]
    lists += [None, "", "|", "Drama|"]
    wanted = ["Drama", "Action", "War", "Drama"]
    df = spark.createDataFrame([(i, g) for i, g in enumerate(lists)], "id int, genres string")
    rows = df.select("id", usable_genres("genres").alias("u"), genre_count("genres").alias("k"),
                     nth_genre(2, "genres").alias("n2"), intersect_genres(wanted, "genres").alias("m"),
                     normalize_missing_genres("genres").alias("g")).collect()
    for r in rows:
        g = lists[r.id]
        assert r.u == py_usable(g), repr(g)
        assert r.k == (None if g is None else g.count("|") + 1)
        parts = None if g is None else g.split("|")
        assert r.n2 == (None if g is None else (parts[1] if len(parts) > 1 else ""))
        toks = set(parts or [])
        assert r.m == [w for w in dict.fromkeys(wanted) if w in toks]
        assert r.g == (None if g in (None, "", "(no genres listed)") else g)


def test_half_up_rounding_is_decided_exactly(spark):
    # Sums of half stars over vote counts whose means sit exactly on a half unit.
    cases = [(49.0, 16, 3), (48.2, 16, 3), (12.5, 4, 4), (3.5, 2, 1), (1.0, 3, 3), (10.0, 8, 2)]
    df = spark.createDataFrame(cases, "total double, votes long, digits int")
    got = []
    for digits in sorted({c[2] for c in cases}):
        sub = df.filter(F.col("digits") == digits)
        got += [(r.total, r.votes, digits, r.v) for r in sub.select(
            "total", "votes", round_half_up(F.col("total").cast("decimal(18,6)"), F.col("votes"), digits)
            .alias("v")).collect()]
    from decimal import ROUND_HALF_UP, Decimal
    for total, votes, digits, v in got:
        exact = (Decimal(str(total)) / Decimal(votes)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)
        assert v == float(exact), (total, votes, digits)


def test_decimal_text_is_shortest_form(spark):
    df = spark.createDataFrame([(40000,), (31250,), (31234,), (5,), (None,)], "u long")
    got = [r.t for r in df.select(decimal_text("u", 4).alias("t")).collect()]
    assert got == ["4.0", "3.125", "3.1234", "0.0005", None]


def test_rating_time_reads_every_delivered_form(spark):
    from cinerank.functions import rating_time

    # Made-up timestamp texts in the delivered forms, plus unreadable ones.
    texts = ["976474583", " 976474583 ", "976474583000", "1700000000123", "2005-04-02 23:59:59",
             "", None, "abc", "2005-13-40 00:00:00", "4.5"]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    got = [r.s for r in df.select(F.unix_seconds(rating_time("timestamp")).alias("s")).collect()]
    assert got == [976474583, 976474583, 976474583, 1700000000, 1112486399, None, None, None, None, None]


def test_mentioned_genres_skip_tokens_that_are_not_patterns(spark):
    from cinerank.operators.filters import genre_mentioned, genre_regex

    # Made-up genre tokens, two of which are broken patterns.
    tokens = ["Action", "Comedy", "War", "Sci-(Fi", "[Noir", "Drama", "Docudrama", " Drama"]
    df = spark.createDataFrame([(t,) for t in tokens], "genre string")
    mentioned = [r.genre for r in df.filter(genre_mentioned("Action, Comedy;War (x) [y")).collect()]
    assert mentioned == ["Action", "Comedy", "War"]
    assert df.filter(genre_mentioned(None)).count() == len(tokens)
    spanned = [r.genre for r in df.filter(genre_regex("drama|sci-fi")).collect()]
    assert spanned == ["Drama"]


def test_case_insensitive_title_search_is_unicode_aware_and_keeps_escapes(spark):
    from cinerank.plans.film_columns import filter_title_regex

    # Made-up titles with accented capitals and digit-only text.
    films = spark.createDataFrame(
        [(1, "Café Nôtre (2006)"), (2, "CAFÉ SOCIETY (1990)"), (3, "Cafe Plain (1999)"),
         (4, "123 (2001)"), (5, "abc (2002)"), (6, None)], "movie_id bigint, title string")
    cafe = sorted(r.movie_id for r in filter_title_regex(films, "café", ignore_case=True).collect())
    assert cafe == [1, 2]
    assert sorted(r.movie_id for r in filter_title_regex(films, "Café").collect()) == [1]
    assert filter_title_regex(films, "café").count() == 0
    letters = sorted(r.movie_id for r in filter_title_regex(films, r"^\D+$", ignore_case=True).collect())
    assert letters == [1, 2, 3, 5]


def test_stated_laws_for_cleaning_and_case_insensitive_search(spark, sf001):
    from cinerank.plans.film_columns import filter_title_regex
    from cinerank.sources import tables

    films = tables.films(spark, sf001)
    once = films.select("movie_id", clean_text("title").alias("c"))
    twice = once.select("movie_id", clean_text("c").alias("c"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    results = [sorted(r.movie_id for r in filter_title_regex(films, p, ignore_case=True).collect())
               for p in ("harbor", "HARBOR", "HaRbOr")]
    assert results[0] == results[1] == results[2] and results[0]
