"""Search semantics on a small hand-written catalogue, plus ranking properties.

The films and ratings below are made up for the tests; each one exercises a
rule: quoted titles, alternative titles, years in odd places, missing years
or genres, unrated films, equal means and ratings that do not count.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cinerank.operators.ranking import dense_ids, rank_all, top_n_per_group
from cinerank.operators.relational import collect_ratings, mean_ratings, rating_sum_count
from cinerank.params import SearchParams
from cinerank.plans.catalogue import newest, top_rated
from cinerank.plans.film_columns import group_by_genre
from cinerank.plans.warehouse import build_mart

FILMS = [
    (1, "Terminal Dawn (1991)", "Action|Sci-Fi"),
    (2, "Harbor, The (1961)", "Drama|Comedy"),
    (3, "Long Road, The (Yol) (1999)", "Drama"),
    (4, '12" Single (2002)', "Comedy"),
    (5, "Station Nine", "Sci-Fi"),
    (6, "Café Nôtre (2006–2007)", "(no genres listed)"),
    (7, "Blank Reel (2015)", "(no genres listed)"),
    (8, "Unseen (2020)", "Drama"),
    (9, "(500) Steps (2009)", "Comedy"),
    (10, "Midterm (1991)", "Action"),
    (11, "Zenith (2005)", "Action"),
    (12, None, None),
]
RATINGS = [
    (1, 1, 5.0, "900000001"), (2, 1, 4.0, "900000002"), (1, 2, 3.0, "900000003"),
    (1, 2, 4.0, "900000004"), (1, 3, 4.0, "900000005"), (1, 4, 2.0, "900000006"),
    (1, 5, 5.0, "900000007"), (1, 6, 5.0, "900000008"), (1, 7, 5.0, "900000009"),
    (1, 9, 3.0, "900000010"), (1, 10, 4.5, "900000011"), (1, 11, 4.5, "900000012"),
    (1, 99, 1.0, "900000013"), (3, 1, float("nan"), "900000014"), (4, 1, None, None),
    (5, 1, 5.5, "900000015"),
]


@pytest.fixture(scope="module")
def films(spark):
    return spark.createDataFrame(FILMS, "movie_id bigint, title string, genres string")


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id bigint, movie_id bigint, rating double, timestamp string")


def ids_by_genre(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.genre, r.rank)):
        out.setdefault(r.genre, []).append(r.movie_id)
    return out


@pytest.mark.parametrize("params,expected", [
    (SearchParams(), {"Action": [11, 10, 1], "Comedy": [2, 9, 4], "Drama": [3, 2], "Sci-Fi": [1]}),
    (SearchParams(regexp="Term", n=5), {"Action": [1], "Sci-Fi": [1]}),
    (SearchParams(genres=("Action", "Comedy"), n=5), {"Action": [11, 10, 1], "Comedy": [2, 9, 4]}),
    (SearchParams(regexp="Term", ignore_case=True), {"Action": [10, 1], "Sci-Fi": [1]}),
    (SearchParams(year_from=1999, year_to=2005), {"Action": [11], "Comedy": [4], "Drama": [3]}),
    (SearchParams(genres=("Sci-Fi",), genre_mode="overlap"), {"Action": [1], "Sci-Fi": [1]}),
    (SearchParams(genres=("Western",)), {}),
])
def test_top_rated_scenarios(films, ratings, params, expected):
    assert ids_by_genre(top_rated(films, ratings, params).collect()) == expected


def test_titles_and_means(films, ratings):
    rows = {(r.genre, r.movie_id): r for r in top_rated(films, ratings, SearchParams()).collect()}
    assert rows[("Comedy", 2)].title == "Harbor, The" and rows[("Comedy", 2)].avg_rating == 3.5
    assert rows[("Drama", 3)].title == "Long Road, The (Yol)"
    assert rows[("Comedy", 9)].title == "(500) Steps" and rows[("Comedy", 9)].year == 2009
    assert rows[("Action", 1)].avg_rating == 4.5


def test_newest_keeps_unrated_films(films):
    got = ids_by_genre(newest(films, SearchParams(n=1)).collect())
    assert got == {"Action": [11], "Comedy": [9], "Drama": [8], "Sci-Fi": [1]}


def test_negative_n_is_an_error():
    with pytest.raises(ValueError):
        SearchParams(n=-1)


def test_mart_keeps_yearless_and_genreless_films(films, ratings):
    mart = {(r.movie_id, r.genre): r for r in build_mart(films, ratings).collect()}
    assert mart[(5, "Sci-Fi")].year is None
    assert mart[(6, None)].title == "Café Nôtre (2006–2007)"
    assert mart[(7, None)].year == 2015
    assert sorted(r.mart_id for r in mart.values()) == list(range(1, len(mart) + 1))


def test_aggregates_agree(ratings):
    means = {r.movie_id: r.avg_rating for r in mean_ratings(ratings).collect()}
    sums = {r.movie_id: r.total / r.votes for r in rating_sum_count(ratings).collect()}
    lists = {r.movie_id: (r.ratings, r.mean) for r in collect_ratings(ratings).collect()}
    assert means == sums == {k: v[1] for k, v in lists.items()}
    assert lists[2][0] == [3.0, 4.0] and lists[1][0] == [4.0, 5.0]


def test_group_by_genre_lists_newest_first(films):
    got = {r.genre: [e.movie_id for e in r.films] for r in group_by_genre(films, 2).collect()}
    assert got["Action"] == [11, 1] and got["Drama"] == [8, 3]


def test_ranks_are_prefixes_and_survive_repartitioning(spark, sf001):
    from cinerank.sources import tables

    films, ratings = tables.films(spark, sf001), tables.film_ratings(spark, sf001)
    top3 = {(r.genre, r.rank, r.movie_id) for r in top_rated(films, ratings, SearchParams(n=3)).collect()}
    top4 = {(r.genre, r.rank, r.movie_id) for r in top_rated(films, ratings, SearchParams(n=4)).collect()}
    assert top3 <= top4
    everyone = {(r.genre, r.rank, r.movie_id) for r in top_rated(films, ratings, SearchParams()).collect()}
    shuffled = {(r.genre, r.rank, r.movie_id)
                for r in top_rated(films.repartition(7), ratings.repartition(5), SearchParams()).collect()}
    assert top4 <= everyone and everyone == shuffled


def test_rank_all_equals_window_rank(spark):
    # Many rows in one hot group and a few in others.
    rows = [("hot", i % 97, i) for i in range(3000)] + [("cold", i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, score int, id int").repartition(6)
    order = [F.col("score").desc(), F.col("id").asc()]
    a = {(r.g, r.id): r.rank for r in rank_all(df, ["g"], order).collect()}
    b = {(r.g, r.id): r.rank for r in top_n_per_group(df, ["g"], order, 5000).collect()}
    assert a == b


def test_dense_ids_are_gapless_and_follow_the_order(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(500)], "k int, v int").repartition(9)
    rows = dense_ids(df, "id", [F.col("k").asc(), F.col("v").asc()]).collect()
    assert sorted(r.id for r in rows) == list(range(1, 501))
    by_id = [(r.k, r.v) for r in sorted(rows, key=lambda r: r.id)]
    assert by_id == sorted(by_id)


def test_dense_ids_number_from_one_materialized_sort(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    plan = dense_ids(df, "n", [F.col("k"), F.col("id")])
    rows = plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in text
    assert sorted(r.n for r in rows) == list(range(1, 1001))


def test_rows_are_not_shuffled_again_to_get_their_dense_id(spark):
    """Rows with nulls, NaN and repeats are numbered where they are stored, whatever size Spark expects to broadcast."""
    rows = [(None, 2.0), (1, float("nan")), (1, 5.0), (1, 5.0), (1, None), (None, None), (0, 1.0)]
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = dense_ids(spark.createDataFrame(rows, "k int, v double").repartition(3), "id", order)
        got = [(r.id, r.k, str(r.v)) for r in numbered.orderBy("id").collect()]
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        empty = dense_ids(spark.createDataFrame([], "k int, v double"), "id", order).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(1, None, "None"), (2, None, "2.0"), (3, 0, "1.0"), (4, 1, "None"), (5, 1, "5.0"), (6, 1, "5.0"),
                   (7, 1, "nan")]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert empty == []


def _spans(pattern, token):
    """The first case-insensitive match of ``pattern`` covers the whole token."""
    try:
        m = re.search(pattern, token, re.I)
    except re.error:
        return False
    return m is not None and m.group(0) == token


def _mentions(token, text):
    """The token, read as a case-sensitive pattern, occurs in ``text``."""
    try:
        return re.search(token, text) is not None
    except re.error:
        return False


def brute_force_search(films, ratings, req):
    """Answer one request the obvious way, in Python."""
    import re as pyre

    counted = {}
    for u, m, r, t in ratings:
        if r is not None and r == r and 0.5 <= r <= 5.0:
            counted.setdefault(m, []).append(r)
    out = []
    genres = req["genres"] or []
    for mid, title, glist in films:
        if title is None or mid not in counted:
            continue
        m = pyre.search(r"\(([0-9]{4})\)", title)
        if not m:
            continue
        year = int(m.group(1))
        clean = pyre.sub(r"\s*\([0-9]{4}\)", "", title).strip()
        if req["regexp"] and not pyre.search(req["regexp"], clean, pyre.I if req["ignore_case"] else 0):
            continue
        if req["year_from"] and year < req["year_from"]:
            continue
        if req["year_to"] and year > req["year_to"]:
            continue
        toks = list(dict.fromkeys(t for t in (glist or "").split("|") if t not in ("", "(no genres listed)")))
        if genres and req["mode"] == "overlap" and not any(t in genres for t in toks):
            continue
        for t in toks:
            if genres and req["mode"] == "exact" and t not in genres:
                continue
            if genres and req["mode"] == "regex" and not any(_spans(g, t) for g in genres):
                continue
            if genres and req["mode"] == "mentioned" and not _mentions(t, ",".join(genres)):
                continue
            avg = sum(counted[mid]) / len(counted[mid])
            out.append((t, (-avg, -year, clean, mid)))
    ranked = {}
    for g, key in out:
        ranked.setdefault(g, []).append(key)
    result = []
    for g, keys in ranked.items():
        keys.sort()
        n = req["n"] or len(keys)
        result += [(req["id"], g, i + 1, k[3]) for i, k in enumerate(keys[:n])]
    return result


def test_warehouse_load_reruns_to_identical_tables(spark, sf001):
    from cinerank.plans.warehouse import warehouse_load
    from cinerank.sources import tables

    films, ratings = tables.film_lines(spark, sf001), tables.rating_lines(spark, sf001)
    first = sorted(tuple(r) for r in warehouse_load(spark, films, ratings).collect())
    landing = sorted(tuple(r) for r in spark.table("cinerank.lnd_movie").collect())
    second = sorted(tuple(r) for r in warehouse_load(spark, films, ratings).collect())
    assert first == second
    assert landing == sorted(tuple(r) for r in spark.table("cinerank.lnd_movie").collect())
    assert sorted(r[0] for r in first) == list(range(1, len(first) + 1))
    hits = spark.sql("SELECT * FROM search_mart('night', NULL, NULL, 'drama', 2)").collect()
    assert all(r.genre.lower() == "drama" and "night" in r.title.lower() for r in hits)


def test_keep_options_bring_back_yearless_and_genreless_films(films, ratings):
    default = {(r.genre, r.movie_id) for r in top_rated(films, ratings, SearchParams()).collect()}
    kept = top_rated(films, ratings, SearchParams(keep_yearless=True, keep_no_genre=True)).collect()
    rows = {(r.genre, r.movie_id): r for r in kept}
    assert default < set(rows)
    assert rows[("Sci-Fi", 5)].year is None and rows[(None, 7)].year == 2015
    assert (None, 6) in rows
    # Means decide first; the yearless film 5 (mean 5.0) leads Sci-Fi.
    scifi = sorted((r.rank, r.movie_id) for r in kept if r.genre == "Sci-Fi")
    assert [m for _, m in scifi] == [5, 1]
    bounded = top_rated(films, ratings, SearchParams(keep_yearless=True, year_from=1900)).collect()
    assert all(r.year is not None for r in bounded)


def test_dense_ids_when_tasks_write_several_files(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "37")
    try:
        df = spark.createDataFrame([(i % 11, i) for i in range(700)], "k int, v int").repartition(3)
        rows = dense_ids(df, "id", [F.col("k").asc(), F.col("v").asc()]).collect()
        ranked = rank_all(df, ["k"], [F.col("v").asc()]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted(r.id for r in rows) == list(range(1, 701))
    by_id = [(r.k, r.v) for r in sorted(rows, key=lambda r: r.id)]
    assert by_id == sorted(by_id)
    per_group = {}
    for r in ranked:
        per_group.setdefault(r.k, []).append((r.rank, r.v))
    for values in per_group.values():
        values.sort()
        assert [rk for rk, _ in values] == list(range(1, len(values) + 1))
        assert [v for _, v in values] == sorted(v for _, v in values)


def test_mart_search_function_matches_python_filter(spark, sf001):
    import re as pyre

    from cinerank.plans.warehouse import build_mart_job, register_search_function, search_mart
    from cinerank.session import ensure_database

    mart = build_mart_job(spark, sf001).collect()
    register_search_function(spark, f"{ensure_database(spark)}.mart")
    cases = [dict(regexp="night", n=3), dict(year_from=1990, year_to=1999, n=2),
             dict(genre_pattern="drama|sci-fi"), dict(regexp="HARBOR", year_to=2000, n=0),
             dict(genre_pattern="com", n=5)]
    for params in cases:
        got = search_mart(spark, **params).collect()
        rows = []
        for r in mart:
            if r.genre is None:
                continue
            if params.get("regexp") and (r.title is None or not pyre.search(params["regexp"], r.title, pyre.I)):
                continue
            if params.get("year_from") and (r.year is None or r.year < params["year_from"]):
                continue
            if params.get("year_to") and (r.year is None or r.year > params["year_to"]):
                continue
            if params.get("genre_pattern"):
                m = pyre.search(params["genre_pattern"], r.genre, pyre.I)
                if not m or m.group(0) != r.genre:
                    continue
            rows.append(r)
        per_genre = {}
        for r in rows:
            per_genre.setdefault(r.genre, []).append(r)
        expected = []
        for g, items in per_genre.items():
            items.sort(key=lambda r: (-r.avg_rating, r.year is None, -(r.year or 0), r.title, r.movie_id))
            n = params.get("n") or len(items)
            expected += [(g, r.title, r.year, r.avg_rating, r.movie_id, i + 1) for i, r in enumerate(items[:n])]
        assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr), params


def test_surrogate_key_follows_the_stated_order(spark, sf001):
    import math

    import duckdb

    from cinerank.plans.rating_stats import surrogate_key
    from cinerank.sources import tables

    got = surrogate_key(tables.film_ratings(spark, sf001)).collect()
    rows = duckdb.sql(f"SELECT user_id, movie_id, rating, timestamp FROM '{sf001}/film_ratings.parquet'").fetchall()

    def key(r):
        u, m, rating, ts = r
        rating_key = (0, 0.0) if rating is None else ((2, 0.0) if math.isnan(rating) else (1, rating))
        return (m, u, (0, "") if ts is None else (1, ts.encode("utf-8")), rating_key)

    expected = sorted(rows, key=key)
    ordered = [(r.user_id, r.movie_id, r.rating, r.timestamp) for r in sorted(got, key=lambda r: r.id)]
    assert [r.id for r in sorted(got, key=lambda r: r.id)] == list(range(1, len(rows) + 1))
    same = lambda a, b: all((x == y) or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
                            for x, y in zip(a, b))
    assert all(same(a, b) for a, b in zip(ordered, expected))


def test_client_lines_print_the_search(spark, sf001):
    from cinerank.plans.warehouse import mart_search_client_job, search_mart

    lines = sorted(mart_search_client_job(spark, sf001).collect(), key=lambda r: r.line_no)
    rows = sorted(search_mart(spark, regexp="harbor", n=5).collect(), key=lambda r: (r.genre, r.rank))
    assert lines[0].line == "genre;title;year;rating"
    expected = []
    for r in rows:
        rating = f"{round(r.avg_rating * 10000) / 10000:.4f}".rstrip("0")
        rating = rating + "0" if rating.endswith(".") else rating
        year = "" if r.year is None else str(r.year)
        expected.append(f"{r.genre.strip()};{(r.title or '').strip()};{year};{rating};")
    assert [l.line for l in lines[1:]] == expected
    assert [l.line_no for l in lines] == list(range(1, len(lines) + 1))
