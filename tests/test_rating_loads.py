"""The load of current ratings stores few rows more than once."""

from collections import Counter

from cinerank.plans import rating_periods


def test_only_rows_of_repeated_pairs_are_stored_to_set_some_aside(spark, monkeypatch):
    rows = [(1, 1, 4.0, "10"), (1, 1, 4.0, "10"), (1, 1, 3.0, "20"), (1, 2, 9.0, "5"), (2, None, 1.0, "7"),
            (2, None, 2.0, None), (2, 3, None, "1"), (3, 3, 5.0, "1"), (4, 3, 5.0, "1")]
    stored = []
    keep = rating_periods.materialize
    monkeypatch.setattr(rating_periods, "materialize", lambda df, job: stored.append(keep(df, job)) or stored[-1])
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, timestamp string")
    current, set_aside = rating_periods.split_current(ratings)
    assert Counter((r[0], r[1], r[2]) for r in current.collect()) == Counter(
        [(1, 1, 3.0), (2, None, 1.0), (3, 3, 5.0), (4, 3, 5.0)])
    assert Counter(map(tuple, set_aside.collect())) == Counter(
        [(1, 1, 4.0, "10", "superseded")] * 2 + [(2, None, 2.0, None, "superseded"), (1, 2, 9.0, "5", "bad_rating"),
                                                 (2, 3, None, "1", "bad_rating")])
    assert [df.count() for df in stored] == [5]
