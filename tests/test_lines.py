"""Raw-line parsing, quarantine and reconciliation against a plain-Python parser.

The parser below reads each delivered line the slow, obvious way (a
character loop), and the Spark jobs must agree with it line for line on the
given tables and on hand-written odd lines.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import duckdb
import pytest

from cinerank.operators.quality import load_reconciliation, quarantine_summary, rejected_lines
from cinerank.plans.from_lines import top_rated_from_lines
from cinerank.params import SearchParams
from tests.checking import assert_same_rows


def split_fields(text: str):
    """Fields split at commas outside quotes; None when a quote is left open."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(text):
        c = text[i]
        if quoted:
            if c == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                cur.append(c)
        elif c == '"':
            quoted = True
        elif c == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    fields.append("".join(cur))
    return None if quoted else fields


def body(line: str) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("\ufeff"):
        line = line[1:]
    return line


def skipped(line_no: int, text: str) -> bool:
    return line_no == 1 or text.strip() == ""


def is_id(s: str) -> bool:
    return bool(re.fullmatch(r"[0-9]+", s)) and int(s) <= 2**63 - 1


def is_rating(s: str) -> bool:
    return bool(re.fullmatch(r"[0-9]+(\.[0-9]+)?", s)) and 0.5 <= float(s) <= 5.0


def film_row(file_name, line_no, line):
    text = body(line)
    if skipped(line_no, text):
        return "skipped", None
    f = split_fields(text)
    if f is None or len(f) != 3 or not is_id(f[0]):
        return "malformed", None
    return "ok", (file_name, line_no, int(f[0]), f[1], f[2])


def rating_row(file_name, line_no, line):
    text = body(line)
    if skipped(line_no, text):
        return "skipped", None
    f = split_fields(text)
    if f is None or len(f) != 4 or not (is_id(f[0]) and is_id(f[1]) and is_rating(f[2])):
        return "malformed", None
    return "ok", (file_name, line_no, int(f[0]), int(f[1]), float(f[2]), f[3])


def year_of(title):
    m = re.search(r"\(([0-9]{4})\)", title) if title is not None else None
    return int(m.group(1)) if m else None


def has_genre(genres):
    return genres is not None and any(t not in ("", "(no genres listed)") for t in genres.split("|"))


def read(data_dir, table):
    return duckdb.sql(f"SELECT file_name, line_no, line FROM '{data_dir}/{table}.parquet'").fetchall()


def expected_rejects(data_dir):
    films = [(r, film_row(*r)) for r in read(data_dir, "film_lines")]
    ratings = [(r, rating_row(*r)) for r in read(data_dir, "rating_lines")]
    rated = {p[3] for _, (s, p) in ratings if s == "ok"}
    out = []
    for (fn, no, line), (status, parsed) in films:
        if status == "skipped":
            continue
        reason = None
        if status == "malformed":
            reason = "malformed"
        elif year_of(parsed[3]) is None:
            reason = "no_year"
        elif not has_genre(parsed[4]):
            reason = "no_genre"
        elif parsed[2] not in rated:
            reason = "unrated"
        if reason:
            out.append(("movies", fn, no, line, reason))
    for (fn, no, line), (status, _) in ratings:
        if status == "malformed":
            out.append(("ratings", fn, no, line, "malformed"))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


def test_rejects_match_python_parser_and_every_line_is_accounted_for(spark, data_dir):
    films = spark.read.parquet(f"{data_dir}/film_lines.parquet")
    ratings = spark.read.parquet(f"{data_dir}/rating_lines.parquet")
    assert_same_rows(rejected_lines(films, ratings).collect(), expected_rejects(data_dir))
    summary = Counter()
    for source, fn, _, _, reason in expected_rejects(data_dir):
        summary[(source, fn, reason)] += 1
    assert_same_rows(quarantine_summary(films, ratings).collect(),
                     [(*k, v) for k, v in summary.items()])
    for row in load_reconciliation(films, ratings).collect():
        assert row.total == row.skipped + row.accepted + row.rejected


def test_top_rated_from_lines_matches_python_parser(spark, data_dir):
    films = spark.read.parquet(f"{data_dir}/film_lines.parquet")
    ratings = spark.read.parquet(f"{data_dir}/rating_lines.parquet")
    first = {}
    for r in sorted(read(data_dir, "film_lines"), key=lambda r: (r[0], r[1])):
        s, p = film_row(*r)
        if s == "ok" and p[2] not in first:
            first[p[2]] = p
    sums = Counter()
    votes = Counter()
    for r in read(data_dir, "rating_lines"):
        s, p = rating_row(*r)
        if s == "ok":
            sums[p[3]] += p[4]
            votes[p[3]] += 1
    cands = {}
    for mid, (_, _, _, title, genres) in first.items():
        year = year_of(title)
        if year is None or mid not in votes:
            continue
        clean = re.sub(r"\s*\([0-9]{4}\)", "", title).strip()
        for g in dict.fromkeys(t for t in genres.split("|") if t not in ("", "(no genres listed)")):
            cands.setdefault(g, []).append((-(sums[mid] / votes[mid]), -year, clean, mid))
    expected = []
    for g, rows in cands.items():
        for avg, year, title, _ in sorted(rows)[:5]:
            expected.append((g, title, -year, -avg))
    got = top_rated_from_lines(films, ratings, SearchParams(n=5)).collect()
    assert_same_rows(got, expected)


def test_newest_from_lines_matches_python_parser(spark, data_dir):
    import glob

    from cinerank.plans.from_lines import newest_from_lines_job, newest_lines

    first = {}
    for r in sorted(read(data_dir, "film_lines"), key=lambda r: (r[0], r[1])):
        s, p = film_row(*r)
        if s == "ok" and p[2] not in first:
            first[p[2]] = p
    cands = {}
    for mid, (_, _, _, title, genres) in first.items():
        year = year_of(title)
        if year is None:
            continue
        clean = re.sub(r"\s*\([0-9]{4}\)", "", title).strip()
        for g in dict.fromkeys(t for t in genres.split("|") if t not in ("", "(no genres listed)")):
            cands.setdefault(g, []).append((year, clean, mid))
    expected = []
    for g, rows in cands.items():
        rows.sort(key=lambda x: (-x[0], [-ord(c) for c in x[1]] + [1], x[2]))
        expected += [(g, title, year) for year, title, _ in rows[:3]]
    films = spark.read.parquet(f"{data_dir}/film_lines.parquet")
    assert_same_rows(newest_lines(films).collect(), expected)
    assert_same_rows(newest_from_lines_job(spark, data_dir).collect(), expected)
    from cinerank.session import job_folder
    texts = [open(f, encoding="utf-8").read() for f in sorted(glob.glob(
        job_folder(spark, "exports").replace("file:", "") + "/newest_from_lines/part-*"))]
    assert "".join(texts).startswith("genre;title;year\n")
