"""Integrity checks find exactly the violations planted in a small made-up star."""

from __future__ import annotations

import datetime as dt

from feedstar import tables
from feedstar.operators.checks import foreign_key_violations, unique_key_violations

D = dt.date(2024, 1, 1)
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def star(spark):
    dates = [(1, D, 2024, 1, "January", 1, "Monday"), (1, D + dt.timedelta(1), 2024, 1, "January", 2, "Tuesday"),
             (2, D + dt.timedelta(1), 2024, 1, "January", 2, "Tuesday")]
    authors = [(1, "a", "ana"), (None, "b", "bo"), (3, "c", "ana")]
    statuses = [(1, "published"), (2, "published"), (3, None), (4, None)]
    types = [(1, "content")]
    fact = [
        ("p1", 1, 1, 2, None, 1, 1),
        ("p1", 1, 1, 2, None, 1, 1),
        ("p2", 9, 7, 2, 2, 5, 1),
        ("p3", None, None, None, None, None, 8),
        (None, 1, 1, 1, 1, 1, 1),
    ]
    posts = [(i, a, c, p, u, s, t, "slug", "title", 0, 0, 0, 0, None, T) for i, a, c, p, u, s, t in fact]
    return {
        "star_date": spark.createDataFrame(dates, tables.schema("star_date")),
        "star_author": spark.createDataFrame(authors, tables.schema("star_author")),
        "star_status": spark.createDataFrame(statuses, tables.schema("star_status")),
        "star_type": spark.createDataFrame(types, tables.schema("star_type")),
        "star_post": spark.createDataFrame(posts, tables.schema("star_post")),
    }


def test_unique_key_violations(spark):
    found = {tuple(r) for r in unique_key_violations(star(spark)).collect()}
    assert found == {
        ("star_post", "id", "p1", 2, "duplicate"),
        ("star_post", "id", None, 1, "null"),
        ("star_date", "date_key", "1", 2, "duplicate"),
        ("star_date", "date", "2024-01-02", 2, "duplicate"),
        ("star_author", "author_key", None, 1, "null"),
        ("star_status", "status", "published", 2, "duplicate"),
    }


def test_foreign_key_violations(spark):
    found = {tuple(r) for r in foreign_key_violations(star(spark)).collect()}
    assert found == {
        ("author_key", 9, 1),
        ("created_date_key", 7, 1),
        ("status_key", 5, 1),
        ("type_key", 8, 1),
    }
