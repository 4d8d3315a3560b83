"""Incremental loads, history tables, repairs, compaction and named tables, on rows made up for the tests."""

import datetime as dt
import json
import uuid

from feedstar import tables
from feedstar.operators.feed_changes import compare_feed_fields, warehouse_differences
from feedstar.operators.history import author_history, post_snapshots
from feedstar.operators.repair import repaired_facts
from feedstar.operators.reports import author_retention
from feedstar.operators.staging import stage_posts, valid_captures
from feedstar.plans import warehouse
from feedstar.session import materialize, scratch_folder
from feedstar.sources.catalog import create_star_tables, describe_star_tables
from tests.test_loads import GOLDEN, LOAD_TIME, fresh_warehouse, owner, post, raw_rows

UTC = dt.timezone.utc


def loads(*numbers):
    return [r for r in GOLDEN if r[0] in numbers]


def star_rows(wh):
    return {name: sorted(map(str, df.collect())) for name, df in wh.star().items()}


def test_incremental_loads_equal_full_loads_also_after_a_stop(spark, monkeypatch):
    full, new = fresh_warehouse(spark), fresh_warehouse(spark)
    for wh, load in ((full, full.load), (new, new.load_new)):
        wh.create()
        wh.append("post_captures", raw_rows(spark, loads(1)))
        load()
        wh.append("post_captures", raw_rows(spark, loads(2)))
    full.load()
    with monkeypatch.context() as stopped:
        stopped.setattr(new, "load_facts", lambda valid=None: 1 / 0)
        try:
            new.load_new()
        except ZeroDivisionError:
            pass
    facts, counts = new.load_new()
    assert [r.id for r in facts.orderBy("id").collect()] == [post(5), post(6), post(7)]
    assert star_rows(new) == star_rows(full)
    assert sorted(map(str, new.read("staged_posts").collect())) == sorted(map(str, full.read("staged_posts").collect()))
    again, counts = new.load_new()
    assert again.isEmpty() and counts["captures_staged"] == 0 and counts["facts_added"] == 0


def test_a_capture_added_to_a_loaded_day_still_loads(spark):
    wh = fresh_warehouse(spark)
    wh.create()
    wh.append("post_captures", raw_rows(spark, loads(2)[:2]))
    wh.load_new()
    wh.append("post_captures", raw_rows(spark, loads(2)[2:]))
    facts, counts = wh.load_new()
    assert [r.id for r in facts.orderBy("id").collect()] == [post(6), post(7)]
    assert counts["captures_staged"] == 2


# Three captures of one post: two on 3 March, one on 6 March; its owner is renamed and renamed back.
TIMES = {1: dt.datetime(2024, 3, 3, 8, tzinfo=UTC), 2: dt.datetime(2024, 3, 3, 23, tzinfo=UTC), 3: dt.datetime(2024, 4, 6, tzinfo=UTC), 4: dt.datetime(2024, 4, 7, tzinfo=UTC)}
RENAMED = [
    (1, 0, 1, 1, "ana", "draft", "content", None, None, None, "5"),
    (2, 0, 1, 1, "eva", None, "content", None, None, None, "7"),
    (3, 0, 1, 1, "eva", "published", "content", None, None, None, "4"),
    (4, 0, 2, 1, "ana", "published", "content", None, None, None, "1"),
]


def test_snapshots_keep_the_last_capture_of_each_day(spark):
    got = post_snapshots(valid_captures(stage_posts(raw_rows(spark, RENAMED, TIMES)))).orderBy("id", "snapshot_date").collect()
    assert [(r.id, str(r.snapshot_date), r.status, r.tabcoins, r.capture_count, r.tabcoins_change) for r in got] == [
        (post(1), "2024-03-03", None, 7, 2, None),
        (post(1), "2024-04-06", "published", 4, 1, -3),
        (post(2), "2024-04-07", "published", 1, 1, None),
    ]


def test_author_history_merges_equal_neighbours_and_keeps_returning_names(spark):
    authors = spark.createDataFrame([(1, owner(1).upper(), "ana"), (2, owner(2), "bo")], tables.schema("star_author"))
    got = author_history(valid_captures(stage_posts(raw_rows(spark, RENAMED, TIMES))), authors).orderBy("owner_id", "version")
    since = [t.replace(tzinfo=None) for t in TIMES.values()]
    utc = got.selectExpr("owner_id", "version", "owner_username", "cast(valid_from as string) a", "cast(valid_to as string) b")
    assert [tuple(r) for r in utc.collect()] == [
        (owner(1), 1, "ana", None, str(since[1])),
        (owner(1), 2, "eva", str(since[1]), str(since[3])),
        (owner(1), 3, "ana", str(since[3]), None),
        (owner(2), 1, "bo", None, None),
    ]


def small_star(spark, posts):
    """A star of four days, two authors, one status and one type, with posts as (n, author_key, created_date_key, type_key)."""
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    rows = {
        "star_date": [(i, d, d.year, d.month, "", d.day, "") for i, d in enumerate(days, 1)],
        "star_author": [(1, owner(1), "ana"), (2, owner(2).upper(), "bo"), (3, owner(3), "bo")],
        "star_status": [(1, "published")],
        "star_type": [(1, "content")],
        "star_post": [(post(n), author, day, day, None, 1, kind, "s", "t", n, 0, 0, 0, None, LOAD_TIME[1]) for n, author, day, kind in posts],
    }
    return {name: spark.createDataFrame(r, tables.schema(name)) for name, r in rows.items()}


def test_repair_finds_authors_and_clears_dangling_keys(spark):
    # Captures know the owners of posts 1 to 3; post 4 has none, and post 9 was never captured.
    star = small_star(spark, [(1, 1, 1, 1), (1, 1, 1, 1), (2, 99, 1, 1), (3, None, 77, 88), (4, None, 1, 1), (9, 98, 1, None)])
    valid = valid_captures(stage_posts(raw_rows(spark, loads(1))))
    want = [(1, 1, 1, 1), (2, 2, 1, 1), (3, 1, None, None), (4, None, 1, 1), (9, None, 1, None)]
    fixed = repaired_facts(star, valid)
    assert sorted((r.tabcoins, r.author_key, r.created_date_key, r.type_key) for r in fixed.collect()) == want


def test_compaction_drops_copies_and_leaves_few_files(spark):
    wh = fresh_warehouse(spark)
    wh.create()
    for rows in (loads(1), loads(1)[:2], loads(2)):
        wh.append("post_captures", raw_rows(spark, rows))
    want = sorted(map(str, wh.read("post_captures").distinct().collect()))
    assert wh.compact_raw() == len(GOLDEN)
    assert sorted(map(str, wh.read("post_captures").collect())) == want
    assert len(wh.read("post_captures").inputFiles()) == len(LOAD_TIME)


def test_star_tables_can_be_read_by_name_and_are_created_once(spark):
    wh = fresh_warehouse(spark)
    name, location = f"star_{uuid.uuid4().hex}", scratch_folder(spark, "named")
    assert create_star_tables(wh.star(), name, location) == list(tables.STAR_TABLES)
    described = describe_star_tables(spark, name).collect()
    assert {r.row_count for r in described} == {0}
    assert [(r.position, r.column_name, r.column_type) for r in described if r.table_name == "star_type"] == [(1, "type_key", "bigint"), (2, "type", "string")]
    assert create_star_tables(small_star(spark, [(1, 1, 1, 1)]), name, location) == []
    assert spark.table(f"{name}.star_post").isEmpty()


def test_retention_counts_authors_per_cohort(spark):
    # Author 9 and day 9 have no row in their dimensions.
    star = small_star(spark, [(1, 1, 2, 1), (2, 2, 1, 1), (3, 1, 3, 1), (4, 1, 4, 1), (5, 3, 4, 1), (6, 9, 1, 1), (7, 2, 9, 1)])
    got = author_retention(star).orderBy("cohort_month", "months_since").collect()
    assert [(str(r.cohort_month), r.months_since, r.author_count, r.share) for r in got] == [
        ("2024-01-01", 0, 2, 1.0),
        ("2024-01-01", 2, 1, 0.5),
        ("2024-03-01", 0, 1, 1.0),
    ]


def star_values(wh):
    """Every dimension's rows without their keys."""
    return {name: sorted(str(r) for r in wh.read(name).drop(wh.read(name).columns[0]).collect()) for name in tables.STAR_TABLES[:4]}


def test_withdrawn_captures_leave_the_warehouse_as_if_they_had_never_landed(spark, monkeypatch):
    whole, never = fresh_warehouse(spark), fresh_warehouse(spark)
    for wh, numbers in ((whole, (1, 2)), (never, (2,))):
        wh.create()
        wh.append("post_captures", raw_rows(spark, loads(*numbers)))
        wh.load()
    day = min(r.ingest_date for r in whole.read("post_captures").select("ingest_date").distinct().collect())
    keys = {r.owner_id: r.author_key for r in whole.read("star_author").collect()}
    rewrite = whole.rewrite
    with monkeypatch.context() as stopped:
        stopped.setattr(whole, "rewrite", lambda name, df: 1 / 0 if name == "loaded_days" else rewrite(name, df))
        try:
            whole.withdraw(day, day)
        except ZeroDivisionError:
            pass
    changed = {r.id: r.change for r in whole.withdraw(day, day).collect()}
    left = {r.id for r in never.read("star_post").collect()}
    assert changed and changed == {i: "replaced" if i in left else "removed" for i in changed}
    assert warehouse_differences(whole.star(), never.star()).count() == 0
    assert star_values(whole) == star_values(never)
    assert all(keys[r.owner_id] == r.author_key for r in whole.read("star_author").collect())
    for name in ("post_captures", "staged_posts", "rejects"):
        assert sorted(map(str, whole.read(name).collect())) == sorted(map(str, never.read(name).collect()))
    assert whole.withdraw(day, day).count() == 0


def test_withdrawing_writes_the_remaining_captures_once(spark, monkeypatch):
    wh = fresh_warehouse(spark)
    wh.create()
    wh.append("post_captures", raw_rows(spark, loads(1, 2)))
    wh.load()
    day = min(r.ingest_date for r in wh.read("post_captures").select("ingest_date").distinct().collect())
    written, rewrite = [], wh.rewrite
    monkeypatch.setattr(warehouse, "materialize", lambda df: written.append(df.columns) or materialize(df))
    monkeypatch.setattr(wh, "rewrite", lambda name, df: written.append(df.columns) or rewrite(name, df))
    assert wh.withdraw(day, day).count() > 0
    assert written.count(tables.columns("staged_posts")) == 1


def test_new_and_missing_feed_fields_are_told_by_type(spark):
    docs = ['{"id": "a", "n": 1, "old": null}', '{"id": "b", "n": "1"}', "[1]", "broken", None]
    raw = spark.createDataFrame([(str(i), d, "known") for i, d in enumerate(docs)] * 2, "capture_id string, doc string, _page string")
    pages = [("known", '[{"id": 5}]'), ("next", '[{"id": "c", "n": 1e999, "new": {"id": true}}, 7]'), ("error", "{}")]
    landed = spark.createDataFrame([(n, dt.datetime(2024, 3, 3), 200, b) for n, b in pages], tables.schema("landed_pages"))
    got = {(r.field, r.json_type): (r.stored_count, r.waiting_count) for r in compare_feed_fields(landed, raw).collect()}
    assert got == {
        ("id", "string"): (2, 1),
        ("n", "number"): (1, 1),
        ("n", "string"): (1, 0),
        ("old", "null"): (1, 0),
        ("new", "object"): (0, 1),
    }


def page_of(spark, name, items):
    body = json.dumps([{"id": p, "owner_id": o, "owner_username": "made up", "created_at": "2024-03-07T00:00:00Z"} for p, o in items])
    return spark.createDataFrame([(name, dt.datetime(2024, 3, 7), 200, body)], tables.schema("landed_pages"))


def test_erased_authors_are_gone_for_good_also_after_a_stop(spark, monkeypatch):
    wh = fresh_warehouse(spark)
    wh.create()
    wh.append("post_captures", raw_rows(spark, loads(1, 2)))
    wh.load_new()
    wh.refresh_post_summary()
    wh.refresh_author_history()
    key = {r.owner_id: r.author_key for r in wh.read("star_author").collect()}[owner(1)]
    rewrite = wh.rewrite
    with monkeypatch.context() as stopped:
        stopped.setattr(wh, "rewrite", lambda name, df: 1 / 0 if name == "star_post" else rewrite(name, df))
        try:
            wh.erase([owner(1).upper()])
        except ZeroDivisionError:
            pass
    erased = {(r.table_name, r.row_id, r.row_count) for r in wh.erase([owner(1)]).collect()}
    # The stopped run had already erased the author's own row.
    assert erased == {("post_captures", c, 1) for c in ("c100", "c102", "c104", "c201")} | {("star_post", post(p), 1) for p in (1, 3, 5)}
    assert key not in {r.author_key for r in wh.read("star_author").collect()}
    for name in ("star_post", "post_summary"):
        assert {r.id for r in wh.read(name).collect()} == {post(p) for p in (2, 4, 6, 7)}
    assert {r.capture_id for r in wh.read("staged_posts").collect()} == {"c101", "c103", "c200", "c202", "c203"}
    assert {r.owner_id for r in wh.read("author_history").collect()} == {owner(n) for n in (2, 3, 4)}
    assert wh.erase([owner(1)]).isEmpty()
    assert wh.load_new()[1]["captures_staged"] == 0
    assert any("post_captures" in path for path in wh.unread_paths()) and not set(wh.unread_paths()) & set(wh.paths("post_captures"))


def test_waiting_pages_bring_no_erased_author_or_post_back(spark):
    wh = fresh_warehouse(spark)
    wh.create()
    wh.append("post_captures", raw_rows(spark, loads(1, 2)))
    wh.load()
    wh.erase([owner(1)])
    # Post 4 named nobody so far; post 8 is new; post 1 names nobody now; post 9 is someone else's.
    waiting = [(post(4), owner(1)), (post(8), owner(1).upper()), (post(1), None), (post(9), owner(2)), (None, None)]
    facts, counts = wh.load(page_of(spark, "waiting.json", waiting))
    assert counts["items_ingested"] == 2 and [r.id for r in facts.collect()] == [post(9)]
    assert {r.id for r in wh.read("star_post").collect()} == {post(p) for p in (2, 6, 7, 9)}
    assert {r.owner_id for r in wh.read("star_author").collect()} == {owner(n) for n in (2, 3, 4)}
    facts, counts = wh.load(page_of(spark, "later.json", [(post(8), None), (post(4), None)]))
    assert counts["items_ingested"] == 0 and facts.isEmpty()
    wh.withdraw(dt.date(2030, 1, 1), dt.date(2030, 1, 1))
    assert {r.id for r in wh.read("star_post").collect()} == {post(p) for p in (2, 6, 7, 9)}
