"""Loading the star from raw captures: a two-load golden example and the load's properties.

Every capture here is made up for the test. ``pN`` and ``uN`` stand for post
and owner UUIDs; a bare date stands for that day at noon UTC.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from feedstar import tables
from feedstar.operators import reports
from feedstar.operators.facts import newest_posts_page
from feedstar.operators.staging import stage_posts, valid_captures
from feedstar.plans.warehouse import StrictLoadError, Warehouse

UTC = dt.timezone.utc


def post(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def owner(n: int) -> str:
    return f"00000000-0000-4000-9000-{n:012d}"


def ts(text: str | None) -> str | None:
    if text is None:
        return None
    return text if "T" in text else f"{text}T12:00:00.000Z"


# (load, pos, post, owner, name, status, type, created, updated, published, tabcoins)
GOLDEN = [
    (1, 0, 1, 1, "ana", "published", "content", "2024-02-28", "2024-02-28", "2024-02-28", "5"),
    (1, 1, 2, 2, "bo", "published", "ad", "2024-02-29T23:59:59.999Z", "2024-03-01", "2024-03-01T00:00:00.000Z", "3.9"),
    (1, 2, 3, 1, None, "draft", "content", "2024-02-29", "2024-02-29", "2024-02-29", "abc"),
    (1, 3, 4, None, None, "published", "content", "2024-02-28", "2024-02-28", "2024-02-28", None),
    (1, 4, 1, 1, "ana", "published", "content", "2024-02-28", "2024-03-02", "2024-02-28", "9"),
    (2, 0, 2, 2, "bo", "deleted", "ad", "2024-02-29T23:59:59.999Z", "2024-03-04", "2024-03-01T00:00:00.000Z", "50"),
    (2, 1, 5, 1, "ana_new", "published", "content", "2024-03-05", "2024-03-05", "2024-03-05", "-3.9"),
    (2, 2, 6, 3, "cy", None, "content", "2024-03-05", "2024-03-05", "2024-03-05", "1"),
    (2, 3, 7, 4, "bo", "published", "content", "2023-12-31", "2024-03-05", "2024-03-05", "2"),
]
LOAD_TIME = {1: dt.datetime(2024, 3, 3, tzinfo=UTC), 2: dt.datetime(2024, 3, 6, tzinfo=UTC)}


def raw_rows(spark, rows, load_time=LOAD_TIME):
    out = []
    for load, pos, p, o, name, status, typ, created, updated, published, coins in rows:
        doc = {
            "id": post(p),
            "owner_id": owner(o) if o else None,
            "slug": f"slug-{p}",
            "title": f"Title {p}",
            "status": status,
            "type": typ,
            "source_url": None,
            "created_at": ts(created),
            "updated_at": ts(updated),
            "published_at": ts(published),
            "owner_username": name,
            "tabcoins": coins,
            "tabcoins_credit": 1,
            "tabcoins_debit": 0,
            "children_deep_count": 0,
        }
        stamp = load_time[load]
        out.append((f"c{load}{pos:02d}", json.dumps(doc), stamp, f"load{load}.json", pos, stamp.date()))
    return spark.createDataFrame(out, tables.schema("post_captures"))


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="feedstar-wh-") + "/wh")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def fact_tuples(df):
    cols = ["id", "author_key", "created_date_key", "published_date_key", "updated_date_key", "status_key", "type_key", "tabcoins"]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def golden(spark):
    wh = fresh_warehouse(spark)
    wh.create()
    wh.append("post_captures", raw_rows(spark, [r for r in GOLDEN if r[0] == 1]))
    first, counts1 = wh.load()
    first_rows = fact_tuples(first)
    after_one = {name: as_dict(wh.read(t), k, v) for name, t, k, v in DIMS}
    wh.append("post_captures", raw_rows(spark, [r for r in GOLDEN if r[0] == 2]))
    second, counts2 = wh.load()
    return wh, first_rows, fact_tuples(second), after_one, counts1, counts2


DIMS = [
    ("date", "star_date", "date_key", "date"),
    ("author", "star_author", "author_key", "owner_id"),
    ("status", "star_status", "status_key", "status"),
    ("type", "star_type", "type_key", "type"),
]
D = dt.date


def test_golden_dimensions(golden):
    wh, _, _, after_one, _, _ = golden
    assert after_one["date"] == {1: D(2024, 2, 28), 2: D(2024, 2, 29), 3: D(2024, 3, 1), 4: D(2024, 3, 2)}
    assert after_one["author"] == {1: owner(1), 2: owner(2)}
    assert after_one["status"] == {1: "published", 2: "draft"}
    assert after_one["type"] == {1: "content", 2: "ad"}
    dates = as_dict(wh.read("star_date"), "date_key", "date")
    assert {k: v for k, v in dates.items() if k > 4} == {5: D(2024, 3, 5), 6: D(2023, 12, 31), 7: D(2024, 3, 4)}
    authors = {r.author_key: (r.owner_id, r.owner_username) for r in wh.read("star_author").collect()}
    assert authors == {1: (owner(1), "ana"), 2: (owner(2), "bo"), 3: (owner(3), "cy"), 4: (owner(4), "bo")}
    assert as_dict(wh.read("star_status"), "status_key", "status") == {1: "published", 2: "draft", 3: "deleted"}
    assert as_dict(wh.read("star_type"), "type_key", "type") == {1: "content", 2: "ad"}
    row = wh.read("star_date").filter("date_key = 2").first()
    assert (row.year, row.month, row.month_name, row.day, row.weekday_name) == (2024, 2, "February", 29, "Thursday")


def test_golden_facts(golden):
    wh, first, second, _, counts1, counts2 = golden
    assert first == [
        (post(1), 1, 1, 1, 1, 1, 1, 5),
        (post(2), 2, 2, 3, 3, 1, 2, 3),
        (post(3), 1, 2, 2, 2, 2, 1, 0),
        (post(4), None, 1, 1, 1, 1, 1, 0),
    ]
    assert second == [
        (post(5), 1, 5, 5, 5, 1, 1, -3),
        (post(6), 3, 5, 5, 5, None, 1, 1),
        (post(7), 4, 6, 5, 5, 1, 1, 2),
    ]
    assert counts1["facts_added"] == 4 and counts2["facts_added"] == 3
    assert (counts1["dates_added"], counts1["authors_added"], counts2["dates_added"], counts2["authors_added"]) == (4, 2, 3, 2)


def test_golden_reports(golden):
    star = golden[0].star()

    def by_day(role):
        return {str(r[0]): r.post_count for r in reports.posts_per_day(star, role).collect()}

    assert by_day("created") == {"2023-12-31": 1, "2024-02-28": 1, "2024-02-29": 2, "2024-03-05": 1}
    assert by_day("published") == {"2024-02-28": 1, "2024-02-29": 1, "2024-03-01": 1, "2024-03-05": 2}
    assert [tuple(r) for r in reports.top_authors(star).collect()] == [("ana", 3), ("bo", 2)]
    assert [tuple(r) for r in reports.posts_per_status(star).collect()] == [("draft", 1), ("published", 4)]
    assert [tuple(r) for r in reports.posts_per_type(star).collect()] == [("ad", 1), ("content", 4)]
    shares = {r.status: r.share for r in reports.status_share(star).collect()}
    assert shares == pytest.approx({"draft": 0.2, "published": 0.8})
    options = {(r.facet, r.value) for r in reports.facet_options(star).collect()}
    assert options == {("status", "draft"), ("status", "published"), ("type", "ad"), ("type", "content"),
                       ("author", "ana"), ("author", "bo"), ("author", "cy")}


def test_selection_narrows_and_empty_selection_gives_nothing(golden):
    star = golden[0].star()
    only_bo = reports.Selection(authors=["bo"])
    assert [tuple(r) for r in reports.posts_per_type(star, only_bo).collect()] == [("ad", 1), ("content", 1)]
    assert reports.posts_per_status(star, reports.Selection(statuses=[])).count() == 0
    assert reports.status_share(star, reports.Selection(types=[])).count() == 0
    assert reports.enriched_posts(star, reports.Selection(statuses=["draft"])).select("id").collect()[0].id == post(3)


def snapshot(wh: Warehouse) -> dict[str, list]:
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in tables.STAR_TABLES}


def test_rerun_adds_nothing(spark, golden):
    wh = golden[0]
    before = snapshot(wh)
    appended, counts = wh.load()
    assert appended.count() == 0
    assert all(counts[s] == 0 for s in ("dates_added", "authors_added", "statuses_added", "types_added", "facts_added", "captures_rejected"))
    assert snapshot(wh) == before


def test_restart_after_a_stop_converges(spark):
    raw = raw_rows(spark, GOLDEN)
    whole = fresh_warehouse(spark)
    whole.create()
    whole.append("post_captures", raw)
    whole.load()
    stopped = fresh_warehouse(spark)
    stopped.create()
    stopped.append("post_captures", raw)
    stopped.stage()
    stopped.quarantine_captures()
    stopped.load_dimensions(names=("date", "author"))  # stopped here, before status, type and facts
    stopped.load()
    assert snapshot(stopped) == snapshot(whole)


def test_input_order_and_partitioning_do_not_matter(spark):
    a = fresh_warehouse(spark)
    a.create()
    a.append("post_captures", raw_rows(spark, GOLDEN))
    a.load()
    b = fresh_warehouse(spark)
    b.create()
    b.append("post_captures", raw_rows(spark, list(reversed(GOLDEN))).repartition(5, "_pos").orderBy(F.rand(7)))
    b.load()
    assert snapshot(a) == snapshot(b)


def test_copies_of_a_capture_and_upper_case_ids_make_one_post(spark):
    rows = [GOLDEN[0], GOLDEN[0], GOLDEN[1]]
    raw = raw_rows(spark, rows)
    # The same post again under an upper-case id, captured later.
    upper = raw.filter("_pos = 0").select(
        F.lit("c-upper").alias("capture_id"),
        F.upper("doc").alias("doc"),
        (F.col("_ingested_at") + F.expr("INTERVAL 1 DAY")).alias("_ingested_at"),
        F.lit("later.json").alias("_page"),
        F.lit(0).alias("_pos"),
        "ingest_date",
    )
    wh = fresh_warehouse(spark)
    wh.create()
    wh.append("post_captures", raw.unionByName(upper))
    facts, counts = wh.load()
    assert counts["captures_staged"] == 3
    assert sorted(r.id for r in facts.collect()) == [post(1), post(2)]


def test_invalid_captures_are_quarantined_before_dimensions(spark):
    rows = list(GOLDEN[:2])
    raw = raw_rows(spark, rows)
    bad = spark.createDataFrame(
        [
            ("bad1", json.dumps({"id": "post-1", "owner_id": owner(9), "owner_username": "zed", "status": "odd"}), LOAD_TIME[1], "load1.json", 7, LOAD_TIME[1].date()),
            ("bad2", json.dumps({"id": post(8), "owner_id": "usr_1", "owner_username": "zed"}), LOAD_TIME[1], "load1.json", 8, LOAD_TIME[1].date()),
            ("bad3", json.dumps({"id": post(9), "tabcoins": 3000000000}), LOAD_TIME[1], "load1.json", 9, LOAD_TIME[1].date()),
            ("bad4", "[1, 2]", LOAD_TIME[1], "load1.json", 10, LOAD_TIME[1].date()),
        ],
        tables.schema("post_captures"),
    )
    wh = fresh_warehouse(spark)
    wh.create()
    wh.append("post_captures", raw.unionByName(bad))
    facts, counts = wh.load()
    reasons = {r.capture_id: r.reason for r in wh.read("rejects").collect()}
    assert reasons == {"bad1": "bad_id", "bad2": "bad_owner_id", "bad3": "counter_out_of_range", "bad4": "bad_id"}
    assert facts.count() == 2
    assert "odd" not in as_dict(wh.read("star_status"), "status", "status_key")
    assert "zed" not in {r.owner_username for r in wh.read("star_author").collect()}


def test_strict_load_refuses_without_writing(spark):
    rows = [GOLDEN[0], (1, 1, 9, 9, "x", "draft", "content", "2024-02-28", "2024-02-28", None, "1")]
    wh = fresh_warehouse(spark)
    wh.create()
    wh.append("post_captures", raw_rows(spark, rows))
    with pytest.raises(StrictLoadError):
        wh.load(strict=True)
    assert all(wh.read(t).count() == 0 for t in tables.STAR_TABLES)
    facts, _ = wh.load()
    assert facts.count() == 2


def test_empty_raw_store_leaves_staging_alone(spark):
    wh = fresh_warehouse(spark)
    wh.create()
    wh.append("post_captures", raw_rows(spark, GOLDEN[:1]))
    wh.stage()
    staged_before = wh.read("staged_posts").count()
    empty = fresh_warehouse(spark)
    empty.create()
    assert empty.stage() == 0
    assert wh.read("staged_posts").count() == staged_before == 1


def test_newest_posts_pages_follow_the_full_ordering(spark):
    valid = valid_captures(stage_posts(raw_rows(spark, GOLDEN)))
    firsts = {}
    for r in sorted(valid.collect(), key=lambda r: (r._ingested_at, r._page, r._pos)):
        firsts.setdefault(r.id, r)
    # Newest first, posts without a publication time last, then by id.
    order = sorted(firsts.values(), key=lambda r: (r.published_at is None, -(r.published_at.timestamp() if r.published_at else 0), r.id))
    want = [r.id for r in order]
    pages = [[r.id for r in newest_posts_page(valid, page, 3).collect()] for page in (1, 2, 3, 4)]
    assert pages[0] + pages[1] + pages[2] == want[:9]
    assert pages[2] == want[6:9] and pages[3] == []
