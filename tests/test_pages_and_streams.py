"""Landed pages, their ingest, both streams, the JDBC export, and the shape of job plans.

All pages, posts and texts here are made up for the test, including the
broken bodies.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedstar import jobs, tables
from feedstar.operators import dimensions, facts, joins
from feedstar.operators.facts import new_fact_rows
from feedstar.operators.joins import absent_from
from feedstar.operators.reports import enriched_posts
from feedstar.operators.staging import stage_posts
from feedstar.plans import warehouse
from feedstar.plans.warehouse import Warehouse
from feedstar.sources import pages as page_ops
from feedstar.streaming.loads import stream_incremental_load
from feedstar.streaming.pages import stream_ingest_pages
from tests.conftest import data_dir
from tests.test_loads import GOLDEN, fact_tuples, raw_rows

UTC = dt.timezone.utc
T1 = dt.datetime(2025, 1, 2, 8, 0, tzinfo=UTC)
ITEM = {"id": "00000000-0000-4000-8000-000000000101", "title": "café \U0001F600", "tabcoins": 1e3, "meta": {"a": [1, 2]}}

PAGES = [
    ("good.json", T1, 200, json.dumps([ITEM, {"id": "x", "n": None}])),
    ("pretty.json", T1, 200, "\n  [\n    {\"id\": \"p\"} ,\n    \"{\\\"id\\\": \\\"not an object\\\"}\",\n    3, null, [1], true\n  ]\n"),
    ("escaped.json", T1, 200, '[{"title": "caf\\u00e9"}]'),
    ("error.json", T1, 500, '{"name": "error", "message": "boom"}'),
    ("truncated.json", T1, 200, '[{"id": "a"}, {"id": '),
    ("empty-body.json", T1, 200, ""),
    ("empty-array.json", T1, 200, "[]"),
    ("good.json", T1, 200, json.dumps([ITEM, {"id": "x", "n": None}])),
]


def landed(spark, rows=PAGES):
    return spark.createDataFrame(rows, tables.schema("landed_pages"))


def test_page_items_and_rejects(spark):
    pages = page_ops.distinct_pages(landed(spark))
    items = {(r._page, r._pos): json.loads(r.doc) for r in page_ops.page_items(pages).collect()}
    assert items == {
        ("good.json", 0): ITEM,
        ("good.json", 1): {"id": "x", "n": None},
        ("pretty.json", 0): {"id": "p"},
        ("escaped.json", 0): {"title": "café"},
    }
    rejects = {(r._page, r._pos, r.reason) for r in page_ops.page_rejects(pages).collect()}
    assert rejects == {
        ("pretty.json", 1, "not_object"),
        ("pretty.json", 2, "not_object"),
        ("pretty.json", 3, "not_object"),
        ("pretty.json", 4, "not_object"),
        ("pretty.json", 5, "not_object"),
        ("error.json", None, "not_array"),
        ("truncated.json", None, "not_array"),
        ("empty-body.json", None, "not_array"),
    }


def test_pages_of_a_batch_are_split_one_at_a_time():
    body = json.dumps([{"title": "x" * 99_000}] * 10)
    batch = pa.RecordBatch.from_pydict({"page_name": [f"{i}.json" for i in range(40)], "_micros": [0] * 40, "body": [body] * 40})
    tracemalloc.start()
    items = sum(portion.num_rows for portion in page_ops._split_pages(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert items == 400
    assert peak < 10 * len(body)


def test_ingest_skips_known_pages_and_a_rerun_adds_nothing(spark):
    wh = Warehouse(spark, tempfile.mkdtemp() + "/wh")
    wh.create()
    first = wh.ingest_pages(landed(spark), dt.date(2025, 1, 2))
    assert first == {"pages_read": 7, "pages_rejected": 3, "items_rejected": 5, "items_ingested": 4}
    raw = wh.read("post_captures")
    assert raw.select("capture_id").distinct().count() == 4
    assert {r.ingest_date for r in raw.collect()} == {dt.date(2025, 1, 2)}
    second = wh.ingest_pages(landed(spark), dt.date(2025, 1, 3))
    # Pages without object items never reach the raw store, so they are read again, but add nothing.
    assert second == {"pages_read": 4, "pages_rejected": 0, "items_rejected": 0, "items_ingested": 0}
    assert wh.read("post_captures").count() == 4
    assert wh.read("rejects").count() == 8


def test_an_ingest_stopped_between_files_is_completed(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp() + "/wh")
    wh.create()
    append = wh.append

    def append_half(name, df):
        if name != "post_captures":
            return append(name, df)
        append(name, df.where("_pos = 0"))
        raise InterruptedError("stopped while files were committed")

    monkeypatch.setattr(wh, "append", append_half)
    with pytest.raises(InterruptedError):
        wh.ingest_pages(landed(spark))
    monkeypatch.undo()
    assert wh.read("post_captures").count() == 3
    for added in (1, 0):
        assert wh.ingest_pages(landed(spark))["items_ingested"] == added
        assert wh.read("post_captures").count() == wh.read("post_captures").select("_page", "_pos").distinct().count() == 4


def test_a_stop_while_staging_leaves_staging_complete(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp() + "/wh")
    wh.create()
    wh.append("post_captures", raw_rows(spark, GOLDEN).where("_page = 'load1.json'"))
    wh.load_new()
    before = wh.read("staged_posts").count()

    def broken(raw):
        return stage_posts(raw).withColumn("slug", F.raise_error(F.lit("stopped while staging")).cast("string"))

    monkeypatch.setattr(warehouse, "stage_posts", broken)
    with pytest.raises(Exception, match="stopped while staging"):
        wh.load()
    monkeypatch.undo()
    assert wh.read("staged_posts").count() == before > 0
    wh.append("post_captures", raw_rows(spark, GOLDEN).where("_page != 'load1.json'"))
    wh.load_new()
    assert wh.read("staged_posts").select("capture_id").distinct().count() == wh.read("post_captures").select("capture_id").distinct().count()


def _land(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}")


def test_page_stream_across_restarts_equals_one_ingest(spark):
    root = tempfile.mkdtemp()
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    streamed = Warehouse(spark, f"{root}/streamed")
    pages = landed(spark)
    _land(pages.filter(F.col("page_name").isin("good.json", "pretty.json")), landing, "a")
    stream_ingest_pages(spark, f"{landing}/*/*.parquet", streamed, checkpoint)
    # The same page lands again in a later file, together with new ones.
    _land(pages.filter(~F.col("page_name").isin("pretty.json")), landing, "b")
    stream_ingest_pages(spark, f"{landing}/*/*.parquet", streamed, checkpoint)
    stream_ingest_pages(spark, f"{landing}/*/*.parquet", streamed, checkpoint)
    batch = Warehouse(spark, f"{root}/batch")
    batch.create()
    batch.ingest_pages(pages)

    def rows(wh):
        return sorted((r._page, r._pos, r.capture_id, r.doc) for r in wh.read("post_captures").collect())

    assert rows(streamed) == rows(batch)
    assert sorted(map(tuple, streamed.read("rejects").collect()), key=repr) == sorted(
        map(tuple, batch.read("rejects").collect()), key=repr
    )


def test_capture_stream_in_arrival_order_equals_one_batch_load(spark):
    root = tempfile.mkdtemp()
    raw = raw_rows(spark, GOLDEN)
    streamed = Warehouse(spark, f"{root}/streamed")
    for load in (1, 2):
        _land(raw.filter(F.col("_page") == f"load{load}.json"), f"{root}/raw", f"load{load}")
        stream_incremental_load(spark, f"{root}/raw/*/*.parquet", streamed, f"{root}/checkpoint")
    batch = Warehouse(spark, f"{root}/batch")
    batch.create()
    batch.append("post_captures", raw)
    batch.load()
    assert fact_tuples(streamed.read("star_post")) != [] and streamed.read("staged_posts").count() == 0

    def values(wh):
        return sorted(tuple(r) for r in jobs.facts_with_values(wh).drop("_ingested_at").collect())

    assert values(streamed) == values(batch)


PLAN_JOBS = ["stage_posts", "posts_per_author", "posts_per_created_day", "enriched_posts", "check_foreign_keys",
             "first_capture_per_post", "dashboard_refresh", "new_dimension_members"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["stage_posts", "posts_per_author", "enriched_posts", "first_capture_per_post"])
def test_post_sized_steps_never_use_one_partition(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def _write_page_files(folder, pages):
    import os

    os.makedirs(folder, exist_ok=True)
    for name, _, _, body in pages:
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)


def test_page_files_read_as_landed_pages_and_stream(spark):
    root = tempfile.mkdtemp()
    unique = {p[0]: p for p in PAGES}.values()
    _write_page_files(f"{root}/landing", unique)
    read = page_ops.read_page_files(spark, f"{root}/landing")
    # Spark's file reader skips the zero-byte file.
    assert {r.page_name: r.body for r in read.collect()} == {p[0]: p[3] for p in unique if p[3]}
    batch = Warehouse(spark, f"{root}/batch")
    batch.create()
    batch.ingest_pages(read)
    streamed = Warehouse(spark, f"{root}/streamed")
    stream_ingest_pages(spark, f"{root}/landing", streamed, f"{root}/checkpoint", max_files_per_trigger=2, page_files=True)

    def rows(wh):
        return sorted((r._page, r._pos, r.doc) for r in wh.read("post_captures").collect())

    assert rows(streamed) == rows(batch) and len(rows(batch)) == 4


def _plan_without_broadcasts(spark, df) -> str:
    """The physical plan as it would be with dimensions too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_dimension_members_are_combined_before_any_shuffle(spark):
    folder = data_dir("sf0.001")
    valid = jobs._valid(spark, folder)
    star = jobs.read_star(spark, folder)
    known = None
    for dim in dimensions.DIMENSIONS:
        part = dim.existing_members(star[dim.table])
        known = part if known is None else known.unionByName(part)
    plan = _plan_without_broadcasts(spark, absent_from(dimensions.first_appearances(valid), known, ["dimension", "member"]))
    assert "partial_min" in plan
    assert "LeftAnti" not in plan
    # The join reuses the aggregation's partitioning: only the known members are shuffled for it.
    assert plan.count("Exchange hashpartitioning(dimension") == 2


def test_new_facts_rank_only_captures_of_new_posts(spark, monkeypatch):
    folder = data_dir("sf0.001")
    valid, star = jobs._valid(spark, folder), jobs.read_star(spark, folder)
    usual = new_fact_rows(valid, star)
    plan = _plan_without_broadcasts(spark, usual)
    # The ids pick their captures before those are ranked.
    assert plan.index("WindowGroupLimit") < plan.index("BroadcastHashJoin [id#")
    monkeypatch.setattr(facts, "BROADCAST_MAX_ROWS", 1)
    first = new_fact_rows(valid, star)
    plan = _plan_without_broadcasts(spark, first)
    assert "WindowGroupLimit" in plan and "LeftAnti" not in plan and "LeftSemi" not in plan
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, usual.collect()), key=repr)


def test_a_load_without_new_posts_ranks_nothing(spark):
    folder = data_dir("sf0.001")
    valid, star = jobs._valid(spark, folder), jobs.read_star(spark, folder)
    loaded = star["star_post"].unionByName(new_fact_rows(valid, star))
    rest = new_fact_rows(valid, dict(star, star_post=loaded))
    plan = rest._jdf.queryExecution().executedPlan().toString()
    assert rest.count() == 0 and "Sort" not in plan and "Window" not in plan and "Scan parquet" not in plan


def test_a_prolific_author_changes_no_result(spark, monkeypatch):
    folder = data_dir("sf0.001")
    valid, star = jobs._valid(spark, folder), jobs.read_star(spark, folder)
    usual = [sorted(map(tuple, df.collect()), key=repr) for df in (enriched_posts(star), new_fact_rows(valid, star))]
    monkeypatch.setattr(joins, "FREQUENT_ROWS", 5)
    spread = enriched_posts(star), new_fact_rows(valid, star)
    assert all("_lane" in df._jdf.queryExecution().optimizedPlan().toString() for df in spread)
    assert [sorted(map(tuple, df.collect()), key=repr) for df in spread] == usual


def test_name_conflicts_aggregate_before_meeting_the_author_dimension(spark):
    folder = data_dir("sf0.001")
    df = jobs.new_owner_name_conflicts(spark, folder)
    plan = _plan_without_broadcasts(spark, df)
    assert "partial_count" in plan and "LeftAnti" not in plan
