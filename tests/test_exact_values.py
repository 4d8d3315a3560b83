"""Stated results for inputs at the edges of what the feed may hold; all of them are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from feedstar.functions.coerce import lenient_counter, utc_date
from feedstar.operators.facts import unseen_posts
from feedstar.session import use_utc
from feedstar.sources.pages import parsed_elements
from feedstar.sources.raw import doc_fields, present_keys, raw_fields

PAGES = "page_name string, fetched_at timestamp, body string"


def test_counters_are_truncated(spark):
    cases = {
        "1.5e0": 1, "39e-1": 3, "-3.9e0": -3, "0.9999999999999999999e0": 0, "12345678.9": 12345678, "00012e2": 1200,
        "9223372036854775807": 2**63 - 1, "9223372036854775808": 0, "1e19": 0, "1e-99": 0, "-.5e1": -5, "1e": 0,
    }
    rows = spark.createDataFrame([(c,) for c in cases], "text string")
    assert {r.text: r.n for r in rows.select("text", lenient_counter("text").alias("n")).collect()} == cases


def test_dates_of_last_microseconds(spark):
    use_utc(spark)
    days = ["2500-12-31", "9999-12-31", "1969-12-31"]
    rows = spark.createDataFrame([(f"{d}T23:59:59.999999Z",) for d in days], "t string")
    assert [r.d for r in rows.select(utc_date(F.col("t").cast("timestamp")).cast("string").alias("d")).collect()] == days


def test_pages_with_odd_items_are_kept_and_broken_ones_refused(spark):
    use_utc(spark)
    digits, deep = "7" * 5_000, "[" * 500 + "]" * 500
    bodies = {
        "twice": ('[{"a":1,"a":2},{"b":1}]', [(True, '{"a":1,"a":2}'), (True, '{"b":1}')]),
        "exact": ('[{"n":9007199254740993.5} , {"n": 1e999}]', [(True, '{"n":9007199254740993.5}'), (True, '{"n": 1e999}')]),
        "digits": (f'[{{"n":{digits}}},{deep}]', [(True, f'{{"n":{digits}}}'), (False, deep)]),
        "mixed": (' [null, "s"] ', [(False, "null"), (False, '"s"')]),
        "after": ('[{"id":"z"}] oops', [(False, None)]),
        "two": ("[1]],[2", [(False, None)]),
        "comma": ("[1,]", [(False, None)]),
        "no number": ("[NaN]", [(False, None)]),
        "no text": (None, [(False, None)]),
        "long and broken": ("oops " + "1" * 25_000_000, [(False, None)]),
        "empty": ("[]", []),
    }
    far = dt.datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    rows = parsed_elements(spark.createDataFrame([(n, far, b) for n, (b, _) in bodies.items()], PAGES)).withColumn("_ingested_at", F.col("_ingested_at").cast("string"))
    rows = rows.orderBy("_pos").collect()
    for name, (_, expected) in bodies.items():
        assert [(r._is_object, r.doc) for r in rows if r._page == name] == expected
    assert {r._ingested_at for r in rows} == {"9999-12-31 23:59:59.999999"}


def test_a_very_large_page_is_read_whole(spark):
    # 140 MB, with one value longer than Spark's JSON parser takes.
    page = spark.range(1).select(
        F.lit("large").alias("page_name"),
        F.current_timestamp().alias("fetched_at"),
        F.concat(F.lit('[{"t":"'), F.repeat(F.lit("x"), F.lit(30_000_000)), F.lit('"}'), F.repeat(F.lit(',{"id":"' + "y" * 990 + '"}'), F.lit(110_000)), F.lit("]")).alias("body"),
    )
    got = parsed_elements(page).groupBy("_is_object").agg(F.count("*").alias("n"), F.sum(F.length("doc")).alias("size"), F.max("_pos").alias("last")).collect()
    assert [tuple(r) for r in got] == [(True, 110_001, 30_000_008 + 110_000 * 999, 110_000)]


def test_broken_documents_have_null_fields(spark):
    docs = ["{'id':'a'}", '{"id":"a"} xyz', '{"id":"a","tabcoins":NaN}', '{"id":"a"} {"id":"b"}', '{"id":"a"}}', '{"id":"a"}] {}', '{"id":"a"},1] {}', '{"id":"a","tabcoins":01.5}']
    whole = [' {"id":"a"}\n', '{"id":"a","meta":{"x":{}}}', '{"id":"a","slug":"}"}']
    rows = spark.createDataFrame([(d,) for d in docs + whole], "doc string").select(doc_fields()["id"].alias("id"), present_keys().alias("keys"))
    assert [r.id for r in rows.collect()] == [None] * len(docs) + ["a"] * len(whole)
    assert [r.keys for r in rows.collect()][3:7] == [None] * 4


def test_numbers_keep_their_text(spark):
    cases = {
        "3.10": "3.10", "1e3": "1e3", "12345678.9": "12345678.9", "-0": "-0", "7": "7", "1E+2": "1E+2", "true": "true", "null": None,
        "123456789012345678901234567890": "123456789012345678901234567890", '"3.10"': "3.10", '"a: 1.50 \\" 2.0"': 'a: 1.50 " 2.0', '{"x":[1.50,"1.50",-2]}': '{"x":[1.50,"1.50",-2]}',
    }
    raw = spark.createDataFrame([(v, f'{{"title":"b: 9.90","tabcoins":{v},"slug":2.0}}') for v in cases], "capture_id string, doc string")
    fields = raw_fields(raw.selectExpr("*", "timestamp'2024-01-01' _ingested_at", "'p' _page", "1 _pos"))
    got = fields.select("capture_id", "tabcoins", "title", "slug", lenient_counter("tabcoins").alias("n")).collect()
    assert {r.capture_id: r.tabcoins for r in got} == cases
    assert {(r.title, r.slug) for r in got} == {("b: 9.90", "2.0")}


def test_numbers_just_beyond_a_whole_one_are_truncated(spark):
    raw = spark.createDataFrame([('{"tabcoins":0.99999999999999999999,"tabcoins_debit":-2147483648.99999999999}',)], "doc string")
    fields = raw_fields(raw.selectExpr("'c' capture_id", "*", "timestamp'2024-01-01' _ingested_at", "'p' _page", "1 _pos"))
    assert tuple(fields.select(lenient_counter("tabcoins"), lenient_counter("tabcoins_debit")).first()) == (0, -(2**31))


def test_few_new_posts_do_not_shuffle_the_fact(spark, tmp_path):
    spark.range(2000).selectExpr("cast(id as string) id").write.parquet(f"{tmp_path}/fact")
    fact = spark.read.parquet(f"{tmp_path}/fact")
    new = unseen_posts(spark.createDataFrame([("7",), ("2001",), (None,)], "id string"), fact)
    assert {r.id for r in new.collect()} == {"2001", None}
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "broadcast" in plan
