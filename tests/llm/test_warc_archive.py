"""The WARC archive, against digests and records worked out in plain Python."""

import base64
import hashlib

import pytest

from feedstar.llm import warc_archive

# Made-up pages: copies, an empty and a missing one, a header-like text and line ends in odd places.
PAGES = [
    (5, "https://a.example/5", "<p>same</p>", "x"),
    (2, "https://a.example/2", "<p>same</p>", "x"),
    (9, None, "<p>same</p>", None),
    (1, "https://a.example/1", "é\r\n\r\nWARC/1.1\r\n\r\n", "x"),
    (3, "https://a.example/\r\n3", None, "x"),
    (4, "https://a.example/4", "", "x"),
    (7, "https://a.example/7", "long " * 50_000, "x"),
]


@pytest.mark.parametrize("frequent_rows", [2, 1_000_000])
def test_records_survive_the_archive(spark, tmp_path, frequent_rows):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string")
    warc_archive.store_pages(pages, f"{tmp_path}/archive", captured_at="2024-01-01T00:00:00Z", frequent_rows=frequent_rows)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4
    restored = warc_archive.restore_records(spark, f"{tmp_path}/archive", frequent_rows)
    got = {r.page_id: r for r in restored.collect()}
    first = {5: 2, 9: 2, 4: 3}
    assert len(got) == len(PAGES)
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        row = got[page_id]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (bytes(row.payload), row.payload_bytes, row.payload_digest) == (payload, len(payload), digest)
        assert (row.record_type, row.refers_to) == (("revisit", first[page_id]) if page_id in first else ("response", None))
        assert f"WARC-Payload-Digest: sha1:{digest}\r\n" in row.header

    warc_archive.write_warc_files(restored, f"{tmp_path}/warc")
    read = {r.header: bytes(r.block) for r in warc_archive.read_warc_files(spark, f"{tmp_path}/warc").collect()}
    assert read == {r.header: b"" if r.refers_to else bytes(r.payload) for r in got.values()}


def test_small_payloads_are_not_referred_to(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string")
    warc_archive.store_pages(pages, f"{tmp_path}/archive", min_bytes=5)
    got = {r.page_id: r.refers_to for r in warc_archive.restore_records(spark, f"{tmp_path}/archive").collect()}
    assert got == {5: 2, 9: 2, 2: None, 1: None, 3: None, 4: None, 7: None}


def test_a_damaged_payload_stops_the_job(spark, tmp_path):
    warc_archive.store_pages(spark.createDataFrame([(1, "u", "good")], "page_id long, url string, html string"), f"{tmp_path}/archive")
    payloads = spark.read.parquet(f"{tmp_path}/archive/payloads").selectExpr("sha256", "cast('bad' as binary) as payload")
    payloads.write.parquet(f"{tmp_path}/damaged/payloads")
    spark.read.parquet(f"{tmp_path}/archive/records").write.parquet(f"{tmp_path}/damaged/records")
    with pytest.raises(Exception, match="damaged payload"):
        warc_archive.restore_records(spark, f"{tmp_path}/damaged").collect()


def test_no_pages_make_an_empty_archive(spark, tmp_path):
    warc_archive.store_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archive")
    assert warc_archive.restore_records(spark, f"{tmp_path}/archive").count() == 0
