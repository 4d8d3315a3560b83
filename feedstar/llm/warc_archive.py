"""Web pages as WARC records, with each distinct payload stored once.

An archive is a folder of two tables. ``payloads`` holds every distinct payload
under its SHA-256; ``records`` holds the exact header of every record and the
digest of its payload. Joining the two restores the records, and every payload
is checked against its digest when it is read.

The first of several pages with one payload is a ``response`` record, the
others are ``revisit`` records that refer to it. Records can also be exchanged
as plain WARC files.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators.joins import FREQUENT_ROWS, join_lookup
from feedstar.session import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
#: A payload that very many records share is sent to all tasks if it has at most so many bytes.
SMALL_PAYLOAD = 64 * 1024


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as WARC digests are written."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: str) -> Column:
    """A record's URN, the same whenever the page is archived again."""
    digits = F.md5(F.concat(F.lit("page/"), F.coalesce(F.col(page_id).cast("string"), F.lit(""))).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def record_header(captured_at: str) -> Column:
    """The header of a described page's record, up to and with the empty line that ends it."""
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", record_id("page_id")),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, line("WARC-Profile", F.lit(REVISIT_PROFILE))),
        F.when(revisit, line("WARC-Refers-To", record_id("refers_to"))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws(_LINE_END, *lines), F.lit(_LINE_END * 2))


def store_pages(pages: DataFrame, folder: str, min_bytes: int = 0, captured_at: str | None = None, frequent_rows: int = FREQUENT_ROWS) -> None:
    """Write an archive of ``pages`` (page_id, url, html) into the new folder ``folder``.

    The payload is the html in UTF-8; a null html is an empty payload, and a
    null url leaves its header line out. Payloads of fewer than ``min_bytes``
    are not referred to: all their records are responses. Rows that repeat the
    first page's id are responses too.
    """
    captured_at = captured_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    contents = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    contents.select("sha256", "payload").dropDuplicates(["sha256"]).write.parquet(f"{folder}/payloads")

    described = materialize(contents.select("page_id", "url", "sha256", base32_sha1(F.col("payload")).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")))
    shared = described.where(F.col("payload_bytes") >= min_bytes).groupBy("sha256").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    placed = join_lookup(described, shared.where("copies > 1").drop("copies"), ["sha256"], ["page_id", "url"], frequent_rows=frequent_rows)
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    typed = placed.withColumns({"record_type": F.when(revisits, "revisit").otherwise("response"), "refers_to": F.when(revisits, F.col("first"))})
    typed.select("page_id", "record_type", "refers_to", record_header(captured_at).alias("header"), "sha256").write.parquet(f"{folder}/records")


def restore_records(spark: SparkSession, folder: str, frequent_rows: int = FREQUENT_ROWS) -> DataFrame:
    """Every record of an archive with its full payload, also where the record itself only refers to it.

    Columns: page_id, record_type, refers_to, header, payload, payload_bytes
    and payload_digest, the last two computed from the bytes read. A payload
    that no longer has the digest it is stored under stops the job.
    """
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "sha256")).cast("binary")
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(damaged))
    payloads = payloads.select("sha256", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    records = spark.read.parquet(f"{folder}/records")
    small = F.col("payload_bytes") <= SMALL_PAYLOAD
    return join_lookup(records, payloads, ["sha256"], ["page_id", "header"], frequent_rows=frequent_rows, may_broadcast=small).drop("sha256")


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write restored records as WARC files; a revisit record has a header only.

    Each partition becomes one file, which Spark names ``part-*.txt``.
    """
    block = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    # The text writer copies the bytes of a string as they are and ends each record as WARC wants it.
    records.select(F.concat(F.col("header").cast("binary"), block).cast("string").alias("value")).write.text(folder, lineSep=_LINE_END * 2)


def split_records(data: bytes) -> Iterator[tuple[str, bytes]]:
    """Header and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        header = data[at:end].decode("utf-8", "replace")
        fields = dict(line.lower().split(":", 1) for line in header.splitlines()[1:] if ":" in line)
        length = int(fields["content-length"])
        yield header, data[end : end + length]
        at = end + length + 4


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Header and block of every record in WARC files, compressed by gzip or not; each file is read as a whole."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                plain = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                yield pd.DataFrame(split_records(plain), columns=["header", "block"])

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, "header string, block binary")
