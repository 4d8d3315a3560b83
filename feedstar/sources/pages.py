"""Landed API pages: split JSON-array bodies into items, and quarantine what is not an item.

Spark's JSON functions write an element anew, which changes some numbers, and
give up on very long values. Here the borders of the array's elements are found
in the body's text, one element at a time, and each item is the text between
its borders, character by character as the API sent it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar import tables
from feedstar.operators.joins import absent_from
from feedstar.session import small_enough_to_broadcast, spread

NOT_ARRAY = "not_array"
NOT_OBJECT = "not_object"

_SPACE = re.compile(r"[ \t\n\r]*+")
#: Items are handed on in portions of about so many characters, so that neither a large page nor a batch of pages exists twice as a whole.
_PORTION = 2_000_000


def distinct_pages(landed: DataFrame) -> DataFrame:
    """One row per page name; rows sharing a page name are copies of one landed file."""
    return spread(landed, "page_name").dropDuplicates(["page_name"])


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


#: Numbers are only checked, not converted.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def array_elements(body: str | None) -> list[tuple[int, int, bool]] | None:
    """Start, end and whether it is an object, for each element of a JSON array; null if the text is anything else.

    Only white space may surround the array. Elements nested too deeply for
    Python's JSON reader (tens of thousands of levels) count as broken.
    """
    text = body or ""
    skip = lambda at: _SPACE.match(text, at).end()
    found, at = [], skip(0)
    if not text.startswith("[", at):
        return None
    at = skip(at + 1)
    if not text.startswith("]", at):
        while True:
            try:
                value, end = _DECODER.raw_decode(text, at)
            except (ValueError, RecursionError):
                return None
            found.append((at, end, isinstance(value, dict)))
            at = skip(end)
            if not text.startswith(",", at):
                break
            at = skip(at + 1)
    return found if text.startswith("]", at) and skip(at + 1) == len(text) else None


_ELEMENT_TYPES = pa.schema(
    [("_page", pa.string()), ("_micros", pa.int64()), ("_pos", pa.int32()), ("_is_object", pa.bool_()), ("doc", pa.string())]
)


def _split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of each page, which is turned into a Python text alone and not with its whole batch."""

    def portion(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(_ELEMENT_TYPES)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ELEMENT_TYPES)], schema=_ELEMENT_TYPES)

    for batch in batches:
        rows, size = [], 0
        for i in range(batch.num_rows):
            page, micros, body = (column[i].as_py() for column in batch.columns)
            elements = array_elements(body)
            if elements is None:
                rows.append((page, micros, None, False, None))
            for pos, (start, end, is_object) in enumerate(elements or ()):
                rows.append((page, micros, pos, is_object, body[start:end]))
                size += end - start
                if size > _PORTION:
                    yield portion(rows)
                    rows, size = [], 0
        yield portion(rows)


def parsed_elements(pages: DataFrame) -> DataFrame:
    """One row per array element (_is_object, doc set), plus one row per non-array page (_pos null).

    Columns: _page, _ingested_at, _pos, _is_object, doc. Both rejects and
    items are read from this one pass over each body.
    """
    bodies = pages.select("page_name", F.unix_micros("fetched_at").alias("_micros"), "body")
    split = bodies.mapInArrow(_split_pages, "_page string, _micros long, _pos int, _is_object boolean, doc string")
    return split.select("_page", F.timestamp_micros("_micros").alias("_ingested_at"), "_pos", "_is_object", "doc")


def items_of(elements: DataFrame) -> DataFrame:
    """Object elements of :func:`parsed_elements` as page items."""
    return elements.filter(F.col("_is_object")).select("_page", "_pos", "_ingested_at", "doc")


def rejects_of(elements: DataFrame) -> DataFrame:
    """Non-array pages and non-object elements of :func:`parsed_elements` as rejects."""
    return elements.filter(~F.col("_is_object")).select(
        F.lit(None).cast("string").alias("capture_id"),
        "_ingested_at",
        "_page",
        "_pos",
        F.when(F.col("_pos").isNull(), F.lit(NOT_ARRAY)).otherwise(F.lit(NOT_OBJECT)).alias("reason"),
    )


def page_items(pages: DataFrame) -> DataFrame:
    """One row per object element of a JSON-array body: _page, _pos (index among all elements), _ingested_at, doc."""
    return items_of(parsed_elements(pages))


def page_rejects(pages: DataFrame) -> DataFrame:
    """Bodies that are not JSON arrays (one row, _pos null) and array elements that are not objects."""
    return rejects_of(parsed_elements(pages)).select(*tables.columns("rejects"))


def capture_id(page: str = "_page", pos: str = "_pos") -> F.Column:
    """A 24-hex capture id derived from page name and position, so a retried ingest gives the same ids."""
    return F.substring(F.sha2(F.concat_ws("/", F.col(page), F.col(pos).cast("string")), 256), 1, 24)


def pages_not_in(names: DataFrame, raw: DataFrame) -> DataFrame:
    """The page names (one column, ``page_name``, distinct) that no raw capture came from.

    A day's landed pages are few next to the raw store. When a count confirms
    that, the raw store is probed with the landed names broadcast, so it is
    scanned but never shuffled; otherwise its page names are reduced map-side
    before they meet the landed names.
    """
    raw_pages = raw.select(F.col("_page").alias("page_name"))
    if small_enough_to_broadcast(names)[0]:
        seen = raw_pages.join(F.broadcast(names), "page_name", "left_semi").distinct()
    else:
        seen = raw_pages.distinct()
    return absent_from(names, seen, ["page_name"])


def raw_rows(items: DataFrame, ingest_date) -> DataFrame:
    """Page items shaped as raw-store rows stamped with the ingest date."""
    return items.select(
        capture_id().alias("capture_id"),
        "doc",
        "_ingested_at",
        "_page",
        "_pos",
        F.lit(ingest_date).cast("date").alias("ingest_date"),
    ).select(*tables.columns("post_captures"))


def read_page_files(spark, path: str) -> DataFrame:
    """Landed API responses stored one body per file, shaped as landed pages.

    Each file is one page: its name is the page name and its modification time
    the fetch time; the HTTP status is not kept in the file. Whole files are
    read as single values, so a pretty-printed body spanning lines stays one page.
    Spark's file reader skips zero-byte files, so an empty response file gives
    no page at all (a landed-pages table row with an empty body is rejected).
    """
    files = spark.read.text(path, wholetext=True)
    return as_landed_pages(files)


def as_landed_pages(files: DataFrame) -> DataFrame:
    """Text rows of whole files (``value`` plus file metadata) as landed pages."""
    return files.select(
        F.col("_metadata.file_name").alias("page_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("value").alias("body"),
    )
