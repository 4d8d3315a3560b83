"""Typing raw captures into staged rows, and telling valid captures from invalid ones.

Staging is a per-row projection followed by one shuffle that drops copies of a
capture. Validity is a per-row predicate over staged columns, so excluding
invalid captures never needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar import tables
from feedstar.functions.coerce import (
    fits_int32,
    is_uuid,
    iso_instant,
    lenient_counter,
    normalized_id,
)
from feedstar.session import spread
from feedstar.sources.raw import distinct_captures, doc_fields, field_text, present_keys, raw_fields
from feedstar.tables import ARRIVAL, COUNTER_FIELDS, DOC_FIELDS, TIMESTAMP_FIELDS

# Reasons a capture is quarantined, in the order they are tested.
BAD_ID = "bad_id"
BAD_OWNER_ID = "bad_owner_id"
COUNTER_OUT_OF_RANGE = "counter_out_of_range"


def typed_fields(fields: DataFrame, *more: str) -> DataFrame:
    """Coerce the text fields: timestamps leniently to instants, counters leniently to whole numbers; keep ``more`` as it is."""
    typed = []
    for name in DOC_FIELDS:
        if name in TIMESTAMP_FIELDS:
            typed.append(iso_instant(name).alias(name))
        elif name in COUNTER_FIELDS:
            typed.append(lenient_counter(name).alias(name))
        else:
            typed.append(F.col(name))
    return fields.select("capture_id", *typed, *ARRIVAL, *more)


def stage_posts(raw: DataFrame) -> DataFrame:
    """Type every raw capture, one row per capture_id, invalid captures included.

    Fields are read and typed before copies are dropped, so the shuffle moves
    the typed columns and not the whole JSON document.
    """
    return distinct_captures(typed_fields(raw_fields(raw))).select(*tables.columns("staged_posts"))


def invalid_reason() -> Column:
    """The first reason that makes a staged capture invalid, or null for a valid capture."""
    out_of_range = F.lit(False)
    for name in COUNTER_FIELDS:
        out_of_range = out_of_range | ~fits_int32(name)
    return (
        F.when(F.col("id").isNull() | ~is_uuid("id"), F.lit(BAD_ID))
        .when(F.col("owner_id").isNotNull() & ~is_uuid("owner_id"), F.lit(BAD_OWNER_ID))
        .when(out_of_range, F.lit(COUNTER_OUT_OF_RANGE))
    )


def reject_invalid_captures(staged: DataFrame) -> DataFrame:
    """Invalid staged captures with the first reason that applies to each."""
    return (
        staged.select("capture_id", *ARRIVAL, invalid_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
        .select(*tables.columns("rejects"))
    )


def valid_captures(staged: DataFrame) -> DataFrame:
    """Valid staged captures with their post and owner ids in lower case, ready for matching."""
    return staged.filter(invalid_reason().isNull()).withColumns(
        {"id": normalized_id("id"), "owner_id": normalized_id("owner_id")}
    )


def normalize_ids(fields: DataFrame) -> DataFrame:
    """Each capture's post and owner ids in the lower-case form used for matching."""
    return fields.select("capture_id", normalized_id("id").alias("id"), normalized_id("owner_id").alias("owner_id"))


def column_domain_violations(staged: DataFrame) -> DataFrame:
    """One row per capture and column whose staged value breaks its domain.

    Ids must be UUIDs (a null post id is a violation, a null owner id is not);
    counters must fit 32 bits. ``value`` is the staged value as text.
    """
    checks = [
        F.when(F.col("id").isNull() | ~is_uuid("id"), F.struct(F.lit("id").alias("c"), F.col("id").alias("v"))),
        F.when(
            F.col("owner_id").isNotNull() & ~is_uuid("owner_id"),
            F.struct(F.lit("owner_id").alias("c"), F.col("owner_id").alias("v")),
        ),
        *[
            F.when(~fits_int32(name), F.struct(F.lit(name).alias("c"), F.col(name).cast("string").alias("v")))
            for name in COUNTER_FIELDS
        ],
    ]
    exploded = staged.select("capture_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("x"))
    return exploded.select("capture_id", F.col("x.c").alias("column_name"), F.col("x.v").alias("value"))


def coerced_timestamps(raw: DataFrame) -> DataFrame:
    """Each capture's timestamp fields whose key the document holds, as text and as an instant.

    Texts and key presence come from one parse of the document, and copies of
    a capture are dropped once, before the rows are split per field.
    """
    keys = present_keys()
    doc = doc_fields()
    per_capture = distinct_captures(
        spread(raw, "capture_id").select(
            "capture_id",
            *[doc[f].alias(f) for f in TIMESTAMP_FIELDS],
            *[F.coalesce(F.array_contains(keys, f), F.lit(False)).alias(f"_has_{f}") for f in TIMESTAMP_FIELDS],
        )
    )
    rows = F.array(
        *[
            F.when(F.col(f"_has_{f}"), F.struct(F.lit(f).alias("field"), field_text(f).alias("text")))
            for f in TIMESTAMP_FIELDS
        ]
    )
    exploded = per_capture.select("capture_id", F.explode(F.filter(rows, lambda x: x.isNotNull())).alias("x"))
    return exploded.select(
        "capture_id", F.col("x.field").alias("field"), F.col("x.text").alias("text"), iso_instant("x.text").alias("value")
    )


def coerced_counters(fields: DataFrame) -> DataFrame:
    """Each capture's four counters, as text and as the whole number staging gives them."""
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in COUNTER_FIELDS])
    exploded = fields.select("capture_id", F.explode(rows).alias("x"))
    return exploded.select(
        "capture_id", F.col("x.field").alias("field"), F.col("x.text").alias("text"), lenient_counter("x.text").alias("value")
    )


def timestamp_violations(fields: DataFrame) -> DataFrame:
    """Timestamp texts a strict load refuses: non-empty text that the lenient parse turns into null."""
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in TIMESTAMP_FIELDS])
    exploded = fields.select("capture_id", F.explode(rows).alias("x")).select("capture_id", "x.field", "x.value")
    return exploded.filter(
        F.col("value").isNotNull() & (F.col("value") != "") & iso_instant("value").isNull()
    )
