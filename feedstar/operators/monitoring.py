"""What the insert-only warehouse does not show: later changes to posts and authors, and late pages.

The star keeps the first capture of a post and the first name of an owner for
good. These reports read the captures to show what changed since, and how
late pages reached the raw store. Each aggregates per post, owner or page
before any join, so a prolific owner or a much recaptured post costs one row
per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions.coerce import normalized_id, utc_date
from feedstar.tables import ARRIVAL, COUNTER_FIELDS


def author_renames(valid: DataFrame, authors: DataFrame) -> DataFrame:
    """Stored authors whose latest naming capture gives a different name than the stored one.

    Columns: owner_id, stored_name, latest_name, renamed_at (capture time of
    that latest naming capture), capture_id.
    """
    named = valid.filter(F.col("owner_id").isNotNull() & F.col("owner_username").isNotNull())
    latest = named.groupBy("owner_id").agg(F.max(F.struct(*ARRIVAL, "owner_username", "capture_id")).alias("_last"))
    stored = authors.select(normalized_id("owner_id").alias("owner_id"), F.col("owner_username").alias("stored_name"))
    joined = latest.join(stored, "owner_id")
    return joined.filter(F.col("_last.owner_username") != F.col("stored_name")).select(
        "owner_id",
        "stored_name",
        F.col("_last.owner_username").alias("latest_name"),
        F.col("_last._ingested_at").alias("renamed_at"),
        F.col("_last.capture_id").alias("capture_id"),
    )


def latest_post_counters(valid: DataFrame) -> DataFrame:
    """Per post, the status and counters of its latest valid capture, and how often it was captured."""
    latest = valid.groupBy("id").agg(
        F.max(F.struct(*ARRIVAL, "capture_id", "status", *COUNTER_FIELDS)).alias("_last"),
        F.count(F.lit(1)).alias("capture_count"),
    )
    return latest.select(
        "id",
        F.col("_last.capture_id").alias("capture_id"),
        F.col("_last.status").alias("status"),
        *[F.col(f"_last.{c}").cast("int").alias(c) for c in COUNTER_FIELDS],
        F.col("_last._ingested_at").alias("_ingested_at"),
        "capture_count",
    )


def late_landed_pages(raw: DataFrame) -> DataFrame:
    """Raw pages stored on a later UTC day than they were captured, with the delay in days.

    Columns: _page, _ingested_at, ingest_date, days_late, captures (distinct
    capture ids of the page; a page stored twice counts once).
    """
    per_page = raw.groupBy("_page", "_ingested_at", "ingest_date").agg(F.count_distinct("capture_id").alias("captures"))
    days_late = F.datediff("ingest_date", utc_date("_ingested_at"))
    return per_page.select("_page", "_ingested_at", "ingest_date", days_late.alias("days_late"), "captures").filter(
        F.col("days_late") > 0
    )
