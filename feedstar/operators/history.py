"""How posts and authors developed: what the insert-only star leaves out.

The star keeps a post's first capture and an owner's first name for good. The
tables built here keep every day's last capture of a post and every name an
owner has carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar import tables
from feedstar.functions.coerce import normalized_id, utc_date
from feedstar.tables import ARRIVAL, COUNTER_FIELDS


def post_snapshots(valid: DataFrame) -> DataFrame:
    """One row per post and UTC day with a capture: the day's last status and counters.

    ``tabcoins_change`` compares with the post's previous snapshot and is null
    on its first. Captures are reduced map-side to one row per post and day, so
    the window sees at most one row per day of a post.
    """
    daily = valid.groupBy("id", utc_date("_ingested_at").alias("snapshot_date")).agg(
        F.max(F.struct(*ARRIVAL, "capture_id", "status", *COUNTER_FIELDS)).alias("_last"),
        F.count(F.lit(1)).alias("capture_count"),
    )
    coins = F.col("_last.tabcoins")
    previous = F.lag(coins).over(Window.partitionBy("id").orderBy("snapshot_date"))
    return daily.select(
        "id",
        "snapshot_date",
        F.col("_last.status").alias("status"),
        *[F.col(f"_last.{c}").cast("int").alias(c) for c in ("tabcoins", "tabcoins_credit", "tabcoins_debit")],
        F.col("_last.children_deep_count").cast("int").alias("children_count"),
        "capture_count",
        (coins - previous).alias("tabcoins_change"),
    ).select(*tables.columns("post_snapshots"))


def _name_changes(names: DataFrame, *within: str) -> DataFrame:
    """The rows of (owner_id, since, owner_username) whose name differs from the one before it, per ``within``."""
    before = F.lag("owner_username").over(Window.partitionBy(*within).orderBy(F.col("since").asc_nulls_first()))
    return names.withColumn("_before", before).filter(~F.col("owner_username").eqNullSafe(F.col("_before"))).drop("_before")


def author_history(valid: DataFrame, authors: DataFrame) -> DataFrame:
    """Every name each owner has carried, as numbered versions without gaps or overlaps.

    The name stored in the author dimension comes first, with no start; the
    names of captures follow by capture time. Repeated names are removed within
    each month before an owner's months meet, so an owner with a large part of
    all captures is spread over many tasks.
    """
    stored = (
        authors.filter("owner_id is not null and owner_username is not null")
        .groupBy(normalized_id("owner_id").alias("owner_id"))
        .agg(F.min(F.struct("author_key", "owner_username"))["owner_username"].alias("owner_username"))
        .select("owner_id", F.lit(None).cast("timestamp").alias("since"), "owner_username")
    )
    captured = (
        valid.filter("owner_id is not null and owner_username is not null")
        .groupBy("owner_id", F.col("_ingested_at").alias("since"))
        .agg(F.max(F.struct("_page", "_pos", "owner_username"))["owner_username"].alias("owner_username"))
        .withColumn("_month", F.trunc(utc_date("since"), "month"))
    )
    monthly = _name_changes(captured, "owner_id", "_month").drop("_month")
    versions = _name_changes(stored.unionByName(monthly), "owner_id")
    in_order = Window.partitionBy("owner_id").orderBy(F.col("since").asc_nulls_first())
    return versions.select(
        "owner_id",
        F.row_number().over(in_order).alias("version"),
        "owner_username",
        F.col("since").alias("valid_from"),
        F.lead("since").over(in_order).alias("valid_to"),
    )
