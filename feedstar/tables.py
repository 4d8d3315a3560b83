"""Table names, column orders and schemas of the raw layer and the star schema.

Every writer selects columns in the order given here before it writes, so a
table never depends on the column order of the DataFrame that produced it.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# The fifteen item fields the staging step reads, in staging order.
DOC_FIELDS = (
    "id",
    "owner_id",
    "slug",
    "title",
    "status",
    "type",
    "source_url",
    "created_at",
    "updated_at",
    "published_at",
    "owner_username",
    "tabcoins",
    "tabcoins_credit",
    "tabcoins_debit",
    "children_deep_count",
)
TIMESTAMP_FIELDS = ("created_at", "updated_at", "published_at")
COUNTER_FIELDS = ("tabcoins", "tabcoins_credit", "tabcoins_debit", "children_deep_count")

# Arrival order of a capture: capture time, then page file, then position in the page.
ARRIVAL = ("_ingested_at", "_page", "_pos")

# Date roles of a post, in the order that decides which role a date is first seen in.
DATE_ROLES = ("created", "updated", "published")

SCHEMAS: dict[str, str] = {
    "landed_pages": "page_name STRING, fetched_at TIMESTAMP, http_status INT, body STRING",
    "post_captures": (
        "capture_id STRING, doc STRING, _ingested_at TIMESTAMP, _page STRING, _pos INT, ingest_date DATE"
    ),
    "staged_posts": (
        "capture_id STRING, id STRING, owner_id STRING, slug STRING, title STRING, status STRING, "
        "type STRING, source_url STRING, created_at TIMESTAMP, updated_at TIMESTAMP, "
        "published_at TIMESTAMP, owner_username STRING, tabcoins BIGINT, tabcoins_credit BIGINT, "
        "tabcoins_debit BIGINT, children_deep_count BIGINT, _ingested_at TIMESTAMP, _page STRING, _pos INT"
    ),
    "rejects": "capture_id STRING, _ingested_at TIMESTAMP, _page STRING, _pos INT, reason STRING",
    "star_date": (
        "date_key BIGINT, date DATE, year INT, month INT, month_name STRING, day INT, weekday_name STRING"
    ),
    "star_author": "author_key BIGINT, owner_id STRING, owner_username STRING",
    "star_status": "status_key BIGINT, status STRING",
    "star_type": "type_key BIGINT, type STRING",
    "star_post": (
        "id STRING, author_key BIGINT, created_date_key BIGINT, published_date_key BIGINT, "
        "updated_date_key BIGINT, status_key BIGINT, type_key BIGINT, slug STRING, title STRING, "
        "tabcoins INT, tabcoins_credit INT, tabcoins_debit INT, children_count INT, source_url STRING, "
        "_ingested_at TIMESTAMP"
    ),
    "post_summary": (
        "id STRING, slug STRING, title STRING, owner_username STRING, created_at TIMESTAMP, "
        "tabcoins INT, children_deep_count INT, _ingested_at TIMESTAMP"
    ),
    "post_snapshots": (
        "id STRING, snapshot_date DATE, status STRING, tabcoins INT, tabcoins_credit INT, tabcoins_debit INT, "
        "children_count INT, capture_count BIGINT, tabcoins_change BIGINT"
    ),
    "author_history": "owner_id STRING, version INT, owner_username STRING, valid_from TIMESTAMP, valid_to TIMESTAMP",
    "load_counts": "load_id STRING, step STRING, row_count BIGINT",
    "page_ingests": "page_name STRING, finished BOOLEAN",
    "loaded_days": "ingest_date DATE, row_count BIGINT, id_sum DECIMAL(38,0)",
    "erased_owners": "owner_id STRING",
    "erased_posts": "id STRING",
}

# Tables of the star schema and the raw store that a warehouse folder holds.
STAR_TABLES = ("star_date", "star_author", "star_status", "star_type", "star_post")
WAREHOUSE_TABLES = ("post_captures", "staged_posts", "rejects", *STAR_TABLES, "post_summary", "post_snapshots", "author_history", "load_counts", "page_ingests", "loaded_days", "erased_owners", "erased_posts")

# Tables written partitioned, and by which columns.
PARTITIONING: dict[str, tuple[str, ...]] = {"post_captures": ("ingest_date",)}


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def columns(name: str) -> list[str]:
    return [f.name for f in schema(name).fields]
