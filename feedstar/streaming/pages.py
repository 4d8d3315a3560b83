"""Ingesting landed page files continuously, as a checkpointed Structured Streaming query.

Each micro-batch is handed to the warehouse's page ingest, which skips pages
already in the raw store and rejects already quarantined. If a batch is cut
off after a write and runs again on restart, it therefore appends nothing
twice; the stream checkpoint makes sure no landed file is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedstar import tables
from feedstar.plans.warehouse import Warehouse
from feedstar.sources.pages import as_landed_pages


def stream_ingest_pages(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    page_files: bool = False,
) -> None:
    """Ingest every landed page file under ``landing`` not yet processed, then stop.

    ``landing`` holds Parquet files of landed pages (page_name, fetched_at,
    http_status, body), or, with ``page_files``, raw API responses stored one
    body per file. Each micro-batch's rows are stamped with the date the batch
    ran. Runs until the stream has caught up (``availableNow``).
    """
    warehouse.create()
    if page_files:
        reader = spark.readStream.format("text").option("wholetext", "true")
    else:
        reader = spark.readStream.schema(tables.schema("landed_pages")).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.load(landing)
    if page_files:
        source = as_landed_pages(source)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        warehouse.ingest_pages(batch, dt.datetime.now(dt.timezone.utc).date())

    query = (
        source.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
