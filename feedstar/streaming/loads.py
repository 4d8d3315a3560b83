"""Keeping the star up to date from raw captures read as a checkpointed stream.

Each micro-batch is typed on the fly and loaded like the daily load's star
steps: quarantine, new dimension members, then facts of posts not yet in the
fact. The staging table, which holds all history, is left alone. No stream
state is kept: a post may be captured again after any delay, so the stored
dimensions and fact are the only memory, and their anti-joins make a replayed
micro-batch add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstar import tables
from feedstar.operators.staging import stage_posts
from feedstar.plans.warehouse import Warehouse
from feedstar.session import materialize


def stream_incremental_load(
    spark: SparkSession,
    raw: str,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every raw capture file under ``raw`` not yet processed into the star, then stop.

    Files should arrive in capture order; within a micro-batch, arrival order
    decides which capture represents a post. One micro-batch is never split.
    """
    warehouse.create()
    reader = spark.readStream.schema(tables.schema("post_captures"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        staged = materialize(stage_posts(batch))
        warehouse.load_star(staged)

    query = (
        reader.parquet(raw)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
