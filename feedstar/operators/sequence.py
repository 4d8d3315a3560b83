"""Consecutive surrogate keys in a global order, computed without a single-partition window.

A global ``row_number()`` moves every row into one task. Here the rows are
range-partitioned on the order (so a hot range is split by sampling, and no
partition has to hold everything), sorted within each partition and numbered
locally; each partition's offset is the number of rows in the partitions
before it. Only one row per partition is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.session import materialize

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], start: int, name: str) -> DataFrame:
    """Add column ``name`` holding ``start + 1``, ``start + 2``, ... following ``order``.

    ``order`` must be a total order over the rows. The numbered rows are
    written to the checkpoint folder so that every later use sees the same numbers even if an
    executor is lost and part of the plan runs again.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    part = F.shiftrightunsigned("_row_id", _POSITION_BITS)
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    local = ranged.select("*", part.alias("_part"), position.alias("_position"))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a size bound that holds at any data volume.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    key = F.lit(start).cast("bigint") + F.col("_offset") + F.col("_position") + F.lit(1)
    return numbered.withColumn(name, key).drop("_row_id", "_part", "_position", "_offset")
