"""Join helpers that keep pre-aggregation in front of a shuffle and frequent keys out of a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.session import small_enough_to_broadcast


def absent_from(df: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur nowhere in ``known``; null keys count as absent.

    This is an anti-join written as a left join plus a null test, on purpose.
    Catalyst moves a left anti-join below an aggregation or a window that it
    follows; when the known side is too large to broadcast, every raw row then
    crosses the shuffle before the map-side combine, and a hot key ends up in
    one task. A left join stays where it is written, after the reduction, and
    reuses the partitioning the reduction already produced.
    """
    marked = known.select(*keys, F.lit(True).alias("_known"))
    return df.join(marked, keys, "left").filter(F.col("_known").isNull()).drop("_known")


def absent_from_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` a large stored table lacks.

    A day's or micro-batch's keys are few next to the table. When a count
    confirms that, they are broadcast to pick their own rows out of it, and the
    table is scanned but not shuffled.
    """
    keys = rows.select(key)
    known = stored.select(key)
    if small_enough_to_broadcast(keys)[0]:
        known = known.join(F.broadcast(keys), key, "left_semi")
    return absent_from(rows, known, [key])


#: A key with more rows than this is frequent; the lookup rows of so many frequent keys at most are broadcast.
FREQUENT_ROWS, MAX_FREQUENT_KEYS = 100_000, 1_000


def most_frequent(counts: DataFrame, keys: list[str], rows: str, frequent_rows: int = FREQUENT_ROWS) -> DataFrame:
    """The most frequent keys of a table that counts each key's rows in column ``rows``."""
    return counts.where(F.col(rows) > frequent_rows).orderBy(F.desc(rows), *keys).limit(MAX_FREQUENT_KEYS).select(*keys)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: list[str],
    frequent: DataFrame | None = None,
    frequent_rows: int = FREQUENT_ROWS,
    may_broadcast: Column | None = None,
) -> DataFrame:
    """Left join to a large table that holds each key once, with no task bound to one frequent key.

    The most frequent keys are counted, and only their lookup rows are
    broadcast. Rows that are then answered, and rows with a null key, which
    have no answer, take part in the shuffle under a hash of ``spread_by``
    instead of their key, so they are dealt evenly. ``spread_by`` should tell
    the rows apart. ``frequent`` may give the frequent keys where they are
    known already, at most ``MAX_FREQUENT_KEYS``. Where lookup rows can be
    large, ``may_broadcast`` tells which are small enough.
    """
    values = [c for c in lookup.columns if c not in keys]
    if frequent is None:
        counts = rows.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        frequent = most_frequent(counts, keys, "_rows", frequent_rows)
    small = lookup if may_broadcast is None else lookup.where(may_broadcast)
    near = small.join(F.broadcast(frequent), keys, "left_semi").select(*keys, F.lit(True).alias("_answered"), *[F.col(v).alias(f"_near_{v}") for v in values])
    settled = F.col("_answered").isNotNull()
    for key in keys:
        settled = settled | F.col(key).isNull()
    lane = F.xxhash64(*keys)
    answered = rows.join(F.broadcast(near), keys, "left").withColumn("_lane", F.when(settled, F.xxhash64(*spread_by)).otherwise(lane))
    far = lookup.select(*keys, lane.alias("_lane"), *[F.col(v).alias(f"_far_{v}") for v in values])
    joined = answered.join(far, [*keys, "_lane"], "left")
    return joined.select(*rows.columns, *[F.when(F.col("_answered"), F.col(f"_near_{v}")).otherwise(F.col(f"_far_{v}")).alias(v) for v in values])


def join_growing_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, stored: DataFrame) -> DataFrame:
    """Left join to a table that grows with the data and holds each key once.

    While a count finds the lookup table small, at most five times
    ``FREQUENT_ROWS``, it is sent to all tasks and ``rows`` stay where they
    are. Beyond that this is :func:`join_lookup` if
    ``stored``, a table ``rows`` were taken from, has enough rows for frequent
    keys, else a plain left join.
    """
    if small_enough_to_broadcast(lookup, max_rows=5 * FREQUENT_ROWS)[0]:
        return rows.join(F.broadcast(lookup), key, "left")
    if stored.count() <= FREQUENT_ROWS:
        return rows.join(lookup, key, "left")
    counts = stored.dropna(subset=[key]).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return join_lookup(rows, lookup, [key], [spread_by], most_frequent(counts, [key], "_rows", FREQUENT_ROWS))
