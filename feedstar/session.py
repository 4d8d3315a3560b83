"""Session settings the jobs rely on, and the shared folder they may write scratch data to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Render and cast timestamps in UTC; every timestamp in the feed is a UTC instant."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a folder of its own, so
    tests can run; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedstar-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running feedstar jobs")
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


#: Ids and texts fill most of what is written; zstd makes them about a third smaller than Spark's default does.
COMPRESSION = "zstd"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but stores the rows columnar
    and well compressed. Used where later steps must see exactly the same rows even
    if part of a plan runs again after a lost executor, or after the tables the
    rows came from have changed.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "materialized")
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


# Largest dimension, in rows, that is broadcast to every task of a join.
BROADCAST_MAX_ROWS = 1_000_000


def small_enough_to_broadcast(*dfs: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> list[bool]:
    """Count each DataFrame (all in one job) and tell which are at most ``max_rows`` rows.

    Meant for dimension tables, whose row counts Parquet metadata answers cheaply.
    """
    tagged = [df.select(F.lit(i).alias("_side")) for i, df in enumerate(dfs)]
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t)
    counts = {r["_side"]: r["n"] for r in stacked.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(dfs))]


def broadcast_small(dfs: dict[str, DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> dict[str, DataFrame]:
    """Hint a broadcast for each side that a count (one job for all sides) finds small; the planner decides the rest."""
    names = list(dfs)
    small = small_enough_to_broadcast(*[dfs[n] for n in names], max_rows=max_rows)
    return {n: F.broadcast(dfs[n]) if ok else dfs[n] for n, ok in zip(names, small)}


def spread(df: DataFrame, key: str) -> DataFrame:
    """Give per-row work enough partitions to keep every core busy.

    A scan of a few large row groups yields few partitions, and when it is
    stacked with a handful of small appended files the count looks fine while
    one task still holds most rows. A scan with fewer than two partitions per
    core is therefore hash-partitioned on ``key`` first (round-robin would sort
    whole rows to stay deterministic on retry); rows with equal keys land
    together. A large input, read in many partitions, is returned as it is,
    with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 2 * cores:
        return df
    return df.repartition(cores, key)
