"""Taking back captures that should not have landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions.coerce import normalized_id
from feedstar.operators.dimensions import Dimension
from feedstar.operators.joins import absent_from
from feedstar.tables import ARRIVAL, columns


def posts_losing_their_capture(kept: DataFrame, withdrawn: DataFrame, given_fact: DataFrame) -> DataFrame:
    """Posts whose fact row came from a withdrawn capture, with the capture that takes its place, if any.

    ``kept`` and ``withdrawn`` hold valid captures. Posts of ``given_fact``
    were there before any capture was loaded and are left out.
    """
    capture = F.struct(*ARRIVAL, "capture_id", "_withdrawn")
    both = kept.withColumn("_withdrawn", F.lit(False)).unionByName(withdrawn.withColumn("_withdrawn", F.lit(True)))
    firsts = both.groupBy("id").agg(F.min(capture).alias("_old"), F.min(F.when(~F.col("_withdrawn"), capture)).alias("_new"))
    lost = absent_from(firsts.filter("_old._withdrawn"), given_fact.select(normalized_id("id").alias("id")).distinct(), ["id"])
    change = F.when(F.col("_new").isNull(), "removed").otherwise("replaced")
    return lost.select("id", change.alias("change"), F.col("_old.capture_id").alias("old_capture_id"), F.col("_new.capture_id").alias("new_capture_id"))


def remaining_members(dim: Dimension, ranked: DataFrame, given: DataFrame, stored: DataFrame) -> DataFrame:
    """The dimension of the ``given`` rows and the ``ranked`` new members, which keep the keys they have in ``stored``."""
    member = normalized_id(dim.member) if dim.name == "author" else F.col(dim.member)
    keys = stored.select(member.alias(dim.member), dim.key)
    return given.unionByName(dim.rows(ranked, 0).drop(dim.key).join(keys, dim.member).select(*columns(dim.table)))
