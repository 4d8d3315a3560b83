"""The lookup join for keys that many rows share."""

import pytest
from pyspark.sql import functions as F

from feedstar.operators.joins import join_growing_lookup, join_lookup


@pytest.mark.parametrize("frequent_rows", [50, 1_000_000])
def test_lookup_equals_a_left_join(spark, frequent_rows):
    key = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, 7).otherwise(F.col("id") % 100)
    rows = spark.range(600).select("id", key.alias("k"))
    lookup = spark.range(90).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"), F.lit(None).cast("string").alias("w"))
    got = sorted(tuple(r) for r in join_lookup(rows, lookup, ["k"], ["id"], frequent_rows=frequent_rows).collect())
    assert got == sorted(tuple(r) for r in rows.join(lookup, "k", "left").select("id", "k", "v", "w").collect())


def test_rows_of_one_key_are_spread_over_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        key = F.when(F.col("id") % 4 == 0, None).when(F.col("id") % 4 < 3, 7).otherwise(F.col("id"))
        rows = spark.range(8_000).select("id", key.alias("k"))
        lookup = spark.range(8_000).select(F.col("id").alias("k"), F.lit("x").alias("v"))
        joined = join_lookup(rows, lookup, ["k"], ["id"], frequent_rows=1_000)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 8_000 and max(sizes) < 2 * 8_000 / len(sizes)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_rows_are_not_shuffled_to_meet_a_small_lookup_table(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).select("id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"))
        lookup = spark.range(50).select(F.col("id").alias("k"), F.lit("x").alias("v"))
        joined = join_growing_lookup(rows, lookup, "k", "id", rows)
        assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 100 and joined.where("v = 'x'").count() == 25
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
