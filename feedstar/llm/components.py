"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.session import materialize


def connect(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (columns a and b), the smallest id it is connected to, as ``id`` and ``label``.

    Labels spread to neighbours and then jump to their own label's label, so
    that even long chains settle after few rounds. Each round is written to the
    shared checkpoint folder; only a count of changes reaches Spark's driver.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("label")))
    while True:
        spread = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        nearest = labels.join(spread, "id").select("id", "label", F.least("label", "near").alias("near"))
        targets = labels.select(F.col("id").alias("near"), F.col("label").alias("far"))
        moved = materialize(nearest.join(targets, "near").select("id", F.col("label").alias("old"), F.least("near", "far").alias("label")))
        labels = moved.select("id", "label")
        if not moved.where("label != old").limit(1).count():
            return labels
