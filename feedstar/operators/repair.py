"""Mending a fact table that was written without constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions.coerce import normalized_id
from feedstar.operators.joins import absent_from
from feedstar.operators.reports import distinct_posts, sized
from feedstar.tables import ARRIVAL, columns


def _without_row(posts: DataFrame, key: str, dimension: DataFrame, dimension_key: str) -> DataFrame:
    """The distinct values of a fact key that the dimension has no row for."""
    used = posts.select(key).filter(F.col(key).isNotNull()).distinct()
    return absent_from(used, dimension.select(F.col(dimension_key).alias(key)).distinct(), [key])


def authors_from_captures(posts: DataFrame, valid: DataFrame, authors: DataFrame) -> DataFrame:
    """(id, author_key) of ``posts`` (lower-case ids), from each one's first capture by an owner with an author row."""
    owners = authors.groupBy(normalized_id("owner_id").alias("owner_id")).agg(F.min("author_key").alias("author_key"))
    claims = valid.join(posts.select("id"), "id", "left_semi").groupBy("id", "owner_id").agg(F.min(F.struct(*ARRIVAL)).alias("_first"))
    known = claims.join(owners, "owner_id")
    return known.groupBy("id").agg(F.min(F.struct("_first", "author_key"))["author_key"].alias("author_key"))


def repaired_facts(star: dict[str, DataFrame], valid: DataFrame) -> DataFrame:
    """The fact with one row per post and no key that points nowhere.

    A missing or dangling author is looked up in the post's valid captures;
    other dangling keys become null. Only the distinct dangling keys, normally
    few, are joined back to the posts, so a prolific author's posts are not
    gathered to test one key.
    """
    star = sized(star)
    posts = distinct_posts(star["star_post"])
    lookups = [(f"{role}_date_key", "star_date", "date_key") for role in ("created", "published", "updated")]
    lookups += [("author_key", "star_author", "author_key"), ("status_key", "star_status", "status_key"), ("type_key", "star_type", "type_key")]
    out = posts
    for key, table, dimension_key in lookups:
        dangling = _without_row(star["star_post"], key, star[table], dimension_key).withColumn("_dangling", F.lit(True))
        out = out.join(dangling, key, "left").withColumn(key, F.when(F.col("_dangling").isNull(), F.col(key))).drop("_dangling")
    orphans = out.filter(F.col("author_key").isNull()).select(normalized_id("id").alias("id")).distinct()
    found = authors_from_captures(orphans, valid, star["star_author"]).select(F.col("id").alias("_id"), F.col("author_key").alias("_found"))
    out = out.join(found, normalized_id("id") == F.col("_id"), "left")
    return out.withColumn("author_key", F.coalesce("author_key", "_found")).select(*columns("star_post"))
