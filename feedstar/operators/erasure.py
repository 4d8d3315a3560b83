"""Finding all that belongs to owners who are to be erased.

``links`` holds one row per stored capture with its ids in lower case, as
:func:`feedstar.operators.staging.normalize_ids` gives them. ``owners`` and
``posts`` hold one lower-case id per row. A null id links nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions.coerce import normalized_id
from feedstar.operators.joins import absent_from


def owned_posts(links: DataFrame, owners: DataFrame, star: dict[str, DataFrame] | None = None) -> DataFrame:
    """Ids of the posts that a capture, or the fact of ``star``, gives to one of the owners."""
    posts = links.join(owners, "owner_id", "left_semi").select("id")
    if star:
        authors = star["star_author"].withColumn("owner_id", normalized_id("owner_id")).join(owners, "owner_id", "left_semi")
        facts = star["star_post"].join(authors.select("author_key"), "author_key", "left_semi")
        posts = posts.unionByName(facts.select(normalized_id("id").alias("id")))
    return posts.dropna().distinct()


def owned_captures(links: DataFrame, owners: DataFrame, posts: DataFrame) -> DataFrame:
    """Ids of the captures that carry one of the owners or belong to one of the posts."""
    carrying, of_posts = links.join(owners, "owner_id", "left_semi"), links.join(posts, "id", "left_semi")
    return carrying.select("capture_id").unionByName(of_posts.select("capture_id")).distinct()


def owned_rows(links: DataFrame, owners: DataFrame, posts: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """What is to be erased from the raw store, the fact and the author dimension, with its number of rows there."""
    found = {
        "post_captures": links.join(owned_captures(links, owners, posts), "capture_id", "left_semi").select("capture_id"),
        "star_post": star["star_post"].select(F.col("id").alias("row_id"), normalized_id("id").alias("id")).join(posts, "id", "left_semi").select("row_id"),
        "star_author": star["star_author"]
        .select(F.col("author_key").cast("string"), normalized_id("owner_id").alias("owner_id"))
        .join(owners, "owner_id", "left_semi")
        .select("author_key"),
    }
    stacked = None
    for table, ids in found.items():
        part = ids.toDF("row_id").select(F.lit(table).alias("table_name"), "row_id")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("table_name", "row_id").agg(F.count(F.lit(1)).alias("row_count"))


def star_without(star: dict[str, DataFrame], owners: DataFrame, posts: DataFrame) -> dict[str, DataFrame]:
    """The star without the author rows of the owners and the fact rows of the posts."""

    def rest(table: str, key: str, gone: DataFrame) -> DataFrame:
        return absent_from(star[table].withColumn("_id", normalized_id(key)), gone.select(F.col(key).alias("_id")), ["_id"]).drop("_id")

    return {**star, "star_author": rest("star_author", "owner_id", owners), "star_post": rest("star_post", "id", posts)}
