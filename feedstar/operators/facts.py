"""The fact rows of new posts, and the per-post views built from a post's first capture.

A post is represented by its first capture in arrival order; later captures
never change it. A load first finds the ids that the fact lacks, on the id
column alone, and then ranks and joins the captures of those posts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar import tables
from feedstar.functions.coerce import normalized_id, utc_date
from feedstar.operators.joins import absent_from_stored, join_growing_lookup
from feedstar.operators.reports import sized
from feedstar.session import BROADCAST_MAX_ROWS, materialize
from feedstar.tables import ARRIVAL


def first_captures(valid: DataFrame) -> DataFrame:
    """The first capture of each post id in arrival order, whole.

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so a post captured many times sends one row per map task.
    """
    first = Window.partitionBy("id").orderBy(*ARRIVAL)
    return valid.withColumn("_nth", F.row_number().over(first)).filter(F.col("_nth") == 1).drop("_nth")


def first_capture_per_post(valid: DataFrame) -> DataFrame:
    """Per post: the capture that represents it, how many captures it has, and their time span."""
    return valid.groupBy("id").agg(
        F.min(F.struct(*ARRIVAL, "capture_id")).getField("capture_id").alias("capture_id"),
        F.count(F.lit(1)).alias("capture_count"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def unseen_posts(captures: DataFrame, existing_fact: DataFrame) -> DataFrame:
    """Captures of posts whose lower-case id is not yet in the fact."""
    return absent_from_stored(captures, existing_fact.select(normalized_id("id").alias("id")), "id")


def resolve_keys(posts: DataFrame, star: dict[str, DataFrame], captures: DataFrame) -> DataFrame:
    """Attach the six dimension keys to first captures and shape them as fact rows.

    Date, status and type dimensions are broadcast after their size is
    counted. The author dimension grows with the data; owners of very many
    ``captures``, and posts without an owner, are spread over all tasks.
    """
    star = sized(star)
    dates = star["star_date"].select("date", "date_key")
    out = posts
    for role in ("created", "published", "updated"):
        role_dates = dates.select(F.col("date").alias(f"_{role}_date"), F.col("date_key").alias(f"{role}_date_key"))
        out = out.withColumn(f"_{role}_date", utc_date(f"{role}_at")).join(role_dates, f"_{role}_date", "left")
    authors = star["star_author"].select(normalized_id("owner_id").alias("owner_id"), "author_key")
    out = join_growing_lookup(out, authors, "owner_id", "id", captures.select("owner_id"))
    out = out.join(star["star_status"].select("status", "status_key"), "status", "left")
    out = out.join(star["star_type"].select("type", "type_key"), "type", "left")
    return out.select(
        "id",
        "author_key",
        "created_date_key",
        "published_date_key",
        "updated_date_key",
        "status_key",
        "type_key",
        "slug",
        "title",
        F.col("tabcoins").cast("int").alias("tabcoins"),
        F.col("tabcoins_credit").cast("int").alias("tabcoins_credit"),
        F.col("tabcoins_debit").cast("int").alias("tabcoins_debit"),
        F.col("children_deep_count").cast("int").alias("children_count"),
        "source_url",
        "_ingested_at",
    )


def new_fact_rows(valid: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows for posts not yet in ``star['star_post']``, from each post's first capture.

    With an empty fact every post is new. Otherwise the new ids are found first
    and stored. If there are none, nothing else is read. A usual load's few ids
    are sent to all tasks, which pick the posts' captures where they lie. Where
    most posts are new, captures are ranked first, because that leaves one row
    per post and task to shuffle. ``star`` must hold the dimensions after their
    new members were added.
    """
    if star["star_post"].isEmpty():
        return resolve_keys(first_captures(valid), star, valid)
    new_ids = materialize(unseen_posts(materialize(valid.select("id").distinct()), star["star_post"]))
    count = new_ids.count()
    if not count:
        return valid.sparkSession.createDataFrame([], tables.schema("star_post"))
    if count <= BROADCAST_MAX_ROWS:
        captures = valid.join(F.broadcast(new_ids), "id", "left_semi")
        first = first_captures(captures)
    else:
        captures = valid
        first = first_captures(valid).join(new_ids, "id")
    return resolve_keys(first, star, captures)


def post_summary(valid: DataFrame) -> DataFrame:
    """The eight-column summary of each post, from its first valid capture."""
    first = first_captures(valid)
    return first.select(
        "id",
        "slug",
        "title",
        "owner_username",
        "created_at",
        F.col("tabcoins").cast("int").alias("tabcoins"),
        F.col("children_deep_count").cast("int").alias("children_deep_count"),
        "_ingested_at",
    ).select(*tables.columns("post_summary"))


def newest_posts_page(valid: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the newest posts: published_at descending with nulls last, then id.

    Each post is its first capture. Spark plans the ordered offset and limit as
    a top-k per task followed by a merge of ``page * size`` rows.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    candidates = first_captures(valid).select("id", "slug", "title", "owner_username", "status", "published_at")
    ordered = candidates.orderBy(F.col("published_at").desc_nulls_last(), F.col("id").asc())
    return ordered.offset((page - 1) * size).limit(size)
