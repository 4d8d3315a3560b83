"""Dashboard reports over the star schema: the enriched detail view and the grouped counts.

Every report reads the fact once with its identical repeated rows dropped
(rows sharing an id are copies). Count reports are planned for a fact that is
large and skewed on author: status and type are resolved with broadcast
dimensions, posts are counted per (report key, author key) before the author
dimension is joined, and only those partial counts meet the author table. One
prolific author therefore adds one row per map task to a shuffle, not one row
per post.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstar.operators.joins import join_growing_lookup
from feedstar.session import broadcast_small, materialize

Star = dict  # table name -> DataFrame: star_post, star_date, star_author, star_status, star_type

# Dimensions whose size is bounded by their domain (calendar days, status and
# type values); they are broadcast when a count confirms they are small.
SMALL_DIMENSIONS = ("star_date", "star_status", "star_type")
_SIZED = "_small_dimensions_sized"


def sized(star: Star) -> Star:
    """The star with its small dimensions hinted for broadcast, after one job counts them.

    Calling it on an already sized star does nothing, so composite reports pay
    for the count once.
    """
    if star.get(_SIZED):
        return star
    out = dict(star)
    out.update(broadcast_small({name: star[name] for name in SMALL_DIMENSIONS}))
    out[_SIZED] = True
    return out

DATE_ATTRIBUTES = ("date", "year", "month", "month_name", "day", "weekday_name")
FACT_COLUMNS = (
    "id",
    "author_key",
    "created_date_key",
    "published_date_key",
    "updated_date_key",
    "status_key",
    "type_key",
    "slug",
    "title",
    "tabcoins",
    "tabcoins_credit",
    "tabcoins_debit",
    "children_count",
    "source_url",
    "_ingested_at",
)
ROLES = ("created", "published", "updated")


@dataclass(frozen=True)
class Selection:
    """The dashboard's filter. ``None`` selects every non-null value; an empty list selects nothing."""

    statuses: Sequence[str] | None = None
    types: Sequence[str] | None = None
    authors: Sequence[str] | None = None


def _chosen(column: str, values: Sequence[str] | None) -> Column:
    c = F.col(column)
    if values is None:
        return c.isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return c.isNotNull() & c.isin(list(values))


def distinct_posts(fact: DataFrame, *cols: str) -> DataFrame:
    """The fact's rows once each, keeping only ``cols`` (all columns when none are given)."""
    kept = fact.select(*(cols or FACT_COLUMNS))
    return kept.dropDuplicates(["id"])


def role_dates(dates: DataFrame, role: str) -> DataFrame:
    """The date dimension with its columns prefixed by a date role, keyed by ``{role}_date_key``."""
    return dates.select(
        F.col("date_key").alias(f"{role}_date_key"), *[F.col(a).alias(f"{role}_{a}") for a in DATE_ATTRIBUTES]
    )


def join_star(star: Star) -> DataFrame:
    """Each distinct fact row with its three date roles, author, status and type; no row is dropped.

    Each date role is its own join with the date dimension; a missing or
    unmatched key gives nulls. Every dimension key is unique, so the result has
    exactly one row per distinct fact row.
    """
    star = sized(star)
    out = distinct_posts(star["star_post"])
    dates = star["star_date"]
    for role in ROLES:
        out = out.join(role_dates(dates, role), f"{role}_date_key", "left")
    authors = star["star_author"].select("author_key", "owner_id", "owner_username")
    out = join_growing_lookup(out, authors, "author_key", "id", star["star_post"])
    out = out.join(star["star_status"].select("status_key", "status"), "status_key", "left")
    out = out.join(star["star_type"].select("type_key", "type"), "type_key", "left")
    role_columns = [f"{role}_{a}" for role in ROLES for a in DATE_ATTRIBUTES]
    return out.select(*FACT_COLUMNS, *role_columns, "owner_id", "owner_username", "status", "type")


def enriched_posts(star: Star, selection: Selection = Selection()) -> DataFrame:
    """The joined star, keeping rows whose status, type and author name are all set and selected.

    The filter follows the joins; Catalyst turns those left joins into inner
    joins and pushes the value lists into the dimension scans.
    """
    return join_star(star).filter(
        _chosen("status", selection.statuses) & _chosen("type", selection.types) & _chosen("owner_username", selection.authors)
    )


def _selected_posts(star: Star, selection: Selection, *more: str) -> DataFrame:
    """Distinct posts whose status and type are selected, with the keys the count reports need and ``more`` fact columns."""
    posts = distinct_posts(
        star["star_post"], "id", "author_key", "created_date_key", "published_date_key", "updated_date_key", "status_key", "type_key", *more
    )
    statuses = star["star_status"].filter(_chosen("status", selection.statuses)).select("status_key", "status")
    types = star["star_type"].filter(_chosen("type", selection.types)).select("type_key", "type")
    return posts.join(statuses, "status_key").join(types, "type_key")


def _selected_authors(star: Star, selection: Selection) -> DataFrame:
    return star["star_author"].filter(_chosen("owner_username", selection.authors)).select("author_key", "owner_username")


def _count_by(star: Star, selection: Selection, key: str) -> DataFrame:
    """(key, post_count) over selected posts, with the author filter applied to per-author partial counts."""
    partial = _selected_posts(star, selection).groupBy(key, "author_key").agg(F.count(F.lit(1)).alias("_n"))
    kept = partial.join(_selected_authors(star, selection), "author_key")
    return kept.groupBy(key).agg(F.sum("_n").alias("post_count"))


def posts_per_day(star: Star, role: str, selection: Selection = Selection()) -> DataFrame:
    """Posts per calendar date of one role (created, published or updated), ascending by date.

    Null keys and keys with no date row are not counted; days without posts are absent.
    """
    star = sized(star)
    per_key = _count_by(star, selection, f"{role}_date_key")
    dates = star["star_date"].select(F.col("date_key").alias(f"{role}_date_key"), F.col("date").alias(f"{role}_date"))
    per_date = per_key.join(dates, f"{role}_date_key").groupBy(f"{role}_date").agg(F.sum("post_count").alias("post_count"))
    return per_date.select(f"{role}_date", F.col("post_count").cast("bigint").alias("post_count")).orderBy(f"{role}_date")


def posts_per_author(star: Star, selection: Selection = Selection()) -> DataFrame:
    """Posts per author name, ascending by name; owners sharing a name are counted together."""
    star = sized(star)
    per_key = _selected_posts(star, selection).groupBy("author_key").agg(F.count(F.lit(1)).alias("_n"))
    named = per_key.join(_selected_authors(star, selection), "author_key")
    per_name = named.groupBy("owner_username").agg(F.sum("_n").cast("bigint").alias("post_count"))
    return per_name.orderBy("owner_username")


def posts_per_status(star: Star, selection: Selection = Selection()) -> DataFrame:
    """Posts per status, ascending by status."""
    star = sized(star)
    return _count_by(star, selection, "status").select("status", F.col("post_count").cast("bigint")).orderBy("status")


def posts_per_type(star: Star, selection: Selection = Selection()) -> DataFrame:
    """Posts per type, ascending by type."""
    star = sized(star)
    return _count_by(star, selection, "type").select("type", F.col("post_count").cast("bigint")).orderBy("type")


def top_authors(star: Star, selection: Selection = Selection(), n: int = 10) -> DataFrame:
    """The ``n`` author names with the most posts; ties go to the name that sorts first."""
    ranked = posts_per_author(star, selection).orderBy(F.col("post_count").desc(), F.col("owner_username").asc())
    return ranked.limit(n)


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``share``: each row's post_count over the total of all rows.

    The total is one aggregated row, joined back by broadcast, so no step
    gathers the per-value rows into one task, however many values there are.
    """
    total = counts.agg(F.sum("post_count").alias("_total")).withColumn("_one", F.lit(1))
    shared = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return shared.withColumn("share", (F.col("post_count") / F.col("_total")).cast("double")).drop("_one", "_total")


def status_share(star: Star, selection: Selection = Selection()) -> DataFrame:
    """Each status's post count and fraction of all selected posts."""
    counts = posts_per_status(star, selection)
    return with_share(counts).select("status", "post_count", "share").orderBy("status")


def facet_options(star: Star) -> DataFrame:
    """The statuses, types and author names at least one post resolves to, as (facet, value)."""
    fact = star["star_post"]

    def used(key: str, dim: DataFrame, column: str, facet: str) -> DataFrame:
        keys = fact.select(key).distinct()
        values = dim.select(key, column).join(keys, key, "left_semi").select(F.col(column).alias("value"))
        return values.filter(F.col("value").isNotNull()).distinct().select(F.lit(facet).alias("facet"), "value")

    return (
        used("status_key", star["star_status"], "status", "status")
        .unionByName(used("type_key", star["star_type"], "type", "type"))
        .unionByName(used("author_key", star["star_author"], "owner_username", "author"))
    )


def _report_counts(star: Star, selection: Selection) -> DataFrame:
    """Selected posts counted per (report, label), for all of the dashboard's reports in one pass over the fact.

    Each post gives one line per report. Lines are counted per author key
    first, map-side, so the author dimension meets one row per (report, label,
    author) and not a prolific author's every post.
    """
    posts = _selected_posts(star, selection)
    for role in ("created", "published"):
        day = F.date_format("date", "yyyy-MM-dd").alias(f"_{role}_day")
        posts = posts.join(star["star_date"].select(F.col("date_key").alias(f"{role}_date_key"), day), f"{role}_date_key", "left")
    labels = {
        "created_day": F.col("_created_day"),
        "published_day": F.col("_published_day"),
        "status": F.col("status"),
        "type": F.col("type"),
        "top_authors": F.lit(""),
    }
    lines = F.array(*[F.struct(F.lit(report).alias("report"), label.alias("label")) for report, label in labels.items()])
    per_author = (
        posts.select("author_key", F.inline(F.filter(lines, lambda x: x["label"].isNotNull())))
        .groupBy("report", "label", "author_key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    named = per_author.join(_selected_authors(star, selection), "author_key")
    label = F.when(F.col("report") == "top_authors", F.col("owner_username")).otherwise(F.col("label"))
    return named.groupBy("report", label.alias("label")).agg(F.sum("_n").cast("bigint").alias("post_count"))


def dashboard_refresh(star: Star, selection: Selection = Selection()) -> DataFrame:
    """Every dashboard report for one selection, as (report, label, post_count, share).

    The lines equal posts_per_day (created and published), top_authors,
    status_share and posts_per_type. The counts behind them are written once to
    the checkpoint folder, so the fact is read once for the whole refresh.
    """
    counts = materialize(_report_counts(sized(star), selection))
    no_share = F.lit(None).cast("double").alias("share")
    plain = counts.filter(F.col("report").isin("created_day", "published_day", "type")).select("*", no_share)
    authors = counts.filter(F.col("report") == "top_authors").orderBy(F.col("post_count").desc(), F.col("label").asc()).limit(10)
    shares = with_share(counts.filter(F.col("report") == "status"))
    return plain.unionByName(authors.select("*", no_share)).unionByName(shares)


def author_retention(star: Star) -> DataFrame:
    """Per month of first posts and later month: how many of its authors posted again, and their share.

    Posts are reduced to distinct (author, month) pairs before the author
    dimension is consulted, so an author costs one row per active month.
    """
    star = sized(star)
    dates = star["star_date"].select(F.col("date_key").alias("created_date_key"), F.trunc("date", "month").alias("month"))
    posts = distinct_posts(star["star_post"], "id", "author_key", "created_date_key")
    active = posts.join(dates, "created_date_key").select("author_key", "month").distinct()
    active = active.join(star["star_author"].select("author_key"), "author_key", "left_semi")
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("author_key")))
    months = F.months_between("month", "cohort_month").cast("int")
    counts = cohorts.groupBy("cohort_month", months.alias("months_since")).agg(F.count(F.lit(1)).alias("author_count"))
    # Every author of a cohort posts in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("author_count"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("author_count") / size)


CUBE = ("created_month", "type", "status")
COUNTERS = ("tabcoins", "tabcoins_credit", "tabcoins_debit", "children_count")


def engagement_cube(star: Star, selection: Selection = Selection()) -> DataFrame:
    """Posts, authors and counter sums per creation month, type and status, with all subtotals.

    A dimension is null exactly where it is summed over; posts without a
    creation date count only there. Posts are summed per author first, so the
    eight groupings are made from those sums and not from every post.
    """
    star = sized(star)
    months = star["star_date"].select(F.col("date_key").alias("created_date_key"), F.trunc("date", "month").alias("created_month"))
    posts = _selected_posts(star, selection, *COUNTERS).join(months, "created_date_key", "left")
    sums = [F.sum(c).alias(c) for c in COUNTERS]
    per_author = posts.groupBy(*CUBE, "author_key").agg(F.count(F.lit(1)).alias("post_count"), *sums)
    per_author = per_author.join(_selected_authors(star, selection).select("author_key"), "author_key")
    cube = per_author.cube(*CUBE).agg(
        F.grouping("created_month").alias("_all_months"),
        F.sum("post_count").alias("post_count"),
        F.count_distinct("author_key").alias("author_count"),
        *sums,
    )
    return cube.filter((F.col("_all_months") == 1) | F.col("created_month").isNotNull()).drop("_all_months")


def _composed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(lambda text: text and unicodedata.normalize("NFC", text))


def rising_title_words(star: Star, n: int = 10) -> DataFrame:
    """Per month, the ``n`` title words whose share of the month's posts rose most over the calendar month before.

    A word is a run of letters and combining marks, whatever its case and the
    encoding of its accents. Gains are compared as whole numbers, each share
    over the product of both months' posts, so rounding decides no tie.
    """
    star = sized(star)
    dates = star["star_date"].select(F.col("date_key").alias("created_date_key"), F.trunc("date", "month").alias("month"))
    posts = distinct_posts(star["star_post"], "id", "title", "created_date_key").filter(F.col("title").isNotNull()).join(dates, "created_date_key")
    title = F.pandas_udf(_composed, T.StringType())(F.lower("title"))
    words = F.array_distinct(F.regexp_extract_all(title, F.lit(r"(\p{L}[\p{L}\p{M}]*)"), F.lit(1)))
    # The empty word stands for the post itself, so one pass counts words and posts.
    entries = posts.select("month", F.explode(F.concat(F.array(F.lit("")), words)).alias("word"))
    counts = materialize(entries.groupBy("month", "word").agg(F.count(F.lit(1)).alias("post_count")))

    # One row per calendar month.
    totals = counts.filter(F.col("word") == "").select("month", F.col("post_count").alias("_posts"))
    before = totals.select(F.add_months("month", 1).alias("month"), F.col("_posts").alias("_posts_before"))
    earlier = F.lag(F.struct("month", "post_count")).over(Window.partitionBy("word").orderBy("month"))
    used = counts.filter(F.col("word") != "").withColumn("_earlier", earlier)
    used = used.join(F.broadcast(totals.join(before, "month")), "month")
    count_before = F.when(F.col("_earlier.month") == F.add_months("month", -1), F.col("_earlier.post_count")).otherwise(0)
    exact = lambda c: c.cast("decimal(18,0)")
    gain = exact(F.col("post_count")) * exact(F.col("_posts_before")) - exact(count_before) * exact(F.col("_posts"))
    rising = used.select(
        "month",
        "word",
        "post_count",
        (F.col("post_count") / F.col("_posts")).alias("share"),
        (count_before / F.col("_posts_before")).alias("previous_share"),
        gain.alias("_gain"),
    ).filter(F.col("_gain") > 0)
    ranked = rising.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(F.col("_gain").desc(), "word")))
    return ranked.filter(F.col("rank") <= n).select("month", "rank", "word", "post_count", "share", "previous_share")


def facts_with_values(fact: DataFrame, star: Star) -> DataFrame:
    """Fact rows with dimension values in place of keys: owner_id, role dates, status and type."""
    star = sized(star)
    out = fact
    dates = star["star_date"].select("date_key", "date")
    for role in ROLES:
        out = out.join(
            dates.select(F.col("date_key").alias(f"{role}_date_key"), F.col("date").alias(f"{role}_date")), f"{role}_date_key", "left"
        )
    authors = star["star_author"].select("author_key", F.lower("owner_id").alias("owner_id"))
    out = join_growing_lookup(out, authors, "author_key", "id", fact)
    out = out.join(star["star_status"].select("status_key", "status"), "status_key", "left")
    out = out.join(star["star_type"].select("type_key", "type"), "type_key", "left")
    return out.select(
        "id",
        "owner_id",
        "created_date",
        "published_date",
        "updated_date",
        "status",
        "type",
        "slug",
        "title",
        "tabcoins",
        "tabcoins_credit",
        "tabcoins_debit",
        "children_count",
        "_ingested_at",
    )
