"""Ready-to-run jobs over a folder of input tables, one function per job.

Each function takes a SparkSession and a folder holding the input tables as
``<folder>/<name>.parquet`` (``post_captures``, ``landed_pages`` and the
``star_*`` tables) and returns a DataFrame. Jobs that write treat the folder
as a read-only snapshot of the current warehouse and write into a new folder
under the session's checkpoint root; they return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar import tables
from feedstar.operators import checks, dimensions, facts, feed_changes, monitoring, reports, staging
from feedstar.operators.reports import Selection
from feedstar.plans.warehouse import (
    Warehouse,
    row_counts_frame,
    strict_load_violations as strict_violations_of,
    strict_timestamp_violations as strict_timestamps_of,
)
from feedstar.session import scratch_folder, use_utc
from feedstar.sources import catalog
from feedstar.sources import pages as page_ops
from feedstar.sources.database import export_star
from feedstar.sources.raw import field_presence
from feedstar.sources.raw import scan_raw_documents as scan_documents
from feedstar.sources.storage import read_table


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(tables.schema(name)).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, folder, name) for name in tables.STAR_TABLES}


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_posts(read_input(spark, folder, "post_captures"))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return staging.valid_captures(_staged(spark, folder))


def _warehouse(spark: SparkSession, folder: str, label: str, **kwargs) -> Warehouse:
    wh = Warehouse(spark, scratch_folder(spark, label), snapshot=folder, **kwargs)
    wh.create()
    return wh


def _written(wh: Warehouse, name: str) -> DataFrame:
    """Rows this warehouse folder holds for ``name``, without the snapshot's rows."""
    return read_table(wh.spark, name, [wh.path(name)])


# Raw store and staging ---------------------------------------------------------


def scan_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Raw captures as the fifteen needed fields, all as text, one row per capture."""
    return scan_documents(read_input(spark, folder, "post_captures"))


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each capture's post and owner ids, lower-cased for matching."""
    return staging.normalize_ids(scan_raw_documents(spark, folder))


def coerce_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each capture's timestamp texts and the instants the lenient parse gives."""
    return staging.coerced_timestamps(read_input(spark, folder, "post_captures"))


def coerce_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Each capture's counter texts and the whole numbers the lenient parse gives."""
    return staging.coerced_counters(scan_raw_documents(spark, folder))


def stage_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a staging table with all raw history typed, and return it."""
    wh = _warehouse(spark, folder, "stage-posts", snapshot_tables=("post_captures",))
    wh.stage()
    return wh.read("staged_posts")


def reject_invalid_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid captures into a rejects table, and return them with their reasons."""
    wh = _warehouse(spark, folder, "reject-captures", snapshot_tables=("post_captures",))
    wh.stage()
    wh.quarantine_captures()
    return _written(wh, "rejects").filter(F.col("capture_id").isNotNull())


def check_column_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values that break their column's domain: malformed ids, counters beyond 32 bits."""
    return staging.column_domain_violations(_staged(spark, folder))


def check_expected_fields(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct captures carry each field the staging step needs."""
    return checks.expected_field_counts(field_presence(read_input(spark, folder, "post_captures")))


def strict_timestamp_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp texts that the lenient parse would silently turn into null."""
    return strict_timestamps_of(read_input(spark, folder, "post_captures"))


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of every UTC date that captures carry in a date role."""
    return dimensions.calendar_attributes(_staged(spark, folder))


def first_capture_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """The capture that represents each post, and how often the post was captured."""
    return facts.first_capture_per_post(_valid(spark, folder))


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (owner, name) pairs with their capture count and first appearance."""
    return dimensions.distinct_members(_valid(spark, folder))


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members each dimension would gain, ranked in the order they would get keys."""
    return dimensions.new_dimension_members(_valid(spark, folder), read_star(spark, folder))


def new_owner_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Owners new to the author dimension that captures name in more than one way."""
    return dimensions.new_owner_name_conflicts(_valid(spark, folder), read_input(spark, folder, "star_author"))


def newest_posts_page(spark: SparkSession, folder: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the newest posts, from each post's first valid capture."""
    return facts.newest_posts_page(_valid(spark, folder), page, size)


def project_post_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the post summary table and return it."""
    wh = _warehouse(spark, folder, "post-summary", snapshot_tables=("post_captures",))
    wh.stage()
    wh.refresh_post_summary()
    return wh.read("post_summary")


# Landed pages ------------------------------------------------------------------


def parse_page_items(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages split into one record per object item, without writing."""
    return page_ops.page_items(page_ops.distinct_pages(read_input(spark, folder, "landed_pages")))


def reject_invalid_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine landed bodies that are not arrays and elements that are not objects."""
    wh = _warehouse(spark, folder, "reject-pages", snapshot_tables=())
    landed = read_input(spark, folder, "landed_pages")
    wh.append("rejects", page_ops.page_rejects(page_ops.distinct_pages(landed)))
    return _written(wh, "rejects").select("_ingested_at", "_page", "_pos", "reason")


def ingest_pages(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Append the items of new landed pages to the raw store, stamped with the run's date (today by default); return them."""
    wh = _warehouse(spark, folder, "ingest-pages", snapshot_tables=("post_captures",))
    wh.ingest_pages(read_input(spark, folder, "landed_pages"), run_date)
    return _written(wh, "post_captures")


# Dimensions and facts ----------------------------------------------------------


def _load_dimension(spark: SparkSession, folder: str, dim: dimensions.Dimension) -> DataFrame:
    wh = _warehouse(spark, folder, f"load-{dim.name}")
    wh.stage()
    wh.load_dimension(dim)
    return wh.read(dim.table)


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Add new dates to the date dimension; return the whole dimension."""
    return _load_dimension(spark, folder, dimensions.DATE)


def load_dim_author(spark: SparkSession, folder: str) -> DataFrame:
    """Add new owners to the author dimension; return the whole dimension."""
    return _load_dimension(spark, folder, dimensions.AUTHOR)


def load_dim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Add new status values to the status dimension; return the whole dimension."""
    return _load_dimension(spark, folder, dimensions.STATUS)


def load_dim_type(spark: SparkSession, folder: str) -> DataFrame:
    """Add new type values to the type dimension; return the whole dimension."""
    return _load_dimension(spark, folder, dimensions.TYPE)


def load_fact_post(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions, then append and return the facts of posts not yet loaded."""
    wh = _warehouse(spark, folder, "load-facts")
    wh.stage()
    wh.quarantine_captures()
    wh.load_dimensions()
    appended, _ = wh.load_facts()
    return appended


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load over landed pages and the current warehouse; returns the appended facts."""
    wh = _warehouse(spark, folder, "load-warehouse")
    appended, _ = wh.load(read_input(spark, folder, "landed_pages"))
    return appended


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every step of one daily load."""
    wh = _warehouse(spark, folder, "load-counts")
    _, counts = wh.load(read_input(spark, folder, "landed_pages"))
    return row_counts_frame(spark, counts)


def rebuild_warehouse_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star from raw captures alone, from empty tables; returns the whole fact."""
    wh = _warehouse(spark, folder, "rebuild", snapshot_tables=("post_captures",))
    wh.load()
    return wh.read("star_post")


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load, then report posts per creation day over the updated warehouse."""
    wh = _warehouse(spark, folder, "daily-refresh")
    wh.load(read_input(spark, folder, "landed_pages"))
    return reports.posts_per_day(wh.star(), "created")


def incremental_daily_load(spark: SparkSession, folder: str, cut: dt.date = dt.date(2024, 12, 20)) -> DataFrame:
    """Bring the star up to date with the captures stored before ``cut``, then load only what landed since; returns the latter's facts."""
    wh = _warehouse(spark, folder, "incremental-load")
    wh.load_new(before=cut)
    appended, _ = wh.load_new(read_input(spark, folder, "landed_pages"))
    return appended


def strict_load_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every input that makes a strict load fail before it writes a star table."""
    return strict_violations_of(
        read_input(spark, folder, "post_captures"),
        read_input(spark, folder, "star_author"),
        read_input(spark, folder, "landed_pages"),
    )


def withdraw_captures(
    spark: SparkSession, folder: str, first_day: dt.date = dt.date(2024, 7, 1), last_day: dt.date = dt.date(2024, 7, 31)
) -> DataFrame:
    """Load all captures, then take back those ingested from ``first_day`` to ``last_day``; returns the posts that lose their capture."""
    wh = _warehouse(spark, folder, "withdraw-captures")
    wh.load()
    return wh.withdraw(first_day, last_day)


def erase_authors(spark: SparkSession, folder: str, owner_ids: list[str] | None = None) -> DataFrame:
    """Erase owners with all their posts, by default the author with the smallest key; returns what was erased."""
    wh = _warehouse(spark, folder, "erase-authors")
    if owner_ids is None:
        oldest = wh.read("star_author").agg(F.min_by("owner_id", "author_key").alias("owner_id"))
        owner_ids = [row.owner_id for row in oldest.dropna().collect()]
    return wh.erase(owner_ids)


# Warehouse checks --------------------------------------------------------------


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate or null primary keys and duplicate natural keys of the star."""
    return checks.unique_key_violations(read_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys that point to no dimension row."""
    return checks.foreign_key_violations(read_star(spark, folder))


def repair_star_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the fact without doubled posts, missing authors and dangling keys, and return it."""
    wh = _warehouse(spark, folder, "repair-facts")
    wh.stage()
    wh.repair_facts()
    return wh.read("star_post")


def compact_raw_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw store without copies and in few files per day, and return it."""
    wh = _warehouse(spark, folder, "compact-raw", snapshot_tables=("post_captures",))
    wh.compact_raw()
    return wh.read("post_captures")


def create_star_tables(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Make the star readable by table name in ``namespace`` (a new one by default); return its columns and row counts."""
    namespace = namespace or f"feedstar_{uuid.uuid4().hex}"
    catalog.create_star_tables(read_star(spark, folder), namespace, scratch_folder(spark, "star-tables"))
    return catalog.describe_star_tables(spark, namespace)


# Dashboard: each report takes the reader's choice of statuses, types and authors. -


def enriched_posts(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Each post with its date roles, author, status and type"""
    return reports.enriched_posts(read_star(spark, folder), selection)


def facet_options(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses, types and author names the dashboard offers as filters."""
    return reports.facet_options(read_star(spark, folder))


def posts_per_created_day(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Posts per creation date."""
    return reports.posts_per_day(read_star(spark, folder), "created", selection)


def posts_per_published_day(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Posts per publication date."""
    return reports.posts_per_day(read_star(spark, folder), "published", selection)


def posts_per_updated_day(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Posts per last update date."""
    return reports.posts_per_day(read_star(spark, folder), "updated", selection)


def posts_per_author(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Posts per author name."""
    return reports.posts_per_author(read_star(spark, folder), selection)


def posts_per_status(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Posts per status."""
    return reports.posts_per_status(read_star(spark, folder), selection)


def posts_per_type(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Posts per type."""
    return reports.posts_per_type(read_star(spark, folder), selection)


def top_authors(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """The ten author names with the most posts."""
    return reports.top_authors(read_star(spark, folder), selection)


def status_share(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Each status's share of the selected posts."""
    return reports.status_share(read_star(spark, folder), selection)


def dashboard_refresh(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """All dashboard reports for one selection in one result."""
    return reports.dashboard_refresh(read_star(spark, folder), selection)


def author_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new authors post again in each later month."""
    return reports.author_retention(read_star(spark, folder))


def engagement_cube(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Counters, posts and authors per creation month, type and status, with all subtotals."""
    return reports.engagement_cube(read_star(spark, folder), selection)


def rising_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """For each month, the ten title words whose use rose most over the month before."""
    return reports.rising_title_words(read_star(spark, folder))


# Database ----------------------------------------------------------------------


def export_star_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the star to a process-local database and read the fact back."""
    return export_star(spark, read_star(spark, folder))


def facts_with_values(wh: Warehouse) -> DataFrame:
    """The facts this warehouse folder appended, with dimension values in place of keys."""
    return reports.facts_with_values(_written(wh, "star_post"), wh.star())


# Changes after loading, and the landing process --------------------------------


def author_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Stored authors whose latest capture names them differently than the author dimension does."""
    return monitoring.author_renames(_valid(spark, folder), read_input(spark, folder, "star_author"))


def latest_post_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's status and counters as last captured, next to the insert-only fact's first capture."""
    return monitoring.latest_post_counters(_valid(spark, folder))


def load_post_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table of daily post snapshots and return it."""
    wh = _warehouse(spark, folder, "post-snapshots", snapshot_tables=("post_captures",))
    wh.stage()
    wh.refresh_post_snapshots()
    return wh.read("post_snapshots")


def build_author_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table of every name each owner has carried and return it."""
    wh = _warehouse(spark, folder, "author-history")
    wh.stage()
    wh.refresh_author_history()
    return wh.read("author_history")


def late_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw pages that reached the raw store days after they were captured."""
    return monitoring.late_landed_pages(read_input(spark, folder, "post_captures"))


def compare_feed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types of waiting pages next to those of the raw store, to notice a changed feed before a load."""
    return feed_changes.compare_feed_fields(read_input(spark, folder, "landed_pages"), read_input(spark, folder, "post_captures"))


def compare_warehouse_with_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and values that would change if a rebuild from raw captures replaced the stored warehouse."""
    wh = _warehouse(spark, folder, "compare-rebuild", snapshot_tables=("post_captures",))
    wh.load()
    return feed_changes.warehouse_differences(read_star(spark, folder), wh.star())
