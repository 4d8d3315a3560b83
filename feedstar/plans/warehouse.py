"""The warehouse folder and the daily load that keeps it up to date.

A warehouse is a folder holding one Parquet table per name of
:data:`feedstar.tables.WAREHOUSE_TABLES`. It may sit on top of a read-only
snapshot folder (``<snapshot>/<name>.parquet``) whose raw captures and star
rows count as already loaded: reads stack the snapshot and the folder, writes
go to the folder only, so a snapshot of any size is never copied.

The load runs, in order: ingest new landed pages into the raw store, restage
all raw history, quarantine invalid captures, add new members to the date,
author, status and type dimensions, then append the facts of new posts. Every
step writes only what its anti-join finds missing, and keys continue from the
largest stored key, so a load stopped after any write and started again ends
with the same tables as an uninterrupted one, and a second run adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedstar import tables
from feedstar.operators import dimensions as dims
from feedstar.operators.checks import expected_field_counts
from feedstar.operators.erasure import owned_captures, owned_posts, owned_rows, star_without
from feedstar.operators.facts import new_fact_rows, post_summary
from feedstar.operators.history import author_history, post_snapshots
from feedstar.operators.joins import absent_from, absent_from_stored
from feedstar.operators.repair import repaired_facts
from feedstar.operators.staging import (
    normalize_ids,
    reject_invalid_captures,
    stage_posts,
    timestamp_violations,
    typed_fields,
    valid_captures,
)
from feedstar.operators.withdrawal import posts_losing_their_capture, remaining_members
from feedstar.session import broadcast_small, materialize, use_utc
from feedstar.sources import pages as page_ops
from feedstar.sources.raw import compacted, day_marks, distinct_captures, presence_flags, present_keys, raw_fields, scan_raw_documents
from feedstar.sources.storage import (
    append_table,
    current_path,
    make_folder,
    path_exists,
    read_table,
    replace_table,
    rewrite_table,
    table_folders,
)

# Tables a snapshot folder may provide.
SNAPSHOT_TABLES = ("post_captures", *tables.STAR_TABLES)

# Steps reported by a load, in the order they run.
LOAD_STEPS = (
    "pages_read",
    "items_ingested",
    "pages_rejected",
    "items_rejected",
    "captures_staged",
    "captures_rejected",
    "dates_added",
    "authors_added",
    "statuses_added",
    "types_added",
    "facts_added",
)


# The step that reports each dimension's new rows.
ADDED_STEP = {"date": "dates_added", "author": "authors_added", "status": "statuses_added", "type": "types_added"}


class StrictLoadError(ValueError):
    """A strict load found input it must refuse; nothing was written."""


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        snapshot: str | None = None,
        snapshot_tables: tuple[str, ...] = SNAPSHOT_TABLES,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = snapshot.rstrip("/") if snapshot else None
        self.snapshot_tables = tuple(t for t in snapshot_tables if t in SNAPSHOT_TABLES)
        use_utc(spark)

    # Storage -----------------------------------------------------------------

    def path(self, name: str) -> str:
        return current_path(self.spark, f"{self.root}/{name}")

    def paths(self, name: str) -> list[str]:
        """Where a table's rows are: the snapshot and the folder, or the folder alone once it holds a rewrite of both."""
        current = self.path(name)
        return [*self.given_paths(name), current] if current == f"{self.root}/{name}" else [current]

    def given_paths(self, name: str) -> list[str]:
        return [f"{self.snapshot}/{name}.parquet"] if self.snapshot and name in self.snapshot_tables else []

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.paths(name))

    def star(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in tables.STAR_TABLES}

    def create(self) -> list[str]:
        """Create the folder of every missing table; existing tables are left alone.

        A table's schema lives in :mod:`feedstar.tables` and every read applies
        it, so an empty folder is an empty table and creating one runs no job.
        """
        missing = [name for name in tables.WAREHOUSE_TABLES if not path_exists(self.spark, self.path(name))]
        for name in missing:
            make_folder(self.spark, self.path(name))
        return missing

    def append(self, name: str, df: DataFrame) -> int:
        return append_table(df, name, self.path(name))[0]

    def append_and_read_back(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Append ``df`` and return exactly the rows written, read from the append's own files."""
        rows, part = append_table(df, name, self.path(name))
        written = read_table(self.spark, name, [part]) if part else self.spark.createDataFrame([], tables.schema(name))
        return written, rows

    def replace(self, name: str, df: DataFrame) -> int:
        return replace_table(df, name, self.path(name))

    def rewrite(self, name: str, df: DataFrame) -> int:
        """Put ``df`` in the place of the whole table, snapshot rows included; the old files stay, unread."""
        return rewrite_table(df, name, f"{self.root}/{name}")

    def unread_paths(self) -> list[str]:
        """Files and folders with rows that a rewrite has replaced; nothing reads them, and they may be removed."""
        paths = []
        for name in tables.WAREHOUSE_TABLES:
            read = self.paths(name)
            paths += [p for p in (*self.given_paths(name), *table_folders(self.spark, f"{self.root}/{name}")) if p not in read]
        return paths

    # Steps -------------------------------------------------------------------

    def ingest_pages(self, landed: DataFrame, ingest_date: dt.date | None = None) -> dict[str, int]:
        """Append the items of pages not yet in the raw store; quarantine bad pages and elements.

        Each distinct landed page is parsed once; its elements are kept in
        Parquet for the rest of the step. Capture ids derive from page name and
        position, so a retried ingest writes the same rows, and skipping pages
        already in the raw store makes a rerun append nothing. A page is noted
        before its items are written and once they are: if an ingest stops
        while files are being committed, the next one adds the items that such
        pages still lack. Rejects already quarantined are not written again.
        """
        run_date = ingest_date or dt.datetime.now(dt.timezone.utc).date()
        elements = materialize(page_ops.parsed_elements(page_ops.distinct_pages(landed)))
        names, raw = landed.select("page_name").distinct(), self.read("post_captures")
        noted = self.read("page_ingests").groupBy("page_name").agg(F.bool_or("finished").alias("finished"))
        unfinished = materialize(names.join(noted.where("not finished"), "page_name", "left_semi"))
        fresh = materialize(page_ops.pages_not_in(names, raw).unionByName(unfinished).distinct())
        known = self.read("rejects").select("_page", "_pos", "reason")
        rejects = page_ops.rejects_of(elements)
        cond = [rejects[k].eqNullSafe(known[k]) for k in ("_page", "_pos", "reason")]
        per_kind = Observation(f"rejects_{uuid.uuid4().hex}")
        new_rejects = rejects.join(known, cond, "left_anti").observe(
            per_kind, F.count_if(F.col("_pos").isNull()).alias("pages"), F.count_if(F.col("_pos").isNotNull()).alias("items")
        )
        counts = {"pages_read": fresh.count()}
        self.append("rejects", new_rejects)
        counts["pages_rejected"] = int(per_kind.get.get("pages") or 0)
        counts["items_rejected"] = int(per_kind.get.get("items") or 0)
        items = page_ops.items_of(elements).join(fresh.withColumnRenamed("page_name", "_page"), "_page", "left_semi")
        if not unfinished.isEmpty():
            there = raw.join(unfinished.withColumnRenamed("page_name", "_page"), "_page", "left_semi").select("_page", "_pos").distinct()
            items = absent_from(items, there, ["_page", "_pos"])
        opened = materialize(fresh.join(noted.where("finished"), "page_name", "left_anti"))
        self.append("page_ingests", opened.withColumn("finished", F.lit(False)))
        rows = page_ops.raw_rows(items, run_date)
        counts["items_ingested"] = self.append("post_captures", self.without_erased(rows, raw_fields(rows)))
        self.append("page_ingests", opened.withColumn("finished", F.lit(True)))
        return counts

    def stage(self) -> int:
        """Replace the staging table with all raw history typed; an empty raw store leaves it as it is.

        The new table is written beside the old one, which readers keep until
        the last file is there.
        """
        raw = self.read("post_captures")
        if raw.isEmpty():
            return 0
        return self.rewrite("staged_posts", stage_posts(raw))

    def quarantine_captures(self, staged: DataFrame | None = None) -> int:
        """Append staged captures that are invalid and not yet quarantined."""
        staged = self.read("staged_posts") if staged is None else staged
        known = self.read("rejects").filter(F.col("capture_id").isNotNull()).select("capture_id")
        return self.append("rejects", reject_invalid_captures(staged).join(known, "capture_id", "left_anti"))

    def valid_captures(self) -> DataFrame:
        return valid_captures(self.read("staged_posts"))

    def load_dimensions(self, valid: DataFrame | None = None, names: tuple[str, ...] = tuple(dims.BY_NAME)) -> dict[str, int]:
        """Append new members to the named dimensions, keys after each one's largest stored key.

        New members of all the dimensions are found and ranked in one pass over
        the captures; the ranked members are written to the checkpoint folder, then each dimension
        appends its own rows.
        """
        valid = self.valid_captures() if valid is None else valid
        chosen = [dims.BY_NAME[n] for n in names]
        existing = {d.table: self.read(d.table) for d in chosen}
        ranked = dims.ranked_new_members(valid, existing, names)
        grows = dims.growth(ranked, {d.name: (existing[d.table], d.key) for d in chosen})
        added = dict.fromkeys(names, 0)
        for d in chosen:
            new_members, top = grows[d.name]
            if new_members:
                added[d.name] = self.append(d.table, d.rows(ranked, top))
        return added

    def load_dimension(self, dim: dims.Dimension, valid: DataFrame | None = None) -> int:
        """Append one dimension's new members with keys after its largest stored key."""
        return self.load_dimensions(valid, (dim.name,))[dim.name]

    def load_facts(self, valid: DataFrame | None = None) -> tuple[DataFrame, int]:
        """Append the fact rows of new posts; return them and how many were written.

        The dimensions are read again here, after their appends, so every key
        the facts need exists. The returned rows are read from the append's own
        files, not recomputed over the fact that now holds them.
        """
        valid = self.valid_captures() if valid is None else valid
        return self.append_and_read_back("star_post", new_fact_rows(valid, self.star()))

    def load_star(self, staged: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Quarantine, then add dimension members and facts from staged captures.

        The daily load passes the whole staging table; a stream passes one
        typed micro-batch and leaves the staging table alone.
        """
        staged = self.without_erased(staged, staged)
        counts = {"captures_rejected": self.quarantine_captures(staged)}
        valid = valid_captures(staged)
        for name, added in self.load_dimensions(valid).items():
            counts[ADDED_STEP[name]] = added
        facts, counts["facts_added"] = self.load_facts(valid)
        return facts, counts

    def refresh_post_summary(self) -> int:
        """Replace the post summary with one row per post from its first valid capture."""
        return self.replace("post_summary", post_summary(self.valid_captures()))

    def refresh_post_snapshots(self) -> int:
        """Replace the daily snapshots; late captures thereby correct the days they belong to."""
        return self.replace("post_snapshots", post_snapshots(self.valid_captures()))

    def refresh_author_history(self, authors: DataFrame | None = None) -> int:
        """Replace the author dimension with history; the plain author dimension stays as it is."""
        authors = self.read("star_author") if authors is None else authors
        return self.replace("author_history", author_history(self.valid_captures(), authors))

    def refresh_built(self, authors: DataFrame | None = None) -> None:
        """Build those of the summary, the snapshots and the author history anew that have been built before."""
        if not self.read("post_summary").isEmpty():
            self.refresh_post_summary()
        if not self.read("post_snapshots").isEmpty():
            self.refresh_post_snapshots()
        if not self.read("author_history").isEmpty():
            self.refresh_author_history(authors)

    def repair_facts(self) -> int:
        """Rewrite the fact with one row per post and without keys that point nowhere."""
        return self.rewrite("star_post", repaired_facts(self.star(), self.valid_captures()))

    def compact_raw(self, rows_per_file: int = 1_000_000) -> int:
        """Rewrite the raw store without copies, each ingest day in few files."""
        return self.rewrite("post_captures", compacted(self.read("post_captures"), rows_per_file))

    def withdraw(self, first_day: dt.date, last_day: dt.date) -> DataFrame:
        """Take back the captures ingested on these days, both included, as if they had never landed.

        Expects all raw captures to be loaded. Returns the posts whose fact row
        came from a withdrawn capture. Star rows of the snapshot stay; all
        others become what one load of the remaining captures gives, and
        members that remain keep their keys. Staging is rewritten first, and all
        else is computed from it. The raw store is rewritten last and tells what
        is to be withdrawn, so a stopped withdrawal can be started again. The
        captures may land again later.
        """
        raw = self.read("post_captures")
        withdrawn = F.coalesce(F.col("ingest_date").between(F.lit(first_day), F.lit(last_day)), F.lit(False))
        gone = raw.filter(withdrawn)
        ids = broadcast_small({"ids": materialize(gone.select("capture_id").distinct())})["ids"]
        if not ids.isEmpty():
            self.rewrite("staged_posts", absent_from(self.read("staged_posts"), ids, ["capture_id"]))
        valid = self.valid_captures()
        given = {name: read_table(self.spark, name, self.given_paths(name)) for name in tables.STAR_TABLES}
        given = star_without(given, self.read("erased_owners"), self.read("erased_posts"))
        changed = materialize(posts_losing_their_capture(valid, valid_captures(stage_posts(gone)), given["star_post"]))
        if ids.isEmpty():
            return changed
        ranked = dims.ranked_new_members(valid, given)
        for d in dims.DIMENSIONS:
            self.rewrite(d.table, remaining_members(d, ranked, given[d.table], self.read(d.table)))
        facts = new_fact_rows(valid, {**self.star(), "star_post": given["star_post"]})
        self.rewrite("star_post", given["star_post"].unionByName(facts))
        self.rewrite("rejects", absent_from(self.read("rejects"), ids, ["capture_id"]))
        self.refresh_built()
        self.rewrite("loaded_days", self.read("loaded_days").filter(~withdrawn))
        self.rewrite("post_captures", raw.filter(~withdrawn))
        return changed

    def erase(self, owner_ids: list[str]) -> DataFrame:
        """Erase owners with all their posts from every table, and keep later loads from bringing them back.

        A post is an owner's if any capture or the fact says so; all its rows
        go, also those that name nobody or someone else. Returns what was
        erased from the raw store, the fact and the author dimension. A stopped
        erasure is finished by starting it again. Rewritten tables leave their
        old files behind: remove :meth:`unread_paths` to be rid of the data.
        """
        asked = self.spark.createDataFrame([(o,) for o in owner_ids], "owner_id string")
        asked = asked.select(F.lower("owner_id").alias("owner_id")).dropna().distinct()
        self.append("erased_owners", absent_from(asked, self.read("erased_owners"), ["owner_id"]))
        return self.erase_stored()

    def erase_stored(self, more_posts: DataFrame | None = None) -> DataFrame:
        """Erase what the tables still hold of erased owners and posts, and of ``more_posts``; return it.

        Ids of posts are noted before the rows that tell their owner are gone.
        The fact and the raw store are rewritten last: while they hold erased
        rows, other tables may too.
        """
        raw, star = self.read("post_captures"), self.star()
        owners = broadcast_small({"owners": self.read("erased_owners")})["owners"]
        links = materialize(normalize_ids(raw_fields(raw)))
        self.append("erased_posts", absent_from(owned_posts(links, owners, star), self.read("erased_posts"), ["id"]))
        posts = self.read("erased_posts")
        if more_posts is not None:
            posts = posts.unionByName(more_posts).distinct()
        erased = materialize(owned_rows(links, owners, posts, star))
        if erased.isEmpty():
            return erased
        gone = erased.filter("table_name = 'post_captures'").select(F.col("row_id").alias("capture_id"))
        gone = broadcast_small({"gone": gone})["gone"]
        kept, kept_raw = star_without(star, owners, posts), absent_from(raw, gone, ["capture_id"])
        for name in ("rejects", "staged_posts"):
            if not self.read(name).isEmpty():
                self.rewrite(name, absent_from(self.read(name), gone, ["capture_id"]))
        self.refresh_built(kept["star_author"])
        loaded = day_marks(raw).join(self.read("loaded_days"), ["ingest_date", "row_count", "id_sum"], "left_semi")
        if not loaded.isEmpty():
            self.rewrite("loaded_days", day_marks(kept_raw).join(loaded, "ingest_date", "left_semi"))
        self.rewrite("star_author", kept["star_author"])
        self.rewrite("star_post", kept["star_post"])
        self.rewrite("post_captures", kept_raw)
        return erased

    def without_erased(self, captures: DataFrame, fields: DataFrame) -> DataFrame:
        """The captures that belong to no erased owner and no post of one; ``fields`` gives their ids.

        A post that shows up under an erased owner for the first time is erased
        from the tables too, and only then noted, so a stopped load finds it again.
        """
        owners = self.read("erased_owners")
        if owners.isEmpty():
            return captures
        links = materialize(normalize_ids(fields))
        found = materialize(absent_from(owned_posts(links, owners), self.read("erased_posts"), ["id"]))
        if not found.isEmpty():
            self.erase_stored(found)
            self.append("erased_posts", absent_from(found, self.read("erased_posts"), ["id"]))
        return absent_from(captures, owned_captures(links, owners, self.read("erased_posts")), ["capture_id"])

    # Whole loads -------------------------------------------------------------

    def strict_violations(self, landed: DataFrame | None = None) -> DataFrame:
        return strict_load_violations(self.read("post_captures"), self.read("star_author"), landed)

    def load(
        self,
        landed: DataFrame | None = None,
        ingest_date: dt.date | None = None,
        strict: bool = False,
    ) -> tuple[DataFrame, dict[str, int]]:
        """Run the whole load; return the appended fact rows and the row count of every step."""
        if strict:
            problems = self.strict_violations(landed)
            if not problems.isEmpty():
                raise StrictLoadError(f"strict load refused: {problems.limit(5).collect()}")
        self.create()
        counts = dict.fromkeys(LOAD_STEPS, 0)
        if landed is not None:
            counts.update(self.ingest_pages(landed, ingest_date))
        counts["captures_staged"] = self.stage()
        facts, star_counts = self.load_star(self.read("staged_posts"))
        counts.update(star_counts)
        self.record_counts(counts)
        return facts, counts

    def load_new(
        self,
        landed: DataFrame | None = None,
        ingest_date: dt.date | None = None,
        before: dt.date | None = None,
    ) -> tuple[DataFrame, dict[str, int]]:
        """Load what landed since the last finished load; return the appended fact rows and the row count of every step.

        Gives the same tables as :meth:`load`, but types only the ingest days
        whose raw rows changed since a load last finished with them. A day is
        marked as loaded at the very end, so whatever a stopped load left is
        taken up again by the next one, and every step before appends only what
        its table lacks. ``before`` leaves later ingest days to a later load.
        """
        self.create()
        counts = dict.fromkeys(LOAD_STEPS, 0)
        if landed is not None:
            counts.update(self.ingest_pages(landed, ingest_date))
        raw = self.read("post_captures")
        if before is not None:
            raw = raw.filter(F.col("ingest_date") < F.lit(before))
        marks = day_marks(raw)
        changed = materialize(marks.join(self.read("loaded_days"), marks.columns, "left_anti"))
        # One value per calendar day; as literals they prune the raw store's day folders.
        days = [row.ingest_date for row in changed.select("ingest_date").collect()]
        staged = materialize(stage_posts(raw.filter(F.col("ingest_date").isin(days))))
        new_captures = absent_from_stored(staged, self.read("staged_posts"), "capture_id")
        counts["captures_staged"] = self.append("staged_posts", new_captures)
        facts, star_counts = self.load_star(staged)
        counts.update(star_counts)
        self.append("loaded_days", changed)
        self.record_counts(counts)
        return facts, counts

    def record_counts(self, counts: dict[str, int]) -> None:
        load_id = uuid.uuid4().hex
        rows = [(load_id, step, int(counts.get(step, 0))) for step in LOAD_STEPS]
        self.append("load_counts", self.spark.createDataFrame(rows, tables.schema("load_counts")))


def row_counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """A load's step counts as (step, row_count) rows."""
    return spark.createDataFrame([(s, int(counts.get(s, 0))) for s in LOAD_STEPS], "step STRING, row_count BIGINT")


def strict_load_violations(raw: DataFrame, authors: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Every input that makes a strict load fail, as (kind, ref, detail); empty means a strict load succeeds.

    The raw history is parsed once, into typed values and the keys each
    document has; every check reads what that parse wrote.
    """
    staged = materialize(distinct_captures(typed_fields(raw_fields(raw, present_keys().alias("_keys")), "_keys")))
    parts = []
    if landed is not None:
        rejected = page_ops.page_rejects(page_ops.distinct_pages(landed))
        parts.append(
            rejected.select(
                F.when(F.col("_pos").isNull(), F.lit("page_not_array")).otherwise(F.lit("item_not_object")).alias("kind"),
                F.col("_page").alias("ref"),
                F.col("_pos").cast("string").alias("detail"),
            )
        )
    parts.append(
        reject_invalid_captures(staged).select(
            F.lit("invalid_capture").alias("kind"), F.col("capture_id").alias("ref"), F.col("reason").alias("detail")
        )
    )
    valid = valid_captures(staged)
    null_ts = F.array(
        *[F.when(F.col(f).isNull(), F.lit(f)) for f in tables.TIMESTAMP_FIELDS]
    )
    parts.append(
        valid.select(F.col("capture_id").alias("ref"), F.explode(F.filter(null_ts, lambda x: x.isNotNull())).alias("detail")).select(
            F.lit("null_timestamp").alias("kind"), "ref", "detail"
        )
    )
    parts.append(
        dims.new_owner_name_conflicts(valid, authors).select(
            F.lit("owner_name_conflict").alias("kind"), F.col("owner_id").alias("ref"), F.lit(None).cast("string").alias("detail")
        )
    )
    parts.append(
        expected_field_counts(staged.select("capture_id", *presence_flags("_keys")))
        .filter(F.col("docs_with_field") == 0)
        .select(F.lit("field_absent").alias("kind"), F.col("field").alias("ref"), F.lit(None).cast("string").alias("detail"))
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def strict_timestamp_violations(raw: DataFrame) -> DataFrame:
    """Timestamp texts a strict load must refuse, per distinct capture and field."""
    return timestamp_violations(scan_raw_documents(raw))
