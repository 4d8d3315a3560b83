"""New members of the date, author, status and type dimensions, and their surrogate keys.

Members come from every valid capture, not just the first capture of each
post. A member's first appearance is the least arrival among the captures that
carry it (for dates, the least (role, arrival), roles ordered created, updated,
published); new members get keys after the largest existing key, in order of
first appearance, and existing rows never change.

All four dimensions are found in one pass: each capture emits one row per
member it carries, and a single grouped ``min`` over (dimension, member) finds
first appearances. Spark aggregates partially before the shuffle, so a hot
owner or status costs one row per map task, not one row per capture.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar import tables
from feedstar.functions.coerce import calendar_columns, normalized_id, utc_date
from feedstar.operators.joins import absent_from
from feedstar.operators.sequence import number_rows
from feedstar.tables import ARRIVAL, DATE_ROLES


@dataclass(frozen=True)
class Dimension:
    """A dimension's name, table, surrogate key and natural key."""

    name: str
    table: str
    key: str
    member: str

    def existing_members(self, existing: DataFrame) -> DataFrame:
        """(dimension, member) text of every stored row, in the form new members are compared in."""
        if self.name == "date":
            member = F.date_format("date", "yyyy-MM-dd")
        elif self.name == "author":
            member = normalized_id("owner_id")
        else:
            member = F.col(self.member)
        return existing.select(F.lit(self.name).alias("dimension"), member.alias("member"))

    def rows(self, ranked: DataFrame, start: int) -> DataFrame:
        """This dimension's new rows from :func:`ranked_new_members`, keyed ``start + rank``."""
        mine = ranked.filter(F.col("dimension") == self.name)
        key = (F.lit(start).cast("bigint") + F.col("rank")).alias(self.key)
        if self.name == "date":
            date = F.to_date("member").alias("date")
            out = mine.select(key, date).select("*", *calendar_columns("date"))
        elif self.name == "author":
            out = mine.select(key, F.col("member").alias("owner_id"), F.col("name").alias("owner_username"))
        else:
            out = mine.select(key, F.col("member").alias(self.member))
        return out.select(*tables.columns(self.table))


DATE = Dimension("date", "star_date", "date_key", "date")
AUTHOR = Dimension("author", "star_author", "author_key", "owner_id")
STATUS = Dimension("status", "star_status", "status_key", "status")
TYPE = Dimension("type", "star_type", "type_key", "type")

# Load order of the dimensions.
DIMENSIONS = (DATE, AUTHOR, STATUS, TYPE)
BY_NAME = {d.name: d for d in DIMENSIONS}


def _occurrence(dimension: str, member: Column, role: int = 0, name: Column | None = None) -> Column:
    return F.struct(
        F.lit(dimension).alias("dimension"),
        member.alias("member"),
        F.lit(role).alias("role"),
        (name if name is not None else F.lit(None).cast("string")).alias("name"),
    )


def member_occurrences(valid: DataFrame, names: tuple[str, ...] = tuple(BY_NAME)) -> DataFrame:
    """One row per (capture, dimension member it carries): dimension, member, role, name, arrival.

    Dates carry their role rank; an author carries the name its capture gives
    (an owner counts as named only when both owner_id and owner_username are set).
    """
    items = []
    if "date" in names:
        items += [
            _occurrence("date", F.date_format(utc_date(f"{role}_at"), "yyyy-MM-dd"), rank)
            for rank, role in enumerate(DATE_ROLES)
        ]
    if "author" in names:
        named = F.col("owner_id").isNotNull() & F.col("owner_username").isNotNull()
        items.append(F.when(named, _occurrence("author", F.col("owner_id"), 0, F.col("owner_username"))))
    for value in ("status", "type"):
        if value in names:
            items.append(_occurrence(value, F.col(value)))
    kept = F.filter(F.array(*items), lambda x: x.isNotNull() & x["member"].isNotNull())
    return valid.select(F.inline(kept), *ARRIVAL)


def first_appearances(valid: DataFrame, names: tuple[str, ...] = tuple(BY_NAME)) -> DataFrame:
    """(dimension, member, _first): each member's least (role, arrival), with the name seen there."""
    occurrences = member_occurrences(valid, names)
    return occurrences.groupBy("dimension", "member").agg(F.min(F.struct("role", *ARRIVAL, "name")).alias("_first"))


def ranked_new_members(
    valid: DataFrame, existing: dict[str, DataFrame], names: tuple[str, ...] = tuple(BY_NAME)
) -> DataFrame:
    """(dimension, member, name, rank) for every member absent from its dimension.

    ``existing`` maps dimension table names to their rows. ``rank`` numbers a
    dimension's new members 1, 2, ... in order of first appearance. The result
    is written to the checkpoint folder, so it stays the same after the dimensions are appended to.
    """
    known = None
    for name in names:
        dim = BY_NAME[name]
        part = dim.existing_members(existing[dim.table])
        known = part if known is None else known.unionByName(part)
    fresh = absent_from(first_appearances(valid, names), known, ["dimension", "member"])
    numbered = number_rows(fresh, ["dimension", "_first", "member"], 0, "_seq")
    # At most one row per dimension: the sequence number just before its first new member.
    starts = numbered.groupBy("dimension").agg((F.min("_seq") - 1).alias("_before"))
    ranked = numbered.join(F.broadcast(starts), "dimension")
    return ranked.select("dimension", "member", F.col("_first.name").alias("name"), (F.col("_seq") - F.col("_before")).alias("rank"))


def growth(ranked: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> dict[str, tuple[int, int]]:
    """Per dimension, how many new members ``ranked`` holds and the largest stored key, in one job.

    ``dims`` maps dimension names to (stored rows, key column). Two numbers per
    dimension reach the Spark driver.
    """
    parts = [
        df.select(F.lit(name).alias("_dim"), F.lit(0).alias("_new"), F.col(key).cast("bigint").alias("_key"))
        for name, (df, key) in dims.items()
    ]
    parts.append(ranked.select(F.col("dimension").alias("_dim"), F.lit(1).alias("_new"), F.lit(None).cast("bigint").alias("_key")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    rows = stacked.groupBy("_dim").agg(F.sum("_new").alias("_new"), F.max("_key").alias("_max")).collect()
    found = {r["_dim"]: (int(r["_new"] or 0), int(r["_max"] or 0)) for r in rows}
    return {name: found.get(name, (0, 0)) for name in dims}


def new_dimension_members(valid: DataFrame, existing: dict[str, DataFrame]) -> DataFrame:
    """Members each dimension would gain, with their rank among that dimension's new keys."""
    return ranked_new_members(valid, existing).select("dimension", "member", "rank")


def calendar_attributes(captures: DataFrame) -> DataFrame:
    """Calendar fields of every distinct UTC date that captures carry in any date role."""
    roles = F.array(*[utc_date(f"{role}_at") for role in DATE_ROLES])
    dates = captures.select(F.explode(roles).alias("date")).filter(F.col("date").isNotNull()).distinct()
    return dates.select("date", *calendar_columns("date"))


def distinct_members(valid: DataFrame) -> DataFrame:
    """Distinct (owner, name) pairs named by valid captures, with how often and when first seen."""
    named = valid.filter(F.col("owner_id").isNotNull() & F.col("owner_username").isNotNull())
    return named.groupBy("owner_id", "owner_username").agg(
        F.count(F.lit(1)).alias("capture_count"), F.min("_ingested_at").alias("first_ingested_at")
    )


def new_owner_name_conflicts(valid: DataFrame, existing_authors: DataFrame) -> DataFrame:
    """Owners new to the author dimension whose captures name them in two or more ways.

    Distinct (owner, name) pairs are formed first, each with its first naming
    arrival, so the second aggregation sees one row per name and not per capture.
    """
    named = valid.filter(F.col("owner_id").isNotNull() & F.col("owner_username").isNotNull())
    pairs = named.groupBy("owner_id", "owner_username").agg(F.min(F.struct(*ARRIVAL)).alias("_first"))
    per_owner = pairs.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.min(F.struct("_first", "owner_username")).alias("_earliest"),
    )
    known = existing_authors.select(normalized_id("owner_id").alias("owner_id"))
    return absent_from(per_owner.filter(F.col("name_count") >= 2), known, ["owner_id"]).select(
        "owner_id", F.col("_earliest.owner_username").alias("first_name"), "name_count"
    )
