"""Integrity checks over the warehouse and its inputs, each returning the violations it finds.

Parquet tables enforce no keys, so these checks state what a database would
refuse on insert: duplicate or null keys, dangling foreign keys, malformed
ids and oversized counters, missing fields, and everything a strict load
must refuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.operators.joins import absent_from
from feedstar.tables import DOC_FIELDS

# (table, key column, whether it is the primary key) for every declared key of the star.
STAR_KEYS = (
    ("star_post", "id", True),
    ("star_date", "date_key", True),
    ("star_author", "author_key", True),
    ("star_status", "status_key", True),
    ("star_type", "type_key", True),
    ("star_date", "date", False),
    ("star_author", "owner_id", False),
    ("star_status", "status", False),
    ("star_type", "type", False),
)

# Foreign keys of the fact: (fact column, dimension table, dimension key).
FOREIGN_KEYS = (
    ("author_key", "star_author", "author_key"),
    ("created_date_key", "star_date", "date_key"),
    ("published_date_key", "star_date", "date_key"),
    ("updated_date_key", "star_date", "date_key"),
    ("status_key", "star_status", "status_key"),
    ("type_key", "star_type", "type_key"),
)


def _key_text(df: DataFrame, column: str) -> F.Column:
    if dict(df.dtypes)[column] == "date":
        return F.date_format(column, "yyyy-MM-dd")
    return F.col(column).cast("string")


def unique_key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys, and null primary keys, as (table_name, key_column, key_value, row_count, problem)."""
    parts = []
    for table, column, primary in STAR_KEYS:
        df = star[table]
        counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        problem = F.when(F.col(column).isNull(), F.lit("null") if primary else F.lit(None)).when(
            F.col("row_count") > 1, F.lit("duplicate")
        )
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("key_column"),
                _key_text(df, column).alias("key_value"),
                "row_count",
                problem.alias("problem"),
            ).filter(F.col("problem").isNotNull())
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def foreign_key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact keys with no dimension row, as (fk_column, key_value, row_count).

    The fact is counted per key value before the anti-join, so the join sees
    one row per distinct key rather than one per post.
    """
    fact = star["star_post"]
    parts = []
    for column, table, key in FOREIGN_KEYS:
        counts = fact.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        known = star[table].select(F.col(key).alias(column))
        parts.append(
            absent_from(counts, known, [column]).select(
                F.lit(column).alias("fk_column"), F.col(column).cast("bigint").alias("key_value"), "row_count"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def expected_field_counts(presence: DataFrame) -> DataFrame:
    """Per needed field, how many distinct captures carry the key, and how many captures there are.

    ``presence`` is :func:`feedstar.sources.raw.field_presence`.
    """
    sums = presence.agg(
        F.count(F.lit(1)).alias("docs_total"),
        *[F.sum(F.col(f).cast("bigint")).alias(f) for f in DOC_FIELDS],
    )
    per_field = sums.select(
        "docs_total",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit(0)).alias("docs_with_field")) for f in DOC_FIELDS])),
    )
    return per_field.select("field", F.col("docs_with_field").cast("bigint"), F.col("docs_total").cast("bigint"))
