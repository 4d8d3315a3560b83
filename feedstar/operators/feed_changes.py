"""What would change: fields of waiting pages next to stored ones, and a stored warehouse next to a rebuilt one."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.operators.joins import absent_from_stored
from feedstar.operators.reports import Star, join_star
from feedstar.session import spread
from feedstar.sources.pages import distinct_pages, page_items
from feedstar.sources.raw import distinct_captures


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


#: Numbers of any length are recognised, not converted.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_refuse)
_JSON_TYPES = {str: "string", int: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def field_types(doc: str | None) -> dict[str, str]:
    """The JSON type of each top-level field of an object; empty for any other text."""
    try:
        value = _DECODER.decode(doc or "")
    except (ValueError, RecursionError):
        return {}
    return {name: _JSON_TYPES[type(v)] for name, v in value.items()} if isinstance(value, dict) else {}


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter(field for doc in batch["doc"] for field in field_types(doc).items())
        yield pd.DataFrame([(*field, n) for field, n in counts.items()], columns=["field", "json_type", "n"])


def compare_feed_fields(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per top-level field and JSON type: the stored captures and the waiting items that hold it.

    Waiting are the items of landed pages that no raw capture came from. A zero
    in ``stored_count`` marks something new in the feed, one in
    ``waiting_count`` something gone. Documents are counted within their batch,
    so only a few rows per field leave a task.
    """
    waiting = absent_from_stored(distinct_pages(landed), raw.withColumnRenamed("_page", "page_name"), "page_name")
    sides = {"stored_count": distinct_captures(spread(raw.select("capture_id", "doc"), "capture_id")), "waiting_count": page_items(waiting)}
    counts = [
        docs.select("doc").mapInPandas(_count_fields, "field string, json_type string, n long").select("*", F.lit(side).alias("side"))
        for side, docs in sides.items()
    ]
    totals = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0)).alias(side) for side in sides]
    return counts[0].unionByName(counts[1]).groupBy("field", "json_type").agg(*totals)


COMPARED = (
    "created_date",
    "published_date",
    "updated_date",
    "owner_id",
    "owner_username",
    "status",
    "type",
    "slug",
    "title",
    "source_url",
    "tabcoins",
    "tabcoins_credit",
    "tabcoins_debit",
    "children_count",
)


def warehouse_differences(stored: Star, rebuilt: Star) -> DataFrame:
    """One row per value that differs between two stars, dimension values in place of keys.

    A post that only one star has gives one row, with ``column_name`` id and
    the id on the side that has it. Values are compared as text, and null
    equals only null.
    """

    def values(star: Star, side: str) -> DataFrame:
        posts = join_star(star).withColumn("owner_id", F.lower("owner_id"))
        return posts.select("id", F.struct(*[F.col(c).cast("string").alias(c) for c in COMPARED]).alias(side))

    def line(name: str, left: Column, right: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), left.alias("stored_value"), right.alias("rebuilt_value"))

    both = values(stored, "stored").join(values(rebuilt, "rebuilt"), "id", "full")
    has = {side: F.col(side).isNotNull() for side in ("stored", "rebuilt")}
    alone = F.array(line("id", F.when(has["stored"], F.col("id")), F.when(has["rebuilt"], F.col("id"))))
    pairs = F.array(*[line(c, F.col(f"stored.{c}"), F.col(f"rebuilt.{c}")) for c in COMPARED])
    unequal = F.filter(pairs, lambda p: ~p["stored_value"].eqNullSafe(p["rebuilt_value"]))
    return both.select("id", F.inline(F.when(has["stored"] & has["rebuilt"], unequal).otherwise(alone)))
