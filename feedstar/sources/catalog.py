"""The star schema as named, typed tables of Spark's catalog, for readers who write SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar import tables


def create_star_tables(star: dict[str, DataFrame], namespace: str, location: str) -> list[str]:
    """Create the star tables that ``namespace`` lacks, filled with the given rows; return their names.

    A table that exists is left as it is. Each new table's files go to a folder
    of its own under ``location``, and the catalog learns of the table when all
    of them are written, so a stopped run leaves no half-filled table behind
    and can simply be started again.
    """
    spark = star["star_post"].sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    missing = [name for name in tables.STAR_TABLES if not spark.catalog.tableExists(f"`{namespace}`.`{name}`")]
    for name in missing:
        rows = star[name].select(*tables.columns(name))
        rows.write.format("parquet").option("path", f"{location}/{name}-{uuid.uuid4().hex}").saveAsTable(f"`{namespace}`.`{name}`")
    return missing


def describe_star_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """What a reader by name finds: one row per column of each star table, with the table's row count."""
    out = None
    for name in tables.STAR_TABLES:
        table = spark.table(f"`{namespace}`.`{name}`")
        described = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"))
            for i, f in enumerate(table.schema.fields, 1)
        ])
        counted = table.agg(F.count(F.lit(1)).alias("row_count"))
        part = counted.select(F.lit(name).alias("table_name"), F.inline(described), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
