"""Reading and writing Parquet tables by path, with the schemas in :mod:`feedstar.tables`.

A table is a folder. An append never touches existing files: it writes one new
sub-folder of Parquet files, so the rows of one append can be read back on
their own and a failed append leaves no partial rows (Spark commits a job's
files together). Tables are read with recursive file lookup, so the stacked
sub-folders form one table. A table partitioned by a column keeps Spark's
``column=value`` folders instead, and appends into them.

A table that cannot be computed again is never overwritten: a rewrite goes to a
folder beside it, which readers use from the moment its last file is committed.
The older files stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedstar import tables
from feedstar.session import COMPRESSION


def _fs_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm_path, fs = _fs_path(spark, path)
    return bool(fs.exists(jvm_path))


def make_folder(spark: SparkSession, path: str) -> None:
    jvm_path, fs = _fs_path(spark, path)
    fs.mkdirs(jvm_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this process has just written and found empty of rows."""
    jvm_path, fs = _fs_path(spark, path)
    fs.delete(jvm_path, True)


_REWRITE = ".rewrite-"


def _rewrites(spark: SparkSession, path: str) -> list[str]:
    """The folders holding rewrites of the table at ``path``, complete or not, oldest first."""
    table, fs = _fs_path(spark, path)
    if not fs.exists(table.getParent()):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(table.getParent())]
    return [f"{path.rsplit('/', 1)[0]}/{name}" for name in sorted(names) if name.startswith(table.getName() + _REWRITE)]


def table_folders(spark: SparkSession, path: str) -> list[str]:
    """The folder at ``path`` and its rewrites, as far as they exist."""
    return [folder for folder in (path, *_rewrites(spark, path)) if path_exists(spark, folder)]


def current_path(spark: SparkSession, path: str) -> str:
    """Where the table's rows are now: its newest complete rewrite, or ``path`` if it has none."""
    complete = [folder for folder in _rewrites(spark, path) if path_exists(spark, f"{folder}/_SUCCESS")]
    return complete[-1] if complete else path


def rewrite_table(df: DataFrame, name: str, path: str) -> int:
    """Write ``df`` as the new content of the table at ``path``; return the rows written.

    Readers find either all old or all new rows, also if the job stops halfway.
    Appends that run at the same time would be missed, so none may.
    """
    earlier = _rewrites(df.sparkSession, path)
    number = int(earlier[-1].rsplit("-", 1)[1]) + 1 if earlier else 1
    return _observed_write(df, name, f"{path}{_REWRITE}{number:06d}", "errorifexists")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], tables.schema(name))


def read_table(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read the existing ones of ``paths`` as one table with the schema of ``name``.

    Each path is read on its own and the parts are stacked by column name, so
    a single Parquet file and a folder of appended file sets form one table.
    """
    schema = tables.schema(name)
    partitioned = name in tables.PARTITIONING
    parts = []
    for p in paths:
        if not path_exists(spark, p):
            continue
        reader = spark.read.schema(schema)
        if not partitioned:
            reader = reader.option("recursiveFileLookup", "true")
        parts.append(reader.parquet(p).select(*tables.columns(name)))
    if not parts:
        return empty_table(spark, name)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _observed_write(df: DataFrame, name: str, path: str, mode: str) -> int:
    observed = Observation(f"written_{name}_{uuid.uuid4().hex}")
    out = df.select(*tables.columns(name)).observe(observed, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    partitioning = tables.PARTITIONING.get(name)
    if partitioning:
        writer = writer.partitionBy(*partitioning)
    writer.parquet(path, compression=COMPRESSION)
    return int(observed.get.get("rows", 0) or 0)


def append_table(df: DataFrame, name: str, path: str) -> tuple[int, str | None]:
    """Append ``df`` to the table at ``path``; return the rows written and the folder holding just them.

    Rows are counted by an observation on the write itself, with no second
    pass. An append that writes no rows leaves the table as it was and gives
    no folder. Partitioned tables append into their partition folders and give
    no folder either.
    """
    spark = df.sparkSession
    if name in tables.PARTITIONING:
        return _observed_write(df, name, path, "append"), None
    part = f"{path}/append-{uuid.uuid4().hex}"
    rows = _observed_write(df, name, part, "errorifexists")
    if rows == 0:
        remove_own_folder(spark, part)
        return 0, None
    return rows, part


def replace_table(df: DataFrame, name: str, path: str) -> int:
    """Replace the whole table at ``path`` with ``df``; return the rows written."""
    return _observed_write(df, name, path, "overwrite")
