"""Each job with SQL beside it returns, as a multiset, what its DuckDB SQL returns."""

import pytest

from feedstar import jobs
from feedstar.oracle import oracle_queries
from tests.compare import duckdb_over, multiset_diff, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir

JSON_COLUMNS = ("doc",)
# Columns whose value a job chooses freely (new ids, the run date).
FREE_COLUMNS = {name: ("capture_id", "ingest_date") for name in ("ingest_pages", "stream_ingest_pages")}

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    src = data_dir(folder)
    con = duckdb_over(src)
    cols, expected = rows_of_duckdb(con, SQL[name], JSON_COLUMNS)
    df = getattr(jobs, name)(spark, src)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = rows_of_spark(df, JSON_COLUMNS)
    free = [cols.index(c) for c in FREE_COLUMNS.get(name, ())]
    if free:
        got = [tuple(v for i, v in enumerate(r) if i not in free) for r in got]
        expected = [tuple(v for i, v in enumerate(r) if i not in free) for r in expected]
    diff = multiset_diff(got, expected)
    assert not diff, f"{name} over {folder}:\n{diff}"
