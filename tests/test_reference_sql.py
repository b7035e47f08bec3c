"""Jobs against their plain-SQL statements, run by DuckDB on the same tables.

Both read the sample tables of one scale and the odd copy; rows are compared
as sets of values, with timestamps taken in UTC.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from catalogsmith.plans import jobs, refresh

TABLES = ["crawls", "snapshots", "directory_items", "catalog_files", "lookups"]
CASES = [
    (jobs.current_catalog_files, jobs.CURRENT_CATALOG_FILES_SQL),
    (jobs.ingest_snapshots, jobs.INGEST_SNAPSHOTS_SQL),
    (jobs.filter_directory_items, jobs.FILTER_DIRECTORY_ITEMS_SQL),
    (jobs.top_directory_items, jobs.TOP_DIRECTORY_ITEMS_SQL),
    (jobs.strip_tracking, jobs.STRIP_TRACKING_SQL),
    (jobs.sort_catalog, jobs.SORT_CATALOG_SQL),
    (jobs.catalog_completeness, jobs.CATALOG_COMPLETENESS_SQL),
    (refresh.tag_vocabulary_refresh, refresh.TAG_VOCABULARY_REFRESH_SQL),
]


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def rows(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def utc_spark(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(utc_spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = rows(con.execute(sql).fetchall())
    got = rows(job(utc_spark, root).collect())
    assert got == want
