"""Raw-level profiles against their reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerlake.jobs import checks, quality
from ledgerlake.plans.checks import RAW_KEY_DUPLICATES_SQL
from ledgerlake.plans.profiles import RAW_SCHEMA_FINGERPRINTS_SQL
from ledgerlake.sources.bronze import RAW_TABLES


def _duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}', union_by_name = true)")
    return sorted(con.execute(sql).fetchall(), key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_raw_duplicates_match_reference_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in checks.check_raw_duplicates(spark, d).collect()), key=repr)
    assert got == _duckdb_rows(d, RAW_KEY_DUPLICATES_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_schema_drift_matches_reference_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in quality.schema_drift_report(spark, d).collect()), key=repr)
    assert got == _duckdb_rows(d, RAW_SCHEMA_FINGERPRINTS_SQL)
