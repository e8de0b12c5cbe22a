"""Fact tables are scanned for the columns that a job needs, not for all."""

from __future__ import annotations

import re

from ledgerlake.jobs import marts


def columns_read(df, table: str) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]
    return {name for line in scans for name in re.findall(r"(\w+)#", line.split("FileScan")[1].split("Batched")[0])}


def test_demand_reads_no_complaint_text(spark, tiny_dir):
    read = columns_read(marts.demand_monthly(spark, tiny_dir), "bank_complaints")
    assert "complaint_id" in read and not read & {"description", "resolution", "closing_date"}
