"""Quality gate: every data assertion summarised into one verdict before publication.

Each assertion is a DataFrame of rows that may signal a problem and a condition saying which rows
do. The gate counts the signalling rows of every assertion; the counts are a handful of rows, one
per assertion, so the verdict is read on the driver and a failing error assertion raises
:class:`GateFailed` when the caller asks the gate to stop publication.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Assertion:
    name: str
    severity: str
    rows: DataFrame
    signal: Column | None = None  # rows counted as violations; every row when None


class GateFailed(Exception):
    """An error assertion has violations; publication must not proceed."""


def violation_counts(assertions: list[Assertion]) -> DataFrame:
    parts = []
    for a in assertions:
        rows = a.rows if a.signal is None else a.rows.where(a.signal)
        parts.append(rows.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(a.name).alias("check_name"), F.lit(a.severity).alias("severity"), "violations"))
    return reduce(lambda x, y: x.unionByName(y), parts)


def quality_gate(spark: SparkSession, assertions: list[Assertion], stop_on_error: bool = False) -> DataFrame:
    """(check_name, severity, violations, passed) with ``passed`` true when no error assertion has violations."""
    counts = violation_counts(assertions).collect()
    passed = not any(r["severity"] == ERROR and r["violations"] > 0 for r in counts)
    if stop_on_error and not passed:
        failing = [r["check_name"] for r in counts if r["severity"] == ERROR and r["violations"] > 0]
        raise GateFailed(f"error assertions with violations: {failing}")
    return spark.createDataFrame(
        [(r["check_name"], r["severity"], r["violations"], passed) for r in counts],
        "check_name string, severity string, violations bigint, passed boolean",
    )
