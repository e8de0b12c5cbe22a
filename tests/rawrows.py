"""Build small raw tables in the delivered shape: every business column a string, plus lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LINEAGE = {
    "_batch_id": "run_20260101",
    "_source_file": "raw/t/year=2026/month=01/day=01/t.csv",
    "_source_etag": "e1",
    "_ingested_at": dt.datetime(2026, 1, 1, 6, 0, 0),
    "_schema_hash": "h1",
}


def raw_frame(spark: SparkSession, template: DataFrame, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; absent business columns are NULL and absent lineage takes defaults."""
    names = template.columns
    full = []
    for r in rows:
        full.append(tuple(r.get(n, LINEAGE.get(n)) for n in names))
    return spark.createDataFrame(full, template.schema)
