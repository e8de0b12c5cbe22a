"""Reading raw (bronze) tables.

A raw table is the all-string copy of delivered files plus five lineage columns. Files delivered
with different headers are read with schema merging, so a column absent from older files is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINEAGE = ("_batch_id", "_source_file", "_source_etag", "_ingested_at", "_schema_hash")

RAW_TABLES = (
    "bank_customers",
    "bank_products",
    "bank_transactions",
    "bank_complaints",
    "contact_interactions",
    "call_transcripts",
    "satisfaction_surveys",
    "campaign_sends",
    "app_events",
    "fx_daily_rates",
    "service_agents",
    "marketing_campaigns",
)


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Read one raw table; any expected business column missing from every file is added as NULL."""
    df = spark.read.option("mergeSchema", "true").parquet(raw_path(root, table))
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        df = df.withColumns({c: F.lit(None).cast("string") for c in missing})
    return df
