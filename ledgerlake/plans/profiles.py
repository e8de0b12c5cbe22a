"""Data-quality profiles: NULL profiles and policies, quarantine outcomes, freshness, value and text profiles.

Every profile of a table is one aggregate pass over it: per-column counts are computed side by
side in a single ``agg`` and unpivoted afterwards, so adding a column never adds a scan.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.masking import PLACEHOLDER_PATTERN

c = F.col
# Null-policy rows broadcast to the profiles (one per declared column).

LINEAGE = ("_batch_id", "_source_file", "_ingested_at", "_source_etag", "_schema_hash")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def profiled_columns(df: DataFrame) -> list[str]:
    return [n for n in df.columns if n not in LINEAGE and n != "quarantine_reason"]


def table_null_profile(table: str, df: DataFrame) -> DataFrame:
    cols = profiled_columns(df)
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(c(n).isNull()).alias(f"_{i}") for i, n in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), c(f"_{i}").alias("null_rows")) for i, n in enumerate(cols)])
    return agg.select(c("_total").alias("total_rows"), F.explode(pairs).alias("p")).select(
        F.lit(table).alias("table_name"), "p.column_name", "total_rows", "p.null_rows"
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, total_rows, null_rows) for every column but lineage."""
    return _union([table_null_profile(t, df) for t, df in tables.items()])


def dq_null_profile(profile: DataFrame, policy: DataFrame) -> DataFrame:
    """NULL profile with percentage and the declared meaning of the NULLs (NULL when undeclared)."""
    j = profile.join(policy, ["table_name", "column_name"], "left")
    pct = F.when(c("total_rows") > 0, F.round(100.0 * c("null_rows") / c("total_rows"), 2))
    return j.select("table_name", "column_name", "total_rows", "null_rows", pct.alias("null_pct"), "null_type")


def null_policy_derive(profile: DataFrame, policy: DataFrame) -> DataFrame:
    """Rules kept for columns that hold NULLs ('kept'), and NULL-bearing columns without a rule ('missing_rule').

    Rules for columns without NULLs are left out; the result is the policy a build should apply.
    """
    holding = profile.where(c("null_rows") > 0).select("table_name", "column_name", "null_rows")
    j = holding.join(policy, ["table_name", "column_name"], "left")
    return j.select(
        "table_name", "column_name", "null_type", "null_rows",
        F.when(c("null_type").isNull(), F.lit("missing_rule")).otherwise(F.lit("kept")).alias("status"),
    )


def check_unexplained_nulls(profile: DataFrame, policy: DataFrame) -> DataFrame:
    """Silver columns holding NULLs with no declared meaning."""
    return null_policy_derive(profile, policy).where(c("status") == "missing_rule").select(
        "table_name", "column_name", c("null_rows").alias("n")
    )


def dq_quarantine(checked: dict[str, DataFrame]) -> DataFrame:
    """Rows per outcome (quarantine reason or 'valid') with share of the table, per checked table."""
    parts = []
    for table, df in checked.items():
        counts = df.groupBy(F.coalesce(c("quarantine_reason"), F.lit("valid")).alias("outcome")).agg(
            F.count(F.lit(1)).alias("rows"))
        w = Window.partitionBy(F.lit(1))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), "outcome", "rows",
            F.round(100.0 * c("rows") / F.sum("rows").over(w), 4).alias("pct_of_table"),
        ))
    return _union(parts)


def dq_freshness(sources: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Latest business time, latest ingestion and row count per source (valid rows)."""
    return _union([
        df.agg(
            F.max(c(col).cast("timestamp_ntz")).alias("latest_business_ts"),
            F.max("_ingested_at").alias("latest_ingested_at"),
            F.count(F.lit(1)).alias("rows"),
        ).select(F.lit(t).alias("source_table"), "latest_business_ts", "latest_ingested_at", "rows")
        for t, df, col in sources
    ])


def null_rate_by_group(df: DataFrame, group_columns: list[str], columns: list[str]) -> DataFrame:
    """Percent NULL of ``columns`` per value of each grouping column (NULL is its own group)."""
    parts = []
    for g in group_columns:
        agg = df.groupBy(c(g).cast("string").alias("group_value")).agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(c(n).isNull()).alias(f"_{i}") for i, n in enumerate(columns)]
        )
        pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), c(f"_{i}").alias("nulls"))
                          for i, n in enumerate(columns)])
        parts.append(agg.select("group_value", "rows", F.explode(pairs).alias("p")).select(
            F.lit(g).alias("group_by"), "group_value", "p.column_name",
            F.round(100.0 * c("p.nulls") / c("rows"), 1).alias("null_pct"), "rows",
        ))
    return _union(parts)


def join_coverage(interactions: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Claimed versus found transcripts per interaction, with the most transcripts sharing one interaction.

    Transcripts are counted per interaction id before the join, so the join is one-to-one.
    """
    per = transcripts.where(c("interaction_id").isNotNull()).groupBy(c("interaction_id").alias("_iid")).agg(
        F.count(F.lit(1)).alias("_nt"))
    j = interactions.join(per, c("interaction_id") == c("_iid"), "left")
    pairs = j.groupBy("has_transcript", c("_nt").isNotNull().alias("transcript_found")).agg(
        F.count(F.lit(1)).alias("interactions"))
    most = per.agg(F.coalesce(F.max("_nt"), F.lit(0)).cast("bigint").alias("max_transcripts_per_interaction"))
    # attach the maximum to every pair: a global aggregate has exactly one row
    scalar = F.broadcast(most.withColumn("_one", F.lit(1)))
    return pairs.withColumn("_one", F.lit(1)).join(scalar, "_one").drop("_one")


def value_profile(columns: list[tuple[str, DataFrame, str]], top: int = 5) -> DataFrame:
    """The ``top`` most frequent values per column (NULL a value); ties by value ascending, NULL first."""
    parts = []
    for table, df, col in columns:
        counts = df.groupBy(c(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        # a distributed top-k: each partition keeps its best rows before the final merge
        best = counts.orderBy(c("rows").desc(), c("value").asc_nulls_first()).limit(top)
        w = Window.partitionBy(F.lit(1)).orderBy(c("rows").desc(), c("value").asc_nulls_first())
        parts.append(best.withColumn("rank", F.row_number().over(w).cast("int")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows", "rank"))
    return _union(parts)


def template_text_profile(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct texts and rows with unfilled uppercase placeholders per free-text column."""
    return _union([
        df.agg(
            F.countDistinct(c(col)).alias("distinct_texts"),
            F.count_if(c(col).rlike(PLACEHOLDER_PATTERN)).alias("placeholder_rows"),
        ).select(F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), "distinct_texts", "placeholder_rows")
        for t, df, col in columns
    ])


def schema_drift_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Header fingerprints per raw table with files, rows and first and last ingestion."""
    return _union([
        df.groupBy(c("_schema_hash").alias("schema_hash")).agg(
            F.countDistinct("_source_file").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        ).select(F.lit(t).alias("table_name"), "schema_hash", "files", "rows", "first_ingested_at", "last_ingested_at")
        for t, df in raws.items()
    ])


# Reference SQL of ``schema_drift_report`` over the raw tables registered as views, for testing.
RAW_SCHEMA_FINGERPRINTS_SQL = Path(__file__).with_name("raw_schema_fingerprints.sql").read_text(encoding="utf-8")
