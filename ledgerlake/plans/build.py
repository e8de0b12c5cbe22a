"""Full silver build: every checked table written once, in dependency order, then read back.

Each table is computed from tables already written (products are checked against the written
customers, transactions against written customers, products and rates, and so on), so no plan is
recomputed and every later stage starts from a short lineage over Parquet files. After writing, a
valid and a quarantine view are registered per checked table, and the build's own error assertions
(valid keys unique and never NULL) run on the written tables; a failure raises :class:`BuildFailed`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.quarantine import REASON
from ledgerlake.plans import checks as Q
from ledgerlake.plans.contracts import SILVER_CUSTOMERS, SILVER_CUSTOMERS_NOT_NULL, ContractViolation
from ledgerlake.plans.lake import BankLake

c = F.col

# (table name, lake attribute) in dependency order; checked tables carry a quarantine reason.
BUILD_ORDER = (
    ("silver_exchange_rates", "exchange_rates"),
    ("silver_service_agents", "service_agents"),
    ("silver_campaigns", "campaigns"),
    ("silver_customers", "customers_checked"),
    ("silver_products", "products_checked"),
    ("silver_complaints", "complaints_checked"),
    ("silver_transactions", "transactions_checked"),
    ("silver_interactions", "interactions_checked"),
    ("silver_call_transcripts", "call_transcripts_checked"),
    ("silver_surveys", "surveys_checked"),
    ("silver_campaign_sends", "campaign_sends_checked"),
    ("silver_digital_events", "digital_events_checked"),
    ("digital_sessions", "digital_sessions"),
)

# Columns that must never be NULL in the valid rows of each silver table.
SILVER_NOT_NULL = {
    "customers": ("customer_id",),
    "products": ("product_id", "product_number"),
    "complaints": ("complaint_id",),
    "transactions": ("transaction_id",),
    "service_agents": ("agent_id",),
    "interactions": ("interaction_id",),
    "call_transcripts": ("transcript_id", "interaction_id"),
    "satisfaction_surveys": ("survey_id",),
    "campaigns": ("campaign_id",),
    "campaign_sends": ("send_id",),
    "digital_sessions": ("session_id",),
    "digital_events": ("event_id",),
    "exchange_rates": ("exchange_rate",),
}


class BuildFailed(Exception):
    """An error assertion failed on the written silver tables."""


@dataclass
class SilverBuild:
    lake: BankLake
    target_dir: str
    counts: list[tuple[str, int, int, int]]

    def summary(self) -> DataFrame:
        return self.lake.spark.createDataFrame(
            self.counts, "table_name string, rows bigint, valid_rows bigint, quarantined_rows bigint")


def silver_not_null_columns(lk: BankLake) -> list[tuple[str, DataFrame, tuple[str, ...]]]:
    tables = dict(lk.silver_tables(), campaigns=lk.campaigns, digital_sessions=lk.digital_sessions)
    return [(t, tables[t], cols) for t, cols in SILVER_NOT_NULL.items()]


def error_assertions(lk: BankLake) -> dict[str, DataFrame]:
    """What the quarantine guarantees for the valid rows of the nine checked tables: keys unique and present.

    The wider assertions (vocabularies, relationships, rate duplicates, structural NULLs) describe
    the data rather than the build and are left to the quality gate.
    """
    keys = {
        "customers": "customer_id", "products": "product_id", "complaints": "complaint_id",
        "transactions": "transaction_id", "interactions": "interaction_id", "call_transcripts": "transcript_id",
        "satisfaction_surveys": "survey_id", "campaign_sends": "send_id", "digital_events": "event_id",
    }
    tables = lk.silver_tables()
    return {
        "check_unique": Q.check_unique([(t, tables[t], [k], True) for t, k in keys.items()]),
        "check_not_null": Q.check_not_null([(t, tables[t], (k,)) for t, k in keys.items()]),
    }


def _counts(name: str, df: DataFrame) -> tuple[str, int, int, int]:
    if REASON in df.columns:
        r = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(c(REASON).isNull()).alias("v")).first()
        return name, r["n"], r["v"], r["n"] - r["v"]
    n = df.count()
    return name, n, n, 0


def build_silver(spark: SparkSession, raw_dir: str, target_dir: str, lake: BankLake | None = None) -> SilverBuild:
    """Write every silver table under ``target_dir/<table>`` (zstd Parquet) and return the lake over them.

    The target folder must not hold an earlier build: each table is written with mode ``error``.
    """
    lk = lake if lake is not None else BankLake(spark, raw_dir)
    counts = []
    for name, attr in BUILD_ORDER:
        df = getattr(lk, attr)
        if name == "silver_customers":
            problems = Q.check_table_contract(df, SILVER_CUSTOMERS, SILVER_CUSTOMERS_NOT_NULL, lk.customers)
            if problems.limit(1).count():
                raise ContractViolation(f"silver_customers breaks its contract: {problems.limit(20).collect()}")
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("error").option("compression", "zstd").parquet(path)
        written = spark.read.parquet(path)
        lk.__dict__[attr] = written
        counts.append(_counts(name, written))
        if REASON in written.columns:
            written.where(c(REASON).isNull()).drop(REASON).createOrReplaceTempView(f"{name}_valid")
            written.where(c(REASON).isNotNull()).createOrReplaceTempView(f"{name}_quarantine")
    for check, rows in error_assertions(lk).items():
        found = rows.limit(20).collect()
        if found:
            raise BuildFailed(f"{check} failed on the written silver tables: {found}")
    return SilverBuild(lk, target_dir, counts)
