"""Column governance: sensitivity classes, a data dictionary, coverage and release guards.

Everything here reads table schemas only (a column inventory built from the plans), never rows:
the cost is the number of columns, whatever the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import privacy as P
from ledgerlake.plans.release import guard_problems

c = F.col

# Grain and key of every documented table.
TABLE_GRAIN = {
    "silver_customers": ("one row per delivered customer row, quarantined or valid", ("customer_id",)),
    "silver_products": ("one row per delivered product row", ("product_id",)),
    "silver_complaints": ("one row per delivered complaint row", ("complaint_id",)),
    "silver_transactions": ("one row per delivered transaction row, latest correction", ("transaction_id",)),
    "silver_interactions": ("one row per delivered interaction row", ("interaction_id",)),
    "silver_call_transcripts": ("one row per delivered transcript row", ("transcript_id",)),
    "silver_surveys": ("one row per delivered survey row", ("survey_id",)),
    "silver_campaign_sends": ("one row per delivered campaign send row", ("send_id",)),
    "silver_digital_events": ("one row per delivered digital event row", ("event_id",)),
    "digital_sessions": ("one row per session of valid digital events", ("session_id",)),
    "silver_exchange_rates": ("one row per valid delivered rate row", ("rate_date", "source_currency", "target_currency")),
    "silver_service_agents": ("latest version of each service agent", ("agent_id",)),
    "silver_campaigns": ("one row per delivered campaign row with a key", ("campaign_id",)),
    "canonical_cases": ("one row per complaint, interaction or sample case", ("case_id",)),
    "canonical_case_closes": ("one close event per closed case", ("case_id",)),
    "canonical_routing_steps": ("one human routing step per valid interaction", ("case_id",)),
    "customer_profile": ("one row per valid customer", ("customer_id",)),
    "customer_products": ("one row per valid product", ("product_id",)),
    "customer_transactions": ("one row per valid transaction", ("transaction_id",)),
    "customer_cases": ("one row per canonical case with its complaint and close", ("case_id",)),
    "customer_digital_summary": ("one row per customer active in the recent window", ("customer_id",)),
    "masked_customer_profile": ("one row per valid customer, pseudonymised", ("customer_pseudo",)),
    "masked_customer_products": ("one row per valid product, pseudonymised", ("product_id",)),
    "masked_customer_transactions": ("one row per valid transaction, pseudonymised", ("transaction_id",)),
    "masked_customer_cases": ("one row per canonical case, pseudonymised", ("case_id",)),
    "masked_customer_digital_summary": ("one row per recently active customer, pseudonymised", ("customer_pseudo",)),
    "case_facts": ("one pseudonymised row per canonical case", ("case_id",)),
    "demand_monthly": ("complaints per month, country, channel, category, subcategory and priority", ()),
    "contact_reasons_monthly": ("contacts per month, country, channel, type and reason", ()),
    "campaign_performance_monthly": ("campaign funnel per month, campaign and channel", ()),
    "digital_events_daily": ("digital events per day, channel, category and type", ()),
    "dq_quarantine": ("rows per outcome per checked table", ("table_name", "outcome")),
    "dq_freshness": ("one row per valid silver source", ("table_name",)),
    "null_profile": ("NULL count per silver column", ("table_name", "column_name")),
}

# The NULL-policy table each documented table inherits its column meanings from.
POLICY_SOURCE = {
    "silver_customers": "customers", "silver_products": "products", "silver_complaints": "complaints",
    "silver_transactions": "transactions", "silver_interactions": "interactions",
    "silver_call_transcripts": "call_transcripts", "silver_surveys": "satisfaction_surveys",
    "silver_campaign_sends": "campaign_sends", "silver_digital_events": "digital_events",
    "silver_service_agents": "service_agents", "customer_profile": "customers", "customer_products": "products",
    "customer_transactions": "transactions", "masked_customer_profile": "customers",
    "masked_customer_products": "products", "masked_customer_transactions": "transactions",
}

FLAG_PATTERNS = ("is_missing_{}", "{}_applicable", "is_{}_future", "{}_valid", "{}_source", "is_{}_shifted")


def related_flags(column: str, columns: list[str]) -> list[str]:
    """Flag columns of the same table that qualify ``column`` (its missing flag, applicability, provenance)."""
    present = set(columns)
    bases = {column, column.removesuffix("_ts"), column.removesuffix("_date"), column.removesuffix("_id")}
    return sorted({p.format(b) for b in bases for p in FLAG_PATTERNS if p.format(b) in present} - {column})


def classification_coverage(classes: DataFrame, zones: tuple[str, ...]) -> DataFrame:
    """Columns of the given zones that no sensitivity rule covers."""
    return classes.where(c("class").isNull() & c("zone").isin(*zones)).select("zone", "table_name", "column_name")


def data_dictionary(spark: SparkSession, tables: dict[tuple[str, str], DataFrame], policy: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Type, class, NULL meaning, related flags, grain, key and as-of date of every column."""
    extra = []
    for (zone, name), df in tables.items():
        grain, key = TABLE_GRAIN.get(name, (None, ()))
        for col in df.columns:
            extra.append((zone, name, col, related_flags(col, df.columns), grain, list(key), col in key,
                          POLICY_SOURCE.get(name)))
    meta = spark.createDataFrame(extra, "zone string, table_name string, column_name string, "
                                        "related_flags array<string>, grain string, key array<string>, "
                                        "is_key boolean, policy_table string")
    classes = P.classify_columns(spark, tables)
    pol = policy.select(c("table_name").alias("policy_table"), "column_name", c("null_type").alias("null_meaning"))
    inv = P.column_inventory(spark, tables)
    return (inv.join(classes, ["zone", "table_name", "column_name"], "left")
            .join(meta, ["zone", "table_name", "column_name"], "left")
            .join(pol, ["policy_table", "column_name"], "left")
            .select("zone", "table_name", "column_name", "position", "data_type", "class", "treatment", "null_meaning",
                    "related_flags", "grain", "key", "is_key", F.lit(as_of).alias("as_of_date"))
            .orderBy("zone", "table_name", "position"))


GUARD_SCHEMA = "zone string, table_name string, column_name string, problem string, severity string"


def release_guards(spark: SparkSession, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Problems in a release's column inventory: those that block publication, and as a warning tables without a grain."""
    rows = [(*problem, "error") for problem in guard_problems(tables)]
    rows += [(zone, name, None, "undocumented_table", "warn") for zone, name in tables if name not in TABLE_GRAIN]
    return spark.createDataFrame(rows, GUARD_SCHEMA)
