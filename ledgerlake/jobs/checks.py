"""Data assertion jobs over one raw folder. Each returns the rows that signal a problem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs import cases, marts
from ledgerlake.jobs.lakes import lake
from ledgerlake.plans import checks as Q
from ledgerlake.plans.contracts import SILVER_CUSTOMERS, SILVER_CUSTOMERS_NOT_NULL, EntitySpec, validate

RAW_TABLES = (
    "bank_customers", "bank_products", "bank_transactions", "bank_complaints", "contact_interactions",
    "call_transcripts", "satisfaction_surveys", "campaign_sends", "app_events", "fx_daily_rates",
    "service_agents", "marketing_campaigns",
)

# Declared vocabularies of silver columns: table -> column -> accepted values.
ACCEPTED_VALUES = {
    "customers": {
        "gender": ("M", "F", "O"),
        "country_iso2": ("MX", "CO", "AR"),
        "segment": ("Basic", "Plus", "Premium", "Student"),
        "customer_status": ("Active", "Inactive", "Suspended", "Closed"),
    },
    "products": {
        "currency": ("USD", "COP", "ARS"),
        "product_status": ("Active", "Blocked", "Closed", "Suspended"),
    },
    "complaints": {
        "priority": ("low", "medium", "high", "critical"),
        "status": ("Open", "In Process", "Escalated", "Resolved", "Closed", "Rejected"),
        "reception_channel": ("Call Center", "Email", "Web", "App", "Branch", "Regulator"),
    },
    "transactions": {
        "currency": ("USD", "COP", "ARS"),
        "amount_usd_source": ("reported", "derived_identity", "derived_fx"),
        "transaction_status": ("approved", "declined", "pending", "reversed"),
        "channel": ("pos", "atm", "web", "app", "branch", "transfer"),
    },
    "interactions": {
        "channel": ("Phone", "Email", "App", "WhatsApp", "Web Chat", "Web"),
        "interaction_type": ("Inbound Call", "Outbound Call", "Chat", "Email", "Video"),
    },
    "satisfaction_surveys": {"survey_type": ("CSAT", "NPS", "CES")},
    "campaign_sends": {
        "send_channel": ("Email", "SMS", "WhatsApp", "Push", "Voice"),
        "send_status": ("Sent", "Failed", "Bounced", "Blocked"),
    },
    "digital_events": {"event_type": ("PageView", "Click", "Login", "Logout", "FormSubmit", "Error", "Purchase")},
}


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    keyed = [
        ("customers", lk.customers, ["customer_id"], True),
        ("products", lk.products, ["product_id"], True),
        ("complaints", lk.complaints, ["complaint_id"], True),
        ("transactions", lk.transactions, ["transaction_id"], True),
        ("interactions", lk.interactions, ["interaction_id"], True),
        ("call_transcripts", lk.call_transcripts, ["transcript_id"], True),
        ("satisfaction_surveys", lk.surveys, ["survey_id"], True),
        ("campaign_sends", lk.campaign_sends, ["send_id"], True),
        ("digital_events", lk.digital_events_valid, ["event_id"], True),
        ("exchange_rates", lk.exchange_rates, ["rate_date", "source_currency", "target_currency"], False),
        ("service_agents", lk.service_agents, ["employee_code"], False),
    ]
    return Q.check_unique(keyed)


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables = lake(spark, raw_dir).silver_tables()
    return Q.check_accepted_values([(t, tables[t], cols) for t, cols in ACCEPTED_VALUES.items()])


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    cu = lk.customers
    return Q.check_relationships([
        ("transactions.customer_id", lk.transactions, "customer_id", cu, "customer_id"),
        ("transactions.product_id", lk.transactions, "product_id", lk.products_checked, "product_id"),
        ("complaints.customer_id", lk.complaints, "customer_id", cu, "customer_id"),
        ("interactions.customer_id", lk.interactions, "customer_id", cu, "customer_id"),
        ("campaign_sends.customer_id", lk.campaign_sends, "customer_id", cu, "customer_id"),
        ("canonical_cases.customer_id", cases.canonical_cases(spark, raw_dir), "customer_id", cu, "customer_id"),
        ("satisfaction_surveys.interaction_id", lk.surveys, "interaction_id", lk.interactions, "interaction_id"),
        ("customer_products.customer_id", marts.customer_products(spark, raw_dir), "customer_id",
         marts.customer_profile(spark, raw_dir), "customer_id"),
    ])


def check_table_contract(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return Q.check_table_contract(lk.customers_checked, SILVER_CUSTOMERS, SILVER_CUSTOMERS_NOT_NULL, lk.customers)


def check_raw_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    raws = []
    for t in RAW_TABLES:
        df = lk.raw(t)
        keys = df.columns[:3] if t == "fx_daily_rates" else df.columns[:1]
        raws.append((t, df, keys))
    return Q.check_raw_duplicates(raws)


def check_structural_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return Q.check_structural_nulls(lk.products, lk.digital_events_valid, lk.interactions, lk.surveys, lk.transactions)


def check_funnel_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_funnel_state(lake(spark, raw_dir).campaign_sends)


def check_missing_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_missing_flag(lake(spark, raw_dir).products)


def check_fx_tolerance(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return Q.check_fx_tolerance(lk.transactions, lk.exchange_rates)


def check_calendar_complete(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_calendar_complete(lake(spark, raw_dir).exchange_rates)


def check_flag_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return Q.check_flag_rate([("customers", lk.customers), ("products", lk.products)])


def check_functional_dependency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_functional_dependency(lake(spark, raw_dir).digital_events_valid)


# Entity specs of the published read models.
ENTITY_SPECS = {
    "customer_profile": EntitySpec("customer", ("customer_id", "country_iso2", "customer_status"), {
        "customer_status": ("Active", "Inactive", "Suspended", "Closed"), "country_iso2": ("MX", "CO", "AR"),
        "segment": ("Basic", "Plus", "Premium", "Student")}),
    "customer_transactions": EntitySpec("transaction", ("transaction_id", "customer_id", "transaction_ts", "amount",
                                                        "currency"), {
        "currency": ("USD", "COP", "ARS"), "transaction_status": ("approved", "declined", "pending", "reversed"),
        "amount_usd_source": ("reported", "derived_identity", "derived_fx")}),
    "customer_cases": EntitySpec("case", ("case_id", "source_system", "opened_at", "channel"), {
        "source_system": ("bank_complaints", "bank_interactions", "sample")}),
}


def contract_validate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validate the published read models against their entity specs."""
    models = {
        "customer_profile": marts.customer_profile(spark, raw_dir),
        "customer_transactions": marts.customer_transactions(spark, raw_dir),
        "customer_cases": cases.customer_cases(spark, raw_dir),
    }
    parts = [validate(models[name], spec) for name, spec in ENTITY_SPECS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
