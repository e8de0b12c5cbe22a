"""Data-quality profile jobs over one raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.checks import RAW_TABLES
from ledgerlake.jobs.lakes import lake
from ledgerlake.plans import profiles as R
from ledgerlake.plans.policy import null_policy

INTERACTION_GAP_COLUMNS = [
    "duration_seconds", "wait_time_seconds", "customer_detected_accent", "agent_used_accent", "mentioned_products",
    "detected_sentiment", "sentiment_score",
]


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.null_profile(lake(spark, raw_dir).silver_tables())


def dq_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.dq_null_profile(null_profile(spark, raw_dir), null_policy(lake(spark, raw_dir).silver_tables()))


def null_policy_derive(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.null_policy_derive(null_profile(spark, raw_dir), null_policy(lake(spark, raw_dir).silver_tables()))


def check_unexplained_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.check_unexplained_nulls(null_profile(spark, raw_dir), null_policy(lake(spark, raw_dir).silver_tables()))


def dq_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.dq_quarantine(lake(spark, raw_dir).checked_tables())


def dq_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return R.dq_freshness([
        ("customers", lk.customers, "registration_date"),
        ("products", lk.products, "opening_date"),
        ("complaints", lk.complaints, "creation_date"),
        ("transactions", lk.transactions, "transaction_ts"),
        ("interactions", lk.interactions, "interaction_ts"),
        ("campaign_sends", lk.campaign_sends, "send_ts"),
        ("digital_events", lk.digital_events_valid, "event_ts"),
    ])


def null_rate_by_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.null_rate_by_group(lake(spark, raw_dir).interactions, ["channel", "interaction_type"],
                                INTERACTION_GAP_COLUMNS)


def join_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return R.join_coverage(lk.interactions, lk.call_transcripts)


def value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    ix = lk.interactions
    return R.value_profile([
        ("interactions", ix, "channel"),
        ("interactions", ix, "interaction_type"),
        ("interactions", ix, "contact_reason"),
        ("interactions", ix, "detected_sentiment"),
        ("call_transcripts", lk.call_transcripts, "detected_language"),
    ])


def template_text_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return R.template_text_profile([
        ("call_transcripts", lk.call_transcripts, "full_text"),
        ("satisfaction_surveys", lk.surveys, "open_comments"),
        ("campaign_sends", lk.campaign_sends, "subject"),
    ])


def schema_drift_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return R.schema_drift_report({t: lk.raw(t) for t in RAW_TABLES})
