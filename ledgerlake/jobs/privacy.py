"""Privacy jobs: pseudonyms, masked read models, text scrubbing and scans, leak audit, column classes.

Jobs that need the pseudonym key take it as ``secret`` (else the environment variable named in
:mod:`ledgerlake.functions.pseudonym`) and fail without one. The pseudonym map is never published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs import cases, marts
from ledgerlake.jobs.lakes import lake
from ledgerlake.plans import privacy as P


def pseudonym_map(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    return P.pseudonym_map(lake(spark, raw_dir).customers, secret)


def _masked(spark: SparkSession, raw_dir: str, model: DataFrame, secret: str | None) -> DataFrame:
    return P.mask_table(model, pseudonym_map(spark, raw_dir, secret), lake(spark, raw_dir).cal.cutoff.year)


def masked_customer_profile(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    return _masked(spark, raw_dir, marts.customer_profile(spark, raw_dir), secret)


def masked_customer_products(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    return _masked(spark, raw_dir, marts.customer_products(spark, raw_dir), secret)


def masked_customer_transactions(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    return _masked(spark, raw_dir, marts.customer_transactions(spark, raw_dir), secret)


def masked_customer_cases(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    return _masked(spark, raw_dir, cases.customer_cases(spark, raw_dir), secret)


def masked_customer_digital_summary(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    return _masked(spark, raw_dir, marts.customer_digital_summary(spark, raw_dir), secret)


def reidentification_risk(spark: SparkSession, raw_dir: str, secret: str | None = None, k: int = 5) -> DataFrame:
    return P.reidentification_risk(masked_customer_profile(spark, raw_dir, secret), k=k)


def transcript_scrub(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.transcript_scrub(lake(spark, raw_dir).call_transcripts)


def pii_text_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return P.pii_text_scan({
        ("complaints", "description"): lk.complaints,
        ("complaints", "resolution"): lk.complaints,
        ("call_transcripts", "full_text"): lk.call_transcripts,
        ("call_transcripts", "customer_text"): lk.call_transcripts,
        ("call_transcripts", "agent_text"): lk.call_transcripts,
        ("satisfaction_surveys", "open_comments"): lk.surveys,
        ("campaign_sends", "subject"): lk.campaign_sends,
    })


def mask_leak_audit(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    pm = pseudonym_map(spark, raw_dir, secret)
    year = lake(spark, raw_dir).cal.cutoff.year
    profile = marts.customer_profile(spark, raw_dir)
    products = marts.customer_products(spark, raw_dir)
    return P.mask_leak_audit([
        (profile, P.mask_table(profile, pm, year), pm),
        (products, P.mask_table(products, pm, year), pm),
    ])
