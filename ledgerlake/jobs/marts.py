"""Per-customer read models and analytical marts over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.lakes import lake
from ledgerlake.plans import gold as G


def customer_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.customer_profile(lake(spark, raw_dir).customers)


def customer_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.customer_products(lake(spark, raw_dir).products)


def customer_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.customer_transactions(lake(spark, raw_dir).transactions)


def customer_digital_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return G.customer_digital_summary(lk.digital_events, lk.cal)


def demand_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return G.demand_monthly(lk.complaints, lk.customers)


def contact_reasons_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return G.contact_reasons_monthly(lk.interactions, lk.customers)


def campaign_performance_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return G.campaign_performance_monthly(lk.campaign_sends, lk.campaigns)


def digital_events_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.digital_events_daily(lake(spark, raw_dir).digital_events)


def digital_events_daily_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.digital_events_daily(lake(spark, raw_dir).digital_events, approximate=True)


def complaint_sla_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.complaint_sla_monthly(lake(spark, raw_dir).complaints)


def fx_exposure_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return G.fx_exposure_monthly(lk.transactions, lk.customers)


def agent_workload_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return G.agent_workload_monthly(lk.interactions, lk.surveys, lk.service_agents)


def repeat_contacts_monthly(spark: SparkSession, raw_dir: str, days: int = 7) -> DataFrame:
    return G.repeat_contacts_monthly(lake(spark, raw_dir).interactions, days)
