"""The bank lake: lazily built silver tables over one folder of raw tables.

``BankLake`` memoises each DataFrame plan so that every job composes the same plans. Nothing is
computed until an action runs; ``silver_full_build`` writes the checked tables once so that later
jobs can read them back instead of recomputing.

With ``materialize_dimensions`` the small dimension tables (customers, products, agents, rates,
campaigns) are checkpointed to the session's shared checkpoint directory the first time a job
needs them. Every fact check reads them as parents, and one query would otherwise re-derive the
customer table several times over under different column prunings; the checkpoint also cuts their
lineage, so a lost executor re-reads files instead of recomputing the dimension.

A fact check first looks for the few keys that come twice or lack a parent, when its plan is made. With
``schemas_only`` the tables are empty, for whoever only asks what columns they have.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.quarantine import quarantined, valid
from ledgerlake.operators.sessions import digital_sessions, identity_backfill
from ledgerlake.plans import silver as S
from ledgerlake.plans.vocab import DEFAULT_CALENDAR, Calendar
from ledgerlake.sources.bronze import read_raw

# Business columns expected in each raw table (absent ones read as NULL).
RAW_COLUMNS = {
    "app_events": ("utm_campaign",),
    "bank_transactions": ("latitude", "longitude"),
}


class BankLake:
    """Silver tables derived from the raw tables found under ``raw_dir``."""

    def __init__(self, spark: SparkSession, raw_dir: str, calendar: Calendar = DEFAULT_CALENDAR,
                 materialize_dimensions: bool = False, schemas_only: bool = False):
        self.spark = spark
        self.raw_dir = raw_dir
        self.cal = calendar
        self.materialize_dimensions = materialize_dimensions
        self.schemas_only = schemas_only

    def _dimension(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize_dimensions else df

    def raw(self, table: str) -> DataFrame:
        rows = read_raw(self.spark, self.raw_dir, table, RAW_COLUMNS.get(table, ()))
        return rows.limit(0) if self.schemas_only else rows

    # dimensions
    @cached_property
    def customers_checked(self) -> DataFrame:
        return self._dimension(S.check_customers(self.raw("bank_customers"), self.cal))

    @cached_property
    def customers(self) -> DataFrame:
        return valid(self.customers_checked)

    @cached_property
    def products_checked(self) -> DataFrame:
        return self._dimension(S.check_products(self.raw("bank_products"), self.customers, self.cal))

    @cached_property
    def products(self) -> DataFrame:
        return valid(self.products_checked)

    @cached_property
    def exchange_rates(self) -> DataFrame:
        return self._dimension(S.exchange_rates(self.raw("fx_daily_rates")))

    @cached_property
    def service_agents(self) -> DataFrame:
        return self._dimension(S.service_agents(self.raw("service_agents")))

    @cached_property
    def campaigns(self) -> DataFrame:
        return self._dimension(S.campaigns(self.raw("marketing_campaigns")))

    # facts
    @cached_property
    def complaints_checked(self) -> DataFrame:
        return S.check_complaints(self.raw("bank_complaints"), self.customers)

    @cached_property
    def complaints(self) -> DataFrame:
        return valid(self.complaints_checked)

    def transactions_check(self, raw: DataFrame, per_delivery: bool = False) -> DataFrame:
        return S.check_transactions(raw, self.customers, self.products_checked, self.exchange_rates, self.cal, per_delivery)

    @cached_property
    def transactions_checked(self) -> DataFrame:
        return self.transactions_check(self.raw("bank_transactions"))

    @cached_property
    def transactions(self) -> DataFrame:
        return valid(self.transactions_checked)

    @cached_property
    def interactions_checked(self) -> DataFrame:
        return S.check_interactions(self.raw("contact_interactions"), self.customers, self.service_agents, self.cal)

    @cached_property
    def interactions(self) -> DataFrame:
        return valid(self.interactions_checked)

    @cached_property
    def call_transcripts_checked(self) -> DataFrame:
        return S.check_call_transcripts(self.raw("call_transcripts"), self.interactions)

    @cached_property
    def call_transcripts(self) -> DataFrame:
        return valid(self.call_transcripts_checked)

    @cached_property
    def surveys_checked(self) -> DataFrame:
        return S.check_surveys(self.raw("satisfaction_surveys"), self.customers, self.interactions, self.service_agents, self.cal)

    @cached_property
    def surveys(self) -> DataFrame:
        return valid(self.surveys_checked)

    @cached_property
    def campaign_sends_checked(self) -> DataFrame:
        return S.check_campaign_sends(self.raw("campaign_sends"), self.customers, self.campaigns, self.cal)

    @cached_property
    def campaign_sends(self) -> DataFrame:
        return valid(self.campaign_sends_checked)

    def digital_events_check(self, raw: DataFrame, per_delivery: bool = False) -> DataFrame:
        return S.check_digital_events(raw, self.customers, self.products_checked, self.cal, per_delivery)

    @cached_property
    def digital_events_checked(self) -> DataFrame:
        return self.digital_events_check(self.raw("app_events"))

    @cached_property
    def digital_events_valid(self) -> DataFrame:
        return valid(self.digital_events_checked)

    @cached_property
    def digital_sessions(self) -> DataFrame:
        return digital_sessions(self.digital_events_valid)

    @cached_property
    def digital_events(self) -> DataFrame:
        """Valid events with identity backfilled from their session."""
        return identity_backfill(self.digital_events_valid, self.digital_sessions)

    # the nine checked tables, by short name
    def checked_tables(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers_checked,
            "products": self.products_checked,
            "complaints": self.complaints_checked,
            "transactions": self.transactions_checked,
            "interactions": self.interactions_checked,
            "call_transcripts": self.call_transcripts_checked,
            "satisfaction_surveys": self.surveys_checked,
            "campaign_sends": self.campaign_sends_checked,
            "digital_events": self.digital_events_checked,
        }

    def silver_tables(self) -> dict[str, DataFrame]:
        """The eleven silver tables (valid rows), by short name."""
        return {
            "customers": self.customers,
            "products": self.products,
            "transactions": self.transactions,
            "complaints": self.complaints,
            "interactions": self.interactions,
            "call_transcripts": self.call_transcripts,
            "satisfaction_surveys": self.surveys,
            "campaign_sends": self.campaign_sends,
            "digital_events": self.digital_events_valid,
            "exchange_rates": self.exchange_rates,
            "service_agents": self.service_agents,
        }


__all__ = ["BankLake", "quarantined", "valid"]
