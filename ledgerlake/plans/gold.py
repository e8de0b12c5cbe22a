"""Per-customer read models and monthly or daily analytical marts.

Marts are plain grouped aggregates (partial aggregation before the shuffle, so the heavy
corporate customer or a busy day is combined map-side). NULL is a group value throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import latest_ingest
from ledgerlake.operators.sizing import broadcast_if_bounded
from ledgerlake.plans.vocab import DEFAULT_CALENDAR, Calendar

c = F.col

# Campaign rows broadcast to the sends; beyond this the planner chooses the join.
MAX_BROADCAST_CAMPAIGNS = 1_000_000

PROFILE_COLUMNS = (
    "customer_id", "document_type", "document_number", "first_name", "last_name", "date_of_birth", "gender",
    "email", "mobile_phone", "landline_phone", "address", "city", "state", "country_iso2", "postal_code",
    "segment", "customer_status", "credit_score", "estimated_monthly_income", "registration_date",
    "accepts_marketing", "detected_accent", "branch_link_valid", "is_missing_credit_score", "is_missing_income",
    "is_missing_accent", "is_missing_email", "is_missing_mobile_phone", "last_updated",
)

PRODUCT_COLUMNS = (
    "product_id", "customer_id", "product_type", "product_number", "currency", "current_balance", "credit_limit",
    "interest_rate", "product_status", "opening_date", "expiration_date", "days_past_due", "last_transaction_date",
    "credit_limit_applicable", "is_missing_credit_limit",
)

TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "transaction_ts", "event_date", "transaction_type",
    "transaction_category", "amount", "currency", "amount_usd", "amount_usd_source", "channel", "merchant_name",
    "merchant_category", "transaction_country_iso2", "transaction_city", "transaction_status", "response_code",
    "is_fraud", "fraud_score", "product_quarantined",
)

CASE_READ_COLUMNS = (
    "case_id", "customer_id", "source_system", "opened_at", "channel", "origin", "topic", "priority",
    "assigned_analyst_id", "complaint_status", "is_open", "sla_breached", "is_repeat_complainer", "claimed_amount",
    "claimed_currency", "complaint_description", "closed_at", "resolved", "resolution_code", "csat",
)

# Read models with their subject and the column sorted newest-first inside each subject, used for
# clustered writes.
CLUSTERING = {
    "customer_profile": ("customer_id", None),
    "customer_products": ("customer_id", "opening_date"),
    "customer_transactions": ("customer_id", "transaction_ts"),
    "customer_cases": ("customer_id", "opened_at"),
    "customer_digital_summary": ("customer_id", None),
}


def customer_profile(customers: DataFrame) -> DataFrame:
    return customers.select(*PROFILE_COLUMNS)


def customer_products(products: DataFrame) -> DataFrame:
    return products.select(*PRODUCT_COLUMNS)


def customer_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.select(*TRANSACTION_COLUMNS)


def customer_cases(cases: DataFrame, complaints: DataFrame, closes: DataFrame) -> DataFrame:
    """Each case with its complaint's status and claim and its close (a repeated match repeats the case).

    Most cases have no complaint; they skip that join, where they would all share one key.
    """
    k = complaints.select(
        c("complaint_id").alias("_kid"),
        c("status").alias("complaint_status"),
        "is_open",
        "sla_breached",
        "is_repeat_complainer",
        "claimed_amount",
        c("currency").alias("claimed_currency"),
        c("description").alias("complaint_description"),
    )
    cc = closes.select(c("case_id").alias("_ccid"), "closed_at", "resolved", "resolution_code", "csat")
    complained = cases.where(c("complaint_id").isNotNull()).join(k, c("complaint_id") == c("_kid"), "left")
    told = complained.unionByName(cases.where(c("complaint_id").isNull()), allowMissingColumns=True)
    j = told.join(cc, c("case_id") == c("_ccid"), "left")
    return j.select(*CASE_READ_COLUMNS)


def customer_digital_summary(events: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Digital activity per resolved customer since the cutoff minus the recent window (no upper bound)."""
    since = cal.cutoff - dt.timedelta(days=cal.recent_days)
    start = F.lit(dt.datetime(since.year, since.month, since.day)).cast("timestamp_ntz")
    recent = events.where(c("customer_id_resolved").isNotNull() & (c("event_ts") >= start))
    order = F.struct("event_ts", "event_id")
    return recent.groupBy(c("customer_id_resolved").alias("customer_id")).agg(
        F.max("event_ts").alias("last_event_at"),
        F.max(F.when(c("event_type") == "Login", c("event_ts"))).alias("last_login_at"),
        F.countDistinct("session_id").alias("sessions_90d"),
        F.count_if(c("event_type") == "Login").alias("logins_90d"),
        F.count_if(c("event_type") == "Error").alias("error_events_90d"),
        F.count_if(c("event_type") == "Purchase").alias("purchases_90d"),
        F.countDistinct("channel").alias("channels_used_90d"),
        F.max_by("channel", order).alias("last_channel"),
        F.max_by("app_version", F.when(c("app_version").isNotNull(), order)).alias("last_app_version"),
    )


def _month(ts: str):
    return F.trunc(F.to_date(c(ts)), "month").alias("month")


def _avg_double(col: str):
    return F.avg(c(col).cast("double"))


def demand_monthly(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    cu = customers.select(c("customer_id").alias("_cu"), "country_iso2")
    j = complaints.join(cu, c("customer_id") == c("_cu"), "inner")
    keys = [_month("creation_date"), "country_iso2", "reception_channel", "category", "subcategory", "priority"]
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(c("is_open")).alias("open_cases"),
        F.count_if(c("sla_breached")).alias("sla_breached_cases"),
        F.count_if(c("is_repeat_complainer")).alias("repeat_complainer_cases"),
        _avg_double("resolution_days").alias("avg_resolution_days"),
    )


def contact_reasons_monthly(interactions: DataFrame, customers: DataFrame) -> DataFrame:
    cu = customers.select(c("customer_id").alias("_cu"), "country_iso2")
    j = interactions.join(cu, c("customer_id") == c("_cu"), "inner")
    keys = [_month("interaction_ts"), "country_iso2", "channel", "interaction_type", "contact_reason"]
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(c("was_resolved")).alias("resolved_contacts"),
        F.count_if(c("was_escalated")).alias("escalated_contacts"),
        F.count_if(c("requires_followup")).alias("followup_contacts"),
        _avg_double("wait_time_seconds").alias("avg_wait_seconds"),
        _avg_double("duration_seconds").alias("avg_duration_seconds"),
        _avg_double("sentiment_score").alias("avg_sentiment_score"),
    )


def campaign_performance_monthly(sends: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Monthly funnel per campaign and channel; campaigns are broadcast when their count is within bound."""
    cp = broadcast_if_bounded(
        campaigns.select(c("campaign_id").alias("_cp"), "campaign_name", "campaign_type", "campaign_objective"),
        MAX_BROADCAST_CAMPAIGNS,
    )
    j = sends.join(cp, c("campaign_id") == c("_cp"), "inner")
    keys = [_month("send_ts"), "campaign_id", "campaign_name", "campaign_type", "campaign_objective", "send_channel"]
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if(c("was_delivered")).alias("delivered"),
        F.count_if(c("was_opened").isNotNull()).alias("open_measurable"),
        F.count_if(c("was_delivered") & c("send_channel").isin("Email", "Push", "SMS")).alias("engagement_measurable_delivered"),
        F.count_if(c("was_opened")).alias("opened"),
        F.count_if(c("was_clicked")).alias("clicked"),
        F.count_if(c("had_conversion")).alias("conversions"),
        F.sum("conversion_value").cast("decimal(38,2)").alias("conversion_value"),
        F.sum("send_cost").cast("decimal(38,4)").alias("send_cost"),
        F.count_if(c("is_missing_send_cost")).alias("sends_without_cost"),
    )


def digital_events_daily(events: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Daily activity by channel, category and type.

    The exact form counts distinct sessions and customers exactly; the approximate form uses
    HyperLogLog++ sketches of fixed size per group, so its memory does not grow with the events.
    ``rsd`` 0.02 gives 2^13 registers per sketch: about 2% relative error, and linear counting
    keeps counts below a hundred within one. Each halving of ``rsd`` quadruples the sketch, and
    with tens of thousands of groups per task the aggregation buffers then spill.
    """
    if approximate:
        sessions = F.approx_count_distinct("session_id", rsd)
        customers = F.approx_count_distinct("customer_id_resolved", rsd)
    else:
        sessions = F.countDistinct("session_id")
        customers = F.countDistinct("customer_id_resolved")
    return events.groupBy("event_day", "channel", "event_category", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        sessions.alias("sessions"),
        F.count_if(c("customer_id_resolved").isNull()).alias("anonymous_events"),
        F.count_if(c("customer_id_source") == "derived_from_session").alias("events_with_derived_customer"),
        customers.alias("identified_customers"),
        F.sum("event_value").cast("decimal(38,2)").alias("event_value"),
        _avg_double("duration_seconds").alias("avg_duration_seconds"),
    )


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """One valid row per customer id: the latest by last update, then by ingestion."""
    w = Window.partitionBy("customer_id").orderBy(c("last_updated").desc_nulls_last(), *latest_ingest())
    return customers.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


# Activity counts taken from the case sample's child tables; zero for cases outside the sample.
SAMPLE_ACTIVITY_COUNTS = (
    "n_turns", "n_customer_turns", "n_tool_calls", "n_human_only_calls", "n_approvals", "n_copilot_queries",
    "n_identity_checks",
)


def case_facts(cases: DataFrame, customers: DataFrame, closes: DataFrame, pseudonym) -> DataFrame:
    """One pseudonymised analytical row per canonical case: context, the customer's country and segment, close.

    ``pseudonym`` maps a customer-id column to its keyed pseudonym column. The customer id itself
    is not returned. Cases outside the case sample have zero activity counts and no replay rank.
    """
    cust = latest_customer_rows(customers).select(c("customer_id").alias("_cid"), "country_iso2", "segment")
    cc = closes.select(c("case_id").alias("_ccid"), "closed_at", "resolved", "resolution_code", "csat")
    j = cases.join(cust, c("customer_id") == c("_cid"), "left").join(cc, c("case_id") == c("_ccid"), "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        pseudonym(c("customer_id")).alias("customer_pseudo"),
        "case_id", "source_system", "opened_at", "channel", "origin", "topic", "priority", "language",
        "country_iso2", "segment", "closed_at", "resolved", "resolution_code", "csat",
        *[zero.alias(n) for n in SAMPLE_ACTIVITY_COUNTS],
        F.lit(None).cast("bigint").alias("replay_rank"),
        F.lit(None).cast("string").alias("split"),
    )


def complaint_sla_monthly(complaints: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Monthly service level per category and priority: breach share and resolution-time percentiles.

    Resolution time counts only complaints with a resolution date not before their creation.
    Percentiles come from ``percentile_approx`` sketches (mergeable partial aggregates, so a busy
    month or category never gathers its rows in one task); medians are within 1/``accuracy`` of the
    group's rank range.
    """
    hours = F.when(c("resolution_date") >= c("creation_date"),
                   (F.unix_timestamp(c("resolution_date")) - F.unix_timestamp(c("creation_date"))) / 3600.0)
    keys = [_month("creation_date"), "category", "priority"]
    pct = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    out = complaints.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(c("sla_breached")).alias("sla_breached"),
        F.count(hours).alias("resolved_with_time"),
        pct.alias("_p"),
    )
    return out.select(
        *[k if isinstance(k, str) else "month" for k in keys],
        "complaints", "sla_breached",
        F.round(100.0 * c("sla_breached") / c("complaints"), 2).alias("sla_breached_pct"),
        "resolved_with_time",
        c("_p")[0].alias("median_resolution_hours"),
        c("_p")[1].alias("p90_resolution_hours"),
    )


# Agent rows broadcast to the monthly aggregates; beyond this the planner chooses the join.
MAX_BROADCAST_AGENTS = 1_000_000


def agent_workload_monthly(interactions: DataFrame, surveys: DataFrame, agents: DataFrame) -> DataFrame:
    """Monthly workload and satisfaction per service agent, with the agent's type and specialty.

    Interactions count by the month of contact and surveys by the month of the survey, each
    aggregated on its own (partial aggregation before the shuffle, so a hot agent or the NULL
    agent is combined map-side) and then joined on month and agent, NULL agent included. Only the
    aggregates meet the agent dimension, which is broadcast behind a row-count check.
    """
    work = interactions.groupBy(_month("interaction_ts"), "agent_id").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_if(c("was_resolved")).alias("resolved"),
        F.count_if(c("was_escalated")).alias("escalated"),
        F.count_if(c("requires_followup")).alias("followups"),
        F.sum(c("duration_seconds").cast("bigint")).alias("handle_seconds"),
        _avg_double("duration_seconds").alias("avg_handle_seconds"),
        _avg_double("wait_time_seconds").alias("avg_wait_seconds"),
    )
    sat = surveys.groupBy(_month("survey_ts"), c("agent_id").alias("_sagent")).agg(
        F.count(F.lit(1)).alias("surveys"),
        _avg_double("main_score").alias("avg_survey_score"),
        F.count_if(c("nps_category") == "Promoter").alias("promoters"),
        F.count_if(c("nps_category") == "Detractor").alias("detractors"),
    ).withColumnRenamed("month", "_smonth")
    j = work.join(sat, (c("month") == c("_smonth")) & c("agent_id").eqNullSafe(c("_sagent")), "full")
    j = j.select(
        F.coalesce("month", "_smonth").alias("month"),
        F.coalesce("agent_id", "_sagent").alias("agent_id"),
        *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n)
          for n in ("interactions", "resolved", "escalated", "followups")],
        "handle_seconds", "avg_handle_seconds", "avg_wait_seconds",
        F.coalesce("surveys", F.lit(0).cast("bigint")).alias("surveys"),
        "avg_survey_score", F.coalesce("promoters", F.lit(0).cast("bigint")).alias("promoters"),
        F.coalesce("detractors", F.lit(0).cast("bigint")).alias("detractors"),
    )
    ag = broadcast_if_bounded(
        agents.select(c("agent_id").alias("_aid"), "agent_type", "experience_level", "specialty"),
        MAX_BROADCAST_AGENTS,
    )
    j = j.join(ag, c("agent_id") == c("_aid"), "left")
    nps = F.when(c("surveys") > 0, F.round(100.0 * (c("promoters") - c("detractors")) / c("surveys"), 2))
    return j.select(
        "month", "agent_id", "agent_type", "experience_level", "specialty",
        "interactions", "resolved", "escalated", "followups", "handle_seconds", "avg_handle_seconds",
        "avg_wait_seconds", "surveys", "avg_survey_score", "promoters", "detractors", nps.alias("nps"),
    )


def fx_exposure_monthly(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly transaction value in USD per customer country and currency, split by conversion provenance.

    Shows how much of each month's value rests on same-day rates rather than on a reported USD
    amount, and how many transactions could not be converted. Customers are reduced to one row per
    id before the join, so the join is many-to-one; the aggregate combines the hot corporate
    customer map-side.
    """
    cu = latest_customer_rows(customers).select(c("customer_id").alias("_cu"), "country_iso2")
    j = transactions.join(cu, c("customer_id") == c("_cu"), "left")
    src = c("amount_usd_source")
    keys = [_month("transaction_ts"), c("country_iso2").alias("customer_country_iso2"), "currency"]
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.sum("amount_usd").cast("decimal(38,2)").alias("amount_usd"),
        F.sum(F.when(src == "reported", c("amount_usd"))).cast("decimal(38,2)").alias("amount_usd_reported"),
        F.sum(F.when(src == "derived_fx", c("amount_usd"))).cast("decimal(38,2)").alias("amount_usd_derived_fx"),
        F.count_if(src == "unavailable").alias("unconverted_transactions"),
    )


def repeat_contacts_monthly(interactions: DataFrame, days: int = 7) -> DataFrame:
    """Monthly share of customer contacts solved at the first contact, per reason.

    A contact counts as repeated if its customer contacts the bank again on the same matter within ``days``,
    even in the next month; contacts at the same moment do not repeat each other. Calls made by the bank are left
    out. The next contact can only lie in the same stretch of ``days`` or the one after, so moments are compared
    inside one stretch and with the first moment of the next: no task needs a customer's whole history.
    """
    who = ["customer_id", "reason_category"]
    contacts = interactions.where(c("customer_id").isNotNull() & ~c("interaction_type").eqNullSafe("Outbound Call"))
    moments = contacts.groupBy(*who, "interaction_ts").agg(F.count("*").alias("n"), F.count_if("was_resolved").alias("solved")).withColumn(
        "stretch", F.floor(F.datediff("interaction_ts", F.lit("1970-01-01")) / days))
    following = moments.groupBy(c("customer_id").alias("_customer"), c("reason_category").alias("_reason"), (c("stretch") - 1).alias("_stretch")).agg(
        F.min("interaction_ts").alias("_first"))
    later = F.lead("interaction_ts").over(Window.partitionBy(*who, "stretch").orderBy("interaction_ts"))
    known = moments.withColumn("later", later).join(
        following, (c("customer_id") == c("_customer")) & c("reason_category").eqNullSafe(c("_reason")) & (c("stretch") == c("_stretch")), "left")
    again = F.coalesce(F.coalesce("later", "_first") <= c("interaction_ts") + F.make_dt_interval(F.lit(days)), F.lit(False))
    monthly = known.groupBy(_month("interaction_ts"), "reason_category").agg(
        F.sum("n").alias("contacts"), F.sum("solved").alias("resolved"), F.sum(F.when(again, c("n")).otherwise(0)).alias("repeated"),
        F.sum(F.when(again, 0).otherwise(c("solved"))).alias("resolved_first"))
    return monthly.withColumn("first_contact_rate", c("resolved_first") / c("contacts"))
