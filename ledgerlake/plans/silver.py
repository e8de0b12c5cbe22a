"""Silver entities: typed, deduplicated bank tables with quarantine reasons.

Every checked table keeps all raw rows (or all latest versions) with a nullable
``quarantine_reason``: the first rule that fires, in priority order. Its valid half is the silver
table and its quarantined half the quarantine table. Foreign keys are compared exactly as
delivered against their parent's valid keys.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import typing as T
from ledgerlake.operators.dedup import latest_ingest, rank_latest, shared_value_flag, split_repeated
from ledgerlake.operators.fx import fx_normalize
from ledgerlake.operators.links import orphan, with_few, with_member, with_parent
from ledgerlake.operators.quarantine import REASON, valid
from ledgerlake.plans.vocab import (
    ACCEPTED_CURRENCIES,
    COUNTRY_ISO2,
    DEFAULT_CALENDAR,
    DOCUMENT_TYPE,
    PRODUCT_TYPE,
    Calendar,
    branch_valid,
    lookup,
)

LINEAGE_KEPT = ("_batch_id", "_source_file", "_ingested_at")
c = F.col


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def _in_window(day: Column, start: dt.date, end: dt.date) -> Column:
    return day.between(F.lit(start), F.lit(end))


def _lineage() -> list[Column]:
    return [c(x) for x in LINEAGE_KEPT]


def _finish(typed: DataFrame, rules: list[tuple[str, Column]], drop: tuple[str, ...] = ("_rn",)) -> DataFrame:
    return typed.withColumn(REASON, T.first_reason(rules)).drop(*drop)


def _rank(raw: DataFrame, key: str, per_delivery: bool) -> DataFrame:
    """Rank versions of each raw key; per delivery, versions only compete inside one ingestion.

    Rows without a key are never valid, so their rank does not matter.
    """
    keys = ["_ingested_at", key] if per_delivery else [key]
    single, repeated = split_repeated(raw, keys)
    ranked = rank_latest(repeated, keys, latest_ingest(), spread_nulls=not per_delivery)
    return ranked if single is None else single.withColumn("_rn", F.lit(1)).unionByName(ranked)


# ---------------------------------------------------------------- dimensions


def check_customers(raw: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per raw customer id: the latest by last update (NULL last), then by ingestion."""
    last = T.to_ts("last_updated")
    ranked = rank_latest(raw, ["customer_id"], (last.desc_nulls_last(), *latest_ingest()))
    typed = ranked.where(c("_rn") == 1).select(
        T.key("customer_id").alias("customer_id"),
        c("document_number"),
        lookup(DOCUMENT_TYPE, "document_type").alias("document_type"),
        c("first_name"),
        c("last_name"),
        T.to_date("date_of_birth").alias("date_of_birth"),
        c("gender"),
        c("email"),
        c("mobile_phone"),
        c("landline_phone"),
        c("address"),
        c("city"),
        c("state"),
        lookup(COUNTRY_ISO2, "country").alias("country_iso2"),
        c("postal_code"),
        T.blank_null("detected_accent").alias("detected_accent"),
        c("segment"),
        T.to_int("credit_score").alias("credit_score"),
        T.to_decimal("estimated_monthly_income", 12, 2).alias("estimated_monthly_income"),
        c("occupation"),
        c("marital_status"),
        c("education_level"),
        T.to_ts("registration_date").alias("registration_date"),
        c("registration_branch_id"),
        c("customer_status"),
        last.alias("last_updated"),
        T.to_bool("accepts_marketing").alias("accepts_marketing"),
        branch_valid("registration_branch_id").alias("branch_link_valid"),
        (last > _midnight(cal.cutoff)).alias("is_last_updated_future"),
        T.is_missing("credit_score").alias("is_missing_credit_score"),
        T.is_missing("estimated_monthly_income").alias("is_missing_income"),
        T.is_missing("detected_accent").alias("is_missing_accent"),
        T.is_missing("email").alias("is_missing_email"),
        T.is_missing("mobile_phone").alias("is_missing_mobile_phone"),
        *_lineage(),
    )
    dob = c("date_of_birth")
    rules = [
        ("null_primary_key", c("customer_id").isNull()),
        ("unknown_country", c("country_iso2").isNull()),
        ("unknown_document_type", c("document_type").isNull()),
        ("invalid_date_of_birth", dob.isNull() | (dob > F.lit(cal.cutoff)) | (dob < F.lit(dt.date(1900, 1, 1)))),
        ("credit_score_out_of_range", c("credit_score").isNotNull() & ~c("credit_score").between(300, 850)),
    ]
    return _finish(typed, rules, drop=())


def check_products(raw: DataFrame, valid_customers: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Every raw product row, ranked by id and, separately, by product number."""
    last = T.to_ts("last_updated")
    ranked = rank_latest(raw, ["product_id"], (last.desc_nulls_last(), *latest_ingest()), "_rn_id", spread_nulls=True)
    ranked = rank_latest(
        ranked,
        ["product_number"],
        (last.desc_nulls_last(), c("product_id").asc_nulls_last(), *latest_ingest()),
        "_rn_number",
        spread_nulls=True,
    )
    applicable = F.coalesce(lookup(PRODUCT_TYPE, "product_type", 1), F.lit(False))
    typed = ranked.select(
        T.key("product_id").alias("product_id"),
        c("customer_id"),
        lookup(PRODUCT_TYPE, "product_type", 0).alias("product_type"),
        applicable.alias("credit_limit_applicable"),
        c("product_number"),
        c("currency"),
        T.to_decimal("current_balance", 15, 2).alias("current_balance"),
        T.to_decimal("credit_limit", 15, 2).alias("credit_limit"),
        T.to_decimal("interest_rate", 5, 2).alias("interest_rate"),
        T.to_date("opening_date").alias("opening_date"),
        T.to_date("expiration_date").alias("expiration_date"),
        c("opening_branch_id"),
        c("product_status"),
        c("opening_channel"),
        T.to_bool("has_linked_app").alias("has_linked_app"),
        T.to_int("days_past_due").alias("days_past_due"),
        T.to_ts("last_transaction_date").alias("last_transaction_date"),
        last.alias("last_updated"),
        (last > _midnight(cal.cutoff)).alias("is_last_updated_future"),
        (applicable & T.is_missing("credit_limit")).alias("is_missing_credit_limit"),
        *_lineage(),
        c("_rn_id"),
        c("_rn_number"),
    )
    typed = with_member(typed, "customer_id", valid_customers, "customer_id", "_cust_ok")
    rules = [
        ("null_primary_key", c("product_id").isNull()),
        ("duplicate_product_id", c("_rn_id") > 1),
        ("unknown_product_type", c("product_type").isNull()),
        ("null_product_number", c("product_number").isNull()),
        ("duplicate_product_number", c("_rn_number") > 1),
        ("orphan_customer", orphan(c("customer_id"), "_cust_ok")),
    ]
    return _finish(typed, rules, drop=("_rn_id", "_rn_number", "_cust_ok"))


def exchange_rates(raw: DataFrame) -> DataFrame:
    """Rows with a parsed date and a positive rate; no dedup and no quarantine."""
    typed = raw.select(
        T.to_date("date").alias("rate_date"),
        c("source_currency"),
        c("target_currency"),
        T.to_decimal("exchange_rate", 12, 6).alias("exchange_rate"),
        T.to_decimal("buy_rate", 12, 6).alias("buy_rate"),
        T.to_decimal("sell_rate", 12, 6).alias("sell_rate"),
        c("source").alias("rate_source"),
        *_lineage(),
    )
    return typed.where(c("rate_date").isNotNull() & (c("exchange_rate") > 0))


def service_agents(raw: DataFrame) -> DataFrame:
    """Latest ingested version of each agent, blank ids dropped, shared codes and branch links flagged."""
    ranked = rank_latest(raw, ["agent_id"])
    kept = ranked.where((c("_rn") == 1) & T.key("agent_id").isNotNull())
    kept = shared_value_flag(kept, "employee_code", "employee_code_is_duplicated")
    return kept.select(
        T.key("agent_id").alias("agent_id"),
        c("employee_code"),
        c("first_name"),
        c("last_name"),
        c("email"),
        T.blank_null("phone").alias("phone"),
        T.blank_null("native_accent").alias("native_accent"),
        lookup(COUNTRY_ISO2, "country_of_origin").alias("country_of_origin_iso2"),
        T.blank_null("assigned_branch_id").alias("assigned_branch_id"),
        c("agent_type"),
        c("experience_level"),
        c("languages"),
        T.blank_null("specialty").alias("specialty"),
        T.to_date("hire_date").alias("hire_date"),
        T.to_decimal("avg_csat", 3, 2).alias("avg_csat"),
        T.to_int("total_monthly_interactions").alias("total_monthly_interactions"),
        c("agent_status"),
        c("work_shift"),
        c("employee_code_is_duplicated"),
        branch_valid("assigned_branch_id").alias("branch_link_valid"),
        *_lineage(),
    )


def campaigns(raw: DataFrame) -> DataFrame:
    """Typed campaigns; rows with a blank id are dropped and repeats are kept."""
    return raw.where(T.key("campaign_id").isNotNull()).select(
        T.key("campaign_id").alias("campaign_id"),
        c("campaign_name"),
        T.blank_null("description").alias("description"),
        c("campaign_type"),
        c("campaign_objective"),
        T.blank_null("promoted_product").alias("promoted_product"),
        T.blank_null("target_segment").alias("target_segment"),
        T.blank_null("target_country").alias("target_country"),
        T.to_date("start_date").alias("start_date"),
        T.to_date("end_date").alias("end_date"),
        T.to_decimal("budget", 12, 2).alias("budget"),
        c("campaign_status"),
        T.to_decimal("expected_conversion_rate", 5, 2).alias("expected_conversion_rate"),
        *_lineage(),
    )


# ---------------------------------------------------------------- facts


def check_complaints(raw: DataFrame, valid_customers: DataFrame, per_delivery: bool = False) -> DataFrame:
    ranked = _rank(raw, "complaint_id", per_delivery)
    typed = ranked.select(
        T.key("complaint_id").alias("complaint_id"),
        T.to_ts("creation_date").alias("creation_date"),
        T.to_date("process_date").alias("process_date"),
        c("customer_id"),
        c("case_type"),
        c("category"),
        T.blank_null("subcategory").alias("subcategory"),
        c("reception_channel"),
        T.blank_null("affected_product_id").alias("affected_product_id"),
        T.blank_null("related_branch_id").alias("related_branch_id"),
        T.blank_null("origin_interaction_id").alias("origin_interaction_id"),
        c("description"),
        T.to_decimal("claimed_amount", 15, 2).alias("claimed_amount"),
        T.blank_null("currency").alias("currency"),
        F.lower(c("priority")).alias("priority"),
        c("status"),
        T.blank_null("assigned_agent_id").alias("assigned_agent_id"),
        T.to_ts("assignment_date").alias("assignment_date"),
        T.to_ts("first_response_date").alias("first_response_date"),
        T.to_ts("resolution_date").alias("resolution_date"),
        T.to_ts("closing_date").alias("closing_date"),
        T.to_bool("sla_breached").alias("sla_breached"),
        T.to_int("resolution_days").alias("resolution_days"),
        T.blank_null("resolution").alias("resolution"),
        T.to_decimal("compensation_granted", 15, 2).alias("compensation_granted"),
        T.to_int("resolution_satisfaction").alias("resolution_satisfaction"),
        T.to_bool("is_repeat_complainer").alias("is_repeat_complainer"),
        c("status").isin("Open", "In Process", "Escalated").alias("is_open"),
        (c("status").isin("Resolved", "Closed") & T.is_missing("resolution_date")).alias("is_resolution_date_inconsistent"),
        *_lineage(),
        c("_rn"),
    )
    typed = with_parent(typed, raw, "customer_id", valid_customers, "_cust_ok")
    rules = [
        ("null_primary_key", c("complaint_id").isNull()),
        ("duplicate_complaint_id", c("_rn") > 1),
        ("invalid_creation_date", c("creation_date").isNull()),
        ("resolution_before_creation", c("resolution_date").isNotNull() & (c("resolution_date") < c("creation_date"))),
        ("orphan_customer", orphan(c("customer_id"), "_cust_ok")),
    ]
    return _finish(typed, rules, drop=("_rn", "_cust_ok"))


def check_transactions(
    raw: DataFrame,
    valid_customers: DataFrame,
    checked_products: DataFrame,
    rates: DataFrame,
    cal: Calendar = DEFAULT_CALENDAR,
    per_delivery: bool = False,
) -> DataFrame:
    ranked = _rank(raw, "transaction_id", per_delivery)
    ts = T.to_ts("transaction_date")
    typed = ranked.select(
        T.key("transaction_id").alias("transaction_id"),
        ts.alias("transaction_ts"),
        F.to_date(ts).alias("event_date"),
        T.to_date("process_date").alias("process_date"),
        c("product_id"),
        c("customer_id"),
        F.lower(c("transaction_type")).alias("transaction_type"),
        T.blank_null("transaction_category").alias("transaction_category"),
        T.to_decimal("amount", 15, 2).alias("amount"),
        c("currency"),
        T.to_decimal("amount_usd", 15, 2).alias("amount_usd_reported"),
        F.lower(c("channel")).alias("channel"),
        T.blank_null("branch_id").alias("branch_id"),
        T.blank_null("merchant_name").alias("merchant_name"),
        T.blank_null("merchant_category").alias("merchant_category"),
        lookup(COUNTRY_ISO2, "transaction_country").alias("transaction_country_iso2"),
        T.blank_null("transaction_city").alias("transaction_city"),
        F.lower(c("transaction_status")).alias("transaction_status"),
        T.blank_null("response_code").alias("response_code"),
        T.to_bool("is_fraud").alias("is_fraud"),
        T.to_decimal("fraud_score", 5, 2).alias("fraud_score"),
        T.to_decimal("latitude", 10, 7).alias("latitude"),
        T.to_decimal("longitude", 10, 7).alias("longitude"),
        *_lineage(),
        c("_rn"),
    )
    priced = fx_normalize(typed, rates)
    bad_products = checked_products.where(c(REASON).isNotNull())
    priced = with_few(priced, "product_id", bad_products, "_prod_bad")
    priced = with_parent(priced, raw, "product_id", checked_products, "_prod_ok")
    priced = with_parent(priced, raw, "customer_id", valid_customers, "_cust_ok")
    priced = priced.withColumns(
        {
            "is_partition_date_shifted": ~c("process_date").eqNullSafe(c("event_date")),
            "product_quarantined": F.when(c("product_id").isNotNull(), c("_prod_bad")),
            "is_missing_fraud_score": c("fraud_score").isNull(),
            "has_no_merchant": c("merchant_name").isNull(),
        }
    )
    rules = [
        ("null_primary_key", c("transaction_id").isNull()),
        ("duplicate_transaction_id", c("_rn") > 1),
        (
            "transaction_date_out_of_range",
            c("transaction_ts").isNull() | ~_in_window(c("event_date"), cal.window_start, cal.last_full_day),
        ),
        ("non_positive_amount", c("amount").isNull() | (c("amount") <= 0)),
        ("unknown_currency", ~c("currency").isin(*ACCEPTED_CURRENCIES)),
        ("unknown_country", c("transaction_country_iso2").isNull()),
        ("orphan_customer", orphan(c("customer_id"), "_cust_ok")),
        ("orphan_product", orphan(c("product_id"), "_prod_ok")),
    ]
    out = _finish(priced, rules, drop=("_rn", "_prod_bad", "_prod_ok", "_cust_ok"))
    return out.select(*TRANSACTION_COLUMNS)


TRANSACTION_COLUMNS = (
    "transaction_id", "transaction_ts", "event_date", "process_date", "product_id", "customer_id",
    "transaction_type", "transaction_category", "amount", "currency", "amount_usd_reported", "channel",
    "branch_id", "merchant_name", "merchant_category", "transaction_country_iso2", "transaction_city",
    "transaction_status", "response_code", "is_fraud", "fraud_score", "latitude", "longitude", "amount_usd",
    "amount_usd_source", "is_partition_date_shifted", "product_quarantined", "is_missing_fraud_score",
    "has_no_merchant", "_batch_id", "_source_file", "_ingested_at", REASON,
)


def check_interactions(
    raw: DataFrame,
    valid_customers: DataFrame,
    agents: DataFrame,
    cal: Calendar = DEFAULT_CALENDAR,
    per_delivery: bool = False,
) -> DataFrame:
    ranked = _rank(raw, "interaction_id", per_delivery)
    ts = T.to_ts("interaction_date")
    typed = ranked.select(
        T.key("interaction_id").alias("interaction_id"),
        ts.alias("interaction_ts"),
        F.to_date(ts).alias("event_date"),
        T.to_date("process_date").alias("process_date"),
        c("customer_id"),
        T.blank_null("agent_id").alias("agent_id"),
        c("interaction_type"),
        c("channel"),
        c("contact_reason"),
        c("reason_category"),
        T.to_int("duration_seconds").alias("duration_seconds"),
        T.to_int("wait_time_seconds").alias("wait_time_seconds"),
        T.to_bool("was_resolved").alias("was_resolved"),
        T.to_bool("requires_followup").alias("requires_followup"),
        T.blank_null("detected_sentiment").alias("detected_sentiment"),
        T.to_decimal("sentiment_score", 3, 2).alias("sentiment_score"),
        T.blank_null("customer_detected_accent").alias("customer_detected_accent"),
        T.blank_null("agent_used_accent").alias("agent_used_accent"),
        T.to_bool("was_escalated").alias("was_escalated"),
        T.blank_null("mentioned_products").alias("mentioned_products"),
        T.to_bool("has_transcript").alias("has_transcript"),
        T.to_bool("has_recording").alias("has_recording"),
        T.is_missing("duration_seconds").alias("is_missing_duration"),
        T.is_missing("wait_time_seconds").alias("is_missing_wait_time"),
        (ts.isNotNull() & ~F.to_date(ts).eqNullSafe(T.to_date("process_date"))).alias("is_partition_date_shifted"),
        *_lineage(),
        c("_rn"),
    )
    typed = with_parent(typed, raw, "customer_id", valid_customers, "_cust_ok")
    typed = with_parent(typed, raw, "agent_id", agents, "_agent_ok")
    rules = [
        ("null_primary_key", c("interaction_id").isNull()),
        ("duplicate_interaction_id", c("_rn") > 1),
        (
            "interaction_date_out_of_range",
            c("interaction_ts").isNull() | ~_in_window(c("event_date"), cal.window_start, cal.last_full_day),
        ),
        ("negative_duration", (c("duration_seconds") < 0) | (c("wait_time_seconds") < 0)),
        ("orphan_customer", orphan(c("customer_id"), "_cust_ok")),
        ("orphan_agent", orphan(c("agent_id"), "_agent_ok")),
    ]
    return _finish(typed, rules, drop=("_rn", "_cust_ok", "_agent_ok"))


def check_call_transcripts(raw: DataFrame, valid_interactions: DataFrame, per_delivery: bool = False) -> DataFrame:
    ranked = _rank(raw, "transcript_id", per_delivery)
    typed = ranked.select(
        T.key("transcript_id").alias("transcript_id"),
        c("interaction_id"),
        T.to_date("process_date").alias("process_date"),
        c("customer_id"),
        T.blank_null("agent_id").alias("agent_id"),
        c("full_text"),
        T.blank_null("customer_text").alias("customer_text"),
        T.blank_null("agent_text").alias("agent_text"),
        c("detected_language"),
        T.blank_null("detected_accent").alias("detected_accent"),
        T.to_decimal("accent_confidence", 3, 2).alias("accent_confidence"),
        T.blank_null("detected_keywords").alias("detected_keywords"),
        T.blank_null("mentioned_entities").alias("mentioned_entities"),
        T.blank_null("detected_intents").alias("detected_intents"),
        T.blank_null("main_topics").alias("main_topics"),
        c("transcription_model"),
        T.blank_null("audio_quality").alias("audio_quality"),
        T.to_int("duration_seconds").alias("duration_seconds"),
        *_lineage(),
        c("_rn"),
    )
    typed = with_parent(typed, raw, "interaction_id", valid_interactions, "_int_ok")
    rules = [
        ("null_primary_key", c("transcript_id").isNull()),
        ("duplicate_transcript_id", c("_rn") > 1),
        ("empty_text", c("full_text").isNull() | (F.trim(c("full_text")) == "")),
        ("orphan_interaction", orphan(c("interaction_id"), "_int_ok")),
    ]
    return _finish(typed, rules, drop=("_rn", "_int_ok"))


def check_surveys(
    raw: DataFrame,
    valid_customers: DataFrame,
    valid_interactions: DataFrame,
    agents: DataFrame,
    cal: Calendar = DEFAULT_CALENDAR,
    per_delivery: bool = False,
) -> DataFrame:
    ranked = _rank(raw, "survey_id", per_delivery)
    ts = T.to_ts("survey_date")
    cols = [
        T.key("survey_id").alias("survey_id"),
        ts.alias("survey_ts"),
        F.to_date(ts).alias("event_date"),
        T.to_date("process_date").alias("process_date"),
        T.blank_null("interaction_id").alias("interaction_id"),
        c("customer_id"),
        T.blank_null("agent_id").alias("agent_id"),
        c("survey_type"),
        c("send_channel"),
        T.to_int("main_score").alias("main_score"),
        T.blank_null("nps_category").alias("nps_category"),
    ]
    for i in (1, 2, 3):
        cols += [
            T.blank_null(f"question_{i}_text").alias(f"question_{i}_text"),
            T.to_int(f"question_{i}_response").alias(f"question_{i}_response"),
        ]
    cols += [
        T.blank_null("open_comments").alias("open_comments"),
        T.blank_null("comment_sentiment").alias("comment_sentiment"),
        T.to_decimal("response_time_hours", 8, 2).alias("response_time_hours"),
        T.to_decimal("campaign_response_rate", 5, 2).alias("campaign_response_rate"),
        *_lineage(),
        c("_rn"),
    ]
    typed = ranked.select(*cols)
    typed = with_parent(typed, raw, "customer_id", valid_customers, "_cust_ok")
    typed = with_parent(typed, raw, "agent_id", agents, "_agent_ok")
    typed = with_parent(typed, raw, "interaction_id", valid_interactions, "_int_ok")
    rules = [
        ("null_primary_key", c("survey_id").isNull()),
        ("duplicate_survey_id", c("_rn") > 1),
        ("survey_date_out_of_range", c("survey_ts").isNull() | ~_in_window(c("event_date"), cal.window_start, cal.cutoff)),
        ("null_main_score", c("main_score").isNull()),
        ("orphan_customer", orphan(c("customer_id"), "_cust_ok")),
        ("orphan_agent", orphan(c("agent_id"), "_agent_ok")),
        ("orphan_interaction", orphan(c("interaction_id"), "_int_ok")),
    ]
    return _finish(typed, rules, drop=("_rn", "_cust_ok", "_agent_ok", "_int_ok"))


def check_campaign_sends(
    raw: DataFrame,
    valid_customers: DataFrame,
    campaign_table: DataFrame,
    cal: Calendar = DEFAULT_CALENDAR,
    per_delivery: bool = False,
) -> DataFrame:
    ranked = _rank(raw, "send_id", per_delivery)
    ts = T.to_ts("send_date")
    typed = ranked.select(
        T.key("send_id").alias("send_id"),
        ts.alias("send_ts"),
        F.to_date(ts).alias("event_date"),
        T.to_date("process_date").alias("process_date"),
        c("campaign_id"),
        c("customer_id"),
        c("send_channel"),
        T.blank_null("template_used").alias("template_used"),
        T.blank_null("subject").alias("subject"),
        c("send_status"),
        T.to_bool("was_delivered").alias("was_delivered"),
        T.to_bool3("was_opened").alias("was_opened"),
        T.to_ts("open_date").alias("open_ts"),
        T.to_bool("was_clicked").alias("was_clicked"),
        T.to_ts("click_date").alias("click_ts"),
        T.to_int("click_count").alias("click_count"),
        T.to_bool("had_conversion").alias("had_conversion"),
        T.to_ts("conversion_date").alias("conversion_ts"),
        T.to_decimal("conversion_value", 15, 2).alias("conversion_value"),
        T.blank_null("open_device").alias("open_device"),
        T.blank_null("open_country").alias("open_country"),
        T.blank_null("failure_reason").alias("failure_reason"),
        T.to_decimal("send_cost", 10, 4).alias("send_cost"),
        T.is_missing("send_cost").alias("is_missing_send_cost"),
        *_lineage(),
        c("_rn"),
    )
    typed = with_parent(typed, raw, "customer_id", valid_customers, "_cust_ok")
    typed = with_parent(typed, raw, "campaign_id", campaign_table, "_camp_ok")
    rules = [
        ("null_primary_key", c("send_id").isNull()),
        ("duplicate_send_id", c("_rn") > 1),
        ("send_date_out_of_range", c("send_ts").isNull() | ~_in_window(c("event_date"), cal.window_start, cal.cutoff)),
        ("orphan_customer", orphan(c("customer_id"), "_cust_ok")),
        ("orphan_campaign", orphan(c("campaign_id"), "_camp_ok")),
    ]
    return _finish(typed, rules, drop=("_rn", "_cust_ok", "_camp_ok"))


DIGITAL_EVENT_COLUMNS = (
    "event_id", "event_ts", "event_day", "process_date", "customer_id", "session_id", "event_type",
    "event_category", "channel", "platform", "browser", "app_version", "page_url", "page_title", "action",
    "element_id", "product_id", "event_value", "duration_seconds", "ip_address", "ip_country", "ip_city",
    "is_mobile", "referrer", "utm_source", "utm_medium", "utm_campaign", "is_anonymous", "_batch_id",
    "_source_file", "_ingested_at", REASON,
)


def check_digital_events(
    raw: DataFrame,
    valid_customers: DataFrame,
    checked_products: DataFrame,
    cal: Calendar = DEFAULT_CALENDAR,
    per_delivery: bool = False,
) -> DataFrame:
    ranked = _rank(raw, "event_id", per_delivery)
    ts = T.to_ts("event_date")
    optional = (
        "platform", "browser", "app_version", "page_url", "page_title", "action", "element_id",
    )
    typed = ranked.select(
        T.key("event_id").alias("event_id"),
        ts.alias("event_ts"),
        F.to_date(ts).alias("event_day"),
        T.to_date("process_date").alias("process_date"),
        T.blank_null("customer_id").alias("customer_id"),
        c("session_id"),
        c("event_type"),
        c("event_category"),
        c("channel"),
        *[T.blank_null(x).alias(x) for x in optional],
        T.blank_null("product_id").alias("product_id"),
        T.to_decimal("event_value", 15, 2).alias("event_value"),
        T.to_int("duration_seconds").alias("duration_seconds"),
        T.blank_null("ip_address").alias("ip_address"),
        T.blank_null("ip_country").alias("ip_country"),
        T.blank_null("ip_city").alias("ip_city"),
        T.to_bool("is_mobile").alias("is_mobile"),
        T.blank_null("referrer").alias("referrer"),
        T.blank_null("utm_source").alias("utm_source"),
        T.blank_null("utm_medium").alias("utm_medium"),
        T.blank_null("utm_campaign").alias("utm_campaign"),
        T.is_missing("customer_id").alias("is_anonymous"),
        *_lineage(),
        c("_rn"),
    )
    typed = with_parent(typed, raw, "customer_id", valid_customers, "_cust_ok")
    typed = with_parent(typed, raw, "product_id", checked_products, "_prod_ok")
    rules = [
        ("null_primary_key", c("event_id").isNull()),
        ("duplicate_event_id", c("_rn") > 1),
        ("event_date_out_of_range", c("event_ts").isNull() | ~_in_window(c("event_day"), cal.window_start, cal.cutoff)),
        ("orphan_customer", orphan(c("customer_id"), "_cust_ok")),
        ("orphan_product", orphan(c("product_id"), "_prod_ok")),
    ]
    out = _finish(typed, rules, drop=("_rn", "_cust_ok", "_prod_ok"))
    return out.select(*DIGITAL_EVENT_COLUMNS)


__all__ = [
    "check_customers", "check_products", "exchange_rates", "service_agents", "campaigns", "check_complaints",
    "check_transactions", "check_interactions", "check_call_transcripts", "check_surveys",
    "check_campaign_sends", "check_digital_events", "valid",
]


# Reference SQL over the raw tables registered as views, for testing the typed rates and campaigns.
VALID_EXCHANGE_RATES_SQL = Path(__file__).with_name("valid_exchange_rates.sql").read_text(encoding="utf-8")
TYPED_CAMPAIGNS_SQL = Path(__file__).with_name("typed_campaigns.sql").read_text(encoding="utf-8")
