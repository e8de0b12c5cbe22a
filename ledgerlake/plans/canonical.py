"""Canonical case model: complaints, contact-centre interactions and sampled dispute cases as one contract.

Each source maps onto the same sixteen case columns and is tagged with ``source_system``; the
canonical table is their bag union by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.vocab import DISPUTE_TOPIC, INTERACTION_CHANNEL, RECEPTION_CHANNEL, RESOLUTION_CODE, lookup

from ledgerlake.plans.sample import typed_records

c = F.col

CASE_COLUMNS = (
    "case_id", "customer_id", "source_customer_id", "opened_at", "channel", "language", "language_source",
    "origin", "topic", "complaint_id", "priority", "sla_due_at", "assigned_analyst_id", "source_system",
    "_batch_id", "_ingested_at",
)

CLOSE_COLUMNS = (
    "case_id", "closed_at", "closed_by_role", "resolved", "contact_reason", "resolution_code", "followup_at",
    "csat", "csat_raw", "source_system",
)


def _null(t: str):
    return F.lit(None).cast(t)


def _not_in_sample(df: DataFrame, column: str, sample_cases: DataFrame | None, sample_column: str) -> DataFrame:
    """Drop rows already represented in the case sample (NULL sample keys are ignored)."""
    if sample_cases is None:
        return df
    keys = sample_cases.select(c(sample_column).alias("_sk")).where(c("_sk").isNotNull()).distinct()
    return df.join(keys, c(column) == c("_sk"), "left_anti")


def cases_from_complaints(complaints: DataFrame, sample_cases: DataFrame | None = None) -> DataFrame:
    """Valid complaints as cases; complaints already in the sample are left to the sample."""
    src = _not_in_sample(complaints, "complaint_id", sample_cases, "complaint_id")
    return src.select(
        c("complaint_id").alias("case_id"),
        c("customer_id"),
        c("customer_id").alias("source_customer_id"),
        c("creation_date").alias("opened_at"),
        lookup(RECEPTION_CHANNEL, "reception_channel", 0).alias("channel"),
        F.lit("es").alias("language"),
        F.lit("assumed_es").alias("language_source"),
        lookup(RECEPTION_CHANNEL, "reception_channel", 1).alias("origin"),
        lookup(DISPUTE_TOPIC, "subcategory").alias("topic"),
        c("complaint_id"),
        F.when(c("priority") == "critical", F.lit("high")).otherwise(c("priority")).alias("priority"),
        _null("timestamp_ntz").alias("sla_due_at"),
        c("assigned_agent_id").alias("assigned_analyst_id"),
        F.lit("bank_complaints").alias("source_system"),
        c("_batch_id"),
        c("_ingested_at"),
    )


def cases_from_interactions(interactions: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Valid interactions as cases, language taken from their transcripts (one row per match)."""
    tr = transcripts.select(c("interaction_id").alias("_tid"), c("detected_language").alias("_lang"))
    j = interactions.join(tr, c("interaction_id") == c("_tid"), "left")
    sourced = c("_lang").isin("es", "pt")
    return j.select(
        c("interaction_id").alias("case_id"),
        c("customer_id"),
        c("customer_id").alias("source_customer_id"),
        c("interaction_ts").alias("opened_at"),
        lookup(INTERACTION_CHANNEL, "channel").alias("channel"),
        F.when(sourced, c("_lang")).otherwise(F.lit("es")).alias("language"),
        F.when(sourced, F.lit("source")).otherwise(F.lit("assumed_es")).alias("language_source"),
        F.when(c("interaction_type") == "Outbound Call", _null("string")).otherwise(F.lit("customer")).alias("origin"),
        _null("string").alias("topic"),
        _null("string").alias("complaint_id"),
        _null("string").alias("priority"),
        _null("timestamp_ntz").alias("sla_due_at"),
        c("agent_id").alias("assigned_analyst_id"),
        F.lit("bank_interactions").alias("source_system"),
        c("_batch_id"),
        c("_ingested_at"),
    )


def cases_from_sample(sample_cases: DataFrame, complaints: DataFrame) -> DataFrame:
    """Sampled dispute cases; the real customer is found through the complaint id."""
    owners = complaints.select(c("complaint_id").alias("_cid"), c("customer_id").alias("_real_customer"))
    j = sample_cases.join(owners, c("complaint_id") == c("_cid"), "left")
    return j.select(
        c("case_id").cast("string"),
        c("_real_customer").alias("customer_id"),
        c("customer_id").cast("string").alias("source_customer_id"),
        c("opened_at").cast("timestamp_ntz").alias("opened_at"),
        c("channel").cast("string"),
        c("language").cast("string"),
        F.lit("source").alias("language_source"),
        c("origin").cast("string"),
        c("topic").cast("string"),
        c("complaint_id").cast("string"),
        c("priority").cast("string"),
        c("sla_due_at").cast("timestamp_ntz").alias("sla_due_at"),
        c("assigned_analyst_id").cast("string"),
        F.lit("e0_sample").alias("source_system"),
        c("_batch_id").cast("string"),
        c("_ingested_at").cast("timestamp_ntz"),
    )


def canonical_cases(*parts: DataFrame) -> DataFrame:
    """Bag union by name of the per-source case tables; duplicates are kept."""
    out = None
    for p in parts:
        p = p.select(*CASE_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out


def _csat(raw):
    return F.when(raw.between(1, 4), raw)


def case_closes(
    complaints: DataFrame,
    interactions: DataFrame,
    surveys: DataFrame,
    sample_closes: DataFrame | None = None,
    sample_cases: DataFrame | None = None,
) -> DataFrame:
    """Close events: complaints close at their closing (else resolution) date, interactions at start plus duration."""
    comp = _not_in_sample(complaints, "complaint_id", sample_cases, "complaint_id")
    comp = comp.where(F.coalesce(c("closing_date"), c("resolution_date")).isNotNull()).select(
        c("complaint_id").alias("case_id"),
        F.coalesce(c("closing_date"), c("resolution_date")).alias("closed_at"),
        F.lit("analyst").alias("closed_by_role"),
        c("status").isin("Resolved", "Closed").alias("resolved"),
        F.lit("Queja").alias("contact_reason"),
        lookup(RESOLUTION_CODE, "resolution").alias("resolution_code"),
        _null("timestamp_ntz").alias("followup_at"),
        _csat(c("resolution_satisfaction")).alias("csat"),
        c("resolution_satisfaction").alias("csat_raw"),
        F.lit("bank_complaints").alias("source_system"),
    )
    latest_csat = (
        surveys.where((c("survey_type") == "CSAT") & c("interaction_id").isNotNull())
        .groupBy(c("interaction_id").alias("_sid"))
        .agg(F.max_by("main_score", F.struct("survey_ts", "survey_id")).alias("_score"))
    )
    inter = interactions.where(c("duration_seconds").isNotNull()).join(latest_csat, c("interaction_id") == c("_sid"), "left")
    inter = inter.select(
        c("interaction_id").alias("case_id"),
        F.timestamp_add("SECOND", c("duration_seconds"), c("interaction_ts")).alias("closed_at"),
        F.lit("analyst").alias("closed_by_role"),
        c("was_resolved").alias("resolved"),
        c("contact_reason"),
        _null("string").alias("resolution_code"),
        _null("timestamp_ntz").alias("followup_at"),
        _csat(c("_score")).alias("csat"),
        c("_score").alias("csat_raw"),
        F.lit("bank_interactions").alias("source_system"),
    )
    out = comp.unionByName(inter)
    if sample_closes is not None:
        sc = sample_closes.select(
            c("case_id").cast("string"),
            c("closed_at").cast("timestamp_ntz"),
            c("closed_by_role").cast("string"),
            c("resolved").cast("boolean"),
            c("contact_reason").cast("string"),
            c("resolution_code").cast("string"),
            c("followup_at").cast("timestamp_ntz"),
            c("csat").cast("int").alias("csat"),
            c("csat").cast("int").alias("csat_raw"),
            F.lit("e0_sample").alias("source_system"),
        )
        out = sc.unionByName(out)
    return out.select(*CLOSE_COLUMNS)


ROUTING_COLUMNS = (
    "step_id", "case_id", "event_time", "tier", "component_id", "component_version", "outcome", "reason_code",
    "policy_rule_id", "confidence", "inputs_used", "handoff", "source_system",
)


def routing_steps(interactions: DataFrame, sample_steps: DataFrame | None = None) -> DataFrame:
    """One human step per valid interaction: handed off if escalated, else resolved, else mitigated."""
    human = interactions.select(
        c("interaction_id").alias("step_id"),
        c("interaction_id").alias("case_id"),
        c("interaction_ts").alias("event_time"),
        F.lit("human").alias("tier"),
        _null("string").alias("component_id"),
        _null("string").alias("component_version"),
        F.when(c("was_escalated"), "handed_off").when(c("was_resolved"), "resolved").otherwise("mitigated").alias("outcome"),
        _null("string").alias("reason_code"),
        _null("string").alias("policy_rule_id"),
        _null("double").alias("confidence"),
        _null("array<string>").alias("inputs_used"),
        _null("string").alias("handoff"),
        F.lit("bank_interactions").alias("source_system"),
    )
    if sample_steps is None:
        return human
    steps = typed_records(sample_steps, "sample_routing_steps").withColumn("source_system", F.lit("e0_sample"))
    return steps.select(*[c(name).cast(human.schema[name].dataType) for name in ROUTING_COLUMNS]).unionByName(human)
