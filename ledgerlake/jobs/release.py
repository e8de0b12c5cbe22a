"""Build, gate and publish: the full silver build, the quality gate, releases and lookups over them.

``gold_release_publish`` builds the silver tables into ``<release_root>/builds/<run_id>`` and
publishes the read models, masked tables and marts computed from the written tables. With
``require_gate`` it first runs the quality gate over the written tables and stops when an error
assertion has violations; without it the gate is a separate step whose verdict the caller reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.pseudonym import pseudonym_column, resolve_secret
from ledgerlake.jobs import cases, checks, marts, privacy, quality
from ledgerlake.jobs.lakes import lake, schemas_only, using
from ledgerlake.plans import build as B
from ledgerlake.plans import checks as Q
from ledgerlake.plans import gold as G
from ledgerlake.plans import release as R
from ledgerlake.plans.gate import ERROR, WARN, Assertion
from ledgerlake.plans.gate import quality_gate as gate
from ledgerlake.plans.lake import BankLake
from pyspark.sql import functions as F

c = F.col


def default_build_dir(spark: SparkSession, name: str) -> str:
    """A folder under the session's shared checkpoint directory; the setting is required."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("pass a target folder or set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/{name}"


def silver_full_build(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write every silver table once in dependency order; one row of counts per table."""
    import uuid

    target = target_dir or default_build_dir(spark, f"silver-build-{uuid.uuid4().hex}")
    return B.build_silver(spark, raw_dir, target).summary()


def case_facts(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    key = resolve_secret(secret)
    lk = lake(spark, raw_dir)
    return G.case_facts(cases.canonical_cases(spark, raw_dir), lk.customers,
                        cases.canonical_case_closes(spark, raw_dir), lambda col: pseudonym_column(col, key))


def check_not_null(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    """NULLs in never-NULL columns of the silver tables and the masked release tables."""
    lk = lake(spark, raw_dir)
    masked = [
        ("masked_customer_profile", privacy.masked_customer_profile(spark, raw_dir, secret), ("customer_pseudo",)),
        ("masked_customer_digital_summary", privacy.masked_customer_digital_summary(spark, raw_dir, secret),
         ("customer_pseudo",)),
        ("masked_customer_products", privacy.masked_customer_products(spark, raw_dir, secret),
         ("product_id", "customer_pseudo")),
        ("masked_customer_transactions", privacy.masked_customer_transactions(spark, raw_dir, secret),
         ("transaction_id", "customer_pseudo")),
        ("masked_customer_cases", privacy.masked_customer_cases(spark, raw_dir, secret), ("case_id", "customer_pseudo")),
    ]
    return Q.check_not_null(B.silver_not_null_columns(lk) + masked)


def assertions(spark: SparkSession, raw_dir: str, secret: str | None = None) -> list[Assertion]:
    """Every data assertion with its severity and the rows that count as violations."""
    unique = checks.check_unique(spark, raw_dir)
    agents = c("table_name") == "service_agents"
    return [
        Assertion("check_unique", ERROR, unique, ~agents),
        Assertion("check_unique_employee_code", WARN, unique, agents),
        Assertion("check_accepted_values", ERROR, checks.check_accepted_values(spark, raw_dir)),
        Assertion("check_relationships", ERROR, checks.check_relationships(spark, raw_dir)),
        Assertion("check_table_contract", ERROR, checks.check_table_contract(spark, raw_dir)),
        Assertion("check_structural_nulls", ERROR, checks.check_structural_nulls(spark, raw_dir)),
        Assertion("check_funnel_state", ERROR, checks.check_funnel_state(spark, raw_dir)),
        Assertion("check_missing_flag", ERROR, checks.check_missing_flag(spark, raw_dir)),
        Assertion("check_calendar_complete", ERROR, checks.check_calendar_complete(spark, raw_dir), c("violated")),
        Assertion("check_functional_dependency", ERROR, checks.check_functional_dependency(spark, raw_dir)),
        Assertion("mask_leak_audit", ERROR, privacy.mask_leak_audit(spark, raw_dir, secret), c("n") > 0),
        Assertion("check_raw_duplicates", WARN, checks.check_raw_duplicates(spark, raw_dir), c("dup_rows") > 0),
        Assertion("check_fx_tolerance", WARN, checks.check_fx_tolerance(spark, raw_dir), c("violated")),
        Assertion("check_flag_rate", WARN, checks.check_flag_rate(spark, raw_dir), c("violated")),
        Assertion("pii_text_scan", WARN, privacy.pii_text_scan(spark, raw_dir), c("rows_with_pii") > 0),
    ]


def quality_gate(spark: SparkSession, raw_dir: str, secret: str | None = None, stop_on_error: bool = False) -> DataFrame:
    return gate(spark, assertions(spark, raw_dir, secret), stop_on_error)


def release_tables(spark: SparkSession, raw_dir: str, secret: str | None = None) -> dict[tuple[str, str], DataFrame]:
    """Every table of a release by (zone, name), as plans over the lake of ``raw_dir``."""
    restricted = {
        "customer_profile": marts.customer_profile,
        "customer_products": marts.customer_products,
        "customer_transactions": marts.customer_transactions,
        "customer_cases": cases.customer_cases,
        "customer_digital_summary": marts.customer_digital_summary,
    }
    masked = {
        "masked_customer_profile": privacy.masked_customer_profile,
        "masked_customer_products": privacy.masked_customer_products,
        "masked_customer_transactions": privacy.masked_customer_transactions,
        "masked_customer_cases": privacy.masked_customer_cases,
        "masked_customer_digital_summary": privacy.masked_customer_digital_summary,
    }
    analytics = {
        "case_facts": lambda s, d: case_facts(s, d, secret),
        "demand_monthly": marts.demand_monthly,
        "contact_reasons_monthly": marts.contact_reasons_monthly,
        "campaign_performance_monthly": marts.campaign_performance_monthly,
        "digital_events_daily": marts.digital_events_daily,
        "dq_quarantine": quality.dq_quarantine,
        "dq_freshness": quality.dq_freshness,
        "null_profile": quality.null_profile,
    }
    out = {(R.RESTRICTED, n): f(spark, raw_dir) for n, f in restricted.items()}
    out.update({(R.MASKED, n): f(spark, raw_dir, secret) for n, f in masked.items()})
    out.update({(R.ANALYTICS, n): f(spark, raw_dir) for n, f in analytics.items()})
    return out


def gold_release_publish(spark: SparkSession, raw_dir: str, release_root: str, run_id: str,
                         secret: str | None = None, require_gate: bool = False) -> DataFrame:
    """Build, gate and publish one immutable release; returns its manifest (zone, table_name, rows)."""
    resolve_secret(secret)
    with schemas_only(spark, raw_dir):
        problems = R.guard_problems(release_tables(spark, raw_dir, secret))
    if problems:
        raise R.ReleaseRefused(f"release guards failed: {problems[:20]}")
    if R.exists(spark, R.release_dir(release_root, run_id)):
        raise R.ReleaseRefused(f"release {run_id} already exists")
    built = B.build_silver(spark, raw_dir, f"{release_root.rstrip('/')}/builds/{run_id}", BankLake(spark, raw_dir))
    with using(spark, raw_dir, built.lake):
        if require_gate:
            quality_gate(spark, raw_dir, secret, stop_on_error=True)
        return R.publish(spark, release_tables(spark, raw_dir, secret), release_root, run_id, built.summary())


def customer_lookup(spark: SparkSession, release_root: str, customer_ids: list[str]) -> DataFrame:
    return R.customer_lookup(spark, release_root, customer_ids)
