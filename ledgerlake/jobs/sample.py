"""Jobs over the case sample: its typed records, the replay order, and what the reviewer noted about each case."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.lakes import lake
from ledgerlake.operators.checkpoints import shared_folder
from ledgerlake.plans import canonical, release
from ledgerlake.plans import sample as S
from ledgerlake.sources import snapshot_ingest

CONTRACT_VERSION = "0.5.1"
HISTORY = ("sample_turns", "sample_identity_checks", "sample_routing_steps", "sample_copilot_queries", "sample_tool_calls", "sample_approvals",
           "sample_case_closes", "sample_signals")
COHORTS = {"stress": 160, "portuguese": 100, "hard": 60}


def _records(spark: SparkSession, raw_dir: str, record_type: str) -> DataFrame:
    return S.typed_records(spark.read.parquet(f"{raw_dir}/sample_records.parquet"), record_type)


def _cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir}/sample_cases.parquet")


def _notes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir}/review_notes.parquet")


def cases_from_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    return canonical.cases_from_sample(_cases(spark, raw_dir), lake(spark, raw_dir).complaints)


def canonical_turns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _records(spark, raw_dir, "sample_turns")


def canonical_identity_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _records(spark, raw_dir, "sample_identity_checks")


def canonical_copilot_queries(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _records(spark, raw_dir, "sample_copilot_queries")


def canonical_tool_calls(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _records(spark, raw_dir, "sample_tool_calls")


def canonical_approvals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _records(spark, raw_dir, "sample_approvals")


def canonical_signals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _records(spark, raw_dir, "sample_signals")


def replay_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.replay_split(_cases(spark, raw_dir))


def eval_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.labels(_notes(spark, raw_dir))


def eval_replay_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.replay_order(eval_labels(spark, raw_dir))


def eval_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.typed_records(_notes(spark, raw_dir), "review_timeline")


def check_event_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.events_before_opening(_cases(spark, raw_dir), {
        "turn": (canonical_turns(spark, raw_dir), "turn_id"), "tool_call": (canonical_tool_calls(spark, raw_dir), "call_id"),
        "copilot_query": (canonical_copilot_queries(spark, raw_dir), "query_id")})


def check_approval_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.approval_violations(canonical_tool_calls(spark, raw_dir), canonical_approvals(spark, raw_dir))


def check_label_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.uncovered_cases(eval_labels(spark, raw_dir), _cases(spark, raw_dir))


def check_reconcile_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Labels against the case's opening time and the replay order derived from all cases."""
    derived = replay_split(spark, raw_dir).join(_cases(spark, raw_dir).select("case_id", "opened_at"), "case_id")
    return S.differing_columns(eval_labels(spark, raw_dir), derived, "case_id", {"opened_at": "opened_at", "split": "split", "rank": "replay_rank"})


def check_cohort_sizes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.cohort_sizes(eval_labels(spark, raw_dir), COHORTS)


def check_timeline_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    approvals = canonical_approvals(spark, raw_dir)
    return S.timeline_gaps(eval_timeline(spark, raw_dir), {
        "turn": canonical_turns(spark, raw_dir), "identity_check": canonical_identity_checks(spark, raw_dir),
        "copilot_query": canonical_copilot_queries(spark, raw_dir), "tool_call": canonical_tool_calls(spark, raw_dir),
        "approval_request": approvals, "approval_decision": approvals.where("decided_at is not null")})


def case_snapshot_ingest(spark: SparkSession, raw_dir: str, target: str | None = None, version: str = CONTRACT_VERSION, force: bool = False) -> DataFrame:
    """Load the sample's new tables that meet the contract version; the reviewer's notes go to a folder of their own.

    Without ``target`` a new folder in shared storage is filled.
    """
    target = (target or f"{shared_folder(spark)}/case-sample-{uuid.uuid4().hex}").rstrip("/")
    specs = snapshot_ingest.entity_specs(_records(spark, raw_dir, "sample_field_specs"), version)
    history = {"sample_cases": _cases(spark, raw_dir)} | {name: _records(spark, raw_dir, name) for name in HISTORY}
    notes = {name: S.typed_records(_notes(spark, raw_dir), name) for name in ("review_labels", "review_timeline")}
    return snapshot_ingest.ingest_snapshot(spark, history, specs, f"{target}/history", force).unionByName(
        snapshot_ingest.ingest_snapshot(spark, notes, {}, f"{target}/evaluation", force))


def eval_release_publish(spark: SparkSession, raw_dir: str, root: str | None = None, run_id: str = "evaluation") -> DataFrame:
    """Publish labels, replay order and timeline; without ``root`` into a new folder in shared storage."""
    root = root or f"{shared_folder(spark)}/release-{uuid.uuid4().hex}"
    return release.publish_evaluation(spark, {
        "eval_labels": eval_labels(spark, raw_dir), "eval_replay_order": eval_replay_order(spark, raw_dir),
        "eval_timeline": eval_timeline(spark, raw_dir)}, root, run_id)
