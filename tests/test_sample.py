"""The case sample: typed records, the replay order and the checks between its tables; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import sample as jobs
from ledgerlake.plans import sample as S
from ledgerlake.plans.contracts import EntitySpec
from ledgerlake.plans.release import ReleaseRefused, publish_evaluation
from ledgerlake.sources.snapshot_ingest import current_table, ingest_snapshot

LINEAGE = "_batch_id string, _source_sha256 string, _contract_version string, _ingested_at timestamp_ntz"
T0 = dt.datetime(2026, 1, 5, 10, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_typed_records_keep_rows_with_broken_json(spark):
    schema = ("record_type string, sample_signals struct<signal_id:string,scope:string,support_cases:double,support_analysts:double,evidence_case_ids:string>, "
              f"sample_turns struct<turn_id:string>, {LINEAGE}")
    given = [("a", '{"b": 1, "a": [2]}', 3.0, None, '["c1","c2"]'), ("b", "{broken", None, 1.0, "[]"), ("c", "[1]", 2.0, 2.0, "c1"), ("d", None, 1.0, 1.0, '["c1"')]
    rows = [("sample_signals", r, None, "b", "s", "v", T0) for r in given] + [("sample_turns", None, ("t",), "b", "s", "v", T0)]
    got = {r["signal_id"]: tuple(r)[1:5] for r in S.typed_records(spark.createDataFrame(rows, schema), "sample_signals").collect()}
    assert got == {"a": ('{"a":[2],"b":1}', 3, None, ["c1", "c2"]), "b": (None, None, 1, []), "c": (None, 2, 2, None), "d": (None, 1, 1, None)}


def test_a_typed_table_reads_its_own_struct_only(spark, tiny_dir):
    scan = jobs.canonical_turns(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "sample_turns:struct" in scan and "sample_tool_calls" not in scan


def test_replay_split_equals_a_plain_sort(spark):
    chance = random.Random(2)
    cases = [(f"c{i:03d}", at(chance.randrange(0, 3000, 30)) if i % 50 else None) for i in range(300)]
    order = sorted(cases, key=lambda case: (case[1] is None, case[1] or T0, case[0]))
    want = {(case, rank, "arranque" if rank <= 20 else "reproduccion") for rank, (case, _) in enumerate(order, 1)}
    found = S.replay_split(spark.createDataFrame(cases, "case_id string, opened_at timestamp_ntz"), warm_up=20)
    assert set(map(tuple, found.collect())) == want


def test_one_early_event_per_stream_is_found(spark):
    cases = spark.createDataFrame([("c1", at(0)), ("c2", None)], "case_id string, opened_at timestamp_ntz")
    stream = spark.createDataFrame([("early", "c1", at(-1)), ("same time", "c1", at(0)), ("no opening", "c2", at(-9)), ("no time", "c1", None)],
                                   "id string, case_id string, event_time timestamp_ntz")
    got = S.events_before_opening(cases, {"turn": (stream, "id"), "tool_call": (stream, "id")})
    assert sorted(map(tuple, got.collect())) == [("tool_call", "early", "c1"), ("turn", "early", "c1")]


def test_each_approval_violation(spark):
    calls = spark.createDataFrame([("k1", "a1"), ("k2", "gone"), ("k3", None)], "call_id string, approval_id string")
    approvals = spark.createDataFrame([("a1", "approved", "k1"), ("a2", "rejected", "gone"), ("a3", "approved", None), ("a4", "rejected", None), ("a5", None, None)],
                                      "approval_id string, decision string, executed_call_id string")
    assert sorted(map(tuple, S.approval_violations(calls, approvals).collect())) == [
        ("approval_executes_missing_call", "a2"), ("approved_without_execution", "a3"), ("call_references_missing_approval", "k2")]


def test_comparison_tells_null_from_a_value(spark):
    left = spark.createDataFrame([(1, "a", 5), (2, None, None), (3, "c", None), (9, "z", 1)], "id int, x string, y int")
    right = spark.createDataFrame([(1, "a", 6), (2, None, None), (3, None, None)], "id int, other string, y int")
    got = S.differing_columns(left, right, "id", {"x": "other", "y": "y"})
    assert sorted(map(tuple, got.collect())) == [(1, "y", "5", "6"), (3, "x", "c", None)]


def test_coverage_cohorts_and_timeline(spark):
    labelled = spark.createDataFrame([("c1", "idioma_pt", None, "pt"), ("c2", None, "x", "pt"), ("c3", "caso_dificil", None, None)],
                                     "case_id string, stress_test string, hard_case string, language string")
    cases = spark.createDataFrame([("c1",), ("c2",), ("c4",)], "case_id string")
    assert sorted(map(tuple, S.uncovered_cases(labelled, cases).collect())) == [("case_without_label", "c4"), ("label_without_case", "c3")]
    assert sorted(map(tuple, S.cohort_sizes(labelled, {"stress": 2, "portuguese": 3, "hard": 1}).collect())) == [("language_mismatch", 1), ("portuguese", 1)]
    timeline = spark.createDataFrame([("turn",)] * 3 + [("call",)] * 2 + [("other",)], "kind string")
    assert sorted(map(tuple, S.timeline_gaps(timeline, {"turn": cases, "call": cases, "check": cases}).collect())) == [
        ("call", 3, 2), ("check", 3, 0), ("other", 0, 1)]


def test_snapshot_loads_only_what_changed_and_meets_its_contract(spark, scratch_dir):
    specs = {"cases": EntitySpec("cases", ("id",), {"channel": ("phone", "email")})}
    cases = spark.createDataFrame([(1, "phone"), (2, None), (2, None)], "id int, channel string")
    turns = spark.createDataFrame([(1, "hello")], "id int, text string")

    def run(**tables):
        return {r["table_name"]: (r["status"], r["violations"]) for r in ingest_snapshot(spark, tables, specs, scratch_dir).collect()}

    assert run(cases=cases, turns=turns) == {"cases": ("loaded", 0), "turns": ("loaded", 0)}
    assert run(cases=cases.repartition(3), turns=turns.withColumn("_batch_id", F.lit("later"))) == {"cases": ("unchanged", 0), "turns": ("unchanged", 0)}
    assert run(cases=cases, turns=turns.union(turns)) == {"cases": ("unchanged", 0), "turns": ("loaded", 0)}
    assert run(cases=cases.union(spark.createDataFrame([(None, "fax")], cases.schema)), turns=turns.union(turns)) == {
        "cases": ("rejected", 2), "turns": ("unchanged", 0)}
    assert current_table(spark, scratch_dir, "turns").count() == 2 and current_table(spark, scratch_dir, "cases").count() == 3


def test_planned_contract_version_rejects_tables(spark, small_dir, scratch_dir):
    in_use = jobs.case_snapshot_ingest(spark, small_dir, f"{scratch_dir}/a").collect()
    assert {r["status"] for r in in_use} == {"loaded"} and len(in_use) == 11
    planned = jobs.case_snapshot_ingest(spark, small_dir, f"{scratch_dir}/b", version="0.6.0").collect()
    assert "rejected" in {r["status"] for r in planned}


def test_evaluation_release_takes_its_own_tables_only_once(spark, tiny_dir, scratch_dir):
    assert jobs.eval_release_publish(spark, tiny_dir, scratch_dir, "r1").count() == 3
    with pytest.raises(ReleaseRefused, match="exists"):
        jobs.eval_release_publish(spark, tiny_dir, scratch_dir, "r1")
    labels = jobs.eval_labels(spark, tiny_dir)
    with pytest.raises(ReleaseRefused, match="holds"):
        publish_evaluation(spark, {"eval_labels": labels, "customer_profile": labels}, scratch_dir, "r2")
