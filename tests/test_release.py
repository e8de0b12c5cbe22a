"""Build, gate and release over the smallest tables: guards, refusal of a known run id, lookup by pointer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import marts, release
from ledgerlake.plans import release as R
from ledgerlake.plans.gate import ERROR, WARN, Assertion, GateFailed, quality_gate

# made up for the test; a real run passes its own key
SECRET = "made-up-test-key"


def test_guards_flag_identifiers_outside_restricted_and_answer_columns(spark):
    df = spark.createDataFrame([("x", 1, 2)], "customer_id string, final_outcome int, labels int")
    problems = R.guard_problems({("masked", "t"): df, ("restricted", "u"): df.select("customer_id")})
    kinds = sorted((z, t, col, p) for z, t, col, p in problems)
    assert kinds == [
        ("masked", "t", "customer_id", "direct_pii_outside_restricted"),
        ("masked", "t", "final_outcome", "answer_column"),
        ("masked", "t", "labels", "answer_column"),
    ]


def test_publish_refuses_guard_failure_and_existing_run(spark, scratch_dir):
    bad = {("analytics", "t"): spark.createDataFrame([("x",)], "email string")}
    with pytest.raises(R.ReleaseRefused):
        R.publish(spark, bad, scratch_dir, "r1")
    assert not R.exists(spark, R.release_dir(scratch_dir, "r1"))
    ok = {("analytics", "t"): spark.createDataFrame([("x",), ("y",)], "channel string")}
    manifest = R.publish(spark, ok, scratch_dir, "r1")
    assert [tuple(r) for r in manifest.collect()] == [("analytics", "t", 2)]
    with pytest.raises(R.ReleaseRefused):
        R.publish(spark, ok, scratch_dir, "r1")
    files = spark.read.parquet(f"{R.release_dir(scratch_dir, 'r1')}/_manifest/files").collect()
    assert files and all(len(r["sha256"]) == 64 for r in files)


def test_latest_pointer_follows_the_last_publish(spark, scratch_dir):
    t = {("analytics", "t"): spark.createDataFrame([("x",)], "channel string")}
    R.publish(spark, t, scratch_dir, "first")
    R.publish(spark, t, scratch_dir, "second")
    assert R.latest_run_id(spark, scratch_dir) == "second"
    with pytest.raises(R.ReleaseUnreadable):
        R.latest_run_id(spark, f"{scratch_dir}/nothing-here")


def test_full_release_counts_and_lookup(spark, tiny_dir, scratch_dir):
    manifest = {(r["zone"], r["table_name"]): r["rows"] for r in
                release.gold_release_publish(spark, tiny_dir, scratch_dir, "run-a", SECRET).collect()}
    assert set(manifest) == {(z, n) for z, names in R.RELEASE_ZONES.items() for n in names}
    assert manifest[("restricted", "customer_transactions")] == marts.customer_transactions(spark, tiny_dir).count()
    assert manifest[("masked", "masked_customer_profile")] == manifest[("restricted", "customer_profile")]
    ids = ["CU00000000001", "CU00000000002", "CU00000000003"]
    got = release.customer_lookup(spark, scratch_dir, ids)
    direct = marts.customer_transactions(spark, tiny_dir).where(F.col("customer_id").isin(*ids))
    cols = [n for n in got.columns if n != "run_id"]
    assert got.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(got.select(*cols)).count() == 0
    rows = got.collect()
    assert all(r["run_id"] == "run-a" for r in rows)
    keys = [(r["customer_id"], -r["transaction_ts"].timestamp(), r["transaction_id"]) for r in rows]
    assert keys == sorted(keys)
    with pytest.raises(R.ReleaseRefused):
        release.gold_release_publish(spark, tiny_dir, scratch_dir, "run-a", SECRET)


def test_gate_verdict_and_stop(spark):
    ok = spark.createDataFrame([(0,)], "n bigint")
    bad = spark.createDataFrame([(1,), (2,)], "n bigint")
    checks = [Assertion("a", ERROR, ok, F.col("n") > 0), Assertion("w", WARN, bad)]
    rows = {r["check_name"]: r for r in quality_gate(spark, checks).collect()}
    assert rows["a"]["violations"] == 0 and rows["w"]["violations"] == 2 and rows["a"]["passed"]
    checks.append(Assertion("e", ERROR, bad, F.col("n") > 1))
    rows = {r["check_name"]: r for r in quality_gate(spark, checks).collect()}
    assert rows["e"]["violations"] == 1 and not rows["e"]["passed"]
    with pytest.raises(GateFailed):
        quality_gate(spark, checks, stop_on_error=True)


def test_subject_read_by_list_or_frame_returns_only_those_subjects(spark, scratch_dir):
    rows = [("c1", "p1", "2026-01-01"), ("c1", "p2", "2026-02-01"), ("c2", "p3", "2026-01-05"), ("c3", "p4", None)]
    products = spark.createDataFrame(rows, "customer_id string, product_id string, opening_date string")
    R.publish(spark, {("restricted", "customer_products"): products.withColumn("opening_date", F.to_date("opening_date"))},
              scratch_dir, "r1")
    by_list = R.subject_read(spark, scratch_dir, "customer_products", ["c1", "c3"]).collect()
    assert [(r["customer_id"], r["product_id"]) for r in by_list] == [("c1", "p2"), ("c1", "p1"), ("c3", "p4")]
    assert {r["run_id"] for r in by_list} == {"r1"}
    ids = spark.createDataFrame([("c2",), ("zz",)], "id string")
    by_frame = R.subject_read(spark, scratch_dir, "customer_products", ids).collect()
    assert [r["product_id"] for r in by_frame] == ["p3"]
