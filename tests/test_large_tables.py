"""Large tables stay where they are while repeated keys and missing parents are looked up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import sizing
from ledgerlake.operators.links import with_parent
from ledgerlake.operators.upsert import apply_deliveries
from ledgerlake.plans import silver
from ledgerlake.streaming import loads


@pytest.fixture()
def no_automatic_broadcast(spark):
    """Settings under which small test tables are joined like large ones."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def sends(spark):
    rows = [("S1", "C1", "P1", 1), ("S1", "C1", "P1", 2), ("S2", "C9", "P1", 1), ("S3", None, None, 1), (None, "C1", "P9", 1), (None, "C1", "P1", 1)]
    columns = ("send_date", "process_date", "send_channel", "template_used", "subject", "send_status", "was_delivered", "was_opened", "open_date",
               "was_clicked", "click_date", "click_count", "had_conversion", "conversion_date", "conversion_value", "open_device", "open_country",
               "failure_reason", "send_cost")
    raw = spark.createDataFrame(rows, "send_id string, customer_id string, campaign_id string, day int")
    day = F.make_timestamp_ntz(F.lit(2026), F.lit(1), F.col("day"), F.lit(6), F.lit(0), F.lit(0))
    return raw.select("send_id", "customer_id", "campaign_id", *[F.lit("2026-01-01").alias(name) for name in columns],
                      F.lit("b").alias("_batch_id"), F.lit("f").alias("_source_file"), day.alias("_ingested_at"))


@pytest.mark.parametrize("most", [0, 100])
def test_checks_give_the_same_reasons_with_few_and_many_odd_keys(spark, monkeypatch, most):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", most)
    customers, campaigns = spark.createDataFrame([("C1",)], "customer_id string"), spark.createDataFrame([("P1",)], "campaign_id string")
    got = silver.check_campaign_sends(sends(spark), customers, campaigns).select("send_id", F.day("_ingested_at"), "quarantine_reason").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("S1", 1, "duplicate_send_id"), ("S1", 2, None), ("S2", 1, "orphan_customer"), ("S3", 1, None),
        (None, 1, "null_primary_key"), (None, 1, "null_primary_key")], key=str)


def test_rows_with_a_parent_are_not_shuffled(spark, no_automatic_broadcast):
    children = spark.range(1000).select(F.concat(F.lit("k"), F.col("id") % 50).alias("key"), "id")
    flagged = with_parent(children, children, "key", children.where("id < 40").select("key"), "known")
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert flagged.where("known").count() == 800


@pytest.mark.parametrize("most", [0, 100])
def test_the_latest_delivery_of_a_key_replaces_all_its_rows(spark, monkeypatch, most):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", most)
    rows = spark.createDataFrame([("a", 1, "old"), ("a", 2, "x"), ("a", 2, "y"), ("b", 1, "z"), (None, 1, "n"), (None, 2, "n")], "id string, day int, text string")
    got = apply_deliveries(rows, "id", "day").collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", 2, "x"), ("a", 2, "y"), ("b", 1, "z"), (None, 1, "n"), (None, 2, "n")], key=str)


def test_the_log_is_not_shuffled_to_find_the_last_load_of_a_delivery(spark, scratch_dir, no_automatic_broadcast):
    day = F.lit("2026-01-01 06:00:00").cast("timestamp_ntz")
    for load, ids in (("1", 40), ("2", 60)):
        loads.write_load(spark.range(ids).select(F.concat(F.lit("k"), "id").alias("id"), day.alias("_ingested_at")), f"{scratch_dir}/log", load)
    schema = spark.createDataFrame([], "id string, _ingested_at timestamp_ntz").schema
    table = loads.target(spark, f"{scratch_dir}/log", schema, "id")
    assert "hashpartitioning(_ingested_at" not in table._jdf.queryExecution().executedPlan().toString()
    assert table.count() == 60
