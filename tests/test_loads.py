"""Incremental and streaming loads keep the same table, however the deliveries come in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import loads as jobs
from ledgerlake.sources.bronze import read_raw
from ledgerlake.streaming import loads as L


def same_rows(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def keyed_check(raw):
    """A check that, like the real ones, lets the rows of one delivery compete: the row with the largest value is valid."""
    best = raw.groupBy("_ingested_at", "id").agg(F.max("value").alias("best"))
    return raw.join(best, ["_ingested_at", "id"]).select("id", "value", "_ingested_at", (F.col("value") == F.col("best")).alias("valid"))


SCHEMA = "id string, value int, _ingested_at timestamp_ntz"


def delivered(spark, day, *rows):
    return spark.createDataFrame([(key, value) for key, value in rows], "id string, value int").withColumn(
        "_ingested_at", F.lit(f"2026-01-{day:02d} 06:00:00").cast("timestamp_ntz"))


def test_a_load_reads_only_new_deliveries_and_corrections_replace(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    read = []

    def check(raw):
        read.append(raw)
        return keyed_check(raw)

    first = delivered(spark, 1, ("a", 1), ("a", 2), ("b", 5))
    L.incremental_load(spark, first, check, log)
    both = first.union(delivered(spark, 2, ("a", 0)))
    L.incremental_load(spark, both, check, log)
    assert read[-1].count() == 1
    L.incremental_load(spark, both, check, log)
    got = L.target(spark, log, keyed_check(both).schema, "id").collect()
    assert sorted((r["id"], r["value"], r["valid"]) for r in got) == [("a", 0, True), ("b", 5, True)]


def test_a_delivery_split_over_micro_batches_is_checked_whole(spark, scratch_dir):
    arrivals, log, progress = (f"{scratch_dir}/{name}" for name in ("arrivals", "log", "progress"))
    schema = spark.createDataFrame([], SCHEMA).schema
    parts = [delivered(spark, 2, ("a", 1)), delivered(spark, 1, ("a", 9), ("b", 1)), delivered(spark, 2, ("a", 3), ("c", 1)), delivered(spark, 1, ("b", 2))]
    for part in parts:  # one file and, after a restart each time, one micro-batch per part
        part.coalesce(1).write.mode("append").parquet(arrivals)
        L.stream_load(spark, arrivals, schema, keyed_check, log, progress, 1)
    got = L.target(spark, log, keyed_check(parts[0]).schema, "id").collect()
    assert sorted((r["id"], r["value"], r["valid"]) for r in got) == [("a", 1, False), ("a", 3, True), ("b", 1, False), ("b", 2, True), ("c", 1, True)]


def test_a_delivery_in_many_micro_batches_is_checked_once(spark, scratch_dir):
    arrivals, log, progress = (f"{scratch_dir}/{name}" for name in ("arrivals", "log", "progress"))
    for value in range(4):
        delivered(spark, 1, ("a", value)).coalesce(1).write.mode("append").parquet(arrivals)
    checked = []

    def check(raw):
        checked.append(raw.count())
        return keyed_check(raw)

    L.stream_load(spark, arrivals, spark.createDataFrame([], SCHEMA).schema, check, log, progress, 1)
    L.stream_load(spark, arrivals, spark.createDataFrame([], SCHEMA).schema, check, log, progress, 1)
    assert checked == [4]


def test_an_empty_table_gives_an_empty_target(spark, scratch_dir):
    nothing = spark.createDataFrame([], SCHEMA)
    L.incremental_load(spark, nothing, keyed_check, f"{scratch_dir}/log")
    assert L.target(spark, f"{scratch_dir}/log", keyed_check(nothing).schema, "id").isEmpty()


@pytest.mark.parametrize("table,stream,incremental", [
    ("bank_transactions", jobs.stream_transactions, jobs.transactions_incremental_load),
    ("app_events", jobs.stream_app_events, jobs.app_events_incremental_load),
])
def test_scattered_arrivals_equal_the_incremental_load(spark, tiny_dir, scratch_dir, table, stream, incremental):
    read_raw(spark, tiny_dir, table, ("latitude", "longitude") if table == "bank_transactions" else ()).repartition(5).write.parquet(f"{scratch_dir}/arrivals")
    streamed = stream(spark, tiny_dir, f"{scratch_dir}/arrivals", f"{scratch_dir}/log", f"{scratch_dir}/progress", 2)
    loaded = incremental(spark, tiny_dir, f"{scratch_dir}/loaded")
    assert loaded.count() > 0 and same_rows(streamed, loaded)
    assert same_rows(incremental(spark, tiny_dir, f"{scratch_dir}/loaded"), loaded)
