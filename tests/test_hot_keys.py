"""A key that many rows share is dealt to several tasks once parents are too many to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.links import with_member


@pytest.fixture()
def large_parents(spark):
    """Settings under which small test rows behave like large ones: nothing is broadcast, partitions count as skewed early."""
    given = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for name, value in given.items():
        spark.conf.set(name, value)
    yield
    for name in given:
        spark.conf.unset(name)


@pytest.mark.parametrize("hot", ["'k1'", "cast(null as string)"])
def test_a_dominant_child_key_is_split(spark, large_parents, hot):
    children = spark.range(0, 200_000, 1, 8).select(F.expr(f"if(id % 3 > 0, {hot}, concat('k', id % 5000))").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    parents = spark.range(0, 10_000).select(F.concat(F.lit("k"), F.col("id") % 2500).alias("key"))
    flagged = with_member(children, "key", parents, "key", "known")
    rows = flagged.groupBy("known").agg(F.count("*").alias("n"), F.max("text").alias("text"))
    got = {r["known"]: r["n"] for r in rows.collect()}
    want = children.where("cast(substring(key, 2) as int) < 2500").count()
    assert got == {True: want, False: 200_000 - want}
    assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
