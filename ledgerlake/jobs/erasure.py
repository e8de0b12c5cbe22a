"""Erasing customers from the raw tables, the case sample and the reviewer's notes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.lakes import lake
from ledgerlake.operators.checkpoints import settle, shared_folder
from ledgerlake.plans import erasure as E
from ledgerlake.sources.bronze import raw_path, read_raw

TABLES = (*E.CUSTOMER_TABLES, "sample_cases", *E.RECORD_TABLES)


class ErasureIncomplete(RuntimeError):
    """A rewritten table still names an erased customer, so it must not replace the old one."""


def closed_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers who have left the bank."""
    return lake(spark, raw_dir).customers.where("customer_status = 'Closed'").select("customer_id")


def customer_erasure(spark: SparkSession, raw_dir: str, customer_ids: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Write all tables that tell about customers anew, without the given ones; returns the row counts per table.

    ``customer_ids`` has a column ``customer_id`` and is by default everyone who closed their account. The
    tables go to ``target`` under their own names, by default a new folder in shared storage; the old ones are
    not touched, so a run that stops halfway is repeated with a new folder. Each rewritten table is searched for
    the erased ids before the counts are returned.
    """
    target = target or f"{shared_folder(spark)}/erasure-{uuid.uuid4().hex}"
    wanted = customer_ids if customer_ids is not None else closed_customers(spark, raw_dir)
    listed = settle(E.id_list(wanted, "customer_id").distinct())
    before = {name: read_raw(spark, raw_dir, name) for name in TABLES}
    for name, kept in E.erase(before, listed).items():
        kept.write.option("compression", "zstd").parquet(raw_path(target, name))
    after = {name: read_raw(spark, target, name) for name in TABLES}

    remaining = [name for name in E.CUSTOMER_TABLES if not E.named_rows(after[name], listed).isEmpty()]
    if remaining:
        raise ErasureIncomplete(f"erased customers remain in {', '.join(remaining)}")
    counts = None
    for name in TABLES:
        n = before[name].agg(F.count("*").alias("rows_before")).crossJoin(after[name].agg(F.count("*").alias("rows_kept")))
        row = n.select(F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"), "rows_kept")
        counts = row if counts is None else counts.unionByName(row)
    return counts
