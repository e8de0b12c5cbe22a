"""Incremental and streaming maintenance of the checked transaction and digital-event tables.

Both tables are maintained by delete-then-insert on their trimmed key, one delivery (one
``_ingested_at``) at a time, each delivery checked on its own against the full-refresh parents. Every run
derives the parents anew, so it knows the customers and products delivered since the last one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.lakes import has_checkpoint_dir
from ledgerlake.operators.checkpoints import shared_folder
from ledgerlake.plans.lake import BankLake
from ledgerlake.streaming import loads as L

TRANSACTIONS, TRANSACTIONS_KEY = "bank_transactions", "transaction_id"
EVENTS, EVENTS_KEY = "app_events", "event_id"


def delivery_check(spark: SparkSession, raw_dir: str, table: str) -> L.CheckFn:
    """The check of one fact table's deliveries against the parents found in ``raw_dir`` now."""
    parents = BankLake(spark, raw_dir.rstrip("/"), materialize_dimensions=has_checkpoint_dir(spark))
    check = {TRANSACTIONS: parents.transactions_check, EVENTS: parents.digital_events_check}[table]
    return lambda raw: check(raw, per_delivery=True)


def _load(spark: SparkSession, raw_dir: str, table: str, key: str, log_dir: str | None) -> DataFrame:
    log_dir = log_dir or f"{shared_folder(spark)}/{table}-{uuid.uuid4().hex}"
    raw, check = BankLake(spark, raw_dir.rstrip("/")).raw(table), delivery_check(spark, raw_dir, table)
    L.incremental_load(spark, raw, check, log_dir)
    return L.target(spark, log_dir, check(raw.limit(0)).schema, key)


def transactions_incremental_load(spark: SparkSession, raw_dir: str, log_dir: str | None = None) -> DataFrame:
    """Load the deliveries that ``log_dir`` does not hold yet and return the maintained table.

    Without ``log_dir`` a new log is filled in shared storage, which is a full refresh.
    """
    return _load(spark, raw_dir, TRANSACTIONS, TRANSACTIONS_KEY, log_dir)


def app_events_incremental_load(spark: SparkSession, raw_dir: str, log_dir: str | None = None) -> DataFrame:
    """As :func:`transactions_incremental_load`, for digital events."""
    return _load(spark, raw_dir, EVENTS, EVENTS_KEY, log_dir)


def _stream(spark: SparkSession, raw_dir: str, table: str, key: str, arrivals_dir: str, log_dir: str, checkpoint_dir: str,
            files_per_batch: int | None) -> DataFrame:
    raw, check = BankLake(spark, raw_dir.rstrip("/")).raw(table), delivery_check(spark, raw_dir, table)
    L.stream_load(spark, arrivals_dir, raw.schema, check, log_dir, checkpoint_dir, files_per_batch)
    return L.target(spark, log_dir, check(raw.limit(0)).schema, key)


def stream_transactions(spark: SparkSession, raw_dir: str, arrivals_dir: str, log_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Process raw transaction files arriving in ``arrivals_dir``; return the maintained target.

    ``raw_dir`` supplies the full-refresh parents (customers, products, rates) and the raw schema.
    """
    return _stream(spark, raw_dir, TRANSACTIONS, TRANSACTIONS_KEY, arrivals_dir, log_dir, checkpoint_dir, files_per_batch)


def stream_app_events(spark: SparkSession, raw_dir: str, arrivals_dir: str, log_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """As :func:`stream_transactions`, for digital events."""
    return _stream(spark, raw_dir, EVENTS, EVENTS_KEY, arrivals_dir, log_dir, checkpoint_dir, files_per_batch)
