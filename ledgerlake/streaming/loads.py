"""Merge-on-read loads of checked facts: an append-only log of checked deliveries plus a key window.

A delivery is all raw rows with one ``_ingested_at``. Each load (a run, incremental or over a stream)
checks whole deliveries and writes them as one partition ``_load=<id>`` of a log table.
Repeating a load overwrites only its own partition, so a retried run leaves the same log, and a
delivery that several loads hold counts as the last of them has it. The target is
:func:`ledgerlake.operators.upsert.apply_deliveries` over the log, which equals applying the deliveries one
by one in ingestion order, whatever the grouping into loads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ledgerlake.operators.sizing import few_keys
from ledgerlake.operators.upsert import apply_deliveries
from ledgerlake.sources.files import exists

LOAD_COLUMN = "_load"
DELIVERY = "_ingested_at"

CheckFn = Callable[[DataFrame], DataFrame]


def write_load(checked: DataFrame, log_dir: str, load_id: str) -> None:
    """Write one load's checked rows as partition ``_load=<load_id>``, replacing only that partition."""
    (
        checked.withColumn(LOAD_COLUMN, F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(LOAD_COLUMN)
        .parquet(log_dir)
    )


def read_log(spark: SparkSession, log_dir: str, schema: StructType) -> DataFrame:
    """All logged rows with their load; none if nothing has been loaded yet."""
    full = StructType([*schema.fields]).add(LOAD_COLUMN, StringType())
    return spark.read.schema(full).parquet(log_dir) if exists(spark, log_dir) else spark.createDataFrame([], full)


def target(spark: SparkSession, log_dir: str, schema: StructType, key: str) -> DataFrame:
    """The maintained table: each delivery as its last load has it, applied in order of ingestion.

    Deliveries are few beside their rows, so they are listed first and the log is not shuffled to find them.
    """
    log = read_log(spark, log_dir, schema)
    last = log.groupBy(DELIVERY).agg(F.max(LOAD_COLUMN).alias(LOAD_COLUMN))
    few = few_keys(last)
    current = log.join(last if few is None else few, [DELIVERY, LOAD_COLUMN], "left_semi")
    return apply_deliveries(current.select(*schema.fieldNames()), key)


def incremental_load(spark: SparkSession, raw: DataFrame, check: CheckFn, log_dir: str) -> None:
    """Check and log the raw rows ingested after the latest logged delivery.

    Only rows above the log's latest ``_ingested_at`` are read, so the raw scan prunes by that
    predicate. A new log folder gives a full refresh. A load that failed is repeated under its old id.
    """
    latest = read_log(spark, log_dir, check(raw.limit(0)).schema).agg(F.max(DELIVERY)).first()[0]
    new = raw if latest is None else raw.where(F.col(DELIVERY) > F.lit(latest))
    if not new.isEmpty():
        write_load(check(new), log_dir, f"after-{latest:%Y%m%dT%H%M%S%f}" if latest else "after-nothing")


def stream_load(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    check: CheckFn,
    log_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every file that has arrived in ``source_dir`` and stop (available-now trigger).

    Rows of one delivery compete with each other, and its files may come in different micro-batches. So a
    micro-batch only notes which deliveries have news. Once all have come in, these are read whole from
    ``source_dir`` and checked, each once however many micro-batches it came in. Files must stay there until
    their delivery is complete.

    Progress lives in ``checkpoint_dir``: a restart resumes after the last committed micro-batch and checks
    the deliveries noted since the last load. A micro-batch replayed after a failure rewrites its own note,
    a load its own ``_load`` partition. No watermark is set, so no row is ever dropped for lateness.
    """
    noted, loaded = f"{checkpoint_dir}/deliveries", f"{checkpoint_dir}/loads"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir).select(DELIVERY)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().coalesce(1).write.mode("overwrite").parquet(f"{noted}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not exists(spark, noted):
        return
    done = spark.read.parquet(loaded).agg(F.max("batch")).first()[0] if exists(spark, loaded) else -1
    news = spark.read.schema(StructType([schema[DELIVERY]]).add("batch", LongType())).parquet(noted).where(F.col("batch") > done)
    first, last, batch = news.agg(F.min(DELIVERY), F.max(DELIVERY), F.max("batch")).first()
    if first is not None:
        arrived = spark.read.schema(schema).parquet(source_dir).where(F.col(DELIVERY).between(F.lit(first), F.lit(last)))
        whole = arrived.join(news.select(DELIVERY).distinct(), DELIVERY, "left_semi").select(*schema.fieldNames())
        write_load(check(whole), log_dir, f"stream-{batch:012d}")
        spark.range(batch, batch + 1, 1, 1).withColumnRenamed("id", "batch").write.mode("append").parquet(loaded)
