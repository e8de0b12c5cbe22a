"""Loading a typed snapshot table by table, if its content is new and meets its contract.

The contract is data: one row per field of an entity, with whether it is required and which values it may
have. The manifest only grows; a table's latest load is the last of its rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.contracts import EntitySpec, validate
from ledgerlake.sources.files import exists

c = F.col
STATUS = "table_name string, status string, rows bigint, violations bigint, content_hash string, path string, loaded_at timestamp_ntz"


def entity_specs(specs: DataFrame, version: str) -> dict[str, EntitySpec]:
    """The specs of one contract version by entity; a few rows per entity, read into the plan."""
    rows = specs.where(c("version") == version).select("entity", "field", "required", "domain").distinct().orderBy("entity", "field").collect()
    return {entity: EntitySpec(entity, tuple(r["field"] for r in rows if r["entity"] == entity and r["required"]),
                               {r["field"]: tuple(r["domain"]) for r in rows if r["entity"] == entity and r["domain"] is not None})
            for entity in {r["entity"] for r in rows}}


def content_hash(df: DataFrame) -> tuple[int, str]:
    """Row count and a hash of all rows in any order, lineage columns aside."""
    row = F.sha2(F.to_json(F.struct(*[name for name in df.columns if not name.startswith("_")]), {"ignoreNullFields": "false"}), 256)
    parts = [F.sum(F.conv(F.substring(row, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")).cast("string") for i in range(4)]
    found = df.agg(F.count("*").alias("n"), F.sha2(F.concat_ws("-", F.count("*"), *parts), 256).alias("hash")).first()
    return found["n"], found["hash"]


def loads(spark: SparkSession, target: str) -> DataFrame:
    """The manifest: one row per table and load."""
    path = f"{target.rstrip('/')}/_manifest"
    return spark.read.parquet(path) if exists(spark, path) else spark.createDataFrame([], STATUS)


def ingest_snapshot(spark: SparkSession, tables: dict[str, DataFrame], specs: dict[str, EntitySpec], target: str, force: bool = False) -> DataFrame:
    """Load each table whose content changed since its last load; returns one status row per table.

    ``loaded``: written to a folder of its own and entered in the manifest. ``unchanged``: the last load has the
    same rows, and nothing is written unless ``force`` is set. ``rejected``: the table breaks its spec in
    ``violations`` rows or columns, and its last load stays current. A load that fails halfway leaves no
    manifest row, so the next run repeats it.
    """
    last = {r["table_name"]: r["content_hash"] for r in loads(spark, target).groupBy("table_name").agg(
        F.max_by("content_hash", "loaded_at").alias("content_hash")).collect()}
    done = []
    for name, df in tables.items():
        rows, digest = content_hash(df)
        if last.get(name) == digest and not force:
            done.append((name, "unchanged", rows, 0, digest, None, None))
            continue
        broken = validate(df, specs[name]).agg(F.sum(F.coalesce("n", F.lit(1)))).first()[0] if name in specs else None
        if broken:
            done.append((name, "rejected", rows, broken, digest, None, None))
            continue
        path = f"{target.rstrip('/')}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        done.append((name, "loaded", rows, 0, digest, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
        spark.createDataFrame(done[-1:], STATUS).coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/_manifest")
    return spark.createDataFrame(done, STATUS)


def current_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The rows of a table's latest load."""
    return spark.read.parquet(loads(spark, target).where(c("table_name") == name).agg(F.max_by("path", "loaded_at")).first()[0])
