"""Immutable releases of read models, masked tables and marts, with guards, manifest and a latest pointer.

A release lives under ``<root>/releases/<run_id>/<zone>/<table>``; zones are written apart so that
access can be granted per zone. Before anything is written the column inventory of every table is
checked (no direct identifier outside the restricted zone, no answer column anywhere) and the run
id must be new. Tables with a subject (a customer or its pseudonym) are range-partitioned on the
subject plus a tie-breaking column, so a customer's rows sit in few files and a lookup by customer
reads few row groups, while a customer holding a large share of the rows still spreads over several
tasks. The manifest (row counts, quarantine counts, SHA-256 of every written file) follows the
data, and the pointer to the latest release is appended last: readers that follow it never see a
release that is still being written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.gold import CLUSTERING
from ledgerlake.plans.sensitivity import sensitivity
from ledgerlake.sources.files import exists

c = F.col

RESTRICTED = "restricted"
MASKED = "masked"
ANALYTICS = "analytics"

RELEASE_ZONES = {
    RESTRICTED: ("customer_profile", "customer_products", "customer_transactions", "customer_cases",
                 "customer_digital_summary"),
    MASKED: ("masked_customer_profile", "masked_customer_products", "masked_customer_transactions",
             "masked_customer_cases", "masked_customer_digital_summary"),
    ANALYTICS: ("case_facts", "demand_monthly", "contact_reasons_monthly", "campaign_performance_monthly",
                "digital_events_daily", "dq_quarantine", "dq_freshness", "null_profile"),
}

# The reviewer's answers, kept apart from every other release.
EVALUATION_TABLES = ("eval_labels", "eval_replay_order", "eval_timeline")
# Tables that are never published.
NEVER_PUBLISHED = ("pseudonym_map",)
# Tie-breaking columns that split one subject's rows across range partitions.
TIE_BREAK = {
    "customer_products": "product_id",
    "customer_transactions": "transaction_id",
    "customer_cases": "case_id",
}


class ReleaseRefused(Exception):
    """A guard failed or the run id exists; nothing was written."""


class ReleaseUnreadable(Exception):
    """The latest pointer names a release that cannot be read."""


def is_answer_column(name: str) -> bool:
    return name == "labels" or name.startswith("final_")


def guard_problems(tables: dict[tuple[str, str], DataFrame]) -> list[tuple[str, str, str | None, str]]:
    """(zone, table, column, problem) for every column the release must not carry; schemas only.

    Direct identifiers stay in the restricted zone, answers and columns without a sensitivity class out of all.
    """
    problems = []
    for (zone, name), df in tables.items():
        if name in NEVER_PUBLISHED:
            problems.append((zone, name, None, "never_published_table"))
        for col in df.columns:
            found = sensitivity(col)
            if is_answer_column(col):
                problems.append((zone, name, col, "answer_column"))
            elif found is None:
                problems.append((zone, name, col, "unclassified_column"))
            elif zone != RESTRICTED and found.cls == "pii_direct" and col != "customer_pseudo":
                problems.append((zone, name, col, "direct_pii_outside_restricted"))
    return problems


def release_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/releases/{run_id}"


def _clustered(name: str, df: DataFrame) -> DataFrame:
    base = name.removeprefix("masked_")
    if base not in CLUSTERING:
        return df
    subject, newest = CLUSTERING[base]
    if subject not in df.columns:
        subject = "customer_pseudo"
    tie = TIE_BREAK.get(base)
    spread = [c(subject)] + ([c(tie)] if tie else [])
    order = [c(subject)] + ([c(newest).desc()] if newest else []) + ([c(tie)] if tie else [])
    return df.repartitionByRange(*spread).sortWithinPartitions(*order)


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length, sha256) of every Parquet file under ``folder``, hashed on the executors."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(folder))
    return files.select(c("path"), c("length"), F.sha2(c("content"), 256).alias("sha256"))


def publish(
    spark: SparkSession,
    tables: dict[tuple[str, str], DataFrame],
    root: str,
    run_id: str,
    quarantine_counts: DataFrame | None = None,
) -> DataFrame:
    """Write one release and return its manifest (zone, table_name, rows).

    Raises :class:`ReleaseRefused`, before writing anything, when a guard fails or ``run_id`` exists.
    """
    problems = guard_problems(tables)
    if problems:
        raise ReleaseRefused(f"release guards failed: {problems[:20]}")
    return write_release(spark, tables, root, run_id, quarantine_counts)


def publish_evaluation(spark: SparkSession, tables: dict[str, DataFrame], root: str, run_id: str) -> DataFrame:
    """Write the evaluation's answers as a release of their own, where no consumer of ``root`` reads.

    Refused unless exactly the evaluation tables are given, so that nothing else lands among the answers.
    """
    if set(tables) != set(EVALUATION_TABLES):
        raise ReleaseRefused(f"an evaluation release holds {EVALUATION_TABLES}, not {tuple(tables)}")
    return write_release(spark, {("evaluation", name): df for name, df in tables.items()}, f"{root.rstrip('/')}/evaluation", run_id)


def write_release(spark: SparkSession, tables: dict[tuple[str, str], DataFrame], root: str, run_id: str,
                  quarantine_counts: DataFrame | None = None) -> DataFrame:
    """Write tables, manifest and pointer of a release that does not exist yet."""
    target = release_dir(root, run_id)
    if exists(spark, target):
        raise ReleaseRefused(f"release {run_id} already exists")
    counts = []
    for (zone, name), df in tables.items():
        path = f"{target}/{zone}/{name}"
        _clustered(name, df).write.mode("error").option("compression", "zstd").parquet(path)
        counts.append((zone, name, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(counts, "zone string, table_name string, rows bigint")
    manifest.coalesce(1).write.mode("error").parquet(f"{target}/_manifest/tables")
    digests = file_digests(spark, target).select(
        F.regexp_extract("path", r"/releases/[^/]+/([^/]+)/", 1).alias("zone"),
        F.regexp_extract("path", r"/releases/[^/]+/[^/]+/([^/]+)/", 1).alias("table_name"),
        "path", "length", "sha256")
    digests.write.mode("error").parquet(f"{target}/_manifest/files")
    if quarantine_counts is not None:
        quarantine_counts.coalesce(1).write.mode("error").parquet(f"{target}/_manifest/quarantine")
    published = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    pointer = spark.createDataFrame([(run_id, published)], "run_id string, published_at timestamp_ntz")
    pointer.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_latest")
    return spark.read.parquet(f"{target}/_manifest/tables")


def latest_run_id(spark: SparkSession, root: str) -> str:
    """The run id of the most recent pointer entry."""
    pointer = f"{root.rstrip('/')}/_latest"
    if not exists(spark, pointer):
        raise ReleaseUnreadable(f"no release pointer under {root}")
    row = spark.read.parquet(pointer).orderBy(c("published_at").desc(), c("run_id").desc()).first()
    if row is None:
        raise ReleaseUnreadable(f"empty release pointer under {root}")
    return row["run_id"]


def read_release_table(spark: SparkSession, root: str, run_id: str, zone: str, name: str) -> DataFrame:
    path = f"{release_dir(root, run_id)}/{zone}/{name}"
    if not exists(spark, path):
        raise ReleaseUnreadable(f"release {run_id} has no readable {zone}/{name}")
    try:
        return spark.read.parquet(path)
    except Exception as err:
        raise ReleaseUnreadable(f"release {run_id} cannot be read: {err}") from err


LOOKUP_COLUMNS = ("transaction_id", "customer_id", "product_id", "transaction_ts", "amount", "currency",
                  "amount_usd", "amount_usd_source", "transaction_status")
# Subject lists up to this size are filtered with IN (pushed into the scan); longer ones by a semi join.
MAX_IN_LIST = 1_000


def subject_read(spark: SparkSession, root: str, name: str, subjects: list[str] | DataFrame,
                 zone: str | None = None) -> DataFrame:
    """Rows of the given subjects from one table of the latest release, with its run id.

    ``subjects`` is a short list of ids (an IN filter that reaches the Parquet scan, where the
    clustered layout lets row-group statistics skip other subjects) or a DataFrame of ids in
    its first column (a left semi join). Rows come ordered by subject, newest first, then by the
    table's tie-break column.
    """
    base = name.removeprefix("masked_")
    if base not in CLUSTERING:
        raise ValueError(f"{name} has no subject")
    zone = zone or (MASKED if name.startswith("masked_") else RESTRICTED)
    run_id = latest_run_id(spark, root)
    df = read_release_table(spark, root, run_id, zone, name)
    subject, newest = CLUSTERING[base]
    if subject not in df.columns:
        subject = "customer_pseudo"
    if isinstance(subjects, DataFrame):
        ids = subjects.select(subjects.columns[0]).withColumnRenamed(subjects.columns[0], subject)
        picked = df.join(ids, subject, "left_semi")
    elif len(subjects) <= MAX_IN_LIST:
        picked = df.where(c(subject).isin(*subjects))
    else:
        picked = df.join(spark.createDataFrame([(x,) for x in subjects], f"{subject} string"), subject, "left_semi")
    tie = TIE_BREAK.get(base)
    order = [c(subject)] + ([c(newest).desc()] if newest else []) + ([c(tie)] if tie else [])
    return picked.select(F.lit(run_id).alias("run_id"), *df.columns).orderBy(*order)


def customer_lookup(spark: SparkSession, root: str, customer_ids: list[str]) -> DataFrame:
    """Restricted transactions of the given customers from the latest release, newest first per customer."""
    return subject_read(spark, root, "customer_transactions", customer_ids).select("run_id", *LOOKUP_COLUMNS)
