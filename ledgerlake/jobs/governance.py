"""Governance jobs over the column inventory of the silver, canonical and release tables.

Only schemas are read. The masked and analytical plans need a pseudonym key to be built; since no
row is computed here, a throwaway key generated in this process stands in for it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs import cases, release
from ledgerlake.jobs.lakes import lake, schemas_only
from ledgerlake.plans import governance as G
from ledgerlake.plans import privacy as P
from ledgerlake.plans.build import BUILD_ORDER
from ledgerlake.plans.policy import null_policy

SILVER = "silver"
CANONICAL = "canonical"


def inventory_tables(spark: SparkSession, raw_dir: str) -> dict[tuple[str, str], DataFrame]:
    with schemas_only(spark, raw_dir) as lk:
        tables = {(SILVER, name): getattr(lk, attr) for name, attr in BUILD_ORDER}
        tables[(CANONICAL, "canonical_cases")] = cases.canonical_cases(spark, raw_dir)
        tables[(CANONICAL, "canonical_case_closes")] = cases.canonical_case_closes(spark, raw_dir)
        tables[(CANONICAL, "canonical_routing_steps")] = cases.canonical_routing_steps(spark, raw_dir)
        tables.update(release.release_tables(spark, raw_dir, secrets.token_hex(16)))
    return tables


def classify_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.classify_columns(spark, inventory_tables(spark, raw_dir))


def check_classification_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.classification_coverage(classify_columns(spark, raw_dir), (SILVER, CANONICAL, "restricted"))


def data_dictionary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.data_dictionary(spark, inventory_tables(spark, raw_dir), null_policy(lake(spark, raw_dir).silver_tables()), lake(spark, raw_dir).cal.cutoff)


def release_guards(spark: SparkSession, raw_dir: str) -> DataFrame:
    with schemas_only(spark, raw_dir):
        return G.release_guards(spark, release.release_tables(spark, raw_dir, secrets.token_hex(16)))
