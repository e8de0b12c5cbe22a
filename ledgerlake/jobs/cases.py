"""Canonical case jobs: complaint and interaction cases, their closes and routing steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.lakes import lake
from ledgerlake.plans import canonical as K
from ledgerlake.plans import gold as G


def cases_from_complaints(spark: SparkSession, raw_dir: str) -> DataFrame:
    return K.cases_from_complaints(lake(spark, raw_dir).complaints)


def cases_from_interactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return K.cases_from_interactions(lk.interactions, lk.call_transcripts)


def canonical_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return K.canonical_cases(cases_from_complaints(spark, raw_dir), cases_from_interactions(spark, raw_dir))


def canonical_case_closes(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return K.case_closes(lk.complaints, lk.interactions, lk.surveys)


def canonical_routing_steps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return K.routing_steps(lake(spark, raw_dir).interactions)


def customer_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return G.customer_cases(canonical_cases(spark, raw_dir), lk.complaints, canonical_case_closes(spark, raw_dir))
