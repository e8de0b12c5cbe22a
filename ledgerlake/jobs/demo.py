"""Demonstration links: pick dataset customers for outside requesters and report the picks.

``requesters`` is a DataFrame of (requester_id, country, locale) supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs import marts
from ledgerlake.jobs.lakes import lake
from ledgerlake.plans import canonical
from ledgerlake.plans import demo_links as D


def link_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    lk = lake(spark, raw_dir)
    return D.link_candidates(
        marts.customer_profile(spark, raw_dir),
        marts.customer_products(spark, raw_dir),
        marts.customer_transactions(spark, raw_dir),
        marts.customer_digital_summary(spark, raw_dir),
        canonical.cases_from_sample(lk.raw("sample_cases"), lk.complaints),
    )


def link_assign(spark: SparkSession, raw_dir: str, requesters: DataFrame) -> DataFrame:
    return D.link_assign(requesters, link_candidates(spark, raw_dir))


def link_report(spark: SparkSession, raw_dir: str, requesters: DataFrame) -> DataFrame:
    candidates = link_candidates(spark, raw_dir)
    return D.link_report(D.link_assign(requesters, candidates), requesters, candidates)
