"""Splitting a checked table into its valid and quarantined halves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REASON = "quarantine_reason"


def valid(checked: DataFrame) -> DataFrame:
    """Rows without a quarantine reason, without the reason column."""
    return checked.where(F.col(REASON).isNull()).drop(REASON)


def quarantined(checked: DataFrame) -> DataFrame:
    """Rows with a quarantine reason, keeping it."""
    return checked.where(F.col(REASON).isNotNull())
