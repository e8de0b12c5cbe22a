"""Session roll-up and identity backfill for digital events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digital_sessions(events: DataFrame) -> DataFrame:
    """One row per session id (NULL is one group of its own) with counts, span and its single customer.

    A plain grouped aggregate: partial aggregation runs map-side, so a very busy session or the
    anonymous NULL group is combined before the shuffle.
    """
    return events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("customer_id").alias("n_distinct_customers"),
        F.count_if(F.col("customer_id").isNull()).alias("n_events_without_customer"),
        F.max("customer_id").alias("_any_customer"),
        F.min("event_ts").alias("first_event_at"),
        F.max("event_ts").alias("last_event_at"),
    ).select(
        "session_id",
        "n_events",
        "n_distinct_customers",
        "n_events_without_customer",
        F.when(F.col("n_distinct_customers") == 1, F.col("_any_customer")).alias("session_customer_id"),
        "first_event_at",
        "last_event_at",
    )


def identity_backfill(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``customer_id_resolved`` and ``customer_id_source`` from the event's session.

    Only sessions with exactly one customer can fill a gap, so only those are joined. A NULL
    session id never matches.
    """
    known = sessions.where(F.col("session_customer_id").isNotNull() & F.col("session_id").isNotNull()).select(
        F.col("session_id").alias("_sid"), F.col("session_customer_id").alias("_scid")
    )
    joined = events.join(known, F.col("session_id") == F.col("_sid"), "left")
    return (
        joined.withColumn("customer_id_resolved", F.coalesce(F.col("customer_id"), F.col("_scid")))
        .withColumn(
            "customer_id_source",
            F.when(F.col("customer_id").isNotNull(), "reported")
            .when(F.col("_scid").isNotNull(), "derived_from_session")
            .otherwise("anonymous"),
        )
        .drop("_sid", "_scid")
    )
