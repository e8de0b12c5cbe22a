"""Conversion of amounts to US dollars with provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.sizing import broadcast_if_bounded

# Rates per (day, currency) broadcast to the facts; a century of days for dozens of currencies.
MAX_BROADCAST_RATES = 2_000_000


def usd_rates(rates: DataFrame) -> DataFrame:
    """One rate to USD per (day, source currency): the most recently ingested row wins.

    The table has at most one row per calendar day and currency, so its size follows the calendar,
    not the data volume; the join still checks it against ``MAX_BROADCAST_RATES`` before
    broadcasting it.
    """
    w = Window.partitionBy("rate_date", "source_currency").orderBy(
        F.col("_ingested_at").desc(), F.col("_source_file").desc(), F.col("exchange_rate").desc()
    )
    return (
        rates.where(F.col("target_currency") == "USD")
        .select("rate_date", "source_currency", "exchange_rate", "_ingested_at", "_source_file")
        .withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select(F.col("rate_date").alias("_fx_date"), F.col("source_currency").alias("_fx_cur"), F.col("exchange_rate").alias("_fx_rate"))
    )


def fx_normalize(
    df: DataFrame,
    rates: DataFrame,
    amount: str = "amount",
    currency: str = "currency",
    reported: str = "amount_usd_reported",
    day: str = "event_date",
) -> DataFrame:
    """Add ``amount_usd`` and ``amount_usd_source``.

    reported: the reported value parsed; derived_identity: the amount of a USD row; derived_fx: the
    amount times the same-day rate, rounded to cents; unavailable: no value. There is no fallback to
    an earlier day's rate.
    """
    fx = broadcast_if_bounded(usd_rates(rates), MAX_BROADCAST_RATES)
    joined = df.join(fx, (F.col(day) == F.col("_fx_date")) & (F.col(currency) == F.col("_fx_cur")), "left")
    converted = F.round(F.col(amount) * F.col("_fx_rate"), 2).cast("decimal(15,2)")
    usd = (
        F.when(F.col(reported).isNotNull(), F.col(reported))
        .when(F.col(currency) == "USD", F.col(amount))
        .when(F.col("_fx_rate").isNotNull(), converted)
        .cast("decimal(15,2)")
    )
    source = (
        F.when(F.col(reported).isNotNull(), "reported")
        .when(F.col(currency) == "USD", "derived_identity")
        .when(F.col("_fx_rate").isNotNull(), "derived_fx")
        .otherwise("unavailable")
    )
    return joined.withColumn("amount_usd", usd).withColumn("amount_usd_source", source).drop("_fx_date", "_fx_cur", "_fx_rate")
