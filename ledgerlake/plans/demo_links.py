"""Linking outside requesters to demonstration customers.

``link_candidates`` profiles every active customer; ``link_assign`` serves requesters in ascending
id, each taking the unused eligible candidate that minimises (tier, country mismatch, SHA-256 of
'requester|customer'). All requesters claim at once: a candidate stays with the lowest id that claims
it, and whoever loses it claims again. As every candidate prefers lower ids, this ends in the same
links as serving one requester after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.checkpoints import settle
from ledgerlake.operators.sizing import MAX_BROADCAST_KEYS, broadcast_if_bounded

c = F.col

CORE_TYPES = ("credit_card", "debit_card", "checking_account", "savings_account")
MIN_TRANSACTIONS = 20
LEAST_PARTS, PART_ROWS = 32, 1000  # parts of the candidates that are searched side by side, and about how many each holds


def link_candidates(profile: DataFrame, products: DataFrame, transactions: DataFrame, digital: DataFrame,
                    sample_cases: DataFrame | None = None) -> DataFrame:
    """One row per active customer with its core products, transactions, sample cases and recent sessions.

    Each fact is counted per customer before the joins, so every join is one-to-one on customer id.
    """
    active = profile.where(c("customer_status") == "Active").select("customer_id", "country_iso2")
    core = products.where((c("product_status") == "Active") & c("product_type").isin(*CORE_TYPES)).groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("active_core_products"))
    tx = transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
    ds = digital.select("customer_id", c("sessions_90d").alias("digital_sessions_90d"))
    out = active.join(core, "customer_id", "left").join(tx, "customer_id", "left").join(ds, "customer_id", "left")
    if sample_cases is not None:
        sc = sample_cases.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("e0_cases"), F.count_if(c("language") == "pt").alias("e0_pt_cases"))
        out = out.join(sc, "customer_id", "left")
    else:
        out = out.withColumn("e0_cases", F.lit(None).cast("bigint")).withColumn("e0_pt_cases", F.lit(None).cast("bigint"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "customer_id", "country_iso2",
        F.coalesce("active_core_products", zero).alias("active_core_products"),
        F.coalesce("transactions", zero).alias("transactions"),
        F.coalesce("e0_cases", zero).alias("e0_cases"),
        F.coalesce("e0_pt_cases", zero).alias("e0_pt_cases"),
        F.coalesce(c("digital_sessions_90d").cast("bigint"), zero).alias("digital_sessions_90d"),
    )


class UnservedRequester(Exception):
    """Raised when a requester has no eligible candidate left; nothing is returned."""


def _pools(candidates: DataFrame) -> DataFrame:
    """Eligible candidates by what they can serve: ``pt`` (Portuguese sample cases), ``case`` (any) or ``none``."""
    eligible = candidates.where((c("active_core_products") >= 1) & (c("transactions") >= MIN_TRANSACTIONS))
    pools = F.array_compact(F.array(F.when(c("e0_pt_cases") > 0, "pt"), F.when(c("e0_cases") > 0, "case").otherwise("none")))
    return eligible.select("customer_id", "country_iso2", F.explode(pools).alias("pool"))


def _offers(searching: DataFrame, pools: DataFrame, parts: int) -> DataFrame:
    """The best free candidate of each part of a pool for each requester that searches there.

    Every pair has to be hashed, but a part's candidates come as one array, so no row is made per pair.
    """
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts)).alias("part")
    members = pools.select("*", part).repartition(parts, "part").groupBy("pool", "country_iso2", "part").agg(
        F.collect_list(F.struct("customer_id", "holder")).alias("members"))

    def offer(member: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", "requester_id", member["customer_id"]), 256)
        free = member["holder"].isNull() | (member["holder"] > c("requester_id"))
        return F.when(free, F.struct(digest.alias("digest"), member["customer_id"].alias("customer_id")))

    same_country = F.coalesce(c("country_iso2") == c("country"), F.lit(False))
    return members.join(searching, "pool").where(same_country == c("same_country")).select(
        "requester_id", F.array_min(F.transform("members", offer)).alias("offer"))


def _claim(asks: DataFrame, pools: DataFrame, parts: int) -> DataFrame:
    """One round: who has no customer claims the best one that no lower id holds, or turns to its next choice."""
    held = asks.where("customer_id is not null").select("customer_id", c("requester_id").alias("holder"))
    searching = asks.where("customer_id is null and choice < choices").select(
        "requester_id", "country", (c("choice") % 2 == 0).alias("same_country"),
        F.when(c("choices") == 2, "pt").when(c("choice") < 2, "case").otherwise("none").alias("pool"))
    offers = _offers(broadcast_if_bounded(searching, MAX_BROADCAST_KEYS), pools.join(held, "customer_id", "left"), parts)
    best = offers.groupBy("requester_id").agg(F.min("offer")["customer_id"].alias("claimed"))
    claims = asks.join(best, "requester_id", "left").select(
        "requester_id", "country", "choices", F.coalesce("customer_id", "claimed").alias("customer_id"),
        (c("choice") + F.coalesce("customer_id", "claimed").isNull().cast("int")).alias("choice"))
    first = claims.where("customer_id is not null").groupBy("customer_id").agg(F.min("requester_id").alias("first"))
    return claims.join(first, "customer_id", "left").select(
        "requester_id", "country", "choices", "choice", F.when(c("first") == c("requester_id"), c("customer_id")).alias("customer_id"))


def link_assign(requesters: DataFrame, candidates: DataFrame) -> DataFrame:
    """One customer per requester; raises :class:`UnservedRequester` when any requester is left without one.

    A requester's choices are groups of candidates, best first: with sample cases in its country, with such
    cases elsewhere, then the same without cases; Portuguese locales have the first two only, among
    Portuguese cases. It is compared with the candidates of its present choice alone. Lower ids never give
    a candidate back, so a choice found exhausted stays so. Of a repeated requester id one row counts.
    """
    portuguese = F.lower(F.coalesce(c("locale"), F.lit(""))).startswith("pt")
    asks = settle(requesters.groupBy("requester_id").agg(F.min(F.struct("country", "locale")).alias("r")).select("requester_id", "r.*").select(
        "requester_id", "country", F.when(portuguese, 2).otherwise(4).alias("choices"), F.lit(0).alias("choice"),
        F.lit(None).cast("string").alias("customer_id")))
    pools = settle(_pools(candidates))
    parts = max(LEAST_PARTS, pools.count() // PART_ROWS)
    while not asks.where("customer_id is null and choice < choices").isEmpty():
        asks = settle(_claim(asks, pools, parts))
    unserved = asks.where("customer_id is null").select("requester_id")
    if missing := unserved.count():
        some = [row["requester_id"] for row in unserved.orderBy("requester_id").limit(5).collect()]
        raise UnservedRequester(f"{missing} requester(s) have no eligible candidate: {some}")
    return asks.select("requester_id", "customer_id")


def link_report(assigned: DataFrame, requesters: DataFrame, candidates: DataFrame) -> DataFrame:
    """Detail per link and a final totals row (requester and customer NULL)."""
    r = requesters.select("requester_id", c("country").alias("requester_country"))
    detail = assigned.join(r, "requester_id", "left").join(candidates, "customer_id", "left").select(
        "requester_id", "customer_id", "requester_country", "country_iso2",
        (c("requester_country") == c("country_iso2")).alias("country_matches"),
        "active_core_products", "transactions", "e0_cases", "e0_pt_cases", "digital_sessions_90d",
    )
    null_long = F.lit(None).cast("bigint")
    totals = detail.agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(c("country_matches")).alias("country_matches_total"),
        F.count_if(c("e0_cases") > 0).alias("with_sample_case"),
        F.count_if(c("e0_pt_cases") > 0).alias("with_pt_case"),
    ).select(
        F.lit(None).cast("string").alias("requester_id"), F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("requester_country"), F.lit(None).cast("string").alias("country_iso2"),
        F.lit(None).cast("boolean").alias("country_matches"), null_long.alias("active_core_products"),
        null_long.alias("transactions"), null_long.alias("e0_cases"), null_long.alias("e0_pt_cases"),
        null_long.alias("digital_sessions_90d"), "links", "country_matches_total", "with_sample_case", "with_pt_case",
    )
    detail = detail.select("*", null_long.alias("links"), null_long.alias("country_matches_total"),
                           null_long.alias("with_sample_case"), null_long.alias("with_pt_case"))
    return detail.unionByName(totals)
